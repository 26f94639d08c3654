"""Projections and equality filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Remove the named columns; a name that is absent is ignored."""
    return df.drop(*names)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Keep exactly the named columns, in the order given; rows are not deduplicated."""
    return df.select(*names)


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly.

    Case and surrounding spaces count and NULL never passes. The predicate is a
    plain comparison, so Catalyst pushes it into Parquet scans.
    """
    return df.filter(F.col(column) == F.lit(value))
