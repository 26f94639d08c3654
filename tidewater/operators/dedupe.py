"""Duplicate removal and latest-version selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULL equals NULL.

    Planned as a hash aggregate on every column with a map-side partial step,
    so even a group of copies holding a large share of the rows leaves each map
    task as a single row before the shuffle.
    """
    return df.distinct()


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order_col``.

    Rows tied on (key, order_col) must be identical, which holds for
    re-delivered loads. ``max_by`` is an aggregate with a partial step, so a
    hot key is reduced on the map side instead of being sorted in one task as a
    window over the key would be. Every column of ``df`` travels inside the
    aggregate, where Spark cannot prune it: select only the columns a report
    needs before calling this.
    """
    others = [c for c in df.columns]
    picked = df.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("__row")
    )
    return picked.select(*[F.col("__row")[c].alias(c) for c in others])
