"""Catalog table sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The current contents of catalog table ``name``."""
    return spark.read.table(name)
