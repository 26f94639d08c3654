"""Mergeable sketches for approximate distinct counts, also of what groups have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the HLL register count; 14 gives a relative standard error near 0.8%.
HLL_LG_K = 14
#: log2 of the values a theta sketch keeps; with 16, counts up to 65,536 are exact and larger ones have an error near 0.4%.
THETA_LG_K = 16


def approx_distinct(df: DataFrame, group: str, column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-NULL ``column`` values per ``group``.

    Each task builds one HLL sketch per group and the sketches are merged after
    the shuffle, so memory per group is fixed whatever its size, and repeated
    rows never raise the estimate. Small groups are held as exact coupon lists
    by the sketch, which keeps tiny counts exact.
    """
    return df.groupBy(group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("double").alias(alias)
    )


def distinct_sketches(df: DataFrame, group: str, column: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """One theta sketch of the distinct non-NULL ``column`` values per ``group``, small enough to store and compare later."""
    return df.groupBy(group).agg(F.theta_sketch_agg(F.col(column), lg_k).alias("sketch"))


def shared_by_pairs(sketches: DataFrame, group: str, alias: str) -> DataFrame:
    """Estimated distinct values that each two groups have in common: ``<group>_a`` before ``<group>_b``.

    Every pair gives a row, so there must be few groups, such as months. The error is
    a share of the values in either group.
    """
    a = sketches.select(F.col(group).alias(f"{group}_a"), F.col("sketch").alias("sketch_a"))
    b = sketches.select(F.col(group).alias(f"{group}_b"), F.col("sketch").alias("sketch_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b")).cast("double")
    return a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b")).select(f"{group}_a", f"{group}_b", shared.alias(alias))
