"""The next value of an ordering column within each key, or in another table, safe for very large keys.

A window partitioned by the key alone puts every row of a key in one task. Here
each key is cut into buckets of its ordering column, such as days, and the window
runs per (key, bucket). The last row of a bucket takes the smallest value of the
key's next bucket, which comes from an aggregate with a partial step.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, key: str, order: str, out: str, bucket: Column) -> DataFrame:
    """``df`` plus ``out``: the next greater ``order`` value of the same ``key``.

    ``order`` values must be distinct within a key. ``bucket`` is computed from
    ``order`` alone and never falls as it rises. A NULL key is a key like any other.
    """
    cut = df.withColumn("__bucket", bucket)
    heads = cut.groupBy(F.col(key).alias("__key"), F.col("__bucket").alias("__of")).agg(F.min(order).alias("__head"))
    following = heads.select(
        "__key", "__of", F.lead("__head").over(Window.partitionBy("__key").orderBy("__of")).alias("__following")
    )
    within = Window.partitionBy(key, "__bucket").orderBy(order)
    return (
        cut.withColumn("__next", F.lead(order).over(within))
        .join(following, F.col(key).eqNullSafe(F.col("__key")) & F.col("__bucket").eqNullSafe(F.col("__of")), "left")
        .select(*df.columns, F.coalesce("__next", "__following").alias(out))
    )


def with_next_match(df: DataFrame, key: str, order: str, others: DataFrame, other_key: str, other_order: str, out: str, bucket: Callable[[Column], Column]) -> DataFrame:
    """``df`` plus ``out``: the smallest ``other_order`` in ``others`` above the row's ``order``, for an equal key.

    An equal value is not above. A row whose key or order is NULL, or that nothing follows, gets NULL;
    rows of ``others`` with a NULL in either column match nothing. One match may serve many rows, and
    repeated rows stay. ``bucket`` cuts the order into stretches, such as hours, that one task can sort
    for one key, and never falls as its input rises.

    Both sides are sorted together within each stretch, so nothing is joined on the key alone. What has
    no match in its own stretch takes the first one of the stretches that follow.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in df.columns))
    both = df.select(F.col(key).alias("__key"), F.col(order).alias("__at"), F.lit(None).cast(others.schema[other_order].dataType).alias("__match"), row.alias("__row")).unionByName(
        others.filter(F.col(other_key).isNotNull() & F.col(other_order).isNotNull())
        .select(F.col(other_key).alias("__key"), F.col(other_order).alias("__at"), F.col(other_order).alias("__match"), F.lit(None).cast(df.select(row).schema[0].dataType).alias("__row"))
    ).withColumn("__bucket", bucket(F.col("__at")))
    later = Window.partitionBy("__key").orderBy("__bucket").rowsBetween(1, Window.unboundedFollowing)
    stretches = both.groupBy("__key", "__bucket").agg(F.min("__match").alias("__first"))
    following = stretches.select(F.col("__key").alias("__of"), F.col("__bucket").alias("__in"), F.min("__first").over(later).alias("__following"))
    above = Window.partitionBy("__key", "__bucket").orderBy(F.desc("__at"), F.asc_nulls_first("__match"))  # rows before matches of the same instant
    matched = both.withColumn("__next", F.min("__match").over(above.rowsBetween(Window.unboundedPreceding, Window.currentRow))).filter("__row is not null")
    found = matched.join(following, (F.col("__key") == F.col("__of")) & (F.col("__bucket") == F.col("__in")), "left")
    return found.select("__row.*", F.when(F.col("__key").isNotNull() & F.col("__at").isNotNull(), F.coalesce("__next", "__following")).alias(out))
