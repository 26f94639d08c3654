"""Frequent paths: chains of steps that follow each other directly in many users' histories.

Every step is linked to the one after it once. Paths then grow by a step at the front: a
path of n steps can only be frequent where the n - 1 after its first are, so each round
keeps the places where a frequent path starts and joins them to the steps before. A user
with very many steps is spread over the tasks like all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.sequence import with_next
from tidewater.session import run_scratch


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = run_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def frequent_paths(steps: DataFrame, user: str, order: list[str], step: str, bucket: Column, share: float) -> DataFrame:
    """``path`` (an array of two or more steps) and ``users``, for paths that a ``share`` of all users went through.

    Steps are ordered by the ``order`` columns, then by ``step``; rows equal in all of these are one step, and rows
    with a NULL user or step are left out. ``bucket``, computed from the first order column, cuts histories into
    stretches that one task can sort. Going through a path twice counts once. Paths have no greatest length.
    """
    known = steps.filter(F.col(user).isNotNull() & F.col(step).isNotNull())
    placed = known.select(F.col(user).alias("user"), F.struct(*order, F.col(step).alias("step")).alias("at"), bucket.alias("bucket")).distinct()
    linked = _stored(with_next(placed, "user", "at", "next", F.col("bucket")).select("user", "at", "next"), "linked-steps")
    least = share * linked.select("user").distinct().count()
    starts = linked.select(F.col("user").alias("of"), F.col("at").alias("from"), F.array("at.step").alias("rest"))
    found = steps.sparkSession.createDataFrame([], starts.select(F.col("rest").alias("path"), F.lit(0).cast("long").alias("users")).schema)
    while True:
        grown = linked.join(starts, (F.col("user") == F.col("of")) & (F.col("next") == F.col("from"))).select(F.col("user").alias("of"), F.col("at").alias("from"), F.concat(F.array("at.step"), "rest").alias("rest"))
        grown = _stored(grown, "grown-paths")
        users = grown.select("of", "rest").distinct().groupBy(F.col("rest").alias("path")).agg(F.count(F.lit(1)).alias("users"))
        frequent = _stored(users.filter(F.col("users") >= least), "frequent-paths")
        if frequent.isEmpty():
            return found
        found = found.union(frequent)
        starts = grown.join(frequent.select(F.col("path").alias("rest")), "rest", "left_semi").select("of", "from", "rest")
