"""Weighted k-means (Lloyd's algorithm) run to convergence on Spark.

Points are first collapsed to distinct locations with a weight (a grouped
count), which for installation coordinates shrinks the data to the number of
distinct places. Each iteration assigns every location to its nearest centre
with a built-in expression over the k centres held as literals (no join), and
recomputes each centre as the weighted mean of its locations with one grouped
aggregate. Only the k centres travel to the driver between iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sq_dist(x: Column, y: Column, cx: float, cy: float) -> Column:
    return (x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy))


def _nearest(centres: list[tuple[float, float]]) -> Column:
    """Index of the nearest centre (ties to the lower index)."""
    x, y = F.col("x"), F.col("y")
    options = [F.struct(_sq_dist(x, y, cx, cy).alias("d"), F.lit(i).alias("i")) for i, (cx, cy) in enumerate(centres)]
    return F.array_min(F.array(*options))["i"]


def _min_dist(centres: list[tuple[float, float]]) -> Column:
    x, y = F.col("x"), F.col("y")
    return F.least(*[_sq_dist(x, y, cx, cy) for cx, cy in centres]) if len(centres) > 1 else _sq_dist(x, y, *centres[0])


def _farthest_first(points: DataFrame, k: int) -> list[tuple[float, float]]:
    """Deterministic seeding: heaviest location first, then the farthest from those chosen."""
    first = points.orderBy(F.desc("w"), "x", "y").select("x", "y").first()
    centres = [(first["x"], first["y"])]
    while len(centres) < k:
        scored = points.withColumn("__d", _min_dist(centres))
        row = scored.orderBy(F.desc("__d"), "x", "y").select("x", "y", "__d").first()
        if row is None or row["__d"] == 0:
            break
        centres.append((row["x"], row["y"]))
    return centres


def kmeans(points: DataFrame, x: str, y: str, k: int = 8, max_iter: int = 10_000) -> DataFrame:
    """Cluster weighted 2-D points until no location changes its cluster.

    Each cluster's members are compared by a hash of them all, which unlike sums of
    floating-point numbers doesn't depend on the order of tasks. If locations still
    move after ``max_iter`` steps, the job fails instead of returning a half-way state.

    ``points`` holds one row per point (repeated points weigh in). ``k`` is
    lowered to the number of distinct points when that is smaller. Returns
    ``cluster_id``, ``center_x``, ``center_y`` and ``points`` (the weight).
    """
    located = points.select(F.col(x).alias("x"), F.col(y).alias("y")).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    weighted = located.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")).cache()
    distinct = weighted.count()
    if distinct == 0:
        return points.sparkSession.createDataFrame(
            [], "cluster_id int, center_x double, center_y double, points bigint"
        )
    k = min(k, distinct)
    centres = _farthest_first(weighted, k)
    k = len(centres)
    before = None
    for _ in range(max_iter):
        assigned = weighted.withColumn("c", _nearest(centres))
        stats = assigned.groupBy("c").agg(
            (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("cx"),
            (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("cy"),
            F.bit_xor(F.xxhash64("x", "y")).alias("members"),
        ).collect()
        members = {r["c"]: r["members"] for r in stats}
        if members == before:
            break
        before = members
        found = {r["c"]: (r["cx"], r["cy"]) for r in stats}
        if empty := k - len(found):
            far = assigned.withColumn("__d", _min_dist(centres)).orderBy(F.desc("__d"), "x", "y").limit(empty).collect()
            found |= {i: (r["x"], r["y"]) for i, r in zip([i for i in range(k) if i not in found], far)}
        centres = [found[i] for i in range(k)]
    else:
        raise RuntimeError(f"locations still change clusters after {max_iter} steps")
    final = weighted.withColumn("c", _nearest(centres))
    out = final.groupBy("c").agg(
        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("center_x"),
        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("center_y"),
        F.sum("w").cast("bigint").alias("points"),
    )
    return out.select(F.col("c").cast("int").alias("cluster_id"), "center_x", "center_y", "points")
