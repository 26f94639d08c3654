"""Random-walk ranking of zones over the trip graph, by distributed power iteration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir

#: Probability of following an observed trip rather than restarting anywhere.
DAMPING = 0.85


def stationary_shares(
    trips: DataFrame,
    zones: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-9,
    checkpoint_every: int = 10,
) -> DataFrame:
    """Stationary share of each zone under a random walk along observed trips.

    A walker at zone u moves to v with probability (trips u->v) / (trips out of u),
    and with probability ``1 - damping`` (or always, from a zone with no
    outgoing trips) restarts at a zone chosen uniformly. The weighted edge list
    is one grouped count over the trips; each iteration joins the current
    shares to the edges and sums them per target, all as DataFrame operations.
    Each iteration is one Spark job, which also yields the change from the
    previous shares and the mass at zones without outgoing trips for the next
    step. Lineage is cut with ``checkpoint()`` every ``checkpoint_every``
    iterations.

    Returns ``zone_id`` and ``rank``, its share; shares sum to 1.
    """
    checkpoint_dir(trips.sparkSession)
    counts = (
        trips.groupBy(
            F.col("pickup_zone").cast("int").alias("src"), F.col("dropoff_zone").cast("int").alias("dst")
        )
        .agg(F.count(F.lit(1)).alias("w"))
        .filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .checkpoint()
    )
    nodes = (
        zones.select(F.col("zone_id").cast("int").alias("node"))
        .unionByName(counts.select(F.col("src").alias("node")))
        .unionByName(counts.select(F.col("dst").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    out = counts.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = (
        counts.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    ).checkpoint()
    node_info = (
        nodes.join(out.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
        .select("node", F.col("has_out").isNotNull().alias("has_out"))
        .checkpoint()
    )
    n = node_info.count()
    shares = node_info.withColumn("share", F.lit(1.0 / n)).cache()
    dangling = shares.filter(~F.col("has_out")).agg(F.sum("share")).first()[0] or 0.0
    steps = math.ceil(math.log(tol / 2) / math.log(damping)) + 1  # each shrinks the change by the damping
    for i in range(1, steps + 1):
        base = (1.0 - damping + damping * dangling) / n
        flow = (
            shares.join(edges, shares["node"] == edges["src"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("share") * F.col("p")).alias("inflow"))
        )
        nxt = node_info.join(flow, "node", "left").select(
            "node", "has_out",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("share"),
        )
        nxt = nxt.checkpoint() if i % checkpoint_every == 0 else nxt.cache()
        stats = (
            nxt.join(shares.select("node", F.col("share").alias("old")), "node")
            .agg(
                F.sum(F.abs(F.col("share") - F.col("old"))).alias("delta"),
                F.sum(F.when(~F.col("has_out"), F.col("share"))).alias("dangling"),
            )
            .first()
        )
        shares.unpersist()
        shares = nxt
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"the shares still change after {steps} steps")
    return shares.select(F.col("node").alias("zone_id"), F.col("share").alias("rank"))
