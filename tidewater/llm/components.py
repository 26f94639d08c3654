"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's smallest node) for each node in ``links`` (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours the smallest neighbour, then its smaller ones. The links turn into one
    star for each component in a number of rounds that grows with the logarithm of a
    component's size. Minima are combined before each shuffle and joined back, so a
    node with very many links is never gathered. Links are stored after each round.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = saved(both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(), "links")
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        smaller = links.join(low, "a").filter("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.union(low.select("a", "low")).distinct(), "links")
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = state
