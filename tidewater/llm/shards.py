"""Deal records into shards of nearly equal size.

Records are ordered by a key. A sample, in which larger records are likelier, gives the
quantiles at which that order is cut into ranges; each range's true size is then
summed, and ranges that came out too large are sampled again and cut further. With the
ranges' sizes known, each range finds the place of its records in the whole order by
itself, and a shard is a sixteenth (or other part) of that order by bytes.

The key is a hash of the text with some bits from the id. So equal texts lie next to
each other, usually in one shard, and still a text that a third of all records share can
be cut into many ranges.
"""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.store import saved

#: Bits of the key that tell records with one text apart.
_ID_BITS = 24


def _ranges(df: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Add ``range``, the number of splitters up to the record's key."""
    shared = df.sparkSession.sparkContext.broadcast(splitters)

    @F.pandas_udf("int")
    def place(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, key.to_numpy(), side="right").astype(np.int32))

    return df.withColumn("range", place("key"))


def _sample(df: DataFrame, every: float, seed: int) -> np.ndarray:
    """Keys drawn about once for ``every`` bytes: a record's chance grows with its size."""
    chance = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return np.array([r[0] for r in df.filter(chance < F.col("size") / every).select("key").toLocalIterator()], np.int64)


def deal_into_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16, range_bytes: int = 64 << 20, samples: int = 50) -> DataFrame:
    """The records with their shard, and their place in it.

    Returns ``row`` (all columns of the record), ``size`` (UTF-8 bytes of the text plus one),
    ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) for every input row.
    A shard's bytes differ from an equal part by at most the largest record's. A null text counts
    as empty. A null id sorts first among equal texts. Repeated rows get slots of their
    own. ``range_bytes`` is the size of the ranges that one task sorts and ``samples``
    the keys drawn for each; there are 4 ranges at least for each shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64(text).bitwiseAND(~((1 << _ID_BITS) - 1)).bitwiseOR(F.xxhash64(F.lit(1), id_col).bitwiseAND((1 << _ID_BITS) - 1))
    sized = saved(docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("crc32"), key.alias("key")), "sized")
    total = sized.agg(F.sum("size")).first()[0] or 0
    target = max(1.0, min(range_bytes, total / (4 * shards)))
    drawn = np.sort(_sample(sized, target / samples, seed=1))
    splitters = np.unique(drawn[samples // 2 :: samples])
    for seed in range(2, 64):
        sizes = _ranges(sized, splitters).groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min("key").alias("low"), F.max("key").alias("high")).collect()
        large = [r for r in sizes if r["bytes"] > 2 * target and r["low"] < r["high"]]
        if not large:
            break
        within = _ranges(sized, splitters).filter(F.col("range").isin([r["range"] for r in large]))
        more = np.sort(_sample(within, target / samples, seed))
        halves = [(r["low"] + r["high"]) // 2 + 1 for r in large]  # also where the sample misses a range
        splitters = np.unique(np.r_[splitters, more[samples // 2 :: samples], np.array(halves, np.int64)])
    before, rows, table = 0, 0, []
    for r in sorted(sizes, key=lambda r: r["range"]):
        table.append((r["range"], before, rows))
        before, rows = before + r["bytes"], rows + r["rows"]
    starts = sized.sparkSession.createDataFrame(table, "range int, bytes_before long, rows_before long")
    order = Window.partitionBy("range").orderBy("key", "id", "size", "crc32")
    placed = (
        _ranges(sized, splitters).join(F.broadcast(starts), "range")
        .withColumn("at", F.col("bytes_before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
        .withColumn("nth", F.col("rows_before") + F.row_number().over(order) - 1)
        .withColumn("shard", F.expr(f"cast(at * {shards}D / {max(total, 1)}D as int)"))
    )
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # reads no texts
    return placed.join(F.broadcast(first), "shard").select("row", "size", "shard", (F.col("nth") - F.col("first")).alias("slot"))
