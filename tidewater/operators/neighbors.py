"""The most similar vectors of each vector, found through an index of lists.

Vectors of length 1 are dealt into lists around centres, which k-means finds in a
bounded sample. A vector's neighbours mostly lie in the lists whose centres are nearest
to it, so each vector is compared with those lists only. How many lists that takes
depends on the data: it is raised until a sample of vectors, compared with all others,
finds enough of its true neighbours. With all lists the search is exact.

Lists near each other form a group, and a vector is sent once to each group that has lists
for it, not once to each list. A group is cut into blocks of bounded size, and what is
compared with it too, so a task never holds more than two blocks, whatever the size of a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from tidewater.session import run_scratch

#: Vectors that the centres are fitted on, and those that the number of lists to search is measured on.
SAMPLE_ROWS, MEASURED_ROWS = 20_000, 500
#: Vectors of one block, and the most lists.
BLOCK_ROWS, MAX_LISTS = 16_384, 4096
#: Similarities that a task holds at once.
HELD_CELLS = 8_000_000


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _units(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length 1."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)  # squares of the rest can't overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _drawn(vectors: DataFrame, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of the ``n`` rows with the smallest hash of the id."""
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "id"), "id").limit(n).select("id", "vector").collect()
    return np.array([r["id"] for r in rows], np.int64), _units(np.array([r["vector"] for r in rows])).astype(np.float32) if rows else np.empty((0, 1), np.float32)


def _centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Spherical k-means, started at evenly spaced rows of the sample."""
    centres = sample[np.linspace(0, len(sample) - 1, n).astype(int)]
    for _ in range(10):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _best(similarity: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a block of similarities: row, id and similarity of each row's ``k`` best other ids."""
    similarity[own[:, None] == ids[None]] = -np.inf
    k = min(k, len(ids))
    at = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    found = np.take_along_axis(similarity, at, axis=1).ravel()
    row, at = np.repeat(np.arange(len(own)), k), at.ravel()
    real = np.isfinite(found)
    return row[real], ids[at[real]], found[real]


def _top(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` most similar of each id; each search hands over a few times that at most."""
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("s"), "neighbour"))), 1, k)
    return pairs.groupBy("id").agg(best.alias("best")).select("id", F.inline("best")).select("id", "neighbour", (-F.col("s")).alias("similarity"))


def _lists_needed(vectors: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """The fewest nearest lists that hold ``recall`` of the true neighbours of a sample, which is compared with all vectors."""
    own, asked = _drawn(vectors, MEASURED_ROWS, seed=2)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(_matrix(batch.column(1))).astype(np.float32)
                row, ids, found = _best(asked @ units.T, batch.column(0).to_numpy(), own, k)
                place = dict(zip(batch.column(0).to_pylist(), (units @ centres.T).argmax(axis=1).tolist()))
                yield pa.record_batch([pa.array(own[row]), pa.array([place[i] for i in ids.tolist()], pa.int64()), pa.array(found.astype(np.float64))], ["id", "neighbour", "similarity"])

    true = _top(vectors.select("id", "vector").mapInArrow(best, "id long, neighbour long, similarity double"), k).collect()  # k for each of the sample
    rank = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    at = {i: n for n, i in enumerate(own.tolist())}
    needed = sorted(int(rank[at[r["id"]], r["neighbour"]]) for r in true)
    return needed[min(len(needed) - 1, math.ceil(recall * len(needed)))] + 1 if needed else 1


def nearest_neighbors(df: DataFrame, id_col: str, vector_col: str, k: int = 10, recall: float = 0.93) -> DataFrame:
    """``id``, ``neighbour`` and ``similarity`` (cosine) of the ``k`` most similar other ids of each vector.

    Vectors that are NULL, empty, all zeros or have a NULL or non-finite element are left out, as are
    NULL ids. Vectors of different length aren't compared. An id has fewer rows only where fewer vectors
    can be compared with it. ``recall`` is the share of true neighbours aimed at.
    """
    spark = df.sparkSession
    x = F.col("vector")
    kind = "array<float>" if df.schema[vector_col].dataType == ArrayType(FloatType()) else "array<double>"
    usable = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast(kind).alias("vector")).filter(
        F.col("id").isNotNull() & (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < F.lit(float("inf")))) & F.exists(x, lambda v: v != 0)
    )
    path = run_scratch(spark, "vectors")
    usable.select("id", F.size("vector").alias("width"), "vector").write.parquet(path)
    vectors = spark.read.parquet(path)
    found = spark.createDataFrame([], "id long, neighbour long, similarity double")
    for width, n in sorted(map(tuple, vectors.groupBy("width").count().collect())):  # a table has few lengths
        found = found.union(_search(vectors.filter(F.col("width") == width), n, k, recall))
    return found


def _by_group(lists: np.ndarray, group_of: np.ndarray) -> pa.Array:
    """For each row of ``lists`` its groups, each with the row's lists in it."""
    row, flat = np.repeat(np.arange(len(lists)), lists.shape[1]), lists.ravel()
    group = group_of[flat]
    order = np.lexsort((group, row))
    row, flat, group = row[order], flat[order], group[order]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (group[1:] != group[:-1])])
    inner = pa.ListArray.from_arrays(pa.array(np.r_[first, len(flat)], pa.int32()), pa.array(flat, pa.int32()))
    groups = pa.StructArray.from_arrays([pa.array(group[first], pa.int32()), inner], ["group", "lists"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row[first], np.arange(len(lists) + 1)), pa.int32()), groups)


def _search(vectors: DataFrame, n: int, k: int, recall: float) -> DataFrame:
    centres = _centres(_drawn(vectors, SAMPLE_ROWS, seed=1)[1], max(1, min(MAX_LISTS, math.isqrt(n) // 2)))
    searched = _lists_needed(vectors, centres, k, recall)
    group_of = (centres @ _centres(centres, min(len(centres), math.ceil(n / BLOCK_ROWS))).T).argmax(axis=1)
    spark = vectors.sparkSession

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _units(_matrix(batch.column(1))).astype(np.float32) @ centres.T
                home, lists = near.argmax(axis=1), np.argpartition(-near, searched - 1, axis=1)[:, :searched]
                yield pa.record_batch(
                    [*batch.columns, pa.array(home, pa.int32()), pa.array(group_of[home], pa.int32()), _by_group(lists, group_of)],
                    ["id", "vector", "home", "group", "asked"],
                )

    path = run_scratch(spark, "listed-vectors")
    kind = vectors.schema["vector"].dataType.simpleString()
    vectors.select("id", "vector").mapInArrow(listed, f"id long, vector {kind}, home int, group int, asked array<struct<group: int, lists: array<int>>>").write.parquet(path)
    placed = spark.read.parquet(path)
    sizes = placed.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    asked = placed.select(F.explode("asked.group").alias("group")).groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("parts"))
    cuts = F.broadcast(sizes.join(asked, "group"))  # at most MAX_LISTS rows
    block = F.pmod(F.xxhash64("id"), "blocks")
    part = F.pmod(F.xxhash64(F.lit(3), "id"), "parts")
    held = spark.read.parquet(path).join(cuts, "group").select("group", block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", "vector", "home")
    asking = placed.select("id", "vector", F.inline("asked")).join(cuts, "group").select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), part.alias("part"), "id", "vector", "lists")

    def compared(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            return pa.table({"id": pa.array([], pa.int64()), "neighbour": pa.array([], pa.int64()), "similarity": pa.array([], pa.float64())})
        own, ids, home = asking["id"].to_numpy(), held["id"].to_numpy(), held["home"].to_numpy()
        units, others = _units(_matrix(asking["vector"].combine_chunks())), _units(_matrix(held["vector"].combine_chunks()))
        lists = asking["lists"].combine_chunks()
        wanted, asks = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        rows, near, similar = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        for one in np.unique(home):
            at, who = np.flatnonzero(home == one), asks[wanted == one]
            step = max(1, HELD_CELLS // len(at))
            for some in (who[i : i + step] for i in range(0, len(who), step)):
                row, found, similarity = _best(units[some] @ others[at].T, ids[at], own[some], k)
                rows.append(some[row]), near.append(found), similar.append(similarity)
        row, found, similarity = np.concatenate(rows), np.concatenate(near), np.concatenate(similar)
        order = np.lexsort((-similarity, row))
        row = row[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k  # of all lists of the group
        return pa.table({"id": own[row[best]], "neighbour": found[order][best], "similarity": similarity[order][best]})

    keys = ["group", "block", "part"]
    pairs = asking.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(compared, "id long, neighbour long, similarity double")
    return _top(pairs, k)
