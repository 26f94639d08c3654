"""Compress vectors to a few bytes: one codebook entry for each part of a vector.

Components are whole numbers in steps of 1/256. Vectors are cut into equal parts, and each
part position has a codebook, which starts as the parts of the first vectors and is then
moved to the middle of the parts that are nearest to each entry.

Finding the nearest entry is the work that grows with the vectors. Parts that lie close
together share it: space is cut into cells, and for each cell that occurs, the entries are
kept that could be nearest to some point in it. An entry is out when even its smallest
distance to the cell is more than another's largest. Only the kept ones are then
compared exactly with the parts in the cell.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.store import saved
from tidewater.operators.joins import lookup_join

#: Steps in 1; components from this size on would not fit the exact distances.
_STEPS, _LARGEST = 256, 2.0**15


class NearestEntries(dict):
    """For each cell, the codebook entries that can be nearest to a point in it.

    Remembers the cells it has seen and forgets all of them at ``limit``.
    """

    def __init__(self, entries: np.ndarray, cell: int = 16, limit: int = 50_000):
        self.entries, self.cell, self.limit = entries, cell, limit

    def __missing__(self, key: bytes) -> np.ndarray:
        if len(self) >= self.limit:
            self.clear()
        low = np.frombuffer(key, np.int64) * self.cell
        high = low + self.cell - 1
        least = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        most = np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))
        found = self[key] = np.flatnonzero((least**2).sum(axis=1) <= (most**2).sum(axis=1).min())
        return found

    def of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        cells = np.ascontiguousarray(parts // self.cell)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        found = [self[k] for k in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        entry = np.concatenate(found)
        apart = ((np.repeat(parts, sizes, axis=0) - self.entries[entry]) ** 2).sum(axis=1)
        best = np.minimum.reduceat(apart * len(self.entries) + entry, np.cumsum(sizes) - sizes)
        return best % len(self.entries), best // len(self.entries)


def whole_steps(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of whole numbers, rounded down."""
    return np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * _STEPS).astype(np.int64).reshape(len(vectors), -1)


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Without null and empty vectors and those that hold a null, NaN or infinite component."""
    return vectors.filter((F.size(vector_col) > 0) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf")))))


def _moved(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry in the middle, rounded down, of the parts nearest to it."""
    n_parts, n_entries, width = books.shape

    def sums(batches):
        nearest = [NearestEntries(b) for b in books]
        total, count = np.zeros_like(books), np.zeros((n_parts, n_entries), np.int64)
        for batch in batches:
            if batch.num_rows:
                steps = whole_steps(batch.column(0)).reshape(-1, n_parts, width)
                for p in range(n_parts):
                    entry, _ = nearest[p].of(steps[:, p])
                    np.add.at(total[p], entry, steps[:, p])
                    count[p] += np.bincount(entry, minlength=n_entries)
        at, entry = np.nonzero(count)
        yield pa.record_batch([pa.array(at), pa.array(entry), pa.array(count[at, entry]), pa.array(total[at, entry].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    found = parts.mapInArrow(sums, "part long, entry long, n long, total array<long>")
    middle = [F.sum(F.col("total")[i]) for i in range(width)]
    books = books.copy()
    for r in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*middle).alias("total")).collect():  # at most one row for each entry
        books[r["part"], r["entry"]] = np.array(r["total"]) // r["n"]
    return books


def learn_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Whole numbers by part, entry and position within the part.

    Entries start as the vectors with the smallest ids, so there are fewer of them where there
    are fewer vectors. Among rows with one id, smaller vectors come first; null ids come last.
    """
    usable = _usable(vectors, vector_col)
    shape = usable.agg(F.min(F.size(vector_col)).alias("least"), F.max(F.size(vector_col)).alias("most"), F.max(F.array_max(F.transform(vector_col, F.abs))).alias("largest")).first()
    if not shape["most"]:
        return np.zeros((parts, 0, 0), np.int64)
    if shape["least"] != shape["most"] or shape["most"] % parts or shape["largest"] >= _LARGEST:
        raise ValueError(f"vectors need one length, a multiple of {parts}, and components below {_LARGEST:.0f}: {shape}")
    first = usable.select(F.col(vector_col).alias("vector"), F.col(id_col).alias("id")).orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    steps = np.floor(np.array([r["vector"] for r in first]) * _STEPS).astype(np.int64)
    books = np.ascontiguousarray(steps.reshape(len(steps), parts, -1).swapaxes(0, 1))
    for _ in range(rounds):
        books = _moved(usable.select(vector_col), books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """``row`` (all columns but the vector), ``code`` (a byte for each part: its nearest entry) and ``error``.

    The error is the squared distance, in steps of 1/256, between the vector and what its code
    stands for. Null and empty vectors and those with null or non-finite components are left out; repeated
    rows stay.
    """
    if books.shape[1] > 256:
        raise ValueError("a byte can't tell more than 256 entries apart")

    def codes(batches):
        nearest = [NearestEntries(b) for b in books]
        for batch in batches:
            if batch.num_rows:
                steps = whole_steps(batch.column(1)).reshape(batch.num_rows, len(books), -1)
                entry, apart = zip(*(n.of(steps[:, p]) for p, n in enumerate(nearest)))
                code = np.stack(entry, axis=1).astype(np.uint8)
                yield pa.record_batch([batch.column(0), pa.array([c.tobytes() for c in code], pa.binary()), pa.array(np.sum(apart, axis=0))], ["row", "code", "error"])

    row = F.struct(*(F.col(f"`{c}`") for c in vectors.columns if c != vector_col)).alias("row")
    given = _usable(vectors, vector_col).select(row, F.col(vector_col).alias("vector"))
    return given.mapInArrow(codes, StructType([given.schema["row"], *StructType.fromDDL("code binary, error long")]))


def compress_vectors(vectors: DataFrame, label_col: str = "label", **options) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks and encode all vectors with them; see ``learn_codebooks``.

    Returns the codebooks too, and adds ``label_error``: the errors of all vectors with one
    label, summed. Null labels count as one label.
    """
    books = learn_codebooks(vectors, **options)
    coded = saved(encode_vectors(vectors, books, options.get("vector_col", "embedding")), "codes")
    labelled = coded.withColumn("_label", F.struct(F.col(f"row.`{label_col}`").alias("label")))  # a struct with a null equals another
    errors = labelled.groupBy(F.col("_label").alias("_key")).agg(F.sum("error").alias("label_error"))
    return lookup_join(labelled, errors, "_label", "_key", ["label_error"]).drop("_label"), books


def books_checksum(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
