"""Tokenize documents and pack them into sequences of a fixed length.

Packing is best fit, longest documents first: each goes where the least room is left
that still holds it. Documents of one length are interchangeable, and so are sequences
with one gap, so matching works on sorted classes of both. A sweep takes the lengths in
falling order and gives each class the smallest gaps that hold it; when several documents
want one gap, their rank within the class decides, and gaps are updated before the
next class. There are at most as many classes as tokens in a sequence, for any corpus.

Each task numbers the documents of one length while it tokenizes them. With the tasks'
totals, that number is a rank, and every document finds its own place. So tokens move once:
to the sequence they end up in.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.store import give_back_memory, in_parts, saved
from tidewater.operators.joins import broadcast_if_small

#: How byte-level BPE splits a text into units before it merges bytes.
_UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_RUN = re.compile(r"(?<!\S)\S{1000}|(?<!\s)\s{1000}")


class TextEncoder:
    """Token ids of a byte-level BPE tokenizer, as its file defines them.

    Most texts take a faster route to the same ids: where ids follow the order of the
    merges, they are ranks, and ``tiktoken`` merges by rank several times faster. Texts
    with special tokens or very long units go to ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        given = json.loads(tokenizer_json)
        special = {t["content"] for t in given["added_tokens"]}
        self.slow = re.compile("|".join([_LONG_RUN.pattern, *map(re.escape, sorted(special))]))
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these bytes stand for themselves in the file
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in given["model"]["vocab"].items() if t not in special}
        merged = [given["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in given["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the tokenizer's ids don't follow the order of its merges")
        self.ranked = tiktoken.Encoding("ranked", pat_str=_UNITS, mergeable_ranks=ranks, special_tokens={})
        self.ids = 1 + max([*given["model"]["vocab"].values(), *(t["id"] for t in given["added_tokens"])])

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """Loaded for the first text that needs it: it takes as much memory as the rest."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        return Tokenizer.from_str(self.tokenizer_json)

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if not text:
            return b""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids if self.slow.search(text) else self.ranked.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


@lru_cache(1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``task`` and ``nth`` (which of the
    task's pieces of this length it is, from 0) and ``ids``: little-endian and unsigned, of 16 bits where
    all ids of the tokenizer fit, else of 32. Only documents over the capacity are cut; their first piece
    takes what doesn't fill a sequence. A null text is empty and gives one piece, the end id. Needs a
    byte-level BPE tokenizer file.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches):
        encoder = _encoder(tokenizer.value)
        width = 2 if max(encoder.ids, end_id + 1) <= 1 << 16 else 4
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in in_parts(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = np.append(np.frombuffer(encoder.encode(text), "<u4"), end_id).astype(f"<u{width}")
                n = len(found)
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, task, seen[b - a], found[a:b].tobytes()))
                    seen[b - a] += 1
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], [*kinds])

    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "task": pa.int32(), "nth": pa.int64(), "ids": pa.binary()}
    given = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return given.mapInArrow(pieces, "doc_id long, piece int, start long, length long, task int, nth long, ids binary")


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the documents of each length go, as runs of ranks.

    One row for each run: length, first rank, first sequence, documents for each
    sequence, offset of the first in its sequence; sorted by length and rank.
    """
    runs, sequences = [], 0
    gaps: list[int] = []  # the gaps there are, ascending
    having: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, number)

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if not having[gap]:
                insort(gaps, gap)
            having[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = having[gap].pop()
                if not having[gap]:
                    gaps.pop(at)
            else:
                gap, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = gap // length
            taken = min(left, number * each)
            full, over = divmod(taken, each)
            runs.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            leave(gap - over * length, first + full, bool(over))
            leave(gap, first + full + bool(over), number - full - bool(over))
            rank, left = rank + taken, left - taken
    return np.array(sorted(runs), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with ``length``, ``task`` and ``nth``.

    Sequences are gapless from their start and hold at most ``capacity`` tokens. Lengths
    lie between 1 and the capacity. Other columns are carried along, except ``task`` and ``nth``.
    """
    sizes = pieces.groupBy("length", "task").count()
    counts = {r["length"]: r["count"] for r in sizes.groupBy("length").agg(F.sum("count").alias("count")).collect()}  # at most `capacity` rows
    if any(not 0 < n <= capacity for n in counts):
        raise ValueError(f"a piece has no tokens or more than {capacity}")
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    ranked = pieces.join(broadcast_if_small(first), ["length", "task"]).withColumn("_rank", F.col("_first") + F.col("nth"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank, table = length.to_numpy(), rank.to_numpy(), runs.value
        run = table[np.searchsorted((table[:, 0] << 48) + table[:, 1], (length << 48) + rank, side="right") - 1]
        sequence, nth = np.divmod(rank - run[:, 1], run[:, 3])
        return pd.DataFrame({"sequence_id": run[:, 2] + sequence, "offset": run[:, 4] + nth * length})

    return ranked.withColumn("_at", place("length", "_rank")).select(*(c for c in pieces.columns if c not in ("task", "nth")), "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, **options) -> DataFrame:
    """Tokenize and pack in one go; see ``token_pieces`` and ``pack``."""
    return pack(saved(token_pieces(docs, tokenizer_file, capacity=capacity, **options), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed pieces put together, ready for training: ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian unsigned 32-bit. ``pieces`` tells where the tokens are from, in
    their order: ``offset`` and ``length`` in the sequence, ``doc_id``, ``piece`` and ``start`` in the document.
    """
    places = ["offset", "length", "doc_id", "piece", "start"]

    def joined(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        sequence, ends = rows["sequence_id"].to_numpy(), np.cumsum(rows["length"].to_numpy())
        stored = b"".join(rows["ids"].to_pylist())
        ids = np.frombuffer(stored, f"<u{len(stored) // ends[-1]}").astype("<u4")
        first = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
        cuts = np.r_[0, ends[first[1:] - 1], ends[-1]].tolist()
        pieces = pa.StructArray.from_arrays([rows[c].combine_chunks() for c in places], places)
        listed = pa.ListArray.from_arrays(pa.array(np.r_[first, len(sequence)], pa.int32()), pieces)
        return pa.record_batch([pa.array(sequence[first]), pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()), listed], ["sequence_id", "ids", "pieces"])

    def assembled(batches):
        held = None  # the last sequence so far: it may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if rows.num_rows:
                last = int(np.searchsorted(rows["sequence_id"].to_numpy(), rows["sequence_id"][-1].as_py()))
                held = rows.slice(last)
                if last:
                    yield joined(rows.slice(0, last))
            give_back_memory()
        if held is not None:
            yield joined(held)

    ordered = packed.select("sequence_id", *places, "ids").repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return ordered.mapInArrow(assembled, "sequence_id long, ids binary, pieces array<struct<offset: long, length: long, doc_id: long, piece: int, start: long>>")
