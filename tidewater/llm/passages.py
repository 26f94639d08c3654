"""Remove passages that an earlier document already has.

A window of ``width`` consecutive words is removed from a document when a
document with a smaller id contains the same words in a row. All windows are
judged on the texts as they came in.

Comparing every window of every text would move several times the text itself.
So each window is represented by an anchor: of the short word runs inside it, the
one with the smallest hash. Equal windows have equal anchors. Consecutive windows
with one anchor form a stretch of text, and stretches settle most of the work:

1. a stretch that an earlier document has word for word is removed whole;
2. a stretch whose anchor no other text shares is kept;
3. only what is left, the edges of repeated passages, is compared window by window.

Every step groups by a hash and keeps the smallest id, which Spark combines before
it shuffles, so a passage that a third of all documents share costs no more than
others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import saved
from tidewater.llm.words import Spans, WordHashes, split_words

#: Words in the runs that serve as anchors.
ANCHOR_WORDS = 10


def _stretches(spans: Spans, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of a text with at least ``width`` words: anchors, stretch hashes, and each window's stretch."""
    runs = spans.windows(ANCHOR_WORDS)
    at = np.lib.stride_tricks.sliding_window_view(runs, width - ANCHOR_WORDS + 1).argmin(axis=1)
    at += np.arange(len(at))
    first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    end = np.r_[first[1:], len(at)]
    return runs[at[first]], spans.of(first, end - 1 + width), np.repeat(np.arange(len(first)), end - first)


def _by_text(batches: Iterator[pa.RecordBatch], schema: pa.Schema, rows) -> Iterator[pa.RecordBatch]:
    """Call ``rows(words, spans, *other columns)`` for each text and batch the columns it returns."""
    hashes = WordHashes()
    for batch in batches:
        found = []
        for text, *rest in zip(*(c if i else c.to_pylist() for i, c in enumerate(batch.columns))):
            words = split_words(text)
            if (out := rows(words, Spans(hashes.of(words)), *(x.as_py() for x in rest))) is not None:
                found.append(out)
        if found:
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """Cut from each text the words that windows of earlier documents cover.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (the words left,
    joined by one space) for every input row; other input columns are ignored.
    Null and empty texts have no words. A null id is neither earlier nor later than
    another, so its text is kept whole. Rows with one id are one document's parts:
    they never remove each other's words.
    """
    if width < ANCHOR_WORDS:
        raise ValueError(f"width must be at least {ANCHOR_WORDS} words")
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"))

    def stretches(batches):
        def rows(words, spans, doc_id):
            if len(words) < width or doc_id is None:
                return None
            anchors, found, _ = _stretches(spans, width)
            found, first = np.unique(found.view(np.int64), return_index=True)
            return np.full(len(found), doc_id), anchors[first].view(np.int64), found

        return _by_text(batches, pa.schema([("doc_id", pa.int64()), ("anchor", pa.int64()), ("stretch", pa.int64())]), rows)

    found = saved(texts.mapInArrow(stretches, "doc_id long, anchor long, stretch long"), "stretches")
    first = found.groupBy("anchor", "stretch").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = (
        first.groupBy("anchor")
        .agg(F.min("first").alias("low"), F.max("last").alias("high"), F.count("*").alias("variants"))
        .filter("low < high")
        .select("anchor", (F.col("variants") > 1).alias("varies"))
    )
    settled = saved(first.join(shared, "anchor").select("stretch", "first", "varies"), "shared-stretches")
    marked = saved(
        found.select("doc_id", "stretch").join(settled, "stretch")
        .select("doc_id", F.col("stretch").alias("hash"), (F.col("doc_id") > F.col("first")).alias("gone"), "varies")
        .filter("gone or varies"),
        "marked-stretches",
    )

    def edges(batches):
        def rows(words, spans, doc_id, wanted):
            _, found, of = _stretches(spans, width)
            open_ = np.isin(found, np.array(wanted, np.int64).view(np.uint64))[of]
            windows = np.unique(spans.windows(width)[open_].view(np.int64))
            return np.full(len(windows), doc_id), windows

        return _by_text(batches, pa.schema([("doc_id", pa.int64()), ("hash", pa.int64())]), rows)

    unsettled = marked.filter("not gone").groupBy("doc_id").agg(F.collect_set("hash").alias("wanted"))
    windows = saved(texts.join(unsettled, "doc_id").select("text", "doc_id", "wanted").mapInArrow(edges, "doc_id long, hash long"), "edge-windows")
    repeated = saved(windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"), "repeated-windows")
    gone = (
        windows.join(repeated, "hash").filter("doc_id > first").select("doc_id", "hash")
        .union(marked.filter("gone").select("doc_id", "hash"))
        .groupBy("doc_id").agg(F.collect_set("hash").alias("gone"))
    )

    def kept(batches):
        hashes = WordHashes()
        for batch in batches:
            out = []
            for text, doc_id, gone in zip(*(c.to_pylist() for c in batch.columns)):
                words = split_words(text)
                n = len(words)
                if gone and n >= width:
                    spans, gone = Spans(hashes.of(words)), np.array(gone, np.int64).view(np.uint64)
                    _, found, of = _stretches(spans, width)
                    hit = np.flatnonzero(np.isin(found, gone)[of] | np.isin(spans.windows(width), gone))
                    steps = np.zeros(n + 1, np.int64)
                    np.add.at(steps, hit, 1)
                    np.add.at(steps, hit + width, -1)
                    words = list(compress(words, np.cumsum(steps[:n]) == 0))
                out.append((doc_id, n, n - len(words), b" ".join(words).decode("utf-8", "surrogatepass")))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))], ["doc_id", "n_words", "n_removed", "kept_text"])

    return (
        texts.join(gone, "doc_id", "left").select("text", "doc_id", "gone")
        .mapInArrow(kept, "doc_id long, n_words long, n_removed long, kept_text string")
    )
