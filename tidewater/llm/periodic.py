"""Find runs of words that repeat with a fixed period, and keep one round of each.

A run with period p holds equal texts p words apart. To find them without trying every
period, each text is looked at on scales of 1, 2, 4 ... words. On the scale s, a few
synchronising positions are chosen by the hashes of the s words that start there: a
position is chosen when, of itself and the s positions after it, the smallest hash is the
first or the last. That depends on the 2 s words from the position on only, so equal
stretches of text choose equal positions, and any stretch of s positions has one. Two
neighbouring positions with equal words after them propose their distance as a period,
and the run is then extended both ways as far as it goes.

Inside a run of a much smaller period the hashes repeat too, and nearly every position
would be chosen. Such regions are known from the smaller scales, which found their
periods already, and are left out.

The texts of many documents are searched in one go, with a word of its own between two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.words import Spans, WordHashes, scrambled, split_words

#: Runs repeat their period so often at least; fewer repeats can escape the chosen positions.
_REPEATS = 4
#: Words that are searched together, unless one text alone has more.
_TOGETHER = 200_000
_NEVER = np.uint64(2**64 - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _periodic(runs: np.ndarray, scale: int, n: int) -> np.ndarray:
    """Which of n windows of ``scale`` words lie in a run whose period is a quarter of that or less."""
    inside = runs[(runs[:, 2] * _REPEATS <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, inside[:, 0], 1)
    np.add.at(steps, inside[:, 1] - scale + 1, -1)
    return np.cumsum(steps[:n]) > 0


def _proposed(spans: Spans, runs: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods, from ``scale`` to under twice that, where the text may repeat."""
    ids = spans.windows(scale)
    ids[_periodic(runs, scale, len(ids))] = _NEVER
    least = _smallest(ids, scale + 1)
    at = np.flatnonzero(((ids[: len(least)] == least) | (ids[scale:] == least)) & (least != _NEVER))
    context = spans.of(at, at + 2 * scale)
    order = np.argsort(context, kind="stable")
    at, context = at[order], context[order]
    apart = at[1:] - at[:-1]
    found = np.flatnonzero((context[1:] == context[:-1]) & (apart >= scale) & (apart < 2 * scale))
    return at[found], apart[found]


def _furthest(fits, most: np.ndarray) -> np.ndarray:
    """For each place the largest number up to ``most`` that fits, where all smaller ones fit too."""
    low, high = np.zeros_like(most), most
    while (low < high).any():
        middle = (low + high + 1) // 2
        good = fits(middle)
        low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
    return low


def periodic_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs that repeat four times or more, as rows of start, end and smallest period.

    ``words`` are hashes; no run has more than ``longest`` words. Sorted by start and period.
    """
    spans, n = Spans(words), len(words)
    runs, scale = np.empty((0, 3), np.int64), 1
    while _REPEATS * scale <= longest:
        at, period = _proposed(spans, runs, scale)
        after = _furthest(lambda m: spans.of(at, at + m) == spans.of(at + period, at + period + m), n - at - period)
        before = _furthest(lambda m: spans.of(at - m, at) == spans.of(at + period - m, at + period), at)
        new = np.stack([at - before, at + period + after, period], axis=1)
        runs = np.unique(np.r_[runs, new[new[:, 1] - new[:, 0] >= _REPEATS * period]], axis=0)
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Rows and their words, so many at a time as are searched together."""
    for batch in batches:
        start, held, size = 0, [], 0
        for i, text in enumerate(batch.column(1)):
            held.append(split_words(text.as_py()))
            size += len(held[-1])
            if size >= _TOGETHER or i == batch.num_rows - 1:
                yield batch.column(0).slice(start, i + 1 - start), held
                start, held, size = i + 1, [], 0


def collapse_repeats(docs: DataFrame, text_col: str = "text", least: int = 6) -> DataFrame:
    """Every document with its periodic runs, and its text without the repeats.

    A run is a stretch of words in which words ``period`` apart are equal, of four periods
    and ``least`` words or more, that can't be extended; ``period`` is its smallest. Of each
    run the first period is kept; a word goes if any run has it after that.

    Returns ``row`` (all columns but the text), ``n_words``, ``runs`` (``start`` from 0, ``length``,
    ``period``, sorted by start and period) and ``text`` (the words left, joined by one space) for
    every input row. A null, empty or blank text has no words and no runs. Texts of any length are
    searched whole, in memory that grows with the longest. Repeated rows stay.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def collapsed(batches):
        hashes = WordHashes()
        for rows, texts in _groups(batches):
            sizes = np.array([len(t) for t in texts])
            starts = np.cumsum(np.r_[0, sizes + 1])
            between = scrambled(np.arange(len(texts), dtype=np.uint64))
            joined = np.concatenate([part for t, end in zip(texts, between) for part in (hashes.of(t), [end])])
            runs = periodic_runs(joined.astype(np.uint64), sizes.max())
            runs = runs[runs[:, 1] - runs[:, 0] >= least]
            steps = np.zeros(len(joined) + 1, np.int64)
            np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
            np.add.at(steps, runs[:, 1], -1)
            kept = np.cumsum(steps) == 0
            first = np.searchsorted(runs[:, 0], starts)
            found, left = [], []
            for i, words in enumerate(texts):
                own = runs[first[i] : first[i + 1]]
                found.append([{"start": a - int(starts[i]), "length": b - a, "period": p} for a, b, p in own.tolist()])
                if len(own):
                    words = [words[j] for j in np.flatnonzero(kept[starts[i] : starts[i] + len(words)])]
                left.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            yield pa.record_batch([rows, pa.array(sizes), pa.array(found, pa.list_(run)), pa.array(left, pa.string())], ["row", "n_words", "runs", "text"])

    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)).alias("row"), F.col(text_col).alias("text"))
    found = StructType.fromDDL("n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
    return given.mapInArrow(collapsed, StructType([given.schema["row"], *found]))
