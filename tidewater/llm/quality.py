"""Judge documents by rules that vote, and learn from the votes how far to trust each rule.

Every rule looks at one property of a text and votes good, bad, or not at all. No
labels are needed: expectation-maximisation estimates from the rules' agreement how
often each is right, and from that each document's probability of being good. A rule
that others often contradict loses its weight, and a reliable one can reject alone.
Votes of all documents are counted by pattern, of which there is a fixed number, so
learning costs the same for any corpus.
"""

from __future__ import annotations

import pyarrow as pa
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import in_parts
from tidewater.llm.words import Spans, WordHashes, split_words

_FEATURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_marks", "n_distinct")
_SYMBOLS = "#*$%&|<>"
_BLANKS = " \t\n\v\f\r"
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123))

#: What each rule votes when its condition holds; otherwise it abstains.
RULES: dict[str, tuple[str, str]] = {
    "many symbols": ("-", "n_symbols >= 0.2 * n_words"),
    "mostly capitals": ("-", "n_capitals >= 0.6 * n_letters AND n_letters >= 50"),
    "shouting": ("-", "n_marks >= 0.5 * n_words"),
    "repeated passages": ("-", "n_repeat_words >= 0.25 * n_words"),
    "repeated lines": ("-", "n_dup_lines >= 0.3 * n_lines AND n_lines >= 3"),
    "few different words": ("-", "n_distinct <= 0.6 * pow(n_words, 0.75)"),
    "endless words": ("-", "word_chars >= 25 * n_words"),
    "plain prose": ("+", "n_symbols < 0.05 * n_words AND n_marks < 0.1 * n_words AND n_capitals < 0.3 * n_letters AND n_distinct > 0.6 * pow(n_words, 0.75)"),
    "varied wording": ("+", "n_distinct > pow(n_words, 0.75) AND n_repeat_words < 0.1 * n_words AND n_symbols < 0.1 * n_words AND n_marks < 0.3 * n_words"),
}


def _measured(text: str | None, hashes: WordHashes, window: int = 8) -> tuple[int, ...]:
    words = split_words(text)
    n = len(words)
    if not n:
        return (0,) * len(_FEATURES)
    raw = text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    repeated = 0
    if n > window:
        _, back, count = np.unique(Spans(hashes.of(words)).windows(window), return_inverse=True, return_counts=True)
        steps = np.zeros(n + 1, np.int64)
        twice = np.flatnonzero(count[back] > 1)
        np.add.at(steps, twice, 1)
        np.add.at(steps, twice + window, -1)
        repeated = int(np.count_nonzero(np.cumsum(steps[:n])))
    return (
        n, len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, _SYMBOLS)), len(lines) - len(set(lines)), repeated,
        len(lines), len(raw) - len(raw.translate(None, _LETTERS)), len(raw) - len(raw.translate(None, _CAPITALS)), text.count("!") + text.count("?"), len(set(words)),
    )


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (all columns of the document) and the counts that the rules use, over the whole text."""
    def features(batches):
        hashes = WordHashes()
        for batch in in_parts(batches):
            found = np.array([_measured(t.as_py(), hashes) for t in batch.column(0).field(text_col)], np.int64).reshape(batch.num_rows, len(_FEATURES))
            yield pa.record_batch([batch.column(0), *(pa.array(c) for c in found.T)], ["row", *_FEATURES])

    given = docs.select(F.struct("*").alias("row"))
    schema = given.select("row", *(F.lit(0).cast("long").alias(c) for c in _FEATURES)).schema
    return given.mapInArrow(features, schema)


def _vote(rule: str) -> Column:
    """'+' for good, '-' for bad, '0' for no vote; a text without words gets none."""
    vote, condition = RULES[rule]
    return F.when(F.expr(f"n_words > 0 AND ({condition})"), vote).otherwise("0")


def pattern_probabilities(counts: dict[str, int], rounds: int = 500, tolerance: float = 1e-9) -> dict[str, float]:
    """The probability of being good for each vote pattern, by expectation-maximisation.

    A rule's accuracy is the share of its votes that are right. It starts at nine
    tenths, with the weight of ten votes, and moves with how the other rules vote on
    the same documents. Before any vote both classes are equally likely: no guess at the
    corpus's share of good documents can outweigh a rule.
    """
    if not counts:
        return {}
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], float)
    votes = np.array([[(v == "+") - (v == "-") for v in p] for p in patterns], float).reshape(len(patterns), -1)
    accuracy = np.full(votes.shape[1], 0.9)
    good = np.zeros(len(patterns))
    for _ in range(rounds):
        new = 1 / (1 + np.exp(-votes @ np.log(accuracy / (1 - accuracy))))
        if np.abs(new - good).max() < tolerance:
            break
        good = new
        right = np.where(votes > 0, good[:, None], 1 - good[:, None])
        accuracy = (weight @ (right * (votes != 0)) + 9) / (weight @ (votes != 0) + 10)
        accuracy = accuracy.clip(0.5, 0.999)
    return dict(zip(patterns, good.tolist()))


def judge_quality(measured: DataFrame) -> DataFrame:
    """Add ``p_good``, each document's probability of being good, to what ``measure`` returns.

    A document on which no rule votes, such as one without words, gets one half.
    """
    voted = measured.withColumn("votes", F.concat(*map(_vote, RULES)))
    counts = {r["votes"]: r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** rules
    known = pattern_probabilities(counts)
    table = measured.sparkSession.createDataFrame([*known.items()], "votes string, p_good double")
    return voted.join(F.broadcast(table), "votes", "left").drop("votes")
