"""Score documents for toxicity by the labelled examples that are most like them.

Texts are compared by the cosine of their TF-IDF vectors. Most words say nothing about
toxicity, and the names and rare words of a long text would decide what is near. So the
vectors are made of the words that toxic examples have more often than others. Most documents
have none and need no search.

The examples lie in an inverted index whose lists are cut into blocks. A block knows the
greatest weight of each word in it, which bounds how near any of its examples can be. A
search takes the blocks from the highest bound down and stops where no block can hold a
nearer example, so it finds exactly the nearest ones.

Their labels vote, nearer ones with more weight. What a vote is worth as a probability is
learned from the examples themselves, each judged by the others.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.llm.store import in_parts, saved

#: A word is telling if the label's chi-squared says so, which chance gives to one word in ten thousand, and if it
#: explains this share of the label; many copies of a text make chance look smaller than it is.
_CHI_SQUARED, _EXPLAINS = 15.1, 0.01
#: Fewest examples with a telling word.
_EXAMPLES = 4
_WORD = re.compile(r"\w+")
#: Weight of the overall share of toxic examples in each vote.
_DOUBT = 0.5


class ExampleIndex:
    """Unit vectors of labelled examples, by word and block."""

    def __init__(self, ids: list[int], toxic: list[int], vectors: list[list[tuple[int, float]]], n_words: int, block: int = 64):
        order = sorted(range(len(ids)), key=lambda i: sorted(vectors[i], key=lambda t: -t[1]))  # examples with the same leading words share blocks
        self.ids, self.toxic, self.block = np.array(ids, np.int64)[order], np.array(toxic, np.float64)[order], block
        entries = np.array([(word, at, weight) for at, i in enumerate(order) for word, weight in vectors[i]]).reshape(-1, 3)
        entries = entries[np.lexsort((entries[:, 1], entries[:, 0]))]
        word, self.example, self.weight = entries[:, 0].astype(np.int64), entries[:, 1].astype(np.int64), entries[:, 2]
        self.n_blocks = -(-len(ids) // block)
        cell = word * self.n_blocks + self.example // block
        self.start = np.searchsorted(cell, np.arange(n_words * self.n_blocks + 1))
        self.greatest = np.zeros(n_words * self.n_blocks)
        np.maximum.at(self.greatest, cell, self.weight)
        self.greatest = self.greatest.reshape(n_words, self.n_blocks)

    def nearest(self, vector: list[tuple[int, float]], k: int, but: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples that share a word with the vector; none with id ``but``."""
        words, weights = np.array([w for w, _ in vector], np.int64), np.array([x for _, x in vector])
        bounds = weights @ self.greatest[words]
        order = np.argsort(-bounds, kind="stable")
        at, near, done, step = np.empty(0, np.int64), np.empty(0), 0, 8
        while done < len(order):
            blocks = order[done : done + step]
            blocks = blocks[bounds[blocks] > (near[-1] if len(near) == k else 0) + 1e-12]
            if not len(blocks):
                break
            cells = (words[:, None] * self.n_blocks + blocks).ravel()
            start, size = self.start[cells], self.start[cells + 1] - self.start[cells]
            entry = np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)
            cosine = np.bincount(self.example[entry], np.repeat(np.repeat(weights, len(blocks)), size) * self.weight[entry])
            found = np.flatnonzero(cosine)
            found = found[self.ids[found] != but] if but is not None else found
            at, near = np.r_[at, found], np.r_[near, cosine[found]]
            if len(near) > k:
                best = np.argpartition(-near, k)[:k]
                at, near = at[best], near[best]
            best = np.argsort(-near, kind="stable")
            at, near, done, step = at[best], near[best], done + step, 8 * step  # more at a time where bounds tell little
        return at, near


def _unit(counts: dict[int, int], idf: np.ndarray) -> list[tuple[int, float]]:
    """A TF-IDF vector of length 1; repeats of a word count by their logarithm."""
    words = sorted(counts)
    weights = np.array([(1 + np.log(counts[w])) * idf[w] for w in words])
    return list(zip(words, (weights / np.linalg.norm(weights)).tolist())) if words else []


def _curve(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that turns votes into probabilities."""
    x = np.stack([np.log(votes / (1 - votes)), np.ones(len(votes))], axis=1)
    wanted = np.where(toxic > 0, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((1 - toxic).sum() + 2))  # never quite 0 or 1, so the curve stays finite
    fitted = np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ fitted))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (wanted - p))
        fitted = fitted + np.clip(step, -1, 1)
    return float(fitted[0]), float(fitted[1])


def _counted(texts: DataFrame, words: dict[str, int]) -> DataFrame:
    """``row`` and ``counts``: how often its text has each of the words, by number."""
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def counts(batches):
        number = shared.value.get
        for batch in in_parts(batches):
            found = [Counter(map(number, _WORD.findall((text.as_py() or "").lower()))) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([[(w, n) for w, n in c.items() if w is not None] for c in found], pa.map_(pa.int32(), pa.int32()))], ["row", "counts"])

    return texts.mapInArrow(counts, StructType([texts.schema["row"], *StructType.fromDDL("counts map<int, int>")]))


def telling_words(examples: DataFrame) -> dict[str, int]:
    """Numbers for the words of ``text`` that are more common where ``row.toxic`` is 1, beyond chance and by much."""
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("row.toxic"), F.lit(0))).first()

    def words(batches):
        for batch in in_parts(batches):
            found = [(w, row["toxic"]) for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for w in set(_WORD.findall((text or "").lower()))]
            if found:
                yield pa.record_batch([*map(pa.array, zip(*found))], ["word", "toxic"])

    having = examples.mapInArrow(words, "word string, toxic long").groupBy("word").agg(F.count("*").cast("double").alias("n"), F.sum("toxic").alias("toxic"))
    more = n * F.col("toxic") - toxic * F.col("n")
    telling = having.filter((F.col("n") >= _EXAMPLES) & (more > 0) & (n * more**2 >= max(_CHI_SQUARED, _EXPLAINS * n) * F.col("n") * (n - F.col("n")) * float(toxic * (n - toxic))))
    return {r["word"]: i for i, r in enumerate(telling.orderBy("word").collect())}  # the examples bound their number


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_examples: int = 20_000, k: int = 20, shown: int = 3
) -> DataFrame:
    """Each document's probability of being toxic, with the examples that speak for it.

    ``labels`` holds whole-number ids of documents and a label, 0 or 1; other labels are ignored. Of more
    than ``max_examples`` labels, those with the smallest hash of the id are used. How common a word
    is gets counted in all documents.

    Returns ``row`` (all columns but the text), ``score`` and ``evidence`` (``doc_id``, ``toxic`` and
    ``similarity`` of the ``shown`` nearest examples) for every input row. A document without a telling
    word, a null or empty one included, gets the share of toxic examples among those without one, and no
    evidence. Without examples all scores are 0. Texts of any length are read whole. No row is judged by an
    example with its own id.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col))
    usable = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    labelled = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(drawn), "doc_id")
    examples = saved(labelled.select(F.struct("doc_id", "toxic").alias("row"), "text"), "examples")
    words = telling_words(examples)
    counted = saved(_counted(docs.select(row.alias("row"), F.col(text_col).alias("text")), words), "telling-words")
    idf = np.full(len(words), np.log(max(counted.count(), 1)) + 1)
    for r in counted.select(F.explode(F.map_keys("counts")).alias("word")).groupBy("word").count().collect():
        idf[r["word"]] -= np.log(r["count"])

    own = saved(_counted(examples, words), "examples-words")
    known = own.select("row.*", "counts").collect()  # at most ``max_examples``
    telling = [r for r in known if r["counts"]]
    silent = [r["toxic"] for r in known if not r["counts"]]
    share = sum(r["toxic"] for r in known) / max(len(known), 1)
    index = ExampleIndex([r["doc_id"] for r in telling], [r["toxic"] for r in telling], [_unit(r["counts"], idf) for r in telling], len(words))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    example = pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())])

    def votes(batches):
        index = shared.value
        for batch in in_parts(batches):
            vote, evidence = [], []
            for doc_id, counts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                at, near = index.nearest(_unit(dict(counts), idf), k, doc_id)
                weight, toxic = near**2, index.toxic[at]
                vote.append((weight @ toxic + _DOUBT * share) / (weight.sum() + _DOUBT) if len(at) else None)
                evidence.append([*zip(index.ids[at[:shown]].tolist(), toxic[:shown].astype(int).tolist(), near[:shown].tolist())])
            yield pa.record_batch([batch.column(0), pa.array(vote, pa.float64()), pa.array(evidence, pa.list_(example))], ["row", "vote", "evidence"])

    def voted(counted: DataFrame, id_col: str) -> DataFrame:
        given = counted.select("row", F.col(f"row.`{id_col}`").cast("long").alias("id"), "counts")
        return given.mapInArrow(votes, StructType([given.schema["row"], *StructType.fromDDL("vote double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>")]))

    judged = np.array(voted(own, "doc_id").filter("vote is not null").select("vote", "row.toxic").collect()).reshape(-1, 2)
    slope, offset = _curve(judged[:, 0], judged[:, 1])
    odds = slope * F.log(F.col("vote") / (1 - F.col("vote"))) + offset
    silent_score = F.lit((sum(silent) + share) / (len(silent) + 1))
    return voted(counted, id_col).select("row", F.coalesce(1 / (1 + F.exp(-odds)), silent_score).alias("score"), "evidence")
