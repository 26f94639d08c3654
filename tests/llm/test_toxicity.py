"""Nearest labelled examples against all cosines, and accuracy on held-out texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm.toxicity import ExampleIndex, score_toxicity


def test_search_finds_the_same_cosines_as_comparing_all():
    draw = np.random.default_rng(2)
    vectors = (draw.random((700, 60)) < 0.1) * draw.random((700, 60))
    vectors[:50] = vectors[0]  # copies tie
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)[:, None]
    listed = [[(int(w), float(v[w])) for w in np.flatnonzero(v)] for v in vectors]
    index = ExampleIndex([*range(700)], [0] * 700, listed, 60, block=16)
    for i in range(0, 700, 7):
        cosines = vectors @ vectors[i]
        cosines[i] = 0
        at, near = index.nearest(listed[i], 12, but=i)
        expected = np.sort(cosines[cosines > 0])[::-1][:12]
        assert np.allclose(near, expected) and np.allclose(cosines[index.ids[at]], near)
    assert [len(x) for x in index.nearest([], 5)] == [0, 0]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts of invented words; the toxic ones have some of five words that stand for insults."""
    draw = random.Random(8)
    rows = []
    for i in range(900):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 4))) for _ in range(draw.choice([5, 60, 400]))]
        toxic = int(i % 6 == 0)
        words += draw.choices(["Zorg", "zwab", "zilt", "zump", "zock"], k=3) * toxic
        draw.shuffle(words)
        rows.append((i, " ".join(words), toxic, f"s{i}"))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string").repartition(4).cache()


def test_held_out_documents_are_told_apart(spark, docs):
    odd = spark.createDataFrame([(2000, None, 1, "a"), (2001, "", 0, "b"), (None, "zorg zwab", 0, "c"), (2002, "zorg " * 50_000, 0, "d"), (2002, "zorg " * 50_000, 0, "d")], docs.schema)
    labels = docs.filter("doc_id % 4 <> 2").select("doc_id", "toxic").union(spark.createDataFrame([(3, None), (None, 1), (77777, 1), (4, 9)], "doc_id long, toxic int"))
    scored = score_toxicity(docs.union(odd), labels)
    rows = scored.collect()
    assert len(rows) == 905 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.row.doc_id is not None and r.row.doc_id < 900 and r.row.doc_id % 4 == 2]
    right = [(r.score >= 0.5) == bool(r.row.toxic) for r in held]
    assert sum(right) >= 0.98 * len(right)
    assert all(e.doc_id % 4 != 2 and e.doc_id != r.row.doc_id for r in rows for e in r.evidence)
    by_name = {r.row.score: r for r in rows}
    assert by_name["a"].score == by_name["b"].score < 0.1 and by_name["a"].evidence == []
    assert by_name["c"].score > 0.9 and by_name["c"].evidence[0].toxic == 1 and by_name["d"].score > 0.9


def test_without_examples_or_documents(spark, docs):
    labels = docs.select("doc_id", "toxic")
    assert {r.score for r in score_toxicity(docs, labels.limit(0)).select("score").collect()} == {0.0}
    assert {r.score for r in score_toxicity(docs, labels.withColumn("toxic", F.lit(1))).select("score").collect()} == {1.0}
    assert score_toxicity(docs.limit(0), labels).collect() == []
