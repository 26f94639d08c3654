"""Vector codes against exact comparison with every codebook entry."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tidewater.llm.codes import NearestEntries, compress_vectors, learn_codebooks

SCHEMA = "vec_id long, embedding array<float>, label string, code int"


def plain_codes(rows, parts: int, entries: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    steps = np.array([[math.floor(256 * x) for x in v] for _, v, *_ in rows]).reshape(len(rows), parts, -1)
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, rows[i][0] or 0, rows[i][1]))
    books = steps[order[:entries]].swapaxes(0, 1).copy()
    for _ in range(3):
        apart = ((steps[:, :, None] - books[None]) ** 2).sum(axis=-1)
        nearest = apart.argmin(axis=-1)
        used = books.copy()
        for p in range(parts):
            for e in set(nearest[:, p]):
                books[p, e] = steps[nearest[:, p] == e, p].sum(axis=0) // (nearest[:, p] == e).sum()
    return nearest, apart.min(axis=-1).sum(axis=1), used


def test_codes_equal_exact_comparison(spark):
    draw = np.random.default_rng(5)
    vectors = np.r_[draw.normal(0, 0.2, (300, 12)), draw.choice([-0.25, 0.0, 0.25], (200, 12))].astype(np.float32).tolist()  # the second kind has many ties
    rows = [(None if i == 7 else i // 2 if i < 40 else i, v, [None, "a", "b"][i % 3], i) for i, v in enumerate(vectors)]
    odd = [(900, None, "a", 0), (901, [None] * 12, "a", 0), (902, [float("nan")] * 12, "a", 0), (903, [float("-inf")] + [0.0] * 11, None, 0), (904, [], "b", 0)]
    coded, books = compress_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), parts=4, entries=20)
    nearest, errors, expected = plain_codes(rows, 4, 20)
    assert (books == expected).all()
    by_label = Counter()
    for (*_, label, _), error in zip(rows, errors.tolist()):
        by_label[label] += error
    assert {r.row.code: (list(r.code), r.error, r.label_error) for r in coded.collect()} == {
        i: (nearest[i].tolist(), errors[i], by_label[r[2]]) for i, r in enumerate(rows)
    }


def test_entries_left_out_of_a_cell_are_never_nearest():
    draw = np.random.default_rng(6)
    entries, parts = draw.integers(-100, 100, (64, 3)), draw.integers(-150, 150, (5000, 3))
    nearest = NearestEntries(entries, cell=16, limit=50)
    entry, apart = nearest.of(parts)
    exact = ((parts[:, None] - entries[None]) ** 2).sum(axis=-1)
    assert (entry == exact.argmin(axis=1)).all() and (apart == exact.min(axis=1)).all()
    assert len(nearest) <= 50 and np.mean([len(e) for e in nearest.values()]) < 32


def test_few_unequal_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5, -0.5], None, 0)] * 2, SCHEMA)
    coded, books = compress_vectors(few, parts=2)
    assert [(list(r.code), r.error, r.label_error) for r in coded.collect()] == [([0, 0], 0, 0)] * 2
    coded, books = compress_vectors(few.limit(0), parts=2)
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        learn_codebooks(few.union(spark.createDataFrame([(2, [1.0], None, 0)], SCHEMA)), parts=2)
