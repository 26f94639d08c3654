"""Nearest neighbours against comparing all vectors, on groups of vectors made up here."""

from __future__ import annotations

import numpy as np

from tidewater.operators import neighbors
from tidewater.operators.neighbors import nearest_neighbors


def test_most_true_neighbours_are_found_in_few_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_ROWS", 100)  # so lists are cut
    searched = []
    needed = neighbors._lists_needed
    monkeypatch.setattr(neighbors, "_lists_needed", lambda *a: searched.append(needed(*a)) or searched[-1])
    draw = np.random.default_rng(4)
    made = np.repeat(draw.normal(0, 1, (30, 8)), 60, axis=0) + draw.normal(0, 0.2, (1800, 8))
    made[1] = 3 * made[0]  # the same direction
    rows = [(i, v) for i, v in enumerate(made.tolist())]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 8), (9003, [None] * 8), (9004, [float("inf")] * 8), (9005, [1.0, 2.0]), (9006, [2.0, 4.0]), (None, [1.0] * 8)]
    found = nearest_neighbors(spark.createDataFrame(rows + odd, "vec_id long, v array<double>"), "vec_id", "v").collect()
    assert {(r.id, r.neighbour) for r in found if r.id >= 9000} == {(9005, 9006), (9006, 9005)}
    found = [r for r in found if r.id < 9000]
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    cosines = unit @ unit.T
    assert all(abs(r.similarity - cosines[r.id, r.neighbour]) < 1e-9 for r in found)
    np.fill_diagonal(cosines, -1)
    tenth = np.sort(cosines, axis=1)[:, -10]
    assert len(found) == len({(r.id, r.neighbour) for r in found}) == 18_000
    assert np.mean([r.similarity >= tenth[r.id] - 1e-5 for r in found]) >= 0.9
    assert (0, 1) in {(r.id, r.neighbour) for r in found}
    assert max(searched) < 10  # of 21


def test_fewer_vectors_than_neighbours(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])], "vec_id long, v array<double>")
    assert sorted((r.id, r.neighbour) for r in nearest_neighbors(few, "vec_id", "v").collect()) == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2)]
    assert nearest_neighbors(few.limit(0), "vec_id", "v").collect() == []


def test_a_vector_goes_once_to_each_group_of_its_lists():
    asked = neighbors._by_group(np.array([[0, 3, 1], [2, 3, 0]]), np.array([0, 0, 1, 1])).to_pylist()
    assert asked == [[{"group": 0, "lists": [0, 1]}, {"group": 1, "lists": [3]}], [{"group": 0, "lists": [0]}, {"group": 1, "lists": [2, 3]}]]
