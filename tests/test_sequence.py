"""The next match in another table against a plain search, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tidewater.operators.sequence import with_next_match

START = dt.datetime(2024, 3, 1)


def test_next_match_is_the_first_one_above(spark):
    draw = random.Random(2)
    time = lambda: None if draw.random() < 0.05 else START + dt.timedelta(minutes=15 * draw.randint(0, 600))
    rows = [(draw.choice([1, 2, 3, None]), time(), i % 50) for i in range(400)]
    others = [(draw.choice([1, 2, None]), time()) for _ in range(60)]  # nothing for key 3
    found = with_next_match(
        spark.createDataFrame(rows, "zone int, at timestamp_ntz, place int").repartition(3), "zone", "at",
        spark.createDataFrame(others, "place int, seen timestamp_ntz"), "place", "seen", "next", lambda at: F.date_trunc("hour", at),
    )
    expected = [(z, t, i, min((s for p, s in others if p == z and s and s > t), default=None) if z and t else None) for z, t, i in rows]
    assert found.columns == ["zone", "at", "place", "next"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert len({e[3] for e in expected}) > 20


def test_next_match_without_rows(spark):
    empty, one = spark.createDataFrame([], "k int, t int"), spark.createDataFrame([(1, 5)], "k int, t int")
    found = lambda a, b: [tuple(r) for r in with_next_match(a, "k", "t", b, "k", "t", "n", lambda t: F.floor(t / 10)).collect()]
    assert found(empty, one) == [] and found(one, empty) == [(1, 5, None)] and found(one, one) == [(1, 5, None)]
