"""Demand periods against trying every division, and on trips made up here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.plans.demand import demand_shifts, level_periods


def divisions(n: int, least: int) -> list[list[int]]:
    """The ends of the periods in every way to divide n days."""
    return [[n]] * (n >= least) + [[k, *(k + e for e in rest)] for k in range(least, n - least + 1) for rest in divisions(n - k, least)]


def test_periods_are_the_best_of_all_divisions():
    draw = random.Random(3)
    shifted = 0
    for _ in range(150):
        counts = np.array([draw.choice([0, 9, 30]) + draw.randint(0, 3) for _ in range(4) for _ in range(1)]).repeat(4)[: draw.randint(9, 16)]
        counts = counts + np.array([draw.randint(0, 1) for _ in counts])
        price = 2 * np.log(len(counts)) * max(1, np.mean(np.diff(counts) ** 2) / 2)
        cost = lambda ends: sum(((counts[a:b] - counts[a:b].mean()) ** 2).sum() + price for a, b in zip([0, *ends], ends))
        best = min(divisions(len(counts), 3), key=lambda ends: (round(cost(ends), 6), len(ends), ends[0]))
        assert [b for _, b in level_periods(counts, 3)] == best
        shifted += len(best) > 1
    assert shifted > 20


def test_zones_shift_on_the_day_their_demand_does(spark):
    first = dt.date(2024, 1, 1)
    days = spark.range(60).select(F.col("id").cast("int").alias("d"))
    trips = days.select(F.lit(1).alias("pickup_zone"), F.date_add(F.lit(first), F.col("d")).cast("timestamp_ntz").alias("pickup_at"), F.explode(F.sequence(F.lit(1), F.when(F.col("d") < 25, 3).otherwise(20))))
    zones = spark.createDataFrame([(1,), (2,)], "zone_id int")
    found = sorted(tuple(r) for r in demand_shifts(trips, zones, first, 60).collect())
    change, last = first + dt.timedelta(25), first + dt.timedelta(59)
    assert found == [(1, first, change - dt.timedelta(1), 3.0), (1, change, last, 20.0), (2, first, last, 0.0)]
