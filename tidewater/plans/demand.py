"""Lasting changes of demand: each zone's days divided into periods of one level."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def level_periods(counts: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Start and end of the periods, of ``least`` days or more, that describe the counts best.

    The squared distances from each period's mean are summed, and each period costs as much
    again as chance alone would explain: 2 ln(n) times the day-to-day variance, which is taken as 1
    at least. Of equally good divisions the one with fewer periods counts, then the one that
    shifts first. Every division is considered, from the last day backwards.
    """
    n, counts = len(counts), counts.astype(np.float64)
    total, squares = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts**2)]
    price = 2 * np.log(n) * max(1.0, np.mean(np.diff(counts) ** 2) / 2)
    cost, periods, ends = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n] = 0
    for start in range(n - least, -1, -1):
        end = np.arange(start + least, n + 1)
        sums = squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start) + price + cost[end]
        equal = end[sums <= sums.min() + 1e-9 * (1 + squares[n])]
        ends[start] = equal[np.argmin(periods[equal])]  # the earliest of those with the fewest
        cost[start], periods[start] = sums.min(), periods[ends[start]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(ends[at])))
        at = int(ends[at])
    return found


def demand_shifts(trips: DataFrame, zones: DataFrame, first: dt.date, days: int, least: int = 14) -> DataFrame:
    """Each zone's periods of steady demand over ``days`` from ``first`` on, and their mean trips a day.

    Days without trips count as 0, and a zone without any has one period. Trips are counted per zone
    and day before a zone's days, which are few, come together in one task.
    """
    day = F.datediff(F.to_date("pickup_at"), F.lit(first))
    daily = trips.groupBy("pickup_zone", day.alias("day")).agg(F.count(F.lit(1)).alias("trips")).filter(F.col("day").between(0, days - 1))
    series = zones.select("zone_id").join(daily, F.col("zone_id") == F.col("pickup_zone"), "left").select("zone_id", "day", "trips")

    def divided(zone: pd.DataFrame) -> pd.DataFrame:
        counts, known = np.zeros(days, np.int64), zone.dropna(subset=["day"])
        counts[known["day"].astype(int)] = known["trips"]
        found = [(first + dt.timedelta(a), first + dt.timedelta(b - 1), counts[a:b].mean()) for a, b in level_periods(counts, least)]
        return pd.DataFrame(found, columns=["from_day", "to_day", "mean_trips"]).assign(zone_id=zone["zone_id"].iloc[0])[["zone_id", "from_day", "to_day", "mean_trips"]]

    return series.groupBy("zone_id").applyInPandas(divided, "zone_id int, from_day date, to_day date, mean_trips double")
