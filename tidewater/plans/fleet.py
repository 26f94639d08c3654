"""Trips under way at once, waits between trips, and trips expected per zone and day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.sequence import with_next_match
from tidewater.plans.trip_sql import INVALID_TRIPS_QUARANTINE_SQL

_HOUR = 3_600_000_000


def _micros_since(start: dt.datetime, column: str) -> Column:
    """Microseconds from ``start`` to a wall-clock column, free of any time-zone shift."""
    return F.expr(f"timestampdiff(MICROSECOND, timestamp_ntz'{start}', {column})")


def peak_by_hour(trips: DataFrame, first: dt.datetime = dt.datetime(2024, 1, 1), hours: int = 8784) -> DataFrame:
    """For every hour: the most trips under way at any instant, and the minutes driven by all.

    A trip is cut at the hours it crosses, so each hour stands alone and can be counted in
    its own task. Starts and ends are summed per instant before the running count.
    """
    spans = trips.select(_micros_since(first, "pickup_at").alias("a"), _micros_since(first, "dropoff_at").alias("b")).filter("a < b")
    parts = spans.select("a", "b", F.explode(F.expr(f"sequence(floor(a / {_HOUR}), floor((b - 1) / {_HOUR}))")).alias("hour"))
    cut = parts.filter(F.col("hour").between(0, hours - 1)).select(
        "hour", F.greatest("a", F.col("hour") * _HOUR).alias("a"), F.least("b", (F.col("hour") + 1) * _HOUR).alias("b")
    )
    steps = cut.select("hour", F.expr("inline(array(struct(a AS at, 1L AS step, b - a AS busy), struct(b AS at, -1L AS step, 0L AS busy)))"))
    empty = trips.sparkSession.range(hours).select(
        F.col("id").alias("hour"), (F.col("id") * _HOUR).alias("at"), F.lit(0).cast("long").alias("step"), F.lit(0).cast("long").alias("busy")
    )
    instants = steps.unionByName(empty).groupBy("hour", "at").agg(F.sum("step").alias("step"), F.sum("busy").alias("busy"))
    running = instants.withColumn("under_way", F.sum("step").over(Window.partitionBy("hour").orderBy("at")))
    return running.groupBy("hour").agg(F.max("under_way").alias("peak_trips"), (F.sum("busy") / 60e6).alias("busy_minutes")).select(
        F.expr(f"timestampadd(HOUR, hour, timestamp_ntz'{first}')").alias("hour_start"), "peak_trips", "busy_minutes"
    )


def idle_time(trips: DataFrame) -> DataFrame:
    """After each trip's end, when the next trip starts in the zone where it ended, and the minutes until then.

    The next pickup may be days away. Both are NULL where none follows.
    """
    ends = trips.select("dropoff_zone", "dropoff_at")
    found = with_next_match(ends, "dropoff_zone", "dropoff_at", trips, "pickup_zone", "pickup_at", "next_pickup_at", lambda at: F.date_trunc("hour", at))
    minutes = F.expr("timestampdiff(MICROSECOND, dropoff_at, next_pickup_at)") / F.lit(60e6)
    return found.withColumn("idle_minutes", minutes)


def demand_forecast(trips: DataFrame, zones: DataFrame, since: dt.date, until: dt.date, days: int) -> DataFrame:
    """Expected trips from each zone on each of the ``days`` from ``until`` on.

    A zone's daily mean over ``since`` to ``until`` (excluded) is scaled by how busy the
    weekday is across all zones: weekdays of one zone alone would be too noisy.
    """
    length = (until - since).days
    day = F.to_date("pickup_at")
    known = trips.filter((day >= F.lit(since)) & (day < F.lit(until)))
    counts = known.groupBy("pickup_zone", F.weekday("pickup_at").alias("weekday")).agg(F.count(F.lit(1)).alias("trips")).persist()
    by_weekday = {r["weekday"]: r["trips"] for r in counts.groupBy("weekday").agg(F.sum("trips").alias("trips")).collect()}  # seven rows
    total = sum(by_weekday.values())
    times = [sum((since + dt.timedelta(i)).weekday() == w for i in range(length)) for w in range(7)]
    busy = [by_weekday.get(w, 0) / times[w] * length / total if total and times[w] else 1.0 for w in range(7)]
    means = counts.groupBy(F.col("pickup_zone").alias("zone_id")).agg((F.sum("trips") / length).alias("mean"))
    ahead = F.sequence(F.lit(until), F.lit(until + dt.timedelta(days - 1)), F.expr("INTERVAL 1 DAY"))
    grid = zones.select("zone_id").join(means, "zone_id", "left").withColumn("day", F.explode(ahead))
    factor = F.element_at(F.array(*map(F.lit, busy)), F.weekday("day") + 1)
    return grid.select("zone_id", "day", (F.coalesce("mean", F.lit(0.0)) * factor).alias("forecast"))


# Reference SQL (DuckDB): the count at each pickup and at the start of each hour is the peak's candidate.

TAXI_IDLE_TIME_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM trips EXCEPT SELECT * EXCLUDE (rule) FROM ({INVALID_TRIPS_QUARANTINE_SQL}) AS q),
p AS (SELECT DISTINCT pickup_zone, pickup_at FROM v)
SELECT v.dropoff_zone, v.dropoff_at, p.pickup_at AS next_pickup_at, (epoch_us(p.pickup_at) - epoch_us(v.dropoff_at)) / 60e6 AS idle_minutes
FROM v ASOF LEFT JOIN p ON v.dropoff_zone = p.pickup_zone AND v.dropoff_at < p.pickup_at
"""

FLEET_PEAK_BY_HOUR_SQL = f"""
WITH v AS (
  SELECT pickup_at AS a, dropoff_at AS b FROM (
    SELECT DISTINCT * FROM trips EXCEPT SELECT * EXCLUDE (rule) FROM ({INVALID_TRIPS_QUARANTINE_SQL}) AS q) AS t
  WHERE pickup_at < dropoff_at),
h AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-12-31 23:00', INTERVAL 1 HOUR)) AS h),
o AS (SELECT h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b FROM h JOIN v ON a < h + INTERVAL 1 HOUR AND b > h),
n AS (SELECT x.h, x.a, count(*) AS n FROM (SELECT DISTINCT h, a FROM o) AS x JOIN o ON o.h = x.h AND o.a <= x.a AND o.b > x.a GROUP BY ALL)
SELECT h AS hour_start, coalesce((SELECT max(n) FROM n WHERE n.h = h.h), 0) AS peak_trips,
  coalesce((SELECT sum(epoch_us(b) - epoch_us(a)) FROM o WHERE o.h = h.h), 0) / 60e6 AS busy_minutes
FROM h
"""
