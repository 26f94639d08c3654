"""Trip anomaly scores: how far a trip's fare, distance, duration and route are from the usual.

Similar trips are those on the same route (pickup and dropoff zone). Only valid trips
shape what is usual, through medians and quartiles that absurd values can't stretch, but
every trip is scored.

A route with few trips says little by itself. Its quartiles are therefore blended with
those of its pickup zone, and these with those of all trips: the wider group weighs as
much as ``PRIOR_TRIPS`` trips, so its share fades smoothly as a route gets busier.

The trips are reduced once, in a hash aggregate with a partial step, to counts per route
and rounded value; quartiles of every group come from those counts. The tables joined
back have at most one row for each pair of zones, and are broadcast only after their
size is checked.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.trips import trip_minutes
from tidewater.plans.validation import valid_trips
from tidewater.session import checkpoint_dir

#: How many trips of its own a route needs to outweigh the wider group.
PRIOR_TRIPS = 20
#: Scale that makes the inter-quartile range estimate a standard deviation.
IQR_TO_SIGMA = 1.349
#: What each measure is rounded to when values are counted; also its least spread.
STEPS = {"fare": 0.5, "distance": 0.1, "minutes": 1.0}


def _measures() -> dict[str, Column]:
    return {"fare": F.col("fare_amount"), "distance": F.col("trip_distance"), "minutes": trip_minutes()}


def _value_counts(trips: DataFrame) -> DataFrame:
    """Trips per route, measure and rounded value."""
    values = [
        F.struct(F.lit(m).alias("measure"), (F.round(c / STEPS[m]) * STEPS[m]).alias("value")) for m, c in _measures().items()
    ]
    return (
        trips.select("pickup_zone", "dropoff_zone", F.inline(F.array(*values)))
        .groupBy("pickup_zone", "dropoff_zone", "measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _usual(counts: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Trips of each group, and the quartiles of every measure."""
    quartiles = [
        F.expr(f"percentile(CASE WHEN measure = '{m}' THEN value END, array(0.25, 0.5, 0.75), n)").alias(f"{prefix}_{m}")
        for m in STEPS
    ]
    trips = F.sum(F.when(F.col("measure") == "fare", F.col("n"))).alias(f"{prefix}_trips")
    return counts.groupBy(*keys).agg(trips, *quartiles)


def _distance(measure: str, value: Column, overall: list[float]) -> Column:
    """How many spreads ``value`` lies from the route's blended median; NULL without a value."""
    blended = [F.lit(q) for q in overall]
    for level in ("zone", "route"):
        weight = F.coalesce(F.col(f"{level}_trips"), F.lit(0))
        own = F.col(f"{level}_{measure}")
        blended = [
            (weight * F.coalesce(own[i], wider) + PRIOR_TRIPS * wider) / (weight + PRIOR_TRIPS) for i, wider in enumerate(blended)
        ]
    low, middle, high = blended
    return F.abs(value - middle) / F.greatest((high - low) / IQR_TO_SIGMA, F.lit(STEPS[measure]))


def route_anomaly_scores(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip plus its distance from the usual on each measure and an overall score.

    ``fare_z``, ``distance_z`` and ``minutes_z`` count spreads. ``route_z`` tells how much
    rarer the dropoff zone is than those that trips from the pickup zone usually go to, in
    powers of e, or zero. ``anomaly_score`` is the root mean square of those present.
    ``route_trips`` is the number of valid trips on the route.
    """
    checkpoint_dir(trips.sparkSession)
    counts = _value_counts(valid_trips(trips, zones)).checkpoint()
    overall = _usual(counts, [], "all").first()
    routes = _usual(counts, ["pickup_zone", "dropoff_zone"], "route").checkpoint()
    surprise = -F.log(F.col("route_trips") / F.sum("route_trips").over(Window.partitionBy("pickup_zone")))
    spread = routes.select("pickup_zone", "route_trips", surprise.alias("surprise")).groupBy("pickup_zone").agg(
        (F.sum(F.col("route_trips") * F.col("surprise")) / F.sum("route_trips")).alias("usual_surprise")
    )
    by_pickup = _usual(counts, ["pickup_zone"], "zone").join(spread, "pickup_zone").checkpoint()
    joined = trips.join(broadcast_if_small(by_pickup), "pickup_zone", "left").join(
        broadcast_if_small(routes), ["pickup_zone", "dropoff_zone"], "left"
    )
    scores = {m: _distance(m, value, overall[f"all_{m}"] or [0.0] * 3) for m, value in _measures().items()}
    route_trips = F.coalesce("route_trips", F.lit(0))
    chance = (route_trips + 1) / (F.coalesce("zone_trips", F.lit(0)) + 1)
    scores["route"] = F.greatest(F.lit(0.0), -F.log(chance) - F.coalesce("usual_surprise", F.lit(0.0)))
    scored = joined.select(*trips.columns, route_trips.alias("route_trips"), *(z.alias(f"{m}_z") for m, z in scores.items()))
    squares = reduce(add, (F.coalesce(F.col(f"{m}_z") * F.col(f"{m}_z"), F.lit(0.0)) for m in scores))
    present = reduce(add, (F.col(f"{m}_z").isNotNull().cast("int") for m in scores))
    return scored.withColumn("anomaly_score", F.sqrt(squares / present))
