"""Trip analytics: zone names, daily and hourly profiles, flows, tips and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.validation import trip_micros

#: Number of ranks kept per quantile sketch; rank error is about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def trip_minutes() -> F.Column:
    """Minutes from pickup to dropoff, free of time-zone shifts."""
    return trip_micros() / F.lit(60_000_000.0)


def with_zone_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with pickup and dropoff borough and zone name (NULL when unknown)."""
    z = broadcast_if_small(zones.select("zone_id", "borough", "zone_name"))
    pu = z.select(
        F.col("zone_id").alias("__pu"),
        F.col("borough").alias("pickup_borough"),
        F.col("zone_name").alias("pickup_zone_name"),
    )
    do = z.select(
        F.col("zone_id").alias("__do"),
        F.col("borough").alias("dropoff_borough"),
        F.col("zone_name").alias("dropoff_zone_name"),
    )
    return (
        trips.join(pu, trips["pickup_zone"] == pu["__pu"], "left")
        .join(do, trips["dropoff_zone"] == do["__do"], "left")
        .drop("__pu", "__do")
    )


def daily_by_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Daily trips, passengers and amounts per pickup zone, with zone names.

    Aggregated first, then joined to the zone table, so the join sees one row
    per (day, zone) instead of one per trip.
    """
    daily = trips.groupBy(
        F.to_date("pickup_at").alias("pickup_date"), "pickup_zone"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("total_amount").alias("amount_total"),
    )
    z = broadcast_if_small(zones.select(F.col("zone_id"), "borough", "zone_name"))
    joined = daily.join(z, daily["pickup_zone"] == z["zone_id"], "left")
    return joined.select(
        "pickup_date", "pickup_zone", "borough", "zone_name", "trips", "passengers",
        "fare_total", "amount_total",
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Trips, mean duration and mean distance by weekday (1 = Monday) and pickup hour.

    Durations below zero or above a day are left out of their mean.
    """
    minutes = trip_minutes()
    sane = (minutes >= 0) & (minutes <= 1440)
    return trips.groupBy(
        (F.weekday("pickup_at") + 1).alias("weekday"), F.hour("pickup_at").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.when(sane, minutes)).alias("mean_minutes"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def flow_matrix(trips: DataFrame) -> DataFrame:
    """Trip count and mean total amount for each pickup-to-dropoff zone pair."""
    return trips.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("mean_total_amount")
    )


def tip_rate(trips: DataFrame) -> DataFrame:
    """Share of tipped trips and mean tip percentage per payment type and month."""
    pct = F.when(F.col("fare_amount") > 0, 100.0 * F.col("tip_amount") / F.col("fare_amount"))
    return (
        trips.groupBy("payment_type", F.trunc("pickup_at", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count(F.when(F.col("tip_amount") > 0, 1)).alias("tipped"),
            F.avg(pct).alias("mean_tip_pct"),
        )
        .withColumn("tip_share", F.col("tipped") / F.col("trips"))
        .select("payment_type", "month", "trips", "tipped", "tip_share", "mean_tip_pct")
    )


def zone_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of amount and duration per pickup zone.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    per task and merged after the shuffle, so a hot zone costs one summary per
    task. Each result is a value of the column whose rank is within about
    n/accuracy of the exact rank.
    """
    qs = [0.5, 0.9, 0.99]
    minutes = trip_minutes()
    sane = (minutes >= 0) & (minutes <= 1440)
    agg = trips.groupBy("pickup_zone").agg(
        F.percentile_approx("total_amount", qs, accuracy).alias("a"),
        F.percentile_approx(F.when(sane, minutes), qs, accuracy).alias("m"),
    )
    return agg.select(
        "pickup_zone",
        *[F.col("a")[i].cast("double").alias(f"amount_p{n}") for i, n in enumerate((50, 90, 99))],
        *[F.col("m")[i].cast("double").alias(f"minutes_p{n}") for i, n in enumerate((50, 90, 99))],
    )


def heavy_hitters(trips: DataFrame, column: str = "pickup_zone", share: float = 0.01) -> DataFrame:
    """Values of ``column`` holding at least ``share`` of all rows, with their counts.

    Zone ids form a small domain, so the counts are exact: a grouped count with
    a map-side partial step. The total row count comes first (Parquet answers
    it from file metadata) and the threshold is applied as a literal.
    """
    total = trips.count()
    counts = trips.groupBy(column).agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.filter(F.col("est_trips") >= F.lit(share * total))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each stored row independently with probability ``fraction``.

    The draw for a row is a hash of the seed and the row's place in storage
    (file name and row index), so it does not depend on how files are split
    into tasks, is repeated exactly when a lost task is recomputed, and treats
    identical rows as separate draws.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    unit = (F.pmod(draw, F.lit(1 << 52)).cast("double")) / F.lit(float(1 << 52))
    return df.filter(unit < F.lit(fraction))


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, mean amount and mean distance between pickup and dropoff boroughs.

    Trips are first counted per zone pair (at most one row per pair), and only
    that aggregate is joined to the zone table and regrouped by borough.
    """
    pairs = trips.groupBy("pickup_zone", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.sum("trip_distance").alias("distance"),
    )
    z = broadcast_if_small(zones.select("zone_id", "borough"))
    pu = z.select(F.col("zone_id").alias("__pu"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("zone_id").alias("__do"), F.col("borough").alias("dropoff_borough"))
    named = pairs.join(pu, pairs["pickup_zone"] == pu["__pu"], "left").join(
        do, pairs["dropoff_zone"] == do["__do"], "left"
    )
    return named.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("n").alias("trips"),
        (F.sum("amount") / F.sum("n")).alias("mean_amount"),
        (F.sum("distance") / F.sum("n")).alias("mean_distance"),
    )
