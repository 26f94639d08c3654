"""Trip jobs over ``<data_dir>/trips.parquet`` and ``<data_dir>/trip_zones.parquet``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.dedupe import drop_exact_duplicates
from tidewater.operators.profile import preview, profile_numeric
from tidewater.plans import demand, fleet
from tidewater.plans import trips as tp
from tidewater.plans.publishing import promote
from tidewater.plans.validation import invalid_trips, valid_trips, with_failing_flag
from tidewater.sinks.tables import ensure_namespace, namespace_of, replace_table
from tidewater.sources.files import dataset, read_parquet, read_unified

#: Gold catalog table of promoted trips.
GOLD_TRIPS = "gold.yellowtrip"
#: Monthly batches of trips that await or failed their audit.
STAGED_TRIPS = "staging.yellowtrip_batches"
#: Tables the validity split writes.
QUARANTINE_TRIPS = "quarantine.yellowtrip_invalid"
CLEAN_TRIPS = "silver.yellowtrip_valid"


def trips_uri(data_dir: str) -> str:
    """Location of the trip Parquet data in the folder."""
    return f"{data_dir.rstrip('/')}/trips.parquet"


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with the schema their files declare."""
    return read_parquet(spark, trips_uri(data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone table."""
    return dataset(spark, data_dir, "trip_zones")


def scan_parquet_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records with the schema their files declare."""
    return trips(spark, data_dir)


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct trip record once."""
    return drop_exact_duplicates(trips(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` trips by pickup time, ties broken by the other columns."""
    return preview(trips(spark, data_dir), n, ["pickup_at"])


def profile_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs, distinct values, min, max and mean of every numeric trip column."""
    return profile_numeric(trips(spark, data_dir))


def promote_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the trip Parquet data unchanged into the gold trip table; returns it."""
    return promote(spark, trips_uri(data_dir), GOLD_TRIPS)


def unify_trip_files(spark: SparkSession, uris: list[str], schema: StructType) -> DataFrame:
    """Replace the gold trip table by all rows of monthly files whose columns changed over time."""
    ensure_namespace(spark, namespace_of(GOLD_TRIPS))
    return replace_table(read_unified(spark, uris, schema), GOLD_TRIPS)


def invalid_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips by validity: failing rows (with their rule) to quarantine, the rest to clean.

    Returns the quarantine table as read back.
    """
    t, z = trips(spark, data_dir), zones(spark, data_dir)
    for table in (QUARANTINE_TRIPS, CLEAN_TRIPS):
        ensure_namespace(spark, namespace_of(table))
    replace_table(valid_trips(t, z), CLEAN_TRIPS)
    return replace_table(invalid_trips(t, z), QUARANTINE_TRIPS)


def trips_with_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with pickup and dropoff borough and zone names."""
    return tp.with_zone_names(trips(spark, data_dir), zones(spark, data_dir))


def trips_daily_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, passengers and amounts per pickup zone, with names."""
    return tp.daily_by_zone(trips(spark, data_dir), zones(spark, data_dir))


def trips_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, median duration and distance by weekday and pickup hour."""
    return tp.hourly_profile(trips(spark, data_dir))


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and mean amount per pickup-to-dropoff zone pair."""
    return tp.flow_matrix(trips(spark, data_dir))


def tip_rate_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipped share and mean tip percentage per payment type and month."""
    return tp.tip_rate(trips(spark, data_dir))


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate amount and duration percentiles per pickup zone."""
    return tp.zone_quantiles(trips(spark, data_dir))


def heavy_hitter_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones holding at least one percent of all trips."""
    return tp.heavy_hitters(trips(spark, data_dir), "pickup_zone", 0.01)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """A repeatable Bernoulli sample of trips; every pickup zone is sampled at ``fraction``."""
    return tp.bernoulli_sample(trips(spark, data_dir), fraction, seed)


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones ranked by the stationary share of a random walk along observed trips."""
    from tidewater.operators.graph import stationary_shares

    t, z = trips(spark, data_dir), zones(spark, data_dir)
    return stationary_shares(t, z)


def fare_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of a fare model trained on valid trips before December."""
    from tidewater.plans.models import fare_model_report

    return fare_model_report(trips(spark, data_dir), zones(spark, data_dir))


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ROC area of a tip model for card trips."""
    from tidewater.plans.models import tip_model_report

    return tip_model_report(trips(spark, data_dir), zones(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip scored against similar trips on its route."""
    from tidewater.plans.anomalies import route_anomaly_scores

    return route_anomaly_scores(trips(spark, data_dir), zones(spark, data_dir))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean amount and mean distance for each pickup-to-dropoff borough pair."""
    return tp.borough_flows(trips(spark, data_dir), zones(spark, data_dir))


def fleet_peak_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hour of 2024, the most distinct valid trips under way at once."""
    return fleet.peak_by_hour(drop_exact_duplicates(valid_trips(trips(spark, data_dir), zones(spark, data_dir))))


def taxi_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after each dropoff the next distinct valid trip starts in the same zone."""
    return fleet.idle_time(valid_trips(drop_exact_duplicates(trips(spark, data_dir)), zones(spark, data_dir)))


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips expected from each zone on each day of December 2024, learned from the months before."""
    z = zones(spark, data_dir)
    return fleet.demand_forecast(valid_trips(trips(spark, data_dir), z), z, dt.date(2024, 1, 1), dt.date(2024, 12, 1), 31)


def zone_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods of 2024 in which each zone's daily trips kept to one level."""
    z = zones(spark, data_dir)
    return demand.demand_shifts(valid_trips(trips(spark, data_dir), z), z, dt.date(2024, 1, 1), 366)


def audit_monthly_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each month's trips and publish the months with at most a quarter of failing rows.

    Every trip is staged with its month and whether it breaks a rule. Months that fail
    stay in staging; the gold table is replaced once, by the rows of those that pass.
    """
    given = trips(spark, data_dir)
    for table in (STAGED_TRIPS, GOLD_TRIPS):
        ensure_namespace(spark, namespace_of(table))
    month = F.trunc(F.to_date("pickup_at"), "month")
    batches = replace_table(with_failing_flag(given, zones(spark, data_dir), "failing").withColumn("batch_month", month), STAGED_TRIPS)
    rows, failing = F.count(F.lit(1)), F.count_if(F.col("failing"))
    found = batches.groupBy("batch_month").agg(rows.alias("rows"), failing.alias("failing_rows"), (4 * failing <= rows).alias("published"))
    audit = found.collect()  # one row for each month
    passed = {r["batch_month"] for r in audit if r["published"]}
    in_passed = F.when(F.col("batch_month").isNull(), F.lit(None in passed)).otherwise(F.col("batch_month").isin([*passed - {None}]))
    replace_table(batches.filter(in_passed).select(*given.columns), GOLD_TRIPS)
    return spark.createDataFrame(audit, found.schema).withColumnRenamed("batch_month", "month")
