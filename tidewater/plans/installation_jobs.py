"""Installation jobs: each takes a session and the folder holding the tables.

The folder holds ``installations.parquet`` (raw installation rows, as landed)
and ``municipalities.parquet`` (the municipality register).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import normalize_dates, text_to_date
from tidewater.functions.missing import NO_PRODUCT, fill_nulls
from tidewater.functions.missing import stamp_load_date as add_load_date
from tidewater.functions.numbers import int_or_default
from tidewater.operators.columns import filter_equals
from tidewater.operators.joins import lookup_join
from tidewater.operators.profile import profile_columns
from tidewater.operators.sketches import distinct_sketches, shared_by_pairs
from tidewater.plans import city_names, retention
from tidewater.plans import installation_reports as reports
from tidewater.plans import installations as inst
from tidewater.plans.publishing import enrich_and_publish, purge_customers
from tidewater.plans.validation import defect_report, installation_failures, valid_installations
from tidewater.session import resolve_as_of, zone_uri
from tidewater.sinks.files import publish
from tidewater.sinks.tables import ensure_namespace, namespace_of, replace_table
from tidewater.sources.files import dataset

#: Gold table of enriched installations and the bronze prefix of its files.
GOLD_INSTALLATIONS = "gold.clientes_inst"
BRONZE_ZONE = "bronze"
BRONZE_PREFIX = "clientes_inst/"
#: Table the enrichment's unmatched rows are set aside in.
UNMATCHED_TABLE = "quarantine.clientes_inst_unmatched"
#: Raw rows that break a field rule, once for each rule, and rows that break none.
QUARANTINE_INSTALLATIONS = "quarantine.clientes_inst_invalid"
CLEAN_INSTALLATIONS = "silver.clientes_inst_valid"
#: One sketch for each month of the customers who had an installation in it.
MONTHLY_CUSTOMERS = "gold.customers_by_month"


def installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installation rows as landed."""
    return dataset(spark, data_dir, "installations")


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality register as delivered."""
    return dataset(spark, data_dir, "municipalities")


def clean_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations cleaned and cut to the target department."""
    return inst.clean_installations(installations(spark, data_dir))


def latest_installation_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded row of each installation id, columns as stored."""
    return inst.latest_installations(installations(spark, data_dir))


def normalize_install_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations with both date texts read as dates."""
    return normalize_dates(installations(spark, data_dir), ["fecha_instalacion", "fecha_terminacion"])


def fill_missing_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations with a NULL product replaced by the default product."""
    return fill_nulls(installations(spark, data_dir), {"producto": NO_PRODUCT})


def serial_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations with the serial text read as a 32-bit integer."""
    return int_or_default(installations(spark, data_dir), "serial", 0)


def stamp_load_date(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Raw installations plus the run's load date ``f_actual``, resolved once."""
    day = resolve_as_of(spark, as_of)
    return add_load_date(installations(spark, data_dir), day, inst.LOAD_DATE_COLUMN)


def filter_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations of the target department, matched exactly."""
    return filter_equals(installations(spark, data_dir), "departamento", inst.TARGET_DEPARTMENT)


def join_municipality_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw installations joined to the department's lookup rows by exact city name."""
    lookup = filter_equals(municipalities(spark, data_dir), "nom_dpto", inst.TARGET_DEPARTMENT)
    return lookup_join(installations(spark, data_dir), lookup, "ciudad", "nom_mpio", ["latitud", "longitud"])


def enriched_rows(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The enrichment's rows, computed without writing them anywhere."""
    day = resolve_as_of(spark, as_of)
    return inst.enrich_installations(installations(spark, data_dir), municipalities(spark, data_dir), day)


def enrich_installations(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Enrich, publish to the bronze zone and replace the gold table; returns the gold table."""
    return enrich_and_publish(
        installations(spark, data_dir),
        municipalities(spark, data_dir),
        zone_uri(spark, BRONZE_ZONE, BRONZE_PREFIX),
        GOLD_INSTALLATIONS,
        as_of,
    )


def purge_expired_customers(spark: SparkSession, data_dir: str, ended_before: dt.date) -> DataFrame:
    """Delete customers whose service ended before a day from bronze and gold; returns the gold table."""
    expired = retention.expired_customers(installations(spark, data_dir), ended_before)
    return purge_customers(expired, zone_uri(spark, BRONZE_ZONE, BRONZE_PREFIX), GOLD_INSTALLATIONS)


def quarantine_unmatched_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned installations the coordinate join drops, written to their own table."""
    missed = inst.unmatched_installations(installations(spark, data_dir), municipalities(spark, data_dir))
    ensure_namespace(spark, namespace_of(UNMATCHED_TABLE))
    return replace_table(missed, UNMATCHED_TABLE)


def profile_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column type, nullability and non-NULL count of raw installations."""
    return profile_columns(installations(spark, data_dir))


def current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The current installations: latest version per id, cleaned, one department; of ``columns`` if named."""
    return inst.current_installations(installations(spark, data_dir), *columns)


def installations_per_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current installations and distinct customers per city and installation month."""
    return reports.per_city_month(current(spark, data_dir, "ciudad", "fecha_instalacion", "id_cliente"))


def active_installations_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current installations in service on each day of 2015-2024, per product."""
    return reports.active_per_day(current(spark, data_dir, "producto", "fecha_instalacion", "fecha_terminacion"))


def installation_tenure_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long ended current installations lasted, per product."""
    return reports.tenure_by_product(current(spark, data_dir, "producto", "fecha_instalacion", "fecha_terminacion"))


def product_mix_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's share of a city's current installations."""
    return reports.product_mix(current(spark, data_dir, "ciudad", "producto"))


def top_cities_by_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cities with the most current installations."""
    return reports.top_cities(current(spark, data_dir, "ciudad"), 10)


def customer_installation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: installations, active ones, first and last dates, fees in force."""
    needed = installations(spark, data_dir).select(
        "id_instalacion", "id_cliente", "fecha_instalacion", "fecha_terminacion", "valor_mensual", "fecha_carga"
    )
    return reports.customer_summary(inst.latest_installations(needed))


def installation_geo_grid(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Enriched rows and distinct installations per tenth-of-a-degree cell."""
    return reports.geo_grid(enriched_rows(spark, data_dir, as_of))


def installation_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity intervals of every installation version, from its loads."""
    return reports.status_history(installations(spark, data_dir))


def late_installation_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than 30 days after the installation date."""
    return reports.late_loads(installations(spark, data_dir), 30)


def shared_serial_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Installations grouped by a device serial they share."""
    needed = installations(spark, data_dir).select("id_instalacion", "serial", "fecha_carga")
    return reports.serial_groups(inst.latest_installations(needed))


def validate_installations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows by the field rules: failing rows to quarantine, the rest to clean.

    Returns each distinct (installation, load, broken rule).
    """
    raw, lookup = installations(spark, data_dir), municipalities(spark, data_dir)
    for table in (QUARANTINE_INSTALLATIONS, CLEAN_INSTALLATIONS):
        ensure_namespace(spark, namespace_of(table))
    replace_table(valid_installations(raw, lookup), CLEAN_INSTALLATIONS)
    failing = replace_table(installation_failures(raw, lookup), QUARANTINE_INSTALLATIONS)
    return failing.select("id_instalacion", "fecha_carga", "rule").distinct()


def installation_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field rule: failing raw rows, failing ids and total rows."""
    return defect_report(installations(spark, data_dir), municipalities(spark, data_dir))


def approx_distinct_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per city with a mergeable HLL sketch."""
    from tidewater.operators.sketches import approx_distinct

    rows = inst.clean_installations(installations(spark, data_dir)).filter(F.col("CIUDAD").isNotNull())
    return approx_distinct(rows, "CIUDAD", "ID_CLIENTE", "approx_customers")


def publish_zone_manifest(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Publish raw installations under the bronze prefix; returns the manifest of files."""
    return publish(installations(spark, data_dir), zone_uri(spark, BRONZE_ZONE, BRONZE_PREFIX), mode)


def reconcile_bronze_gold(spark: SparkSession, data_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Run the enrichment, then compare its bronze files with its gold table as bags."""
    from tidewater.operators.compare import bag_difference

    gold = enrich_installations(spark, data_dir, as_of)
    bronze = spark.read.parquet(zone_uri(spark, BRONZE_ZONE, BRONZE_PREFIX))
    found = bag_difference(bronze, gold, "bronze", "gold")
    return spark.createDataFrame(found.collect(), found.schema)  # one row; the next run may replace the files


def service_area_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Eight service areas of the enriched installation locations, by weighted k-means."""
    from tidewater.operators.clustering import kmeans

    clusters = kmeans(enriched_rows(spark, data_dir), "LATITUD", "LONGITUD", k)
    return clusters.select(
        "cluster_id", F.col("center_x").alias("center_lat"), F.col("center_y").alias("center_lon"), "points"
    )


def termination_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk scores of recent installations from a model trained on older ones."""
    from tidewater.plans.models import termination_scores

    return termination_scores(installations(spark, data_dir))


def technician_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current installations per technician and month, with customers and cities served."""
    return reports.technician_workload(current(spark, data_dir, "tecnico", "fecha_instalacion", "id_cliente", "ciudad"))


def installation_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of installations still in service after each length of time, per product."""
    last_day = installations(spark, data_dir).agg(F.to_date(F.max("fecha_carga"))).first()[0]
    return retention.survival_curve(current(spark, data_dir, "producto", "fecha_instalacion", "fecha_terminacion"), last_day)


def monthly_revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's recurring revenue: new, returning, growing, shrinking and lost customers."""
    needed = installations(spark, data_dir).select(
        "id_instalacion", "id_cliente", "fecha_instalacion", "fecha_terminacion", "valor_mensual", "fecha_carga"
    )
    return retention.revenue_movements(inst.latest_installations(needed))


def match_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality that each city name means, to recover rows the exact join drops."""
    return city_names.match_city_names(
        inst.clean_installations(installations(spark, data_dir)), inst.clean_municipalities(municipalities(spark, data_dir))
    )


def customers_shared_by_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated customers with installations in both of any two months.

    Each month's customers are summed up once, in a stored table; the pairs are estimated from that alone.
    """
    needed = installations(spark, data_dir).select("id_instalacion", "id_cliente", "fecha_instalacion", "fecha_carga")
    dated = inst.latest_installations(needed).withColumn("month", F.trunc(text_to_date(F.col("fecha_instalacion")), "month"))
    ensure_namespace(spark, namespace_of(MONTHLY_CUSTOMERS))
    known = dated.filter(F.col("month").isNotNull() & F.col("id_cliente").isNotNull())
    return shared_by_pairs(replace_table(distinct_sketches(known, "month", "id_cliente"), MONTHLY_CUSTOMERS), "month", "shared_customers")
