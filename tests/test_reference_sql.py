"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from conftest import as_bag
from tidewater.plans import city_names, fleet, retention
from tidewater.plans import installation_jobs as ij
from tidewater.plans import installation_sql as isql
from tidewater.plans import lookup_jobs as lj
from tidewater.plans import order_jobs as oj
from tidewater.plans import trip_jobs as tj
from tidewater.plans import trip_sql as tsql

CASES = [
    (ij.customers_shared_by_months, isql.CUSTOMERS_SHARED_BY_MONTHS_SQL),
    (tj.taxi_idle_time, fleet.TAXI_IDLE_TIME_SQL),
    (ij.clean_installations, isql.CLEAN_INSTALLATIONS_SQL),
    (ij.latest_installation_version, isql.LATEST_INSTALLATION_VERSION_SQL),
    (ij.normalize_install_dates, isql.NORMALIZE_INSTALL_DATES_SQL),
    (ij.fill_missing_product, isql.FILL_MISSING_PRODUCT_SQL),
    (ij.serial_to_int, isql.SERIAL_TO_INT_SQL),
    (ij.stamp_load_date, isql.STAMP_LOAD_DATE_SQL),
    (ij.filter_department, isql.FILTER_DEPARTMENT_SQL),
    (ij.join_municipality_coordinates, isql.JOIN_MUNICIPALITY_COORDINATES_SQL),
    (ij.enrich_installations, isql.ENRICHED_INSTALLATIONS_SQL),
    (ij.quarantine_unmatched_installations, isql.QUARANTINE_UNMATCHED_INSTALLATIONS_SQL),
    (ij.installations_per_city_month, isql.INSTALLATIONS_PER_CITY_MONTH_SQL),
    (ij.active_installations_daily, isql.ACTIVE_INSTALLATIONS_DAILY_SQL),
    (ij.installation_tenure_by_product, isql.INSTALLATION_TENURE_BY_PRODUCT_SQL),
    (ij.product_mix_by_city, isql.PRODUCT_MIX_BY_CITY_SQL),
    (ij.top_cities_by_installations, isql.TOP_CITIES_BY_INSTALLATIONS_SQL),
    (ij.customer_installation_summary, isql.CUSTOMER_INSTALLATION_SUMMARY_SQL),
    (ij.installation_geo_grid, isql.INSTALLATION_GEO_GRID_SQL),
    (ij.installation_status_history, isql.INSTALLATION_STATUS_HISTORY_SQL),
    (ij.late_installation_loads, isql.LATE_INSTALLATION_LOADS_SQL),
    (ij.shared_serial_components, isql.SHARED_SERIAL_COMPONENTS_SQL),
    (ij.technician_workload, isql.TECHNICIAN_WORKLOAD_SQL),
    (ij.validate_installations, isql.VALIDATE_INSTALLATIONS_SQL),
    (ij.installation_defect_report, isql.INSTALLATION_DEFECT_REPORT_SQL),
    (ij.profile_installations, isql.PROFILE_COLUMNS_SQL),
    (lj.clean_municipalities, isql.CLEAN_MUNICIPALITIES_SQL),
    (lj.cast_coordinates, isql.CAST_COORDINATES_SQL),
    (lj.drop_columns, isql.DROP_COLUMNS_SQL),
    (lj.select_columns, isql.SELECT_COLUMNS_SQL),
    (lj.duplicate_lookup_names, isql.DUPLICATE_LOOKUP_NAMES_SQL),
    (lj.municipality_neighbors, isql.MUNICIPALITY_NEIGHBORS_SQL),
    (oj.scan_typed_orders, tsql.SCAN_TYPED_ORDERS_SQL),
    (oj.load_raw_orders, tsql.SCAN_TYPED_ORDERS_SQL),
    (oj.dedupe_orders, tsql.DEDUPE_ORDERS_SQL),
    (oj.orders_daily_revenue, tsql.ORDERS_DAILY_REVENUE_SQL),
    (oj.customer_order_totals, tsql.CUSTOMER_ORDER_TOTALS_SQL),
    (tj.scan_parquet_trips, tsql.SCAN_PARQUET_TRIPS_SQL),
    (tj.promote_trips, tsql.SCAN_PARQUET_TRIPS_SQL),
    (tj.dedupe_trips, tsql.DEDUPE_TRIPS_SQL),
    (tj.preview_rows, tsql.PREVIEW_ROWS_SQL),
    (tj.profile_trips, tsql.PROFILE_TRIPS_SQL),
    (tj.invalid_trips_quarantine, tsql.INVALID_TRIPS_QUARANTINE_SQL),
    (tj.trips_with_zone_names, tsql.TRIPS_WITH_ZONE_NAMES_SQL),
    (tj.trips_daily_by_zone, tsql.TRIPS_DAILY_BY_ZONE_SQL),
    (tj.zone_flow_matrix, tsql.ZONE_FLOW_MATRIX_SQL),
    (tj.trips_hourly_profile, tsql.TRIPS_HOURLY_PROFILE_SQL),
    (tj.tip_rate_by_payment, tsql.TIP_RATE_BY_PAYMENT_SQL),
    (tj.heavy_hitter_pickup_zones, tsql.HEAVY_HITTER_PICKUP_ZONES_SQL),
    (tj.borough_flow_matrix, tsql.BOROUGH_FLOW_MATRIX_SQL),
    (tj.audit_monthly_trips, tsql.AUDIT_MONTHLY_TRIPS_SQL),
    (tj.fleet_peak_by_hour, fleet.FLEET_PEAK_BY_HOUR_SQL),
    (oj.clean_sales_orders, tsql.CLEAN_SALES_ORDERS_SQL),
    (oj.products_bought_together, tsql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (ij.installation_survival_curve, retention.INSTALLATION_SURVIVAL_CURVE_SQL),
    (ij.monthly_revenue_movements, retention.MONTHLY_REVENUE_MOVEMENTS_SQL),
    (ij.match_city_names, city_names.MATCH_CITY_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, duck, sf_dir, job, sql):
    got = as_bag(job(spark, sf_dir).collect())
    want = as_bag(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_bronze_and_gold_reconcile(spark, sf_dir):
    r = ij.reconcile_bronze_gold(spark, sf_dir).collect()[0]
    assert r.only_in_bronze == 0 and r.only_in_gold == 0 and r.bronze_rows == r.gold_rows > 0


@pytest.mark.parametrize(
    "job,sql",
    [(ij.clean_installations, isql.CLEAN_INSTALLATIONS_SQL), (ij.enrich_installations, isql.ENRICHED_INSTALLATIONS_SQL)],
    ids=["clean_installations", "enrich_installations"],
)
def test_cleaning_is_the_same_without_ansi(spark, duck, sf_dir, job, sql):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = as_bag(job(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == as_bag(duck.execute(sql).fetchall())
