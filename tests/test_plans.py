"""Physical plans: filters reach the scans, columns are pruned, no Python UDF runs."""

from __future__ import annotations

import pytest

from tidewater.plans import installation_jobs as ij
from tidewater.plans import lookup_jobs as lj
from tidewater.plans import order_jobs as oj
from tidewater.plans import trip_jobs as tj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_pushes_department_filters_and_broadcasts_lookup(spark, sf_dir):
    plan = _plan(ij.enriched_rows(spark, sf_dir, "2025-01-01"))
    assert "EqualTo(departamento,VALLE DEL CAUCA)" in plan
    assert "EqualTo(nom_dpto,VALLE DEL CAUCA)" in plan
    assert "BroadcastHashJoin" in plan
    lookup_scan = [line for line in plan.splitlines() if "municipalities.parquet" in line][0]
    read_schema = lookup_scan.split("ReadSchema: ")[1]
    assert "geo_municipio" not in read_schema and "tipo" not in read_schema


def test_daily_zone_report_reads_only_its_columns(spark, sf_dir):
    plan = _plan(tj.trips_daily_by_zone(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "trips.parquet" in line][0]
    for used in ("pickup_at", "passenger_count", "pickup_zone", "fare_amount", "total_amount"):
        assert used in scan
    for unused in ("tip_amount", "dropoff_zone", "vendor_id", "airport_fee"):
        assert unused not in scan


def test_aggregates_have_partial_steps(spark, sf_dir):
    plan = _plan(ij.customer_installation_summary(spark, sf_dir))
    assert "partial_max_by" in plan and "partial_count" in plan


JOBS = [
    ij.clean_installations, ij.latest_installation_version, ij.installations_per_city_month,
    ij.active_installations_daily, ij.customer_installation_summary, ij.installation_status_history,
    ij.shared_serial_components, ij.installation_defect_report, ij.validate_installations,
    ij.approx_distinct_customers_by_city, ij.late_installation_loads, ij.technician_workload,
    lj.municipality_neighbors, lj.duplicate_lookup_names, lj.cast_coordinates,
    oj.orders_daily_revenue, oj.customer_order_totals, oj.dedupe_orders,
    tj.trips_daily_by_zone, tj.approx_trip_quantiles, tj.profile_trips, tj.stratified_trip_sample,
    tj.heavy_hitter_pickup_zones, tj.tip_rate_by_payment, tj.borough_flow_matrix,
    tj.trip_anomaly_scores, tj.trips_hourly_profile,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_in_plan(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
