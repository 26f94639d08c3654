"""Publishing jobs on the smallest tables: reruns, windows and bronze/gold agreement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import as_bag
from pyspark.sql import functions as F
from tidewater.plans import installation_jobs as ij
from tidewater.plans.installations import enrich_installations
from tidewater.plans.publishing import (
    create_windowed_table,
    done_windows,
    enrich_and_publish,
    enrich_window,
    yearly_windows,
)
from tidewater.sinks.files import publish
from tidewater.sinks.tables import ensure_namespace

AS_OF = dt.date(2025, 2, 1)


def test_enrichment_rerun_leaves_one_bronze_copy(spark, small_dir):
    inst, muni = ij.installations(spark, small_dir), ij.municipalities(spark, small_dir)
    bronze = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "zones", "bronze", "clientes_inst")
    first = enrich_and_publish(inst, muni, bronze, "t_pub.clientes_inst", AS_OF)
    again = enrich_and_publish(inst, muni, bronze, "t_pub.clientes_inst", AS_OF)
    expected = as_bag(enrich_installations(inst, muni, AS_OF).collect())
    assert as_bag(first.collect()) == expected
    assert as_bag(again.collect()) == expected
    assert as_bag(spark.read.parquet(bronze).collect()) == expected
    assert {r.f_actual for r in again.select("f_actual").distinct().collect()} == {AS_OF}


def test_windows_append_once_even_when_rerun(spark, small_dir):
    inst, muni = ij.installations(spark, small_dir), ij.municipalities(spark, small_dir)
    table = "t_win.clientes_inst"
    ensure_namespace(spark, "t_win")
    schema = enrich_installations(inst, muni, AS_OF).schema
    create_windowed_table(spark, table, schema)
    windows = yearly_windows(inst)
    assert windows and windows[0][0].year <= windows[-1][0].year
    for start, end in windows:
        enrich_window(inst, muni, table, start, end, AS_OF)
    start, end = windows[len(windows) // 2]
    enrich_window(inst, muni, table, start, end, AS_OF)
    expected = as_bag(enrich_installations(inst, muni, AS_OF).collect())
    assert as_bag(spark.table(table).collect()) == expected
    recorded = done_windows(spark, table).collect()
    assert len(recorded) == len(windows)
    assert sum(r.rows for r in recorded) == len(expected)


def _stopping(df, column):
    """Rows whose second half fails while it is computed."""
    stop = F.raise_error(F.lit("stopped")).cast(df.schema[column].dataType)
    return df.repartition(2).withColumn(column, F.when(F.spark_partition_id() == 1, stop).otherwise(F.col(column)))


def test_failed_publication_keeps_the_previous_one(spark):
    uri = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "zone")
    publish(spark.range(100), uri)
    with pytest.raises(Exception, match="stopped"):
        publish(_stopping(spark.range(500), "id"), uri)
    assert spark.read.parquet(uri).count() == 100


def test_manifest_outlives_its_files(spark):
    uri = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "zone")
    first = publish(spark.range(100), uri)
    publish(spark.range(7), uri)
    assert first.agg(F.sum("row_count")).first()[0] == 100


def test_appending_run_leaves_one_copy_in_gold(spark, small_dir):
    inst, muni = ij.installations(spark, small_dir), ij.municipalities(spark, small_dir)
    bronze = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bronze")
    once = enrich_and_publish(inst, muni, bronze, "t_app.clientes_inst", AS_OF).count()
    again = enrich_and_publish(inst, muni, bronze, "t_app.clientes_inst", "2025-02-02", mode="append")
    assert again.count() == once
    assert {r[0] for r in again.select("f_actual").distinct().collect()} == {dt.date(2025, 2, 2)}
    assert spark.read.parquet(bronze).count() == 2 * once


def test_failed_window_rerun_keeps_the_window(spark, small_dir):
    inst, muni = ij.installations(spark, small_dir), ij.municipalities(spark, small_dir)
    table = "t_stop.clientes_inst"
    create_windowed_table(spark, table, enrich_installations(inst, muni, AS_OF).schema)
    whole = (dt.datetime(2015, 1, 1), dt.datetime(2026, 1, 1))
    rows = enrich_window(inst, muni, table, *whole, AS_OF)
    with pytest.raises(Exception, match="stopped"):
        enrich_window(_stopping(inst, "direccion"), muni, table, *whole, AS_OF)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == rows > 0


def test_purge_takes_only_customers_whose_every_service_ended(spark):
    from tidewater.plans.publishing import purge_customers
    from tidewater.plans.retention import expired_customers

    loads = [
        (1, 10, "2019-01-01", 1), (2, 10, "1/2/2019", 1),  # all ended
        (3, 11, "2019-01-01", 1), (4, 11, None, 1),  # one runs
        (5, 12, "2019-01-01", 1), (5, 12, "2021-01-01", 2),  # the later load counts
        (6, 13, "2019-02-30", 1), (7, None, "2019-01-01", 1),
        (8, 14, "2020-07-01", 1),
    ]
    raw = spark.createDataFrame(loads, "id_instalacion long, id_cliente long, fecha_terminacion string, fecha_carga int")
    expired = expired_customers(raw, dt.date(2020, 7, 1))
    assert [r[0] for r in expired.collect()] == [10]
    table, bronze = "t_pub.purged", os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "bronze")
    ensure_namespace(spark, "t_pub")
    from tidewater.sinks.tables import replace_table

    replace_table(raw.select(F.col("id_cliente").alias("ID_CLIENTE"), "id_instalacion"), table)
    for _ in range(2):  # purging again changes nothing
        left = purge_customers(expired, bronze, table)
        assert sorted(r.id_instalacion for r in left.collect()) == [3, 4, 5, 5, 6, 7, 8]
        assert as_bag(spark.read.parquet(bronze).collect()) == as_bag(left.collect())


def test_cluster_may_keep_files_in_the_default_warehouse():
    from types import SimpleNamespace

    from tidewater.session import zone_uri

    warehouse = f"file:{os.getcwd()}/spark-warehouse"
    settings = {"spark.sql.warehouse.dir": warehouse}
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)), sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert zone_uri(session, "bronze", "clientes_inst/") == f"{warehouse}/zones/bronze/clientes_inst"


def test_files_that_do_not_arrive_fail_the_publication(spark, monkeypatch):
    from tidewater.sinks import storage

    zone = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "zone")
    publish(spark.range(0), zone)  # no rows, yet a file
    monkeypatch.setattr(storage, "list_files", lambda spark, uri: [])  # as where executors write to disks of their own
    with pytest.raises(RuntimeError, match="must share"):
        publish(spark.range(3), zone)
