"""Streams over landed files survive a stop and restart without loss or repeats."""

from __future__ import annotations

import os
import tempfile

from tidewater.sinks.tables import create_empty_table, ensure_namespace
from tidewater.streaming.jobs import await_and_refresh, dedupe_stream, promote_stream

SCHEMA = "k bigint, v string"


def _land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_dedupe_stream_across_restart(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    ensure_namespace(spark, "t_stream")
    table = "t_stream.distinct_rows"
    schema = spark.createDataFrame([], SCHEMA).schema
    create_empty_table(spark, table, schema)
    _land(spark, [(1, "a"), (1, "a"), (2, None)], landing)
    await_and_refresh(spark, dedupe_stream(spark, landing, schema, table, ckpt), table)
    _land(spark, [(2, None), (1, "b"), (3, "c")], landing)
    await_and_refresh(spark, dedupe_stream(spark, landing, schema, table, ckpt), table)
    await_and_refresh(spark, dedupe_stream(spark, landing, schema, table, ckpt), table)
    got = sorted(spark.table(table).collect(), key=str)
    assert got == sorted([(1, "a"), (2, None), (1, "b"), (3, "c")], key=str)


def test_append_stream_keeps_repeats_once_per_occurrence(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    ensure_namespace(spark, "t_stream")
    table = "t_stream.copied_rows"
    schema = spark.createDataFrame([], SCHEMA).schema
    create_empty_table(spark, table, schema)
    _land(spark, [(1, "a"), (1, "a")], landing)
    await_and_refresh(spark, promote_stream(spark, landing, schema, table, ckpt), table)
    _land(spark, [(1, "a")], landing)
    await_and_refresh(spark, promote_stream(spark, landing, schema, table, ckpt), table)
    assert spark.table(table).count() == 3


def test_append_stream_refuses_batch_written_table(spark):
    import pytest

    from tidewater.sinks.tables import replace_table
    from tidewater.streaming.jobs import NotAStreamTable

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    ensure_namespace(spark, "t_stream")
    table = "t_stream.batch_rows"
    replace_table(spark.createDataFrame([(1, "a")], SCHEMA), table)
    _land(spark, [(2, "b")], landing)
    schema = spark.createDataFrame([], SCHEMA).schema
    with pytest.raises(NotAStreamTable):
        promote_stream(spark, landing, schema, table, ckpt)
    assert spark.table(table).count() == 1


INSTALL_SCHEMA = (
    "id_instalacion bigint, id_cliente bigint, departamento string, ciudad string, direccion string, "
    "producto string, serial string, fecha_instalacion string, fecha_terminacion string, estado string, "
    "tecnico string, valor_mensual double, observaciones string, fecha_carga timestamp"
)


def _installation(i, city, day, loaded, dept="VALLE DEL CAUCA"):
    import datetime as dt

    return (i, 100 + i, dept, city, "CALLE 1", "TELEVISION", "12345678", day, None, "ACTIVA", "TEC-0001",
            1000.0, None, dt.datetime.fromisoformat(loaded))


def test_running_counts_take_late_rows(spark):
    from tidewater.streaming.jobs import city_daily_counts_stream

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, ckpt = os.path.join(root, "landing"), os.path.join(root, "ckpt")
    ensure_namespace(spark, "t_stream")
    table = "t_stream.city_days"
    first = [
        _installation(1, "PUERTO", "2020-01-05", "2020-01-06 10:00:00"),
        _installation(2, "PUERTO", "5/1/2020", "2020-01-07 10:00:00"),
        _installation(3, None, "2020-01-05", "2020-01-07 11:00:00"),
        _installation(4, "LEJOS", "2020-01-05", "2020-01-07 12:00:00", dept="OTRO"),
    ]
    late = [_installation(5, "PUERTO", "2020-01-05", "2024-06-01 09:00:00"), _installation(6, "NUEVA", "NaN", "2024-06-02 09:00:00")]
    spark.createDataFrame(first, INSTALL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    await_and_refresh(spark, city_daily_counts_stream(spark, landing, schema, table, ckpt), table)
    spark.createDataFrame(late, INSTALL_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    await_and_refresh(spark, city_daily_counts_stream(spark, landing, schema, table, ckpt), table)
    import datetime as dt

    assert sorted(tuple(r) for r in spark.table(table).collect()) == [("PUERTO", dt.date(2020, 1, 5), 3)]


def test_a_later_change_of_the_lookup_does_not_reach_the_stream(spark, monkeypatch):
    import datetime as dt

    from tidewater.streaming import jobs

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, lookup = f"{root}/landing", f"{root}/lookup"
    towns = "cod_mpio string, cod_dpto string, nom_dpto string, nom_mpio string, tipo string, latitud string, longitud string, geo_municipio string"

    def register(latitude):
        spark.createDataFrame([("76001", "76", "VALLE DEL CAUCA", "PUERTO", "M", latitude, "-76.5", None)], towns).write.mode("overwrite").parquet(lookup)

    register("3.4")
    spark.createDataFrame([_installation(1, "PUERTO", "2020-01-05", "2020-01-06 10:00:00")], INSTALL_SCHEMA).write.parquet(landing)
    start = jobs.append_stream

    def changed_first(*args):
        register("9.9")
        return start(*args)

    monkeypatch.setattr(jobs, "append_stream", changed_first)
    ensure_namespace(spark, "t_stream")
    schema = spark.read.parquet(landing).schema
    query = jobs.enrich_installations_stream(spark, landing, schema, spark.read.parquet(lookup), "t_stream.enriched", f"{root}/ckpt", "2025-01-01")
    await_and_refresh(spark, query, "t_stream.enriched")
    assert [r.LATITUD for r in spark.table("t_stream.enriched").collect()] == [3.4]

    spark.createDataFrame([_installation(2, "PUERTO", "2020-01-05", "2020-01-07 10:00:00")], INSTALL_SCHEMA).write.mode("append").parquet(landing)
    query = jobs.enrich_installations_stream(spark, landing, schema, spark.read.parquet(lookup), "t_stream.enriched", f"{root}/ckpt", "2025-02-02")
    await_and_refresh(spark, query, "t_stream.enriched")
    assert [(r.LATITUD, r.f_actual) for r in spark.table("t_stream.enriched").collect()] == [(3.4, dt.date(2025, 1, 1))] * 2
