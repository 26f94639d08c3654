"""Sinks: table replacement and overwrite under failure, publishing, namespaces."""

from __future__ import annotations

import os
import tempfile
import warnings

import pytest
from pyspark.sql import functions as F

from tidewater.sinks import (
    NamespaceNotEmpty,
    NothingPublishedWarning,
    drop_namespace,
    ensure_namespace,
    merge_latest,
    overwrite_table,
    publish,
    replace_table,
)


def _failing(df):
    c = df.schema.fields[0]
    return df.withColumn(c.name, F.coalesce(F.raise_error(F.lit("boom")).cast(c.dataType), F.col(c.name)))


def test_replace_changes_schema_and_keeps_old_on_failure(spark):
    ensure_namespace(spark, "t_replace")
    name = "t_replace.items"
    replace_table(spark.range(5).withColumn("x", F.lit("a")), name)
    replace_table(spark.createDataFrame([(1.5,), (2.5,)], "y double"), name)
    assert spark.table(name).columns == ["y"]
    with pytest.raises(Exception):
        replace_table(_failing(spark.range(3)), name)
    assert sorted(r.y for r in spark.table(name).collect()) == [1.5, 2.5]


def test_replace_can_read_its_own_target_and_take_empty_input(spark):
    ensure_namespace(spark, "t_self")
    name = "t_self.items"
    replace_table(spark.range(10), name)
    assert replace_table(spark.table(name).filter("id >= 7"), name).count() == 3
    assert replace_table(spark.table(name).filter("id < 0"), name).count() == 0
    assert spark.table(name).columns == ["id"]


def test_twice_replaced_holds_one_copy(spark):
    ensure_namespace(spark, "t_twice")
    df = spark.range(4)
    replace_table(df, "t_twice.items")
    assert replace_table(df, "t_twice.items").count() == 4


def test_overwrite_matches_by_name_and_keeps_rows_on_failure(spark):
    ensure_namespace(spark, "t_over")
    name = "t_over.sales"
    replace_table(spark.createDataFrame([(1, "a")], "id bigint, product string"), name)
    overwrite_table(spark.createDataFrame([("b", 2), ("c", 3)], "product string, id int"), name)
    assert spark.table(name).columns == ["id", "product"]
    assert dict(spark.table(name).schema.fields[0].jsonValue()) ["type"] == "long"
    assert sorted(spark.table(name).collect()) == [(2, "b"), (3, "c")]
    with pytest.raises(Exception):
        overwrite_table(_failing(spark.createDataFrame([(9, "z")], "id bigint, product string")), name)
    with pytest.raises(ValueError):
        overwrite_table(spark.createDataFrame([(9, "z", 1)], "id bigint, product string, extra int"), name)
    with pytest.raises(TypeError):
        overwrite_table(spark.createDataFrame([("9", "z")], "id string, product string"), name)
    assert sorted(spark.table(name).collect()) == [(2, "b"), (3, "c")]


def test_merge_latest_is_idempotent(spark):
    ensure_namespace(spark, "t_merge")
    name = "t_merge.current"
    replace_table(spark.createDataFrame([(1, "old", 1), (2, "keep", 1)], "id bigint, v string, t int"), name)
    batch = spark.createDataFrame([(1, "new", 2), (1, "newer", 3), (3, "added", 1), (2, "stale", 0)], "id bigint, v string, t int")
    merge_latest(batch, name, "id", "t")
    first = sorted(spark.table(name).collect())
    merge_latest(batch, name, "id", "t")
    assert first == sorted(spark.table(name).collect()) == [(1, "newer", 3), (2, "keep", 1), (3, "added", 1)]


def test_publish_overwrite_append_and_empty(spark):
    uri = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "zone", "a prefix")
    df = spark.range(100).repartition(3)
    publish(df, uri)
    m = publish(df, uri)
    assert m.agg(F.sum("row_count")).first()[0] == 100
    m = publish(df, uri, mode="append")
    assert m.agg(F.sum("row_count")).first()[0] == 200
    assert spark.read.parquet(uri).count() == 200
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        empty = publish(spark.range(0), uri)
    assert any(issubclass(w.category, NothingPublishedWarning) for w in caught)
    assert empty.agg(F.sum("row_count")).first()[0] == 0


def test_drop_namespace_refuses_then_cascades(spark):
    ns = "t_drop"
    root = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t_drop.db")
    ensure_namespace(spark, ns, root)
    replace_table(spark.range(3), f"{ns}.a")
    with pytest.raises(NamespaceNotEmpty):
        drop_namespace(spark, ns)
    assert spark.catalog.tableExists(f"{ns}.a")
    drop_namespace(spark, ns, cascade=True)
    assert not spark.catalog.databaseExists(ns)
    assert not os.path.exists(root)
    drop_namespace(spark, ns, cascade=True)


def test_append_matches_by_name_and_refuses_unknown_columns(spark):
    from tidewater.sinks import append_to_table, create_empty_table

    ensure_namespace(spark, "t_append")
    name = "t_append.rows"
    create_empty_table(spark, name, spark.createDataFrame([], "id bigint, v string").schema)
    append_to_table(spark.createDataFrame([("a", 1)], "v string, id int"), name)
    append_to_table(spark.createDataFrame([(2, None)], "id bigint, v string"), name)
    assert sorted(spark.table(name).collect(), key=str) == sorted([(1, "a"), (2, None)], key=str)
    with pytest.raises(ValueError):
        append_to_table(spark.createDataFrame([(3, "c", 1)], "id bigint, v string, extra int"), name)
    assert spark.table(name).count() == 2
