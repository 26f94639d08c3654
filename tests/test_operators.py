"""Row operators on small built rows, including NULLs, repeats and repeated keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.columns import drop_columns, filter_equals, select_columns
from tidewater.operators.compare import bag_difference, schema_changes
from tidewater.operators.dedupe import drop_exact_duplicates, latest_per_key
from tidewater.operators.joins import lookup_join, unmatched_rows
from tidewater.operators.profile import preview, profile_columns, profile_numeric


def test_drop_ignores_absent_and_select_keeps_order(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    assert drop_columns(df, "y", "nope").columns == ["x", "z"]
    assert select_columns(df, "z", "x").columns == ["z", "x"]


def test_filter_equals_is_exact(spark):
    df = spark.createDataFrame(
        [("VALLE DEL CAUCA",), ("Valle del Cauca",), ("VALLE DEL CAUCA ",), (None,), ("VALLE DEL CAUCA",)], "d string"
    )
    assert filter_equals(df, "d", "VALLE DEL CAUCA").count() == 2


def test_lookup_join_semantics(spark):
    facts = spark.createDataFrame([(1, "A"), (2, "B"), (3, None), (4, "Z"), (5, "A")], "id int, city string")
    lookup = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("B", 2.5), (None, 9.0)], "name string, lat double")
    out = lookup_join(facts, lookup, "city", "name", ["lat"])
    assert out.columns == ["id", "city", "lat"]
    assert sorted(out.collect()) == [(1, "A", 1.0), (2, "B", 2.0), (2, "B", 2.5), (5, "A", 1.0)]
    missed = unmatched_rows(facts, lookup, "city", "name")
    assert sorted(r.id for r in missed.collect()) == [3, 4]


def test_lookup_join_without_broadcast_gives_same_rows(spark):
    rows = [(i, "A" if i % 3 else "B") for i in range(300)] + [(7, "A")] * 50 + [(8, None), (9, "Z")]
    facts = spark.createDataFrame(rows, "id int, city string").repartition(5)
    lookup = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("B", 2.5), (None, 0.0)], "name string, lat double")
    small = lookup_join(facts, lookup, "city", "name", ["lat"])
    salted = lookup_join(facts, lookup, "city", "name", ["lat"], max_broadcast_rows=0, salts=4)
    assert salted.columns == ["id", "city", "lat"]
    assert sorted(small.collect()) == sorted(salted.collect())
    missed_small = unmatched_rows(facts, lookup, "city", "name")
    missed_salted = unmatched_rows(facts, lookup, "city", "name", max_broadcast_rows=0, salts=4)
    assert sorted(missed_small.collect(), key=str) == sorted(missed_salted.collect(), key=str)
    assert missed_salted.columns == ["id", "city"]


def test_exact_duplicates_null_equals_null(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "x"), (2, None)], "a int, b string")
    assert sorted(drop_exact_duplicates(df).collect(), key=str) == sorted([(1, None), (1, "x"), (2, None)], key=str)


def test_latest_per_key_picks_greatest_load(spark):
    t = dt.datetime
    df = spark.createDataFrame(
        [(1, "ACTIVA", t(2020, 1, 1)), (1, "TERMINADA", t(2021, 1, 1)), (1, "TERMINADA", t(2021, 1, 1)),
         (2, "ACTIVA", t(2019, 5, 5))],
        "id bigint, estado string, carga timestamp",
    )
    out = {r.id: r.estado for r in latest_per_key(df, "id", "carga").collect()}
    assert out == {1: "TERMINADA", 2: "ACTIVA"}


def test_profile_counts_nulls_and_text_markers(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "NaN")], "a bigint, b string")
    rows = {r.column_name: r for r in profile_columns(df).collect()}
    assert rows["a"].data_type == "bigint" and rows["a"].non_null_count == 2
    assert rows["b"].non_null_count == 2 and rows["b"].row_count == 3
    assert [r.position for r in profile_columns(df).orderBy("position").collect()] == [1, 2]


def test_profile_numeric_matches_python(spark):
    vals = [1.0, 2.0, 2.0, None, 5.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    r = profile_numeric(df).collect()[0]
    assert (r.null_count, r.distinct_count, r.min_value, r.max_value) == (1, 3, 1.0, 5.0)
    assert abs(r.mean_value - 2.5) < 1e-12


def test_preview_orders_with_nulls_first(spark):
    df = spark.createDataFrame([(3, "c"), (None, "z"), (1, "b"), (1, "a")], "k int, v string")
    assert [tuple(r) for r in preview(df, 3, ["k"]).collect()] == [(None, "z"), (1, "a"), (1, "b")]


def test_bag_difference_counts_multiplicity(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    r = bag_difference(a, b, "bronze", "gold").collect()[0]
    assert (r.bronze_rows, r.gold_rows, r.only_in_bronze, r.only_in_gold) == (3, 2, 2, 1)


def test_schema_changes(spark):
    t = spark.createDataFrame([], "a int, b string, c double").schema
    i = spark.createDataFrame([], "a double, b string, d double").schema
    got = {r.column_name: r.status for r in schema_changes(spark, t, i).collect()}
    assert got == {"a": "type_changed", "b": "same", "c": "removed", "d": "added"}


def test_with_next_matches_a_plain_window(spark):
    from pyspark.sql import Window

    from tidewater.operators.sequence import with_next

    rows = [("hot", t) for t in range(0, 50000, 2)] + [("cold", 5), ("cold", 1), ("cold", 9), (None, 3)]
    df = spark.createDataFrame(rows, "k string, t int").withColumn("payload", F.repeat(F.col("t").cast("string"), 20))
    got = with_next(df, "k", "t", "nxt", F.floor(F.col("t") / 100))
    want = df.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.filter(F.col("nxt").isNull()).count() == 3
