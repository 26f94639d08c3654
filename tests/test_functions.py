"""Cleaning rules on small built rows, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions import (
    ColumnNameCollision,
    fill_nulls,
    normalize_columns,
    normalize_name,
    normalized_names,
    null_missing_tokens,
    stamp_load_date,
    text_to_date,
    text_to_double,
    text_to_int_or_default,
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_dates_accept_iso_and_day_first_forms(spark, ansi):
    good = ["2024-03-05", "2024-3-5", "2024-03-05 10:11:12", "5/3/2024", "05/03/2024", " 2024-03-05 ", "2024-03-05T10:11"]
    assert _apply(spark, good, text_to_date) == [dt.date(2024, 3, 5)] * len(good)


def test_dates_reject_impossible_and_short_years(spark, ansi):
    bad = ["31/02/2024", "00/00/0000", "5/3/24", "NaN", "", None, "2023-02-29", "2024-13-01", "03/05/2024x"]
    assert _apply(spark, bad, text_to_date) == [None] * len(bad)


def test_leap_day_is_kept(spark, ansi):
    assert _apply(spark, ["29/2/2024"], text_to_date) == [dt.date(2024, 2, 29)]


def test_coordinates_read_decimal_text_only(spark, ansi):
    values = [" 3.45 ", "3,45", "", None, "-76.5", "abc", "1e2", "NaN", "+.5"]
    assert _apply(spark, values, text_to_double) == [3.45, None, None, None, -76.5, None, 100.0, None, 0.5]


def test_serial_rule(spark, ansi):
    values = [None, "NaN", "12.7", "-12.7", "abc", "3000000000", " 12345678 ", "12345678.0", "1e3", "", "SN-ABC",
              "2147483647.9", "-2147483648.9", "2147483648", "nan"]
    expected = [0, 0, 12, -12, None, None, 12345678, 12345678, 1000, None, None, 2147483647, -2147483648, None, 0]
    assert _apply(spark, values, lambda c: text_to_int_or_default(c, 0)) == expected


def test_name_rule():
    assert normalize_name(" start  date ") == "START__DATE"
    assert normalize_name("año fiscal") == "AÑO_FISCAL"
    with pytest.raises(ColumnNameCollision):
        normalized_names(["a b", "A_B"])


def test_normalize_columns_keeps_values(spark):
    df = spark.createDataFrame([(1, "x")], "`fecha carga` int, ` Ciudad ` string")
    out = normalize_columns(df)
    assert out.columns == ["FECHA_CARGA", "CIUDAD"]
    assert out.collect()[0] == (1, "x")


def test_fill_nulls_only_replaces_null(spark):
    df = spark.createDataFrame([(None,), ("",), ("NA",), ("tv",)], "p string")
    assert [r[0] for r in fill_nulls(df, {"p": "NO_ESPECIFICA"}).collect()] == ["NO_ESPECIFICA", "", "NA", "tv"]


def test_missing_tokens_become_null_exactly(spark):
    df = spark.createDataFrame([("NA",), ("na",), (" NA",), ("",), ("NaN",), ("ok",)], "p string")
    assert [r[0] for r in null_missing_tokens(df).collect()] == [None, "na", " NA", None, None, "ok"]


def test_stamp_load_date_is_one_literal(spark):
    df = stamp_load_date(spark.range(3), dt.date(2024, 5, 1))
    assert df.columns[-1] == "f_actual"
    assert {r[0] for r in df.select("f_actual").collect()} == {dt.date(2024, 5, 1)}


def test_serial_from_a_double_column(spark, ansi):
    df = spark.createDataFrame([(float("nan"),), (12.7,), (None,), (3.0e9,)], "s double")
    got = [r[0] for r in df.select(text_to_int_or_default(F.col("s"), 0)).collect()]
    assert got == [0, 12, 0, None]


def test_iso_only_dates(spark, ansi):
    values = ["2024-03-05", "5/3/2024", "2024-3-5 10:11"]
    got = _apply(spark, values, lambda c: text_to_date(c, day_first=False))
    assert got == [dt.date(2024, 3, 5), None, dt.date(2024, 3, 5)]


def test_name_mapping_refuses_collisions(spark):
    from tidewater.functions.names import name_mapping

    df = spark.createDataFrame([(1, 2)], "`a b` int, `A_B` int")
    with pytest.raises(ColumnNameCollision):
        name_mapping(df)
    ok = spark.createDataFrame([(1, 2)], "` Fecha Carga ` int, `ciudad` int")
    assert [tuple(r) for r in name_mapping(ok).orderBy("position").collect()] == [
        (1, " Fecha Carga ", "FECHA_CARGA"),
        (2, "ciudad", "CIUDAD"),
    ]
