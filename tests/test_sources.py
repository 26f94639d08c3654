"""File sources: CSV with quoting and missing tokens, JSON records, typed reads."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tidewater.sources.files import infer_column_types, read_csv, read_records, read_typed

SCHEMA = StructType(
    [
        StructField("id", LongType(), True),
        StructField("note", StringType(), True),
        StructField("fee", DoubleType(), True),
    ]
)


def test_csv_quotes_newlines_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up rows for the test: quoting, embedded line break, tokens and padding
    text = (
        "id,note,fee\n"
        '1,"a ""b"", c",1.5\n'
        '2,"line one\nline two",NA\n'
        "3,,NaN\n"
        "4,NA,\n"
        '5," padded ",2\n'
        "6,na,n/a\n"
    )
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = sorted(read_csv(spark, folder, SCHEMA).collect())
    assert rows == [
        (1, 'a "b", c', 1.5),
        (2, "line one\nline two", None),
        (3, None, None),
        (4, None, None),
        (5, " padded ", 2.0),
        (6, "na", None),
    ]


def test_json_missing_key_gives_null_and_extra_keys_ignored(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"id": 1, "note": "Año ", "fee": 2.5, "extra": true}\n{"id": 2}\n')
    rows = sorted(read_records(spark, folder, SCHEMA).collect())
    assert rows == [(1, "Año ", 2.5), (2, None, None)]


def test_typed_read_keeps_duplicates_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = spark.createDataFrame([(1, "x", None), (1, "x", None), (None, None, 3)], "id int, note string, fee int")
    src.write.mode("overwrite").parquet(os.path.join(folder, "t"))
    out = read_typed(spark, os.path.join(folder, "t"), SCHEMA)
    assert out.schema == SCHEMA
    assert sorted(out.collect(), key=str) == sorted([(1, "x", None), (1, "x", None), (None, None, 3.0)], key=str)


def test_paged_records_read_every_page(spark):
    import json

    from pyspark.sql.types import ArrayType

    from tidewater.sources.paged import read_paged_records

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up records for the test, three pages of an open-data style API
    records = [
        {"cod_mpio": f"{i:05d}", "nom_mpio": f"TOWN {i}", "latitud": " 3,45" if i == 4 else "3.4",
         "geo": {"type": "Point", "coordinates": [-76.5, 3.4]}}
        for i in range(7)
    ]
    del records[2]["nom_mpio"]
    for page in range(6):  # three with records, then what each task meets past the end
        with open(os.path.join(folder, f"page-{page}.json"), "w", encoding="utf-8") as fh:
            json.dump(records[page * 3:(page + 1) * 3], fh)
    schema = StructType(
        [
            StructField("cod_mpio", StringType(), True),
            StructField("nom_mpio", StringType(), True),
            StructField("latitud", StringType(), True),
            StructField(
                "geo",
                StructType([StructField("type", StringType(), True), StructField("coordinates", ArrayType(DoubleType()), True)]),
                True,
            ),
        ]
    )
    df = read_paged_records(spark, "file://" + folder + "/page-{page}.json", schema, page_size=3, tasks=3)
    assert df.rdd.getNumPartitions() == 3
    rows = sorted(df.collect())
    assert len(rows) == 7
    assert rows[2].nom_mpio is None and rows[4].latitud == " 3,45"
    assert rows[0].geo.coordinates == [-76.5, 3.4]


def test_paged_records_fail_on_a_missing_page(spark):
    import json

    import pytest

    from tidewater.sources.paged import read_paged_records

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "page-0.json"), "w", encoding="utf-8") as fh:
        json.dump([{"id": 1}], fh)
    schema = StructType([StructField("id", LongType(), True)])
    df = read_paged_records(spark, "file://" + folder + "/page-{page}.json", schema, page_size=1, tasks=1)
    with pytest.raises(Exception):
        df.collect()


def test_csv_types_come_from_all_values(spark):
    rows = [(str(i), "1", " 7 ", "1.5", None, "2024-01-01", "1") for i in range(500)]
    rows += [("-9223372036854775808", "x", "+8", "2e3", None, "", "9223372036854775808")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string")
    found = {r.column_name: (r.position, r.inferred_type, r.missing) for r in infer_column_types(df).collect()}
    assert found == {
        "a": (1, "bigint", 0), "b": (2, "string", 0), "c": (3, "bigint", 0), "d": (4, "double", 0),
        "e": (5, "double", 501), "f": (6, "string", 0), "g": (7, "double", 0),
    }


def test_csv_without_a_schema(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write('id,price,name\n 1 ,2.5,"a, ""b"""\n2,NA,\n')
    df = read_csv(spark, folder)
    assert df.dtypes == [("id", "bigint"), ("price", "double"), ("name", "string")]
    assert sorted(map(tuple, df.collect())) == [(1, 2.5, 'a, "b"'), (2, None, None)]


def test_data_sets_of_changing_columns_become_one_table(spark):
    import pytest

    from tidewater.sources.files import read_unified

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}")
        return f"{folder}/{name}"

    old = land("old", [(1.0, "a"), (None, "b"), (1.0, "a")], "Fee double, note string")
    new = land("new", [("c", 2, 0.5)], "note string, fee int, extra double")
    target = StructType.fromDDL("fee int, note string, extra double")
    rows = read_unified(spark, [new, old], target)
    assert rows.schema == target
    expected = [(1, "a", None), (1, "a", None), (2, "c", 0.5), (None, "b", None)]
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected, key=str)
    for i, value in enumerate((1.5, 3e9, float("nan"))):
        with pytest.raises(Exception, match="can't be stored as int"):
            read_unified(spark, [old, land(f"bad-{i}", [(value,)], "fee double")], target).collect()
    with pytest.raises(ValueError, match="surcharge"):
        read_unified(spark, [land("unknown", [(1,)], "surcharge int")], target)
