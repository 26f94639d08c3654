"""File sources: Parquet, CSV and JSON records, read in parallel by the executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tidewater.functions.missing import MISSING_TOKENS, token_to_null
from tidewater.functions.numbers import DECIMAL_TEXT, strip_spaces


def read_parquet(spark: SparkSession, uri: str) -> DataFrame:
    """Parquet data with the schema its files declare."""
    return spark.read.parquet(uri)


def dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_typed(spark: SparkSession, uri: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Rows under a declared schema: no inference, duplicates and NULLs kept.

    Columns are matched by name; values are cast to the declared types with
    ``try_cast`` only where the stored type differs.
    """
    df = spark.read.format(fmt).load(uri)
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in stored:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif stored[f.name] == f.dataType:
            cols.append(F.col(f"`{f.name}`"))
        else:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
    return df.select(*cols)


def infer_column_types(text: DataFrame) -> DataFrame:
    """The narrowest type that holds every value of each text column.

    ``bigint`` if each value is digits with an optional sign, within 64 bits; otherwise
    ``double`` if each is a decimal number; otherwise ``string``. Surrounding spaces and NULLs
    don't count, and a column of NULLs is ``double``. All rows are judged, in one aggregate with
    a partial step. Returns ``position`` (from 1), ``column_name``, ``inferred_type`` and
    ``missing`` (its NULLs).
    """
    counts = []
    for i, name in enumerate(text.columns, 1):
        value = strip_spaces(F.col(f"`{name}`"))
        whole = value.rlike("^[+-]?[0-9]+$") & value.try_cast("bigint").isNotNull()
        counts.append(
            F.struct(
                F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.count(value).alias("present"),
                F.count_if(whole).alias("whole"), F.count_if(value.rlike(DECIMAL_TEXT)).alias("decimal"),
                F.count_if(value.isNull()).alias("missing"),
            )
        )
    found = text.agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    kind = F.expr("CASE WHEN present > 0 AND whole = present THEN 'bigint' WHEN decimal = present THEN 'double' ELSE 'string' END")
    return found.select("position", "column_name", kind.alias("inferred_type"), "missing")


def read_csv(
    spark: SparkSession,
    uri: str,
    schema: StructType | None = None,
    null_tokens: tuple[str, ...] = MISSING_TOKENS,
    multiline: bool = True,
) -> DataFrame:
    """CSV files with a header, read under a declared schema or one found from all values.

    Every field is first read as text so that a whole field equal to a missing
    token (exact, case-sensitive, untrimmed) becomes NULL whatever its column
    type; then each column is cast to its declared type with ``try_cast``.
    Quoted fields keep commas and line breaks and a doubled quote reads as one. Without
    a schema, names come from the header and types from ``infer_column_types``.

    ``multiline`` must stay on when quoted fields may hold line breaks; each
    file is then read by one task, so land files of bounded size.
    """
    raw = read_csv_text(spark, uri, schema.names if schema else None, null_tokens, multiline)
    if schema is None:
        kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types(raw).collect()}
    else:
        kinds = {f.name: f.dataType for f in schema.fields if not isinstance(f.dataType, StringType)}
    return raw.select(
        *(strip_spaces(F.col(f"`{c}`")).try_cast(kinds[c]).alias(c) if kinds.get(c, "string") != "string" else F.col(f"`{c}`") for c in raw.columns)
    )


def read_csv_text(
    spark: SparkSession, uri: str, names: list[str] | None = None, null_tokens: tuple[str, ...] = MISSING_TOKENS, multiline: bool = True
) -> DataFrame:
    """CSV files with a header, every field as text; fields equal to a missing token are NULL."""
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
    )
    if names:
        reader = reader.schema(StructType([StructField(n, StringType(), True) for n in names]))
    raw = reader.csv(uri)
    return raw.select(*(token_to_null(c, null_tokens).alias(c) for c in raw.columns))


def read_records(spark: SparkSession, uri: str, schema: StructType | None = None) -> DataFrame:
    """JSON Lines records: each key becomes a column, a missing key gives NULL.

    With a schema, keys outside it are ignored and no inference pass is made.
    Every record in every file is read; nothing caps their number.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(uri)


def _exact(column: str, source: DataType, target: DataType) -> Column:
    """The column in the target type; a value that it can't hold unchanged fails the job."""
    value = F.col(f"`{column}`")
    if source == target:
        return value
    found = value.try_cast(target)
    same = value.isNull() | F.coalesce(found.try_cast(source) == value, F.lit(False))
    message = F.concat(F.lit(f"{column} can't be stored as {target.simpleString()}: "), value.cast("string"))
    return F.when(same, found).otherwise(F.raise_error(message).cast(target))


def read_unified(spark: SparkSession, uris: list[str], schema: StructType) -> DataFrame:
    """Parquet data sets whose columns changed over time, as one table with ``schema``.

    Columns match by name, ignoring case. A column that a data set lacks is NULL, and one
    that ``schema`` lacks is refused, so nothing is lost unseen. Files within one data set
    share a schema; data sets with equal schemas are read in one scan.
    """
    alike: dict[str, tuple[StructType, list[str]]] = {}
    for uri in uris:
        found = spark.read.parquet(uri).schema
        alike.setdefault(found.json(), (found, []))[1].append(uri)
    result = spark.createDataFrame([], schema)
    for found, places in alike.values():
        fields = {f.name.lower(): f for f in found}
        if unknown := fields.keys() - {f.name.lower() for f in schema}:
            raise ValueError(f"{places[0]} has columns that the table lacks: {sorted(unknown)}")
        columns = [
            (_exact(f.name, f.dataType, want.dataType) if (f := fields.get(want.name.lower())) else F.lit(None).cast(want.dataType)).alias(want.name)
            for want in schema
        ]
        result = result.union(spark.read.schema(found).parquet(*places).select(*columns))
    return result
