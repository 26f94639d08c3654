"""Catalog tables: namespaces, create-or-replace, overwrite, append and merge.

On a catalog with a transactional table format (any catalog configured under
``spark.sql.catalog.<name>``, Iceberg or Delta for instance) the native
``DataFrameWriterV2`` calls and ``MERGE INTO`` are used: one atomic commit each.

On Spark's built-in session catalog those calls are not available for file
tables, so a table is an external Parquet table over one *version folder*:

* a replacement writes the new rows to a fresh version folder under the
  table's root and only then points the table at it. A write that fails
  leaves the old table readable and unchanged; a reader holding the old
  version keeps reading it.
* The swap itself is two catalog calls when the schema changes (drop, then
  create), so a concurrent reader can miss the table for that moment.
* Old version folders are kept (a running stream result prunes the ones it
  wrote itself); expiring them is a retention decision for
  the operator, not something a job does behind a reader's back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from tidewater.sinks import storage
from tidewater.operators.dedupe import latest_per_key


class NamespaceNotEmpty(RuntimeError):
    """A non-cascading drop was asked for a namespace that still holds tables."""


def _parts(name: str) -> list[str]:
    return [p.strip("`") for p in name.split(".")]


def uses_native_writer(spark: SparkSession, name: str) -> bool:
    """True when ``name`` lives in a configured V2 catalog that commits atomically."""
    parts = _parts(name)
    if len(parts) == 3 and parts[0] != "spark_catalog":
        return spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None
    return spark.conf.get("spark.sql.catalog.spark_catalog", None) is not None


def namespace_of(name: str) -> str:
    """The namespace part of a table name."""
    parts = _parts(name)
    return ".".join(parts[:-1])


def table_exists(spark: SparkSession, name: str) -> bool:
    """Whether the catalog knows table ``name``."""
    return spark.catalog.tableExists(name)


def namespace_exists(spark: SparkSession, namespace: str) -> bool:
    """Whether the catalog knows ``namespace``."""
    return spark.catalog.databaseExists(namespace)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str | None:
    """Create ``namespace`` if it does not exist (idempotent); return its location, if it has one.

    A namespace created here records its root as made by this process, so a
    later cascading drop in the same process may remove its files.
    """
    if not namespace_exists(spark, namespace):
        clause = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{clause}")
        root = namespace_location(spark, namespace)
        if root and not storage.exists(spark, root):
            storage.claim(spark, root)
        elif root and location:
            storage.claim(spark, root)
        return root
    return namespace_location(spark, namespace)


def namespace_location(spark: SparkSession, namespace: str) -> str | None:
    """The root folder of ``namespace``; catalogs that place tables themselves report none."""
    rows = spark.sql(f"DESCRIBE NAMESPACE EXTENDED {namespace}").collect()
    for r in rows:
        key = (r[0] or "").strip().lower()
        if key == "location":
            return r[1]
    return None


def table_location(spark: SparkSession, name: str) -> str:
    """The folder table ``name`` currently reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if (r[0] or "").strip() == "Location":
            return r[1]
    raise RuntimeError(f"table {name} reports no location")


def tables_in(spark: SparkSession, namespace: str) -> list[str]:
    """Qualified names of the tables in ``namespace``."""
    return [f"{namespace}.{t.name}" for t in spark.catalog.listTables(namespace)]


def drop_namespace(spark: SparkSession, namespace: str, cascade: bool = False) -> None:
    """Drop ``namespace``; a missing namespace is ignored.

    Without ``cascade`` a namespace that still holds tables is refused. With
    it the tables go too, and the data folders under the namespace root that
    this process wrote are removed; files of other writers are left alone.
    """
    if not namespace_exists(spark, namespace):
        return
    tables = tables_in(spark, namespace)
    if tables and not cascade:
        raise NamespaceNotEmpty(f"namespace {namespace} still holds {', '.join(tables)}")
    locations = []
    for t in tables:
        try:
            locations.append(table_location(spark, t))
        except Exception:
            pass
    root = namespace_location(spark, namespace)
    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace}{' CASCADE' if cascade else ''}")
    if not (root and storage.remove_own(spark, root)):
        for loc in locations:
            storage.remove_own(spark, loc)


def _table_root(spark: SparkSession, name: str) -> str:
    root = namespace_location(spark, namespace_of(name))
    if not root:
        raise RuntimeError(f"namespace {namespace_of(name)} reports no location for {name}")
    return f"{root.rstrip('/')}/{_parts(name)[-1]}"


def _write_version(df: DataFrame, name: str) -> str:
    """Write ``df`` to a fresh version folder of table ``name``; return it."""
    spark = df.sparkSession
    target = f"{_table_root(spark, name)}/{storage.new_folder_name('v')}"
    storage.claim(spark, target)
    try:
        df.write.mode("errorifexists").parquet(target)
    except Exception:
        storage.remove_own(spark, target)
        raise
    return target


def _point_table_at(spark: SparkSession, name: str, location: str, schema: StructType) -> None:
    if table_exists(spark, name):
        current = spark.table(name).schema
        if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` or replace both its schema and its rows with ``df``.

    If computing or writing ``df`` fails, the previous table stays readable
    and unchanged. ``df`` may read the table it replaces.
    """
    spark = df.sparkSession
    if uses_native_writer(spark, name):
        df.writeTo(name).createOrReplace()
    else:
        location = _write_version(df, name)
        _point_table_at(spark, name, location, df.schema)
    return spark.read.table(name)


_WIDER_INTEGRAL = {ByteType: 0, ShortType: 1, IntegerType: 2, LongType: 3}


def _storable(source: DataType, target: DataType) -> bool:
    if source == target:
        return True
    s, t = type(source), type(target)
    if s in _WIDER_INTEGRAL and t in _WIDER_INTEGRAL:
        return _WIDER_INTEGRAL[s] <= _WIDER_INTEGRAL[t]
    if t is DoubleType and s in (ByteType, ShortType, IntegerType, FloatType):  # a long can lose digits
        return True
    return False


def align_to_table(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Reorder and widen ``df``'s columns to a table's schema, matching by name.

    An input column the table lacks, or a type the table column cannot hold
    without loss, raises before anything is written; a table column the input
    lacks is filled with NULL.
    """
    incoming = {f.name: f.dataType for f in df.schema.fields}
    known = {f.name for f in table_schema.fields}
    extra = [c for c in incoming if c not in known]
    if extra:
        raise ValueError(f"input columns {extra} are not in the table")
    cols = []
    for f in table_schema.fields:
        if f.name not in incoming:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        if not _storable(incoming[f.name], f.dataType):
            raise TypeError(
                f"column {f.name}: {incoming[f.name].simpleString()} cannot be stored as "
                f"{f.dataType.simpleString()}"
            )
        c = F.col(f"`{f.name}`")
        cols.append((c if incoming[f.name] == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the rows of existing table ``name``, keeping its schema.

    Input columns are matched by name. A failed overwrite leaves the old rows.
    """
    spark = df.sparkSession
    schema = spark.table(name).schema
    aligned = align_to_table(df, schema)
    if uses_native_writer(spark, name):
        aligned.writeTo(name).overwrite(F.lit(True))
    else:
        location = _write_version(aligned, name)
        _point_table_at(spark, name, location, schema)
    return spark.read.table(name)


def create_empty_table(spark: SparkSession, name: str, schema: StructType) -> DataFrame:
    """Create or replace ``name`` as an empty table with ``schema``.

    On the built-in catalog the new version folder holds no files at all, so a
    stream may append to it through the file sink.
    """
    if uses_native_writer(spark, name):
        return replace_table(spark.createDataFrame([], schema), name)
    target = f"{_table_root(spark, name)}/{storage.new_folder_name('v')}"
    storage.claim(spark, target)
    storage.mkdirs(spark, target)
    _point_table_at(spark, name, target, schema)
    return spark.read.table(name)


def append_to_table(df: DataFrame, name: str) -> DataFrame:
    """Append ``df``'s rows to table ``name`` (columns matched by name)."""
    spark = df.sparkSession
    schema = spark.table(name).schema
    aligned = align_to_table(df, schema)
    if uses_native_writer(spark, name):
        aligned.writeTo(name).append()
    else:
        aligned.write.mode("append").parquet(table_location(spark, name))
        spark.catalog.refreshTable(name)
    return spark.read.table(name)


def merge_latest(batch: DataFrame, name: str, key: str, order_col: str) -> DataFrame:
    """Upsert ``batch`` into table ``name`` so each ``key`` holds its newest row.

    For each key in the batch its newest row replaces the table's row when it
    is newer, or is inserted when the key is new; other keys keep their row.
    Merging the same batch again changes nothing. All updates and inserts
    land in one commit: ``MERGE INTO`` on a transactional catalog, otherwise
    one new version of the table.
    """
    spark = batch.sparkSession
    schema = spark.table(name).schema
    newest = latest_per_key(align_to_table(batch, schema), key, order_col)
    if uses_native_writer(spark, name):
        view = "__tidewater_merge_batch"
        newest.createOrReplaceTempView(view)
        spark.sql(
            f"MERGE INTO {name} t USING {view} s ON t.`{key}` = s.`{key}` "
            f"WHEN MATCHED AND s.`{order_col}` > t.`{order_col}` THEN UPDATE SET * "
            f"WHEN NOT MATCHED THEN INSERT *"
        )
        return spark.read.table(name)
    current = spark.read.table(name)
    merged = latest_per_key(current.unionByName(newest), key, order_col)
    return replace_table(merged, name)
