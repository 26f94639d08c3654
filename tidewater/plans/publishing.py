"""End-to-end publishing jobs: enrichment to bronze and gold, trip promotion, raw loads.

Each job computes its result once. The enrichment stages its rows, then copies
them to the bronze zone prefix and the gold table instead of running the join a
second time.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.installations import LOAD_TIME, TARGET_DEPARTMENT, enrich_installations
from tidewater.session import resolve_as_of
from tidewater.sinks import storage
from tidewater.sinks.files import place, staged, write_parquet
from tidewater.sinks.tables import (
    append_to_table,
    ensure_namespace,
    namespace_of,
    replace_table,
    table_exists,
    table_location,
    uses_native_writer,
)

log = logging.getLogger(__name__)



def _ntz(moment: dt.datetime) -> F.Column:
    """A wall-clock timestamp literal, free of any time-zone conversion."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def enrich_and_publish(
    installations: DataFrame,
    municipalities: DataFrame,
    bronze_uri: str,
    table: str,
    as_of: dt.date | str | None = None,
    department: str = TARGET_DEPARTMENT,
    mode: str = "overwrite",
) -> DataFrame:
    """Enrich installations, publish them under ``bronze_uri`` and replace ``table``.

    ``as_of`` is resolved once, so both sinks carry the same ``f_actual``.
    The bronze prefix is overwritten, so a rerun (also after a run stopped
    part-way) leaves exactly one copy; with ``mode="append"`` this run's files
    join the earlier ones. Neither is touched before all rows are computed, and
    the gold table is replaced, by this run's rows alone, only after the bronze
    files are committed. Returns the gold table as read back.
    """
    spark = installations.sparkSession
    day = resolve_as_of(spark, as_of)
    ensure_namespace(spark, namespace_of(table))
    result = enrich_installations(installations, municipalities, day, department)
    with staged(result) as ready:
        place(ready, bronze_uri, mode)
        return replace_table(ready, table)


def purge_customers(customers: DataFrame, bronze_uri: str, table: str) -> DataFrame:
    """Delete all rows of ``customers`` (``id_cliente``) from ``table`` and the files under ``bronze_uri``.

    The rows that stay are taken from ``table`` and staged; then they replace the bronze
    files and, last, the table. So a purge that stops part-way still has every row in
    the table, and running it again completes both. Rows without a customer stay.
    """
    gold = customers.sparkSession.read.table(table)
    gone = broadcast_if_small(customers.select(F.col("id_cliente").alias("_gone")))
    with staged(gold.join(gone, gold["ID_CLIENTE"] == F.col("_gone"), "left_anti")) as ready:
        place(ready, bronze_uri)
        return replace_table(ready, table)


def promote(spark: SparkSession, uri: str, table: str) -> DataFrame:
    """Copy Parquet data at ``uri`` unchanged into ``table``, creating its namespace.

    Every column keeps its name, order, type and value, and every row stays
    as often as it occurs. Replacing means running twice gives one copy; a
    stopped or failed run leaves the previous table complete.
    """
    ensure_namespace(spark, namespace_of(table))
    return replace_table(spark.read.parquet(uri), table)


def load_raw(spark: SparkSession, rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Load ``rows`` under a declared schema into ``table``, uncleaned, and read them back."""
    from tidewater.sinks.tables import align_to_table

    ensure_namespace(spark, namespace_of(table))
    return replace_table(align_to_table(rows, schema), table)


def yearly_windows(df: DataFrame, column: str = LOAD_TIME) -> list[tuple[dt.datetime, dt.datetime]]:
    """Consecutive calendar-year windows ``[start, end)`` covering ``column``'s range.

    Only the minimum and maximum are computed (a small global aggregate that
    Parquet statistics can answer); the windows themselves are a short list.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return []
    return [
        (dt.datetime(y, 1, 1), dt.datetime(y + 1, 1, 1)) for y in range(lo.year, hi.year + 1)
    ]


def _window_name(start: dt.datetime, end: dt.datetime) -> str:
    return f"window-{start:%Y%m%d%H%M%S}-{end:%Y%m%d%H%M%S}"


def create_windowed_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Create (or replace) ``table`` empty, laid out as one folder per load window.

    The table reads every file below its root, so each window's folder can be
    rewritten on its own without touching the others.
    """
    ensure_namespace(spark, namespace_of(table))
    if uses_native_writer(spark, table):
        spark.createDataFrame([], schema).writeTo(table).createOrReplace()
        return spark.read.table(table)
    from tidewater.sinks.tables import _table_root

    root = f"{_table_root(spark, table)}/{storage.new_folder_name('windows')}"
    storage.claim(spark, root)
    spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{root}/_empty")
    if table_exists(spark, table):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.catalog.createTable(
        table, path=root, source="parquet", schema=schema, recursiveFileLookup="true"
    )
    return spark.read.table(table)


WINDOW_LOG_SCHEMA = (
    "window_start timestamp_ntz, window_end timestamp_ntz, as_of date, rows bigint, "
    "finished_at timestamp"
)


def enrich_window(
    installations: DataFrame,
    municipalities: DataFrame,
    table: str,
    start: dt.datetime,
    end: dt.datetime,
    as_of: dt.date | str | None = None,
    department: str = TARGET_DEPARTMENT,
) -> int:
    """Enrich the installations loaded in ``[start, end)`` and put them in ``table``.

    Rerunning a window replaces that window's rows rather than adding to them,
    and only once the new rows are computed.
    The window is recorded as done in ``<table>_windows`` after its rows are
    committed. Returns the number of rows the window holds.
    """
    spark = installations.sparkSession
    day = resolve_as_of(spark, as_of)
    ts = F.col(LOAD_TIME)
    rows = installations.filter(
        (ts >= _ntz(start)) & (ts < _ntz(end))
    )
    result = enrich_installations(rows, municipalities, day, department)
    lower_ts, upper_ts = _ntz(start), _ntz(end)
    if uses_native_writer(spark, table):
        loaded = F.col("FECHA_CARGA")
        result.writeTo(table).overwrite((loaded >= lower_ts) & (loaded < upper_ts))
        written = (
            spark.read.table(table).filter((loaded >= lower_ts) & (loaded < upper_ts)).count()
        )
    else:
        folder = f"{table_location(spark, table).rstrip('/')}/{_window_name(start, end)}"
        write_parquet(result, folder)
        spark.catalog.refreshTable(table)
        written = spark.read.parquet(folder).count()
    log_table = f"{table}_windows"
    entry = spark.createDataFrame(
        [(start, end, day, written)], "window_start timestamp_ntz, window_end timestamp_ntz, as_of date, rows bigint"
    ).withColumn("finished_at", F.current_timestamp())
    if not table_exists(spark, log_table):
        replace_table(entry, log_table)
    else:
        append_to_table(entry, log_table)
    return written


def done_windows(spark: SparkSession, table: str) -> DataFrame:
    """The windows recorded as done for ``table``, latest record per window."""
    log_table = f"{table}_windows"
    if not table_exists(spark, log_table):
        return spark.createDataFrame([], WINDOW_LOG_SCHEMA)
    recorded = spark.read.table(log_table)
    return (
        recorded.groupBy("window_start", "window_end")
        .agg(F.max_by(F.struct(*recorded.columns), "finished_at").alias("r"))
        .select("r.*")
    )
