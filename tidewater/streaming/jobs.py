"""Structured Streaming jobs over landed files.

Every stream reads a landing folder with the file source, applies the same
``DataFrame -> DataFrame`` plan as its batch twin, and keeps its progress in a
checkpoint folder on shared storage, so a stopped stream restarted with the
same checkpoint resumes where it left off.

Appends go through Spark's file sink into the target table's folder: the
sink's commit log makes each micro-batch land exactly once, and batch readers
of the table see only committed files. Running aggregates keep their state in
the state store and publish the full result of every micro-batch with
``foreachBatch``, replacing the result table, which is idempotent when a batch
is replayed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidewater.operators.joins import broadcast_if_small
from tidewater.plans.installations import (
    LOAD_DATE_COLUMN,
    TARGET_DEPARTMENT,
    attach_coordinates,
    clean_installations,
    clean_municipalities,
)
from tidewater.functions.missing import stamp_load_date
from tidewater.session import resolve_as_of
from tidewater.sinks import storage
from tidewater.sources.tables import read_table
from tidewater.sinks.tables import (
    create_empty_table,
    ensure_namespace,
    namespace_of,
    replace_table,
    table_exists,
    table_location,
    uses_native_writer,
)


def landed(spark: SparkSession, landing_uri: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``landing_uri``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_uri)


def ensure_table(spark: SparkSession, table: str, schema: StructType) -> str:
    """Create ``table`` empty with ``schema`` if it is missing; return its folder."""
    ensure_namespace(spark, namespace_of(table))
    if not table_exists(spark, table):
        create_empty_table(spark, table, schema)
    return table_location(spark, table)


class NotAStreamTable(ValueError):
    """The target folder holds files written outside the stream's commit log."""


def append_stream(stream: DataFrame, table: str, checkpoint_uri: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to ``table`` through the exactly-once file sink.

    On the built-in catalog the table's folder must be empty or already
    written by a stream: once the sink's commit log exists, readers see only
    the files it lists, so batch-written files there would silently vanish
    from the table. Such a target is refused; create it with
    :func:`tidewater.sinks.tables.create_empty_table` first.
    """
    spark = stream.sparkSession
    location = ensure_table(spark, table, stream.schema)
    if not uses_native_writer(spark, table):
        has_log = storage.exists(spark, f"{location.rstrip('/')}/_spark_metadata")
        if storage.list_files(spark, location) and not has_log:
            raise NotAStreamTable(
                f"{table} holds batch-written files at {location}; appending a stream would hide them"
            )
    else:
        writer = (
            stream.writeStream.option("checkpointLocation", checkpoint_uri).outputMode("append")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.toTable(table)
    writer = (
        stream.writeStream.format("parquet")
        .option("path", location)
        .option("checkpointLocation", checkpoint_uri)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def publish_running_result(stream: DataFrame, table: str, checkpoint_uri: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` equal to the running aggregate ``stream`` (complete output mode).

    Each micro-batch replaces the table with the full result. On the built-in
    catalog every replacement is a new version folder; the stream keeps the
    current and the previous one and removes older versions it wrote itself.
    """
    spark = stream.sparkSession
    ensure_namespace(spark, namespace_of(table))

    versions: list[str] = []

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, table)
        if uses_native_writer(spark, table):
            return
        versions.append(table_location(spark, table))
        while len(versions) > 2:
            storage.remove_own(spark, versions.pop(0))

    writer = (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_uri)
        .foreachBatch(replace)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_installations(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    department: str = TARGET_DEPARTMENT, max_files: int | None = None,
) -> StreamingQuery:
    """Clean landing installation rows and append them to ``table``."""
    rows = landed(spark, landing_uri, schema, max_files)
    return append_stream(clean_installations(rows, department), table, checkpoint_uri)


def _kept_at_start(df: DataFrame, uri: str) -> DataFrame:
    """The rows stored at ``uri`` by the stream's first start, which this is if there are none."""
    if not storage.exists(df.sparkSession, f"{uri}/_SUCCESS"):
        df.write.mode("append").parquet(uri)  # a start that stopped here left no finished files
    return df.sparkSession.read.schema(df.schema).parquet(uri)


def enrich_installations_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, lookup: DataFrame, table: str,
    checkpoint_uri: str, as_of: dt.date | str | None = None, department: str = TARGET_DEPARTMENT,
    max_files: int | None = None,
) -> StreamingQuery:
    """Enrich landing installation rows against a static lookup and append them to ``table``.

    The lookup is read and cleaned once, when the stream first starts, and kept beside its
    checkpoint, as is the load date. So a later change of either doesn't reach the stream, not
    even when it is stopped and started again with the same checkpoint.
    """
    day = _kept_at_start(spark.createDataFrame([(resolve_as_of(spark, as_of),)], "day date"), f"{checkpoint_uri.rstrip('/')}-load-date").first()["day"]
    clean_lookup = broadcast_if_small(_kept_at_start(clean_municipalities(lookup, department), f"{checkpoint_uri.rstrip('/')}-lookup"))
    rows = clean_installations(landed(spark, landing_uri, schema, max_files), department)
    enriched = stamp_load_date(attach_coordinates(rows, clean_lookup), day, LOAD_DATE_COLUMN)
    return append_stream(enriched, table, checkpoint_uri)


def city_daily_counts_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    department: str = TARGET_DEPARTMENT, max_files: int | None = None,
) -> StreamingQuery:
    """Running count of cleaned installations per city and installation day.

    No watermark is set: a row landing years after its installation day still
    updates its group, so no row is ever dropped for lateness.
    """
    rows = clean_installations(landed(spark, landing_uri, schema, max_files), department)
    counts = (
        rows.filter(F.col("CIUDAD").isNotNull() & F.col("FECHA_INSTALACION").isNotNull())
        .groupBy("CIUDAD", F.col("FECHA_INSTALACION").alias("day"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return publish_running_result(counts, table, checkpoint_uri)


def zone_hourly_trips_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Running hourly trip counts and fare totals per pickup zone, late records included."""
    trips = landed(spark, landing_uri, schema, max_files)
    hourly = (
        trips.groupBy("pickup_zone", F.window("pickup_at", "1 hour").start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_total"))
    )
    return publish_running_result(hourly, table, checkpoint_uri)


def dedupe_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Pass each distinct row downstream once, when first seen.

    The rows seen so far live in the state store, partitioned by the hash of
    the whole row, and survive a restart with the checkpoint.
    """
    rows = landed(spark, landing_uri, schema, max_files)
    return append_stream(rows.dropDuplicates(), table, checkpoint_uri)


#: Wall-clock times are kept in streams as if they were UTC, where no hour is skipped or repeated.
_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def user_sessions_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    gap_minutes: int = 30, late_days: int = 40, max_files: int | None = None,
) -> StreamingQuery:
    """Append each user's finished sessions to ``table``: runs of events less than the gap apart.

    Rows equal in id, user and time are one event; those without user or time are left out. An event
    counts if it is at most ``late_days`` behind the latest seen; a session is finished, and leaves the
    stream's state, once no such event can join it. For those still open see :func:`user_sessions`.
    """
    events = landed(spark, landing_uri, schema, max_files).filter("user_id is not null and ts is not null")
    timed = events.select("event_id", "user_id", F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, {_EPOCH}, ts))").alias("ts"))
    distinct = timed.withWatermark("ts", f"{late_days} days").dropDuplicates(["event_id", "user_id", "ts"])
    within = F.session_window("ts", f"{gap_minutes * 60 - 1}.999999 seconds")  # an event just the gap later starts anew
    sessions = distinct.groupBy("user_id", within).agg(F.min("ts").alias("min"), F.max("ts").alias("max"), F.count(F.lit(1)).alias("count"))
    return append_stream(_session_rows(sessions), table, checkpoint_uri)


def _session_rows(sessions: DataFrame) -> DataFrame:
    clock = lambda column: F.expr(f"timestampadd(MICROSECOND, unix_micros({column}), {_EPOCH})")
    return sessions.select("user_id", clock("min").alias("session_start"), clock("max").alias("session_end"), F.col("count").alias("events"))


def user_sessions(spark: SparkSession, table: str, checkpoint_uri: str) -> DataFrame:
    """All sessions up to now: the finished ones in ``table`` and those open in the stopped stream's state."""
    finished = read_table(spark, table)
    if not storage.exists(spark, f"{checkpoint_uri.rstrip('/')}/state/0"):
        return finished  # nothing has arrived yet
    state = spark.read.format("statestore").option("operatorId", 0).load(checkpoint_uri)
    return finished.unionByName(_session_rows(state.select("value.*")))


def promote_stream(
    spark: SparkSession, landing_uri: str, schema: StructType, table: str, checkpoint_uri: str,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append landing trip files unchanged to ``table``."""
    return append_stream(landed(spark, landing_uri, schema, max_files), table, checkpoint_uri)


def await_and_refresh(spark: SparkSession, query: StreamingQuery, table: str) -> None:
    """Wait for an available-now stream to finish, raise its error, refresh ``table``.

    The catalog caches a table's file listing; files committed by the stream
    become visible to batch readers of the table after the refresh.
    """
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    spark.catalog.refreshTable(table)
