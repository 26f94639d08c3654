"""File sinks: multi-part Parquet folders and zone publishing with a manifest."""

from __future__ import annotations

import logging
import warnings
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import checkpoint_dir, run_scratch
from tidewater.sinks import storage

log = logging.getLogger(__name__)


class NothingPublishedWarning(UserWarning):
    """A publication wrote no data rows."""


def _write_shared(df: DataFrame, uri: str, mode: str) -> None:
    """Write ``df`` to ``uri``; raise if none of its files arrive, as on a folder that executors don't share.

    Spark itself reports such a write as done, and an empty folder.
    """
    spark = df.sparkSession
    before = storage.list_files(spark, uri)
    df.write.mode(mode).parquet(uri)
    if not set(storage.list_files(spark, uri)) - set(before):  # even no rows make one file
        raise RuntimeError(f"no file arrived in {uri}: the driver and the executors must share it")


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` computed and saved in a folder of its own, for use inside the block.

    Spark empties a folder before it overwrites it, so a job that fails while it
    computes its rows would take the old ones with it. Rows staged first can
    only fail before anything is touched. The staged folder goes when the block
    ends well; when the block fails it stays, as the complete copy to recover from.
    """
    spark = df.sparkSession
    uri = storage.claim(spark, run_scratch(spark, "staged"))
    try:
        _write_shared(df, uri, "errorifexists")
    except Exception:
        storage.remove_own(spark, uri)
        raise
    try:
        yield spark.read.schema(df.schema).parquet(uri)
    except Exception:
        log.error("the rows to write are complete under %s", uri)
        raise
    storage.remove_own(spark, uri)


def write_parquet(df: DataFrame, uri: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a multi-part Parquet folder.

    ``overwrite`` replaces whatever the folder holds, and only once all of
    ``df`` is computed; ``df`` may read the folder it replaces.
    """
    if mode == "overwrite" and storage.exists(df.sparkSession, uri):
        with staged(df) as ready:
            ready.write.mode(mode).parquet(uri)
    else:
        df.write.mode(mode).parquet(uri)
    return uri


def manifest(spark: SparkSession, uri: str) -> DataFrame:
    """One row per data file under ``uri``: ``file_path`` and its ``row_count``.

    Spark lists the files, and counts rows without reading a data column. The two
    are matched by file name, which is unique within the folder and free of URI
    escaping. Files with no rows are reported with a count of zero. The result is
    saved, so it stays readable after the files are replaced.
    """
    checkpoint_dir(spark)
    files = spark.read.format("binaryFile").load(uri).select(
        F.col("path").alias("file_path"), F.substring_index("path", "/", -1).alias("file_name")
    )
    if files.isEmpty():
        return spark.createDataFrame([], "file_path string, row_count bigint")
    counted = (
        spark.read.parquet(uri)
        .select(F.col("_metadata.file_name").alias("file_name"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return files.join(counted, "file_name", "left").select(
        "file_path", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    ).checkpoint()


def place(ready: DataFrame, uri: str, mode: str = "overwrite") -> None:
    """Write rows that are already ``staged`` under a zone prefix.

    ``overwrite`` leaves exactly one publication under the prefix, so reruns
    never pile up copies; ``append`` adds the new files beside the old. A
    publication with no data rows raises :class:`NothingPublishedWarning`.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    _write_shared(ready, uri, mode)
    if ready.isEmpty():
        message = f"nothing published under {uri}: the input has no rows"
        log.warning(message)
        warnings.warn(message, NothingPublishedWarning, stacklevel=2)


def publish(df: DataFrame, uri: str, mode: str = "overwrite") -> DataFrame:
    """Stage ``df``, ``place`` it under a zone prefix and return the prefix's manifest."""
    with staged(df) as ready:
        place(ready, uri, mode)
    return manifest(df.sparkSession, uri)
