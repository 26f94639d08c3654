"""Intermediate tables in the folder that driver and executors share, and edits of one column."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.session import run_scratch


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows below ``spark.checkpoint.dir`` and read them back.

    What follows reads the files instead of repeating the work before them, also
    after an executor is lost.
    """
    spark = df.sparkSession
    path = run_scratch(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return what a Python worker no longer uses to the system.

    Workers live on between tasks, and their allocators would keep the memory of the
    largest batch they ever had.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # only some C libraries have it
        trim(0)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds how many texts a task unpacks at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)
        del batch
        give_back_memory()


def edited(found: DataFrame, column: str, marks: str, edit: Callable[[str, list], str]) -> DataFrame:
    """The documents in ``row``, with ``edit(value, marks)`` in ``column`` where there are marks."""
    schema = found.select("row.*").schema
    at = schema.names.index(column)

    def rows(batches):
        for batch in in_parts(batches):
            columns = batch.column(0).flatten()
            values = zip(columns[at].to_pylist(), batch.column(1).to_pylist())
            columns[at] = pa.array([edit(v, m) if m else v for v, m in values], columns[at].type)
            yield pa.record_batch(columns, schema.names)

    return found.select("row", marks).mapInArrow(rows, schema)
