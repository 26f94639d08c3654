"""Jobs over embedding vectors and user events: ``embeddings.parquet`` and ``events.parquet`` in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.neighbors import nearest_neighbors
from tidewater.operators.paths import frequent_paths
from tidewater.sources.files import dataset


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other vectors of each vector, for search and recommendations."""
    found = nearest_neighbors(dataset(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return found.withColumnsRenamed({"id": "vec_id", "neighbour": "neighbour_id"})


def frequent_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of event types that at least a tenth of all users went through, and how many did."""
    events = dataset(spark, data_dir, "events").filter("ts is not null")
    found = frequent_paths(events, "user_id", ["ts", "event_id"], "event_type", F.date_trunc("day", "ts"), 0.1)
    return found.select(F.array_join("path", " > ").alias("path"), "users")
