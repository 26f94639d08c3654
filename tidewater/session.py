"""Session-level settings the jobs read: lake root, checkpoint folder, run date.

Nothing here creates a session. Jobs receive the caller's ``SparkSession`` and
read their locations from its configuration, so the same code runs on a laptop
and on a cluster whose shared storage is named in the session config.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: Session setting naming the root under which zones (file prefixes) live.
LAKE_ROOT_CONF = "spark.tidewater.lake.root"


def lake_root(spark: SparkSession) -> str:
    """Root URI of the lake: ``spark.tidewater.lake.root``, else the warehouse dir.

    Files go where Spark keeps its tables, whatever folder that is. On a cluster the
    executors must share it; the sinks raise when their files don't arrive there.
    """
    return (spark.conf.get(LAKE_ROOT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def zone_uri(spark: SparkSession, zone: str, prefix: str = "") -> str:
    """URI of ``prefix`` inside a zone such as ``bronze`` or ``gold``."""
    base = f"{lake_root(spark)}/zones/{zone.strip('/')}"
    prefix = prefix.strip("/")
    return f"{base}/{prefix}" if prefix else base


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder: ``spark.checkpoint.dir`` when the session names one.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which
    needs a folder every executor can reach. When the session names none, a
    ``_checkpoints`` folder under the lake root (shared storage on a cluster)
    is set as the session's checkpoint folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(configured or f"{lake_root(spark)}/_checkpoints")
    return spark.sparkContext.getCheckpointDir()


def run_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run's own files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def resolve_as_of(spark: SparkSession, as_of: dt.date | str | None) -> dt.date:
    """Resolve the run's load date once, so every sink of a run sees one value.

    ``current_date()`` is evaluated per action; two sinks written either side of
    midnight would disagree. Resolving it here and passing a literal avoids that.
    """
    if as_of is None:
        return spark.range(1).select(F.current_date().alias("d")).first()["d"]
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    return as_of
