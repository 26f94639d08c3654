"""File-system helpers over Hadoop's FileSystem API (local, HDFS, S3A alike).

Deletion is limited to paths this process created: every folder the sinks
make is recorded here, and :func:`remove_own` refuses anything else.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

_created: set[str] = set()
_lock = threading.Lock()


def _norm(uri: str) -> str:
    return uri.rstrip("/")


def _fs_path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def qualify(spark: SparkSession, uri: str) -> str:
    """Fully qualified form of ``uri`` (scheme and authority filled in)."""
    fs, path = _fs_path(spark, uri)
    return _norm(str(fs.makeQualified(path)))


def new_folder_name(prefix: str) -> str:
    """A unique folder name such as ``v-<hex>``."""
    return f"{prefix}-{uuid.uuid4().hex}"


def claim(spark: SparkSession, uri: str) -> str:
    """Record ``uri`` as made by this process; returns its qualified form."""
    q = qualify(spark, uri)
    with _lock:
        _created.add(q)
    return q


def is_own(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` lies in a folder this process created."""
    q = qualify(spark, uri)
    with _lock:
        return any(q == c or q.startswith(c + "/") for c in _created)


def exists(spark: SparkSession, uri: str) -> bool:
    """Whether ``uri`` exists."""
    fs, path = _fs_path(spark, uri)
    return bool(fs.exists(path))


def list_files(spark: SparkSession, uri: str) -> list[str]:
    """Data files directly under ``uri``, skipping ``_`` and ``.`` names."""
    fs, path = _fs_path(spark, uri)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isFile() and not name.startswith(("_", ".")):
            out.append(str(st.getPath()))
    return sorted(out)


def remove_own(spark: SparkSession, uri: str) -> bool:
    """Delete ``uri`` recursively if, and only if, this process created it."""
    if not is_own(spark, uri):
        return False
    fs, path = _fs_path(spark, uri)
    if fs.exists(path):
        fs.delete(path, True)
    return True


def mkdirs(spark: SparkSession, uri: str) -> None:
    """Create the folder ``uri`` and its parents."""
    fs, path = _fs_path(spark, uri)
    fs.mkdirs(path)
