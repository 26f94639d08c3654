"""Sinks: Parquet folders, zone publishing and catalog tables."""

from tidewater.sinks.files import NothingPublishedWarning, manifest, publish, write_parquet
from tidewater.sinks.tables import (
    NamespaceNotEmpty,
    append_to_table,
    create_empty_table,
    drop_namespace,
    ensure_namespace,
    merge_latest,
    overwrite_table,
    replace_table,
)

__all__ = [
    "NamespaceNotEmpty",
    "NothingPublishedWarning",
    "append_to_table",
    "create_empty_table",
    "drop_namespace",
    "ensure_namespace",
    "manifest",
    "merge_latest",
    "overwrite_table",
    "publish",
    "replace_table",
    "write_parquet",
]
