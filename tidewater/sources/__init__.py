"""Sources: Parquet, CSV and JSON files, typed rows and catalog tables."""

from tidewater.sources.files import dataset, read_csv, read_parquet, read_records, read_typed
from tidewater.sources.paged import read_paged_records
from tidewater.sources.tables import read_table

__all__ = [
    "dataset",
    "read_csv",
    "read_paged_records",
    "read_parquet",
    "read_records",
    "read_table",
    "read_typed",
]
