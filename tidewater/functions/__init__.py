"""Column-level functions: names, numbers, dates and missing values."""

from tidewater.functions.dates import iso_day_prefix, normalize_dates, text_to_date
from tidewater.functions.missing import (
    MISSING_TOKENS,
    NO_PRODUCT,
    fill_nulls,
    null_missing_tokens,
    stamp_load_date,
)
from tidewater.functions.names import (
    ColumnNameCollision,
    normalize_columns,
    normalize_name,
    normalized_names,
)
from tidewater.functions.numbers import (
    cast_columns,
    int_or_default,
    text_to_double,
    text_to_int_or_default,
)

__all__ = [
    "MISSING_TOKENS",
    "NO_PRODUCT",
    "ColumnNameCollision",
    "cast_columns",
    "fill_nulls",
    "int_or_default",
    "iso_day_prefix",
    "normalize_columns",
    "normalize_dates",
    "normalize_name",
    "normalized_names",
    "null_missing_tokens",
    "stamp_load_date",
    "text_to_date",
    "text_to_double",
    "text_to_int_or_default",
]
