"""Missing values: the tokens that mean "no value", and defaults for NULLs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Field texts read as missing (NULL): the default missing-value markers of the
# pandas CSV reader that landed files were produced for. Exact, case-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

#: Default product for installations whose product is missing.
NO_PRODUCT = "NO_ESPECIFICA"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def token_to_null(column: str, tokens=MISSING_TOKENS) -> Column:
    """``column`` with any value exactly equal to a missing token replaced by NULL.

    The test is one ``IN`` list written as SQL text, which Spark compiles to
    a hash-set lookup.
    """
    listed = ", ".join(_sql_text(t) for t in tokens)
    quoted = "`" + column.replace("`", "``") + "`"
    return F.expr(f"CASE WHEN {quoted} IN ({listed}) THEN NULL ELSE {quoted} END")


def null_missing_tokens(
    df: DataFrame, columns: list[str] | None = None, tokens=MISSING_TOKENS
) -> DataFrame:
    """Turn every string field exactly equal to a missing token into NULL."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: token_to_null(c, tokens) for c in columns})


def fill_nulls(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs in the named columns by a default; other values stay as they are."""
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()}
    )


def stamp_load_date(df: DataFrame, as_of: dt.date, name: str = "f_actual") -> DataFrame:
    """Append the run's load date as a literal column (the same value for every sink)."""
    return df.withColumn(name, F.lit(as_of).cast("date"))
