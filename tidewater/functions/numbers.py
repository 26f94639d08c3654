"""Text-to-number conversions that never fail the job.

Every expression here is a built-in Catalyst expression, so it stays inside
whole-stage code generation and behaves the same with ANSI mode on or off:
text is validated by a regular expression before it is cast, and casts use
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional decimal point,
# optional exponent. No thousands separators, no comma decimals, no hex.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that reads as the floating value NaN.
NAN_TEXT = r"^[+-]?[nN][aA][nN]$"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def strip_spaces(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def text_to_double(c: Column) -> Column:
    """Decimal text to double; comma decimals, empty and other text give NULL."""
    t = strip_spaces(c.cast("string"))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def text_to_int(c: Column) -> Column:
    """Decimal text to a 32-bit integer, truncating toward zero; all else gives NULL."""
    d = text_to_double(c)
    return F.when((d > F.lit(_INT_MIN - 1.0)) & (d < F.lit(_INT_MAX + 1.0)), d.try_cast("int"))


def text_to_int_or_default(c: Column, default: int = 0) -> Column:
    """Text to a 32-bit integer, truncating toward zero.

    NULL, or text reading as NaN, gives ``default``. Other text is read as a
    decimal number and truncated; a result outside the signed 32-bit range, or
    text that is not a number, gives NULL.
    """
    missing = c.isNull() | strip_spaces(c.cast("string")).rlike(NAN_TEXT)
    return F.when(missing, F.lit(default)).otherwise(text_to_int(c))


def cast_columns(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Replace text columns by numbers, ``double`` or ``int``; text that is none gives NULL.

    One ``withColumns`` keeps the change a single projection.
    """
    casts = {"double": text_to_double, "int": text_to_int}
    if unknown := set(targets.values()) - set(casts):
        raise ValueError(f"unsupported target types {sorted(unknown)}")
    return df.withColumns({name: casts[kind](F.col(name)) for name, kind in targets.items()})


def int_or_default(df: DataFrame, column: str, default: int = 0) -> DataFrame:
    """Replace ``column`` by :func:`text_to_int_or_default` of itself."""
    return df.withColumn(column, text_to_int_or_default(F.col(column), default))
