"""Mixed-format date text to dates.

Accepted, after trimming surrounding white space:

* ISO order: four-digit year, month and day joined by ``-`` (one or two digits
  each), optionally followed by a space or ``T`` and a time of day;
* day first: day/month/year with one- or two-digit day and month and a
  four-digit year.

The date must exist in the calendar; anything else is NULL. The parts are
pulled out with regular expressions and rebuilt as a padded ISO date that
``try_to_date`` parses, so bad text never raises, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import strip_spaces

_TIME = r"(?:[ T](?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,9})?)?)?"
ISO_DATE_TEXT = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME + "$"
DAY_FIRST_DATE_TEXT = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def text_to_date(c: Column, day_first: bool = True) -> Column:
    """Parse one date column by the rule in the module docstring.

    With ``day_first=False`` only the ISO form is accepted.
    """
    t = strip_spaces(c.cast("string"))
    iso = t.rlike(ISO_DATE_TEXT)
    dmy = t.rlike(DAY_FIRST_DATE_TEXT) if day_first else F.lit(False)
    year = F.when(iso, F.regexp_extract(t, ISO_DATE_TEXT, 1)).when(
        dmy, F.regexp_extract(t, DAY_FIRST_DATE_TEXT, 3)
    )
    month = F.when(iso, F.regexp_extract(t, ISO_DATE_TEXT, 2)).when(
        dmy, F.regexp_extract(t, DAY_FIRST_DATE_TEXT, 2)
    )
    day = F.when(iso, F.regexp_extract(t, ISO_DATE_TEXT, 3)).when(
        dmy, F.regexp_extract(t, DAY_FIRST_DATE_TEXT, 1)
    )
    padded = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(iso | dmy, F.try_to_date(padded, "yyyy-MM-dd"))


def normalize_dates(
    df: DataFrame, columns: list[str] | tuple[str, ...], day_first: bool = True
) -> DataFrame:
    """Replace each named text column by its parsed date, in one projection."""
    return df.withColumns({c: text_to_date(F.col(c), day_first) for c in columns})


def iso_day_prefix(c: Column) -> Column:
    """The first ten characters of an ISO timestamp text, read as a date."""
    head = F.substring(c, 1, 10)
    return F.when(
        head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd")
    )
