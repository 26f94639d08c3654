"""Installation cleaning and enrichment, as ``DataFrame -> DataFrame`` plans.

The fact side is a feed of service installations landed as text; the lookup
is the municipality register. Enrichment keeps one department, cleans both
sides, attaches the municipality's coordinates by exact city name and stamps
the run's load date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import text_to_date
from tidewater.functions.missing import MISSING_TOKENS, NO_PRODUCT, null_missing_tokens, stamp_load_date
from tidewater.functions.names import normalize_columns
from tidewater.functions.numbers import text_to_double, text_to_int_or_default
from tidewater.operators.columns import drop_columns, filter_equals
from tidewater.operators.dedupe import latest_per_key
from tidewater.operators.joins import lookup_join, unmatched_rows

#: The department both sides of the enrichment are cut to.
TARGET_DEPARTMENT = "VALLE DEL CAUCA"

INSTALLATION_KEY = "id_instalacion"
LOAD_TIME = "fecha_carga"
DATE_COLUMNS = ("FECHA_INSTALACION", "FECHA_TERMINACION")
LOAD_DATE_COLUMN = "f_actual"


def clean_installations(raw: DataFrame, department: str = TARGET_DEPARTMENT) -> DataFrame:
    """Normalise names, missing values, dates, product and serial; keep one department.

    The department filter is applied to the renamed raw column before any
    cleaning expression, so it reaches the Parquet scan as a pushed filter;
    that is equivalent because the department literal is not a missing token.
    Every other column passes through unchanged and every kept row stays. ``raw``
    may lack columns that a report doesn't need.
    """
    if department in MISSING_TOKENS:
        raise ValueError(f"department {department!r} is a missing-value token")
    df = normalize_columns(raw)
    df = filter_equals(df, "DEPARTAMENTO", department)
    df = null_missing_tokens(df)
    cleaned = {
        "FECHA_INSTALACION": text_to_date(F.col("FECHA_INSTALACION")),
        "FECHA_TERMINACION": text_to_date(F.col("FECHA_TERMINACION")),
        "PRODUCTO": F.coalesce(F.col("PRODUCTO"), F.lit(NO_PRODUCT)),
        "SERIAL": text_to_int_or_default(F.col("SERIAL"), 0),
    }
    return df.withColumns({c: e for c, e in cleaned.items() if c in df.columns})


def clean_municipalities(raw: DataFrame, department: str = TARGET_DEPARTMENT) -> DataFrame:
    """Normalise the lookup: rename, drop geometry and type, cast coordinates, keep one department."""
    df = normalize_columns(raw)
    df = filter_equals(df, "NOM_DPTO", department)
    df = drop_columns(df, "GEO_MUNICIPIO", "TIPO")
    return df.withColumns(
        {
            "LATITUD": text_to_double(F.col("LATITUD")),
            "LONGITUD": text_to_double(F.col("LONGITUD")),
        }
    )


def latest_installations(raw: DataFrame) -> DataFrame:
    """The latest loaded version of each installation, columns as stored."""
    return latest_per_key(raw, INSTALLATION_KEY, LOAD_TIME)


def current_installations(raw: DataFrame, *columns: str, department: str = TARGET_DEPARTMENT) -> DataFrame:
    """The current set: latest version per id, then cleaned and filtered (one row per id).

    With ``columns``, only those are read, next to the id, department and load time.
    """
    if columns:
        raw = raw.select(*dict.fromkeys([INSTALLATION_KEY, "departamento", LOAD_TIME, *columns]))
    return clean_installations(latest_installations(raw), department)


def attach_coordinates(clean_facts: DataFrame, clean_lookup: DataFrame) -> DataFrame:
    """Inner join on CIUDAD = NOM_MPIO, adding LATITUD and LONGITUD."""
    return lookup_join(clean_facts, clean_lookup, "CIUDAD", "NOM_MPIO", ["LATITUD", "LONGITUD"])


def enrich_installations(
    installations: DataFrame,
    municipalities: DataFrame,
    as_of: dt.date,
    department: str = TARGET_DEPARTMENT,
) -> DataFrame:
    """Cleaned installations with coordinates and the load date ``f_actual``."""
    facts = clean_installations(installations, department)
    lookup = clean_municipalities(municipalities, department)
    return stamp_load_date(attach_coordinates(facts, lookup), as_of, LOAD_DATE_COLUMN)


def unmatched_installations(
    installations: DataFrame, municipalities: DataFrame, department: str = TARGET_DEPARTMENT
) -> DataFrame:
    """Cleaned installations the coordinate join drops, with the reason."""
    facts = clean_installations(installations, department)
    lookup = clean_municipalities(municipalities, department)
    missed = unmatched_rows(facts, lookup, "CIUDAD", "NOM_MPIO")
    return missed.withColumn(
        "reason",
        F.when(F.col("CIUDAD").isNull(), F.lit("CIUDAD_NULL")).otherwise(F.lit("CIUDAD_NOT_IN_LOOKUP")),
    )
