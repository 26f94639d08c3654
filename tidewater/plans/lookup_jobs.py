"""Municipality lookup jobs over ``<data_dir>/municipalities.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.numbers import cast_columns
from tidewater.operators.columns import drop_columns as drop_named
from tidewater.operators.columns import select_columns as select_named
from tidewater.plans import installations as inst
from tidewater.plans import lookup
from tidewater.sources.files import dataset


def municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The municipality register as delivered."""
    return dataset(spark, data_dir, "municipalities")


def clean_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup renamed, without geometry and type, coordinates as doubles, one department."""
    return inst.clean_municipalities(municipalities(spark, data_dir))


def cast_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup with latitude and longitude text read as doubles (bad text gives NULL)."""
    return cast_columns(municipalities(spark, data_dir), {"latitud": "double", "longitud": "double"})


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lookup without its geometry and type; an absent name is ignored."""
    return drop_named(municipalities(spark, data_dir), "geo_municipio", "tipo", "no_such_column")


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the municipality name and coordinate texts, in that order."""
    return select_named(municipalities(spark, data_dir), "nom_mpio", "latitud", "longitud")


def duplicate_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names occurring more than once within a department."""
    return lookup.duplicate_names(municipalities(spark, data_dir))


def municipality_neighbors(spark: SparkSession, data_dir: str, radius_km: float = 25.0) -> DataFrame:
    """Ordered pairs of municipalities within ``radius_km`` of each other."""
    return lookup.neighbours(lookup.municipality_points(municipalities(spark, data_dir)), radius_km)
