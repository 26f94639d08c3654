"""Municipality lookup: duplicate names and geographic neighbours."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.numbers import text_to_double

#: Mean Earth radius in km used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


def duplicate_names(lookup: DataFrame) -> DataFrame:
    """Names occurring more than once within a department, with their codes sorted."""
    return (
        lookup.filter(F.col("nom_dpto").isNotNull())
        .groupBy("nom_dpto", "nom_mpio")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.array_sort(F.collect_list("cod_mpio")).alias("cod_mpios"),
        )
        .filter(F.col("n_records") >= 2)
    )


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def neighbours(
    points: DataFrame, radius_km: float = 25.0, key: str = "cod_mpio"
) -> DataFrame:
    """Ordered pairs of different points within ``radius_km`` of each other.

    Points are placed on the unit sphere and bucketed into cubes whose side is
    the chord of ``radius_km``; two points within that distance lie in the
    same or adjacent cubes. Each point is matched only against the 27 cubes
    around it by an equi-join on the cube id, then the exact haversine
    distance filters the candidates. No cross join is planned.

    ``points`` has columns ``key``, ``lat`` and ``lon`` (degrees, non-NULL).
    """
    chord = 2.0 * math.sin(radius_km / (2.0 * EARTH_RADIUS_KM))
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = {
        "cx": F.floor(F.cos(lat) * F.cos(lon) / chord),
        "cy": F.floor(F.cos(lat) * F.sin(lon) / chord),
        "cz": F.floor(F.sin(lat) / chord),
    }
    cells = points.select(key, "lat", "lon", *[v.cast("bigint").alias(k) for k, v in xyz.items()])
    offsets = F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )
    probes = cells.select(
        F.col(key).alias("a_key"),
        F.col("lat").alias("a_lat"),
        F.col("lon").alias("a_lon"),
        F.explode(offsets).alias("o"),
        "cx",
        "cy",
        "cz",
    ).select(
        "a_key",
        "a_lat",
        "a_lon",
        (F.col("cx") + F.col("o.dx")).alias("cx"),
        (F.col("cy") + F.col("o.dy")).alias("cy"),
        (F.col("cz") + F.col("o.dz")).alias("cz"),
    )
    targets = cells.select(
        F.col(key).alias("b_key"), F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"),
        "cx", "cy", "cz",
    )
    pairs = probes.join(targets, ["cx", "cy", "cz"]).filter(F.col("a_key") != F.col("b_key"))
    dist = haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"))
    return pairs.select(
        F.col("a_key").alias(key), F.col("b_key").alias(f"neighbor_{key}"), dist.alias("distance_km")
    ).filter(F.col("distance_km") <= radius_km)


def municipality_points(lookup: DataFrame) -> DataFrame:
    """Lookup records with both coordinates readable, as (cod_mpio, lat, lon)."""
    return lookup.select(
        "cod_mpio",
        text_to_double(F.col("latitud")).alias("lat"),
        text_to_double(F.col("longitud")).alias("lon"),
    ).filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
