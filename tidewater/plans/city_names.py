"""Match city names to the municipality register despite case, accents, spaces and single typos."""

from __future__ import annotations

from unicodedata import normalize

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.plans.installation_sql import CLEAN_INSTALLATIONS_SQL, CLEAN_MUNICIPALITIES_SQL

#: Accented Latin letters and the plain letter under each.
_PLAIN = {c: normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x250)) if len(normalize("NFD", c)) > 1}


def plain_name(name: Column) -> Column:
    """Upper case without accents or tildes, outer spaces removed, inner runs of them made one."""
    bare = F.regexp_replace(F.translate(F.upper(name), "".join(_PLAIN), "".join(_PLAIN.values())), r"\p{M}", "")
    return F.trim(F.regexp_replace(F.upper(bare), r"(?U)\s+", " "))


def _with_one_left_out(plain: str) -> Column:
    """The name, and the name without each one of its characters."""
    shorter = f"transform(sequence(1, length({plain})), i -> concat(left({plain}, i - 1), substring({plain}, i + 1)))"
    return F.expr(f"array_distinct(concat(array({plain}), IF({plain} = '', array(), {shorter})))")


def match_city_names(installations: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Each distinct ``CIUDAD`` with its rows and the nearest municipality within one edit.

    Names within one edit are equal after leaving out at most one character of each, so they
    are found by an ordinary join on those forms and then verified. Ties go to the smallest
    ``COD_MPIO``; a city with no such municipality gets NULLs.
    """
    cities = installations.filter("CIUDAD IS NOT NULL").groupBy("CIUDAD").agg(F.count(F.lit(1)).alias("rows"))
    left = cities.select("CIUDAD", plain_name(F.col("CIUDAD")).alias("city")).withColumn("form", F.explode(_with_one_left_out("city")))
    right = municipalities.filter("NOM_MPIO IS NOT NULL").select("COD_MPIO", "NOM_MPIO", plain_name(F.col("NOM_MPIO")).alias("town"))
    right = right.withColumn("form", F.explode(_with_one_left_out("town")))
    found = (
        left.join(right, "form")
        .withColumn("edits", F.levenshtein("city", "town"))
        .filter("edits <= 1")
        .groupBy("CIUDAD")
        .agg(F.min(F.struct("edits", "COD_MPIO", "NOM_MPIO")).alias("best"))
    )
    return cities.join(found, "CIUDAD", "left").select("CIUDAD", "rows", "best.COD_MPIO", "best.NOM_MPIO", "best.edits")


# Reference SQL (DuckDB): every city against every municipality.

_NAME = r"trim(regexp_replace(upper(strip_accents({})), '\s+', ' ', 'g'))"

MATCH_CITY_NAMES_SQL = f"""
WITH c AS (SELECT CIUDAD, count(*) AS rows FROM ({CLEAN_INSTALLATIONS_SQL}) AS i WHERE CIUDAD IS NOT NULL GROUP BY CIUDAD),
p AS (
  SELECT CIUDAD, rows, COD_MPIO, NOM_MPIO, levenshtein({_NAME.format('CIUDAD')}, {_NAME.format('NOM_MPIO')}) AS edits
  FROM c, ({CLEAN_MUNICIPALITIES_SQL}) AS m),
b AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY CIUDAD ORDER BY edits, COD_MPIO) = 1)
SELECT CIUDAD, rows, CASE WHEN edits <= 1 THEN COD_MPIO END, CASE WHEN edits <= 1 THEN NOM_MPIO END, CASE WHEN edits <= 1 THEN edits END
FROM b
"""
