"""Bag comparison of two datasets and schema comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bag_difference(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Row counts of two bags and the rows, by multiplicity, found in one beyond the other.

    Both sides are counted per distinct whole row (NULL equal to NULL, using
    null-safe equality in a full outer join on every column); the differences
    of the multiplicities are summed. One row comes back.
    """
    cols = left.columns
    right = right.select(*cols)
    lc = left.groupBy(*cols).agg(F.count(F.lit(1)).alias("__l"))
    rc = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("__r"))
    cond = [lc[c].eqNullSafe(rc[c]) for c in cols]
    joined = lc.join(rc, cond, "full_outer")
    nl = F.coalesce(F.col("__l"), F.lit(0))
    nr = F.coalesce(F.col("__r"), F.lit(0))
    return joined.agg(
        F.sum(nl).cast("bigint").alias(f"{left_name}_rows"),
        F.sum(nr).cast("bigint").alias(f"{right_name}_rows"),
        F.sum(F.greatest(nl - nr, F.lit(0))).cast("bigint").alias(f"only_in_{left_name}"),
        F.sum(F.greatest(nr - nl, F.lit(0))).cast("bigint").alias(f"only_in_{right_name}"),
    )


def schema_changes(spark, target: StructType, incoming: StructType) -> DataFrame:
    """One row per column name in either schema: both types and the change status.

    Status is ``same``, ``added`` (only incoming), ``removed`` (only target) or
    ``type_changed``. Names are compared exactly. Schemas are metadata held by
    the driver, so this is a small table built from them.
    """
    t = {f.name: f.dataType.simpleString() for f in target.fields}
    i = {f.name: f.dataType.simpleString() for f in incoming.fields}
    names = list(t) + [n for n in i if n not in t]
    rows = []
    for n in names:
        tt, it = t.get(n), i.get(n)
        if tt is None:
            status = "added"
        elif it is None:
            status = "removed"
        elif tt == it:
            status = "same"
        else:
            status = "type_changed"
        rows.append((n, tt, it, status))
    return spark.createDataFrame(
        rows, "column_name string, target_type string, incoming_type string, status string"
    )
