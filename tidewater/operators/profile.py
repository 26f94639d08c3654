"""Column profiles computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count and, per column, name, type, nullability and non-NULL count.

    One global aggregate (partial per task, then merged) computes every count;
    the schema facts are literals, and ``inline`` turns the single result row
    into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).alias(f"__n{i}") for i, f in enumerate(fields)],
    )
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.nullable).alias("nullable"),
            F.col(f"__n{i}").cast("bigint").alias("non_null_count"),
            F.col("__rows").cast("bigint").alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return counts.select(F.inline(F.array(*rows)))


def profile_numeric(df: DataFrame) -> DataFrame:
    """Per int/double column: NULLs, distinct values, min, max and mean (as double).

    NULLs, minimum, maximum and mean come from one global aggregate. The exact
    distinct counts come from a narrow unpivot of (column index, value as
    double) pairs, deduplicated with a map-side partial step and then counted
    per column, which keeps each shuffled row two fields wide however many
    columns there are.
    """
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    aggs = []
    for i, c in enumerate(numeric):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(F.when(col.isNull(), 1)).alias(f"__null{i}"),
            F.min(col).cast("double").alias(f"__min{i}"),
            F.max(col).cast("double").alias(f"__max{i}"),
            F.avg(col).cast("double").alias(f"__avg{i}"),
        ]
    stats = df.agg(*aggs)
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("double").alias("v"))
                    for i, c in enumerate(numeric)
                ]
            )
        )
    ).filter(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("i").agg(F.count(F.lit(1)).alias("distinct_count"))
    rows = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(c).alias("column_name"),
            F.col(f"__null{i}").cast("bigint").alias("null_count"),
            F.col(f"__min{i}").alias("min_value"),
            F.col(f"__max{i}").alias("max_value"),
            F.col(f"__avg{i}").alias("mean_value"),
        )
        for i, c in enumerate(numeric)
    ]
    per_column = stats.select(F.inline(F.array(*rows)))
    return per_column.join(distinct, "i", "left").select(
        "column_name",
        "null_count",
        F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        "min_value",
        "max_value",
        "mean_value",
    )


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order (ascending, NULLs first).

    With ``order_by`` the remaining columns break ties in table order, so the
    preview is repeatable. Spark plans this as a per-task top-n merged on the
    driver side, never a full sort.
    """
    if order_by is None:
        return df.limit(n)
    rest = [c for c in df.columns if c not in order_by]
    keys = [F.col(f"`{c}`").asc_nulls_first() for c in [*order_by, *rest]]
    return df.orderBy(*keys).limit(n)
