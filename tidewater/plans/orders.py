"""Raw sales rows: declared schema, duplicates, daily revenue and buyer totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tidewater.functions.dates import iso_day_prefix
from tidewater.operators.dedupe import drop_exact_duplicates

#: Declared schema of raw sales rows; every field nullable, nothing parsed.
SALES_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("customer_id", LongType(), True),
        StructField("product", StringType(), True),
        StructField("quantity", IntegerType(), True),
        StructField("price", DoubleType(), True),
        StructField("order_date", StringType(), True),
    ]
)


def _revenue() -> F.Column:
    return F.col("quantity") * F.col("price")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Rows, distinct orders, units and revenue per order day, after exact deduplication."""
    rows = drop_exact_duplicates(sales).withColumn("day", iso_day_prefix(F.col("order_date")))
    return (
        rows.filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(_revenue()).alias("revenue"),
        )
    )


def buyer_totals(sales: DataFrame) -> DataFrame:
    """Per buyer: distinct orders, units, revenue and first and last order day."""
    rows = drop_exact_duplicates(sales).filter(F.col("customer_id").isNotNull())
    day = iso_day_prefix(F.col("order_date"))
    return rows.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum(_revenue()).alias("revenue"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def sort_out(sales: DataFrame) -> DataFrame:
    """Each distinct sales row with its order day, and why it can't be used as it is, if so.

    ``reason`` is ``INCOMPLETE`` where a field or a valid day is missing, ``CONFLICT`` where
    other rows share the ``order_id``, and NULL for clean rows.
    """
    rows = drop_exact_duplicates(sales)
    shared = rows.filter("order_id IS NOT NULL").groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    fields = ["order_id", "customer_id", "product", "quantity", "price", "order_day"]
    incomplete = F.lit(False)
    for name in fields:
        incomplete = incomplete | F.col(name).isNull()
    reason = F.when(incomplete, "INCOMPLETE").when(F.col("n").isNotNull(), "CONFLICT")
    return rows.withColumn("order_day", iso_day_prefix(F.col("order_date"))).join(shared, "order_id", "left").select(*fields, reason.alias("reason"))


def bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products with common buyers, and how much more often than by chance (``lift``).

    Buyers are first counted by the set of products they bought, so pairs are formed once for
    each different set and not for each buyer.
    """
    baskets = (
        sales.filter("customer_id IS NOT NULL AND product IS NOT NULL")
        .groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("product")).alias("basket"))
        .groupBy("basket")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    buyers = baskets.select(F.explode("basket").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("buyers"))
    everyone = baskets.agg(F.sum("n")).first()[0] or 0
    pairs = (
        baskets.select("basket", "n", F.explode("basket").alias("product_a"))
        .select("n", "product_a", F.explode(F.expr("filter(basket, p -> p > product_a)")).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("n").alias("buyers_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product").alias(f"product_{side}"), F.col("buyers").alias(f"buyers_{side}")), f"product_{side}")
    lift = F.col("buyers_both") * F.lit(float(everyone)) / F.col("buyers_a") / F.col("buyers_b")
    return pairs.select("product_a", "product_b", "buyers_both", "buyers_a", "buyers_b", lift.alias("lift"))
