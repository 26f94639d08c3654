"""Sales jobs over ``<data_dir>/shop_orders.parquet`` (raw sales rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.dedupe import drop_exact_duplicates
from tidewater.plans import orders
from tidewater.plans.publishing import load_raw
from tidewater.session import checkpoint_dir
from tidewater.sinks.tables import ensure_namespace, namespace_of, replace_table
from tidewater.sources.files import read_typed

#: Raw catalog table the sales rows are loaded into.
RAW_SALES_TABLE = "sales.sales_data_raw"
#: Clean sales rows, and those set aside with the reason.
CLEAN_SALES_TABLE = "sales.sales_data_clean"
REJECTED_SALES_TABLE = "quarantine.sales_data_rejected"


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows under the declared all-nullable schema."""
    return read_typed(spark, f"{data_dir.rstrip('/')}/shop_orders.parquet", orders.SALES_SCHEMA)


def scan_typed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows under the declared nullable schema, duplicates and NULLs kept."""
    return sales(spark, data_dir)


def dedupe_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sales row once."""
    return drop_exact_duplicates(sales(spark, data_dir))


def orders_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, orders, units and revenue of the distinct sales rows."""
    return orders.daily_revenue(sales(spark, data_dir))


def customer_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: orders, units, revenue and first and last order day."""
    return orders.buyer_totals(sales(spark, data_dir))


def load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw sales rows, uncleaned, into the raw sales table and read them back."""
    return load_raw(spark, sales(spark, data_dir), orders.SALES_SCHEMA, RAW_SALES_TABLE)


def clean_sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean sales rows to their own table and set the others aside; returns both with the reason."""
    checkpoint_dir(spark)
    rows = orders.sort_out(sales(spark, data_dir)).checkpoint()
    for table, chosen in ((CLEAN_SALES_TABLE, rows.filter("reason IS NULL").drop("reason")), (REJECTED_SALES_TABLE, rows.filter("reason IS NOT NULL"))):
        ensure_namespace(spark, namespace_of(table))
        replace_table(chosen, table)
    return rows


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products the same buyers purchase more often than chance."""
    return orders.bought_together(sales(spark, data_dir))
