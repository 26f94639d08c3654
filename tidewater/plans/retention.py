"""How long installations stay in service, and what moves the monthly recurring revenue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import text_to_date
from tidewater.operators.dedupe import latest_per_key
from tidewater.plans.installation_sql import CURRENT_INSTALLATIONS_SQL, LATEST_INSTALLATION_VERSION_SQL, _date


def expired_customers(installations: DataFrame, ended_before: dt.date) -> DataFrame:
    """``id_cliente`` of customers whose every installation ended before a day.

    The latest version of each installation counts. One without a readable termination
    date may still be running and keeps its customer.
    """
    used = installations.select("id_instalacion", "id_cliente", "fecha_terminacion", "fecha_carga")
    ended = F.coalesce(text_to_date(F.col("fecha_terminacion")) < F.lit(ended_before), F.lit(False))
    latest = latest_per_key(used, "id_instalacion", "fecha_carga").filter("id_cliente is not null")
    return latest.groupBy("id_cliente").agg(F.every(ended).alias("expired")).filter("expired").select("id_cliente")


def survival_curve(current: DataFrame, last_day: dt.date) -> DataFrame:
    """Share of each product's installations still in service after each tenure in days.

    Installations that were running on ``last_day`` count as at risk for as long as they had
    been observed (the Kaplan-Meier estimate). There is one row for each tenure at which some
    installation ended. The windows run over counts per product and tenure, not over rows.
    """
    installed, ended_on, last = F.col("FECHA_INSTALACION"), F.col("FECHA_TERMINACION"), F.lit(last_day)
    over = F.coalesce(ended_on <= last, F.lit(False))
    seen = current.filter((installed <= last) & (ended_on.isNull() | (ended_on >= installed)))
    counts = seen.groupBy("PRODUCTO", F.datediff(F.when(over, ended_on).otherwise(last), installed).alias("tenure_days")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(over, 1)).alias("ended")
    )
    longest_first = Window.partitionBy("PRODUCTO").orderBy(F.desc("tenure_days"))
    shortest_first = Window.partitionBy("PRODUCTO").orderBy("tenure_days")
    return (
        counts.withColumn("at_risk", F.sum("rows").over(longest_first))
        .filter("ended > 0")
        .select(
            "PRODUCTO", "tenure_days", "at_risk", "ended",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first).alias("survival"),
        )
    )


def revenue_movements(latest_raw: DataFrame, first: dt.date = dt.date(2015, 1, 1), last: dt.date = dt.date(2024, 12, 1)) -> DataFrame:
    """Each month's change in recurring revenue, split by what customers did.

    A customer's revenue changes only in months in which an installation starts or ends, so
    each installation gives two changes instead of one row for each month it runs. Changes are
    summed per customer and month before the window over a customer's months; the last window
    runs over the months alone.
    """
    start = F.trunc(text_to_date(F.col("fecha_instalacion")), "month")
    end = F.trunc(text_to_date(F.col("fecha_terminacion")), "month")
    fees = latest_raw.select("id_cliente", "valor_mensual", start.alias("start"), end.alias("end")).filter(
        "id_cliente IS NOT NULL AND valor_mensual IS NOT NULL AND start IS NOT NULL AND (end IS NULL OR end > start)"
    )
    changes = fees.select("id_cliente", F.expr("inline(array(struct(start AS month, valor_mensual AS fee, 1 AS n), struct(end AS month, -valor_mensual AS fee, -1 AS n)))"))
    monthly = changes.filter("month IS NOT NULL").groupBy("id_cliente", "month").agg(F.sum("fee").alias("fee"), F.sum("n").alias("n"))
    so_far = Window.partitionBy("id_cliente").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    in_order = Window.partitionBy("id_cliente").orderBy("month")
    state = (
        monthly.withColumn("running", F.sum("n").over(so_far))
        .withColumn("revenue", F.when(F.col("running") > 0, F.sum("fee").over(so_far)).otherwise(0.0))
        .withColumn("was_running", F.coalesce(F.lag("running").over(in_order), F.lit(0)))
        .withColumn("was", F.coalesce(F.lag("revenue").over(in_order), F.lit(0.0)))
        .withColumn("ever", F.coalesce(F.max("running").over(so_far.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) > 0)
    )
    served, before = F.col("running") > 0, F.col("was_running") > 0
    change = F.col("revenue") - F.col("was")
    movements = {
        "new_revenue": F.when(served & ~F.col("ever"), F.col("revenue")),
        "returned": F.when(served & F.col("ever") & ~before, F.col("revenue")),
        "expansion": F.when(served & before & (change > 0), change),
        "contraction": F.when(served & before & (change < 0), -change),
        "churned": F.when(~served & before, F.col("was")),
    }
    moved = state.select("month", change.alias("net"), *(F.coalesce(c, F.lit(0.0)).alias(name) for name, c in movements.items()))
    months = latest_raw.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        *(F.lit(0.0).alias(c) for c in ("net", *movements)),
    )
    totals = moved.unionByName(months).groupBy("month").agg(*(F.sum(c).alias(c) for c in ("net", *movements)))
    closing = F.sum("net").over(Window.orderBy("month"))
    return (
        totals.withColumn("closing", closing)
        .select("month", (F.col("closing") - F.col("net")).alias("opening"), *movements, "closing")
        .filter(F.col("month").between(F.lit(first), F.lit(last)))
    )


# Reference SQL (DuckDB), row by row and month by month.

INSTALLATION_SURVIVAL_CURVE_SQL = f"""
WITH last AS (SELECT max(fecha_carga)::DATE AS d FROM installations),
c AS (
  SELECT PRODUCTO, coalesce(FECHA_TERMINACION <= d, false) AS over,
    CASE WHEN FECHA_TERMINACION <= d THEN FECHA_TERMINACION ELSE d END - FECHA_INSTALACION AS tenure
  FROM ({CURRENT_INSTALLATIONS_SQL}) AS c, last
  WHERE FECHA_INSTALACION <= d AND (FECHA_TERMINACION IS NULL OR FECHA_TERMINACION >= FECHA_INSTALACION)),
t AS (
  SELECT e.PRODUCTO, e.tenure, (SELECT count(*) FROM c WHERE c.PRODUCTO = e.PRODUCTO AND c.tenure >= e.tenure) AS at_risk, count(*) AS ended
  FROM c AS e WHERE over GROUP BY ALL)
SELECT PRODUCTO, tenure::INTEGER AS tenure_days, at_risk, ended,
  (SELECT product(1 - b.ended / b.at_risk) FROM t AS b WHERE b.PRODUCTO = t.PRODUCTO AND b.tenure <= t.tenure) AS survival
FROM t
"""

MONTHLY_REVENUE_MOVEMENTS_SQL = f"""
WITH r AS (
  SELECT id_cliente AS c, {_date('fecha_instalacion')} AS i, {_date('fecha_terminacion')} AS t, valor_mensual AS fee
  FROM ({LATEST_INSTALLATION_VERSION_SQL}) AS l WHERE id_cliente IS NOT NULL AND valor_mensual IS NOT NULL),
m AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE AS month),
s AS (
  SELECT month, c, sum(fee) AS now FROM m JOIN r ON i <= last_day(month) AND (t IS NULL OR t > last_day(month)) GROUP BY ALL),
f AS (SELECT c, min(month) AS first FROM s GROUP BY c),
p AS (SELECT (month + INTERVAL 1 MONTH)::DATE AS month, c, now AS was FROM s),
b AS (SELECT coalesce(s.month, p.month) AS month, c, now, was FROM s FULL JOIN p USING (month, c)),
x AS (SELECT b.*, first FROM b JOIN f USING (c))
SELECT m.month, coalesce(sum(was), 0) AS opening,
  coalesce(sum(now) FILTER (x.month = first), 0) AS new_revenue,
  coalesce(sum(now) FILTER (was IS NULL AND x.month > first), 0) AS returned,
  coalesce(sum(now - was) FILTER (now > was), 0) AS expansion,
  coalesce(sum(was - now) FILTER (now < was), 0) AS contraction,
  coalesce(sum(was) FILTER (now IS NULL), 0) AS churned,
  coalesce(sum(now), 0) AS closing
FROM m LEFT JOIN x ON x.month = m.month WHERE m.month >= DATE '2015-01-01' GROUP BY m.month
"""
