"""Reports over installations: counts, activity, tenure, product mix, customers, loads.

Each report takes DataFrames and returns one; all grouping is done by Spark
aggregates with a map-side partial step, so hot cities or corporate customers
are reduced before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import text_to_date
from tidewater.functions.numbers import text_to_int_or_default
from tidewater.operators.sequence import with_next


def per_city_month(current: DataFrame) -> DataFrame:
    """Installations (ids) and distinct customers per city and installation month."""
    rows = current.filter(F.col("CIUDAD").isNotNull() & F.col("FECHA_INSTALACION").isNotNull())
    return rows.groupBy(
        "CIUDAD", F.trunc("FECHA_INSTALACION", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("installations"),
        F.count_distinct("ID_CLIENTE").alias("customers"),
    )


def active_per_day(
    current: DataFrame,
    first_day: dt.date = dt.date(2015, 1, 1),
    last_day: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Installations in service on each day of a range, per product, zeros included.

    An installation is active on day D when it was installed on or before D and
    its termination is NULL or after D. Instead of testing every installation
    against every day, each one contributes +1 on the first day it is active
    and -1 on the day it ends (both clipped to the range); the deltas are
    summed per (product, day), and every row also emits a dateless marker. After
    the aggregate each product's marker is spread over the whole calendar with
    ``sequence`` as zero deltas, so the dense grid needs no join and the input
    is scanned once; a running sum per product gives the counts. The window
    runs over the aggregated calendar (days x products), never over the raw rows.
    """
    lo, hi = F.lit(first_day), F.lit(last_day)
    rows = current.filter(F.col("FECHA_INSTALACION").isNotNull())
    start = F.greatest(F.col("FECHA_INSTALACION"), lo)
    end = F.col("FECHA_TERMINACION")
    counted = (F.col("FECHA_INSTALACION") <= hi) & (end.isNull() | (end > start))
    events = rows.select(
        "PRODUCTO",
        F.explode(
            F.array(
                F.struct(F.when(counted, start).alias("day"), F.lit(1).alias("delta")),
                F.struct(F.when(counted & (end <= hi), end).alias("day"), F.lit(-1).alias("delta")),
                F.struct(F.lit(None).cast("date").alias("day"), F.lit(0).alias("delta")),
            )
        ).alias("e"),
    ).select("PRODUCTO", "e.day", "e.delta")
    deltas = events.groupBy("PRODUCTO", "day").agg(F.sum("delta").alias("delta"))
    days = F.sequence(lo, hi, F.expr("INTERVAL 1 DAY"))
    spread = deltas.select(
        "PRODUCTO",
        F.explode(F.when(F.col("day").isNull(), days).otherwise(F.array(F.col("day")))).alias("day"),
        F.when(F.col("day").isNull(), F.lit(0)).otherwise(F.col("delta")).alias("delta"),
    )
    dense = spread.groupBy("PRODUCTO", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("PRODUCTO").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return dense.select(
        "day", "PRODUCTO", F.sum("delta").over(running).cast("bigint").alias("active")
    )


def tenure_by_product(current: DataFrame) -> DataFrame:
    """How long ended installations lasted, per product (whole days)."""
    inst, term = F.col("FECHA_INSTALACION"), F.col("FECHA_TERMINACION")
    ended = inst.isNotNull() & term.isNotNull() & (term >= inst)
    tenure = F.when(ended, F.datediff(term, inst))
    return current.groupBy("PRODUCTO").agg(
        F.count(F.lit(1)).alias("installations"),
        F.count(F.when(ended, 1)).alias("ended"),
        F.avg(tenure).cast("double").alias("mean_tenure_days"),
        F.max(tenure).cast("int").alias("max_tenure_days"),
    )


def product_mix(current: DataFrame) -> DataFrame:
    """Share of each product among a city's installations; shares sum to 1 per city."""
    counts = (
        current.filter(F.col("CIUDAD").isNotNull())
        .groupBy("CIUDAD", "PRODUCTO")
        .agg(F.count(F.lit(1)).alias("installations"))
    )
    city = Window.partitionBy("CIUDAD")
    return counts.withColumn(
        "share", F.col("installations") / F.sum("installations").over(city)
    )


def top_cities(current: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` cities with most installations; ties by city text ascending.

    The top ``n`` is taken with a per-task top-n merge; ranks are assigned
    over those ``n`` rows only.
    """
    counts = (
        current.filter(F.col("CIUDAD").isNotNull())
        .groupBy("CIUDAD")
        .agg(F.count(F.lit(1)).alias("installations"))
    )
    top = counts.orderBy(F.desc("installations"), F.asc("CIUDAD")).limit(n)
    order = Window.orderBy(F.desc("installations"), F.asc("CIUDAD"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "CIUDAD", "installations"
    )


def customer_summary(latest_raw: DataFrame) -> DataFrame:
    """Per customer: installations, active ones, first/last installation, fees in force."""
    inst = text_to_date(F.col("fecha_instalacion"))
    term = text_to_date(F.col("fecha_terminacion"))
    active = term.isNull()
    return (
        latest_raw.filter(F.col("id_cliente").isNotNull())
        .groupBy("id_cliente")
        .agg(
            F.count(F.lit(1)).alias("installations"),
            F.count(F.when(active, 1)).alias("active"),
            F.min(inst).alias("first_install"),
            F.max(inst).alias("last_install"),
            F.sum(F.when(active, F.col("valor_mensual"))).alias("monthly_total"),
        )
    )


def geo_grid(enriched: DataFrame, cell_degrees: float = 0.1) -> DataFrame:
    """Enriched rows and distinct installations per grid cell of ``cell_degrees``."""
    scale = 1.0 / cell_degrees
    located = enriched.filter(F.col("LATITUD").isNotNull() & F.col("LONGITUD").isNotNull())
    return located.groupBy(
        F.floor(F.col("LATITUD") * scale).cast("bigint").alias("lat_cell"),
        F.floor(F.col("LONGITUD") * scale).cast("bigint").alias("lon_cell"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ID_INSTALACION").alias("installations"),
    )


def status_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each installation's versions.

    Versions are the distinct (id, load time) rows, so re-deliveries collapse
    (an aggregate with a partial step, hashed on id and load time) before the
    next load time of the same id is found with :func:`with_next`, which
    splits an id's versions by load day, so that none is too large for a task.
    """
    versions = raw.select(
        "id_instalacion", "estado", "fecha_terminacion", "valor_mensual", "fecha_carga"
    ).dropDuplicates(["id_instalacion", "fecha_carga"])
    nexted = with_next(versions, "id_instalacion", "fecha_carga", "valid_to", F.to_date("fecha_carga"))
    return nexted.select(
        "id_instalacion",
        "estado",
        "fecha_terminacion",
        "valor_mensual",
        F.col("fecha_carga").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def late_loads(raw: DataFrame, days: int = 30) -> DataFrame:
    """Rows loaded more than ``days`` after their installation date, one per (id, load)."""
    inst = text_to_date(F.col("fecha_instalacion"))
    lag = F.datediff(F.to_date("fecha_carga"), inst)
    return (
        raw.select(
            "id_instalacion",
            inst.alias("fecha_instalacion"),
            "fecha_carga",
            lag.cast("int").alias("days_late"),
        )
        .filter(F.col("fecha_instalacion").isNotNull() & (F.col("days_late") > days))
        .dropDuplicates(["id_instalacion", "fecha_carga"])
    )


def serial_groups(latest_raw: DataFrame) -> DataFrame:
    """Installations sharing a device serial, grouped into connected components.

    Each installation carries one serial, so two ids are connected exactly when
    their serials are equal and the components are the serial groups: no
    iterative graph search is needed. The group size and smallest id are an
    aggregate with a partial step (a hot serial is reduced map-side); the ids
    are joined back to their group's row. Adaptive execution measures the
    groups after their shuffle: few groups turn the join into a broadcast, many
    keep it shuffled, and a skewed serial's partition is split.
    """
    nodes = latest_raw.select(
        "id_instalacion", text_to_int_or_default(F.col("serial"), 0).alias("serial")
    ).filter(F.col("serial").isNotNull() & (F.col("serial") != 0))
    groups = (
        nodes.groupBy("serial")
        .agg(
            F.min("id_instalacion").alias("component_id"),
            F.count(F.lit(1)).alias("component_size"),
        )
        .filter(F.col("component_size") >= 2)
    )
    return nodes.join(groups, "serial").select(
        "id_instalacion", "component_id", F.col("component_size").cast("bigint")
    )


def technician_workload(current: DataFrame) -> DataFrame:
    """Per technician and installation month: installations, customers and cities served."""
    rows = current.filter(F.col("TECNICO").isNotNull() & F.col("FECHA_INSTALACION").isNotNull())
    return rows.groupBy("TECNICO", F.trunc("FECHA_INSTALACION", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("installations"),
        F.count_distinct("ID_CLIENTE").alias("customers"),
        F.count_distinct("CIUDAD").alias("cities"),
    )
