"""Field rules for raw installations and trip records, and quarantine splits.

A rule set is an ordered list of (name, predicate) pairs. Failures are one
row per (row, broken rule): every row explodes into its candidate rule names
(NULL where the rule holds) and the NULLs are filtered out. A clean row is one
where no predicate is true. All of it is built-in expressions in whole-stage
generated code, with no higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import text_to_date
from tidewater.functions.missing import MISSING_TOKENS
from tidewater.functions.numbers import text_to_int_or_default
from tidewater.operators.joins import broadcast_if_small

#: Zone ids that mean "unknown" in trip records.
UNKNOWN_ZONES = (264, 265)


def _missing(c: Column) -> Column:
    return c.isNull() | c.isin(list(MISSING_TOKENS))


def installation_rules(known_city: Column, known_department: Column) -> list[tuple[str, Column]]:
    """The seven field rules for raw installation rows.

    ``known_city`` and ``known_department`` are true where the lookup has that exact name.
    """
    inst_text, term_text = F.col("fecha_instalacion"), F.col("fecha_terminacion")
    inst, term = text_to_date(inst_text), text_to_date(term_text)
    return [
        ("FECHA_INSTALACION_MISSING", _missing(inst_text)),
        ("FECHA_INSTALACION_INVALID", ~_missing(inst_text) & inst.isNull()),
        ("FECHA_TERMINACION_INVALID", ~_missing(term_text) & term.isNull()),
        ("TERMINACION_BEFORE_INSTALACION", term < inst),
        ("SERIAL_INVALID", ~_missing(F.col("serial")) & text_to_int_or_default(F.col("serial"), 0).isNull()),
        ("CIUDAD_UNKNOWN", ~known_city),
        ("DEPARTAMENTO_UNKNOWN", ~known_department),
    ]


def broken_rule(rules: list[tuple[str, Column]]) -> Column:
    """One generated row per rule: the rule's name where it is broken, else NULL."""
    return F.explode(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in rules]))


def breaks_any(rules: list[tuple[str, Column]]) -> Column:
    """True where the row breaks at least one rule."""
    flags = [F.coalesce(p, F.lit(False)) for _, p in rules]
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def failures(df: DataFrame, columns: list[str], rules: list[tuple[str, Column]]) -> DataFrame:
    """``columns`` of every (row, broken rule) pair, plus ``rule``."""
    return (
        df.select(*[F.col(f"`{c}`") for c in columns], broken_rule(rules).alias("rule"))
        .filter(F.col("rule").isNotNull())
    )


def checked_installations(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """The raw rows with ``__city`` and ``__department``: whether the lookup has those exact names."""
    for column, name, flag in (("ciudad", "nom_mpio", "__city"), ("departamento", "nom_dpto", "__department")):
        names = broadcast_if_small(lookup.select(F.col(name).alias("__name")).distinct()).withColumn(flag, F.lit(True))
        raw = raw.join(names, raw[column] == names["__name"], "left").drop("__name").fillna(False, [flag])
    return raw


def _installation_rules() -> list[tuple[str, Column]]:
    return installation_rules(F.col("__city"), F.col("__department"))


def installation_failures(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per (raw installation row, rule it breaks): the row's columns plus ``rule``."""
    return failures(checked_installations(raw, lookup), raw.columns, _installation_rules())


def valid_installations(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Raw installation rows that break no rule."""
    return checked_installations(raw, lookup).filter(~breaks_any(_installation_rules())).select(*raw.columns)


def defect_report(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per rule: failing rows, failing distinct ids and the total row count.

    The failures are the narrow (id, rule) rows of :func:`failures`, grouped
    per rule with a distinct count of ids. Every rule is listed even when
    nothing fails: the rule names are laid over the one-row total with
    ``inline`` and the per-rule counts are joined to them.
    """
    checked, rules = checked_installations(raw, lookup), _installation_rules()
    per_rule = failures(checked, ["id_instalacion"], rules).groupBy("rule").agg(
        F.count(F.lit(1)).alias("failing_rows"),
        F.count_distinct("id_instalacion").alias("failing_ids"),
    )
    listed = raw.agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.inline(
            F.array(*[F.struct(F.lit(n).alias("rule"), F.col("total_rows")) for n, _ in rules])
        )
    )
    return listed.join(per_rule, "rule", "left").select(
        "rule",
        F.coalesce("failing_rows", F.lit(0)).cast("bigint").alias("failing_rows"),
        F.coalesce("failing_ids", F.lit(0)).cast("bigint").alias("failing_ids"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
    )


def trip_micros() -> Column:
    """Microseconds from pickup to dropoff, free of any time-zone shift."""
    return F.expr("timestampdiff(MICROSECOND, pickup_at, dropoff_at)")


def trip_rules(pickup_known: Column, dropoff_known: Column) -> list[tuple[str, Column]]:
    """Basic validity rules for trip records."""
    pickup, dropoff = F.col("pickup_at"), F.col("dropoff_at")
    micros = trip_micros()
    parts = [
        "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "congestion_surcharge", "airport_fee",
    ]
    total = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in parts[1:]), F.coalesce(F.col(parts[0]), F.lit(0.0)))
    unknown = list(UNKNOWN_ZONES)
    return [
        ("DROPOFF_BEFORE_PICKUP", dropoff < pickup),
        ("LONGER_THAN_DAY", F.abs(micros) > F.lit(24 * 3600 * 1_000_000)),
        (
            "OUT_OF_PERIOD",
            (pickup < F.lit("2024-01-01").cast("timestamp_ntz"))
            | (pickup >= F.lit("2025-01-01").cast("timestamp_ntz")),
        ),
        ("ZERO_DISTANCE", F.col("trip_distance") == 0),
        ("NEGATIVE_AMOUNT", F.col("total_amount") < 0),
        ("TOTAL_MISMATCH", F.abs(F.col("total_amount") - total) > F.lit(0.005)),
        (
            "UNKNOWN_ZONE",
            F.col("pickup_zone").isin(unknown)
            | F.col("dropoff_zone").isin(unknown)
            | ~pickup_known
            | ~dropoff_known,
        ),
    ]


def _with_zone_flags(trips: DataFrame, zones: DataFrame) -> DataFrame:
    ids = broadcast_if_small(zones.select(F.col("zone_id")).distinct())
    pu = ids.select(F.col("zone_id").alias("__pu"), F.lit(True).alias("__pu_known"))
    do = ids.select(F.col("zone_id").alias("__do"), F.lit(True).alias("__do_known"))
    return (
        trips.join(pu, trips["pickup_zone"] == pu["__pu"], "left")
        .join(do, trips["dropoff_zone"] == do["__do"], "left")
    )


def _trip_rules() -> list[tuple[str, Column]]:
    return trip_rules(
        F.coalesce(F.col("__pu_known"), F.lit(False)), F.coalesce(F.col("__do_known"), F.lit(False))
    )


def invalid_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """One row per (trip record, rule it breaks): all trip columns plus ``rule``."""
    return failures(_with_zone_flags(trips, zones), trips.columns, _trip_rules())


def valid_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trip records that break no rule."""
    flagged = _with_zone_flags(trips, zones)
    return flagged.filter(~breaks_any(_trip_rules())).select(*[F.col(f"`{c}`") for c in trips.columns])


def with_failing_flag(trips: DataFrame, zones: DataFrame, name: str) -> DataFrame:
    """Every trip record, with whether it breaks a rule."""
    return _with_zone_flags(trips, zones).select(*[F.col(f"`{c}`") for c in trips.columns], breaks_any(_trip_rules()).alias(name))
