"""Lookup joins: attach columns of a small reference table to a large fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lookups up to this many rows are broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 500_000
#: Salt buckets a hot lookup key is spread over when the lookup is too big to broadcast.
DEFAULT_SALTS = 16

_counted: dict[tuple, int] = {}


def _row_count(df: DataFrame) -> int:
    """Row count of ``df``, remembered per logical plan and set of input files."""
    try:
        key = (df.semanticHash(), tuple(sorted(df.inputFiles())))
    except Exception:
        return df.count()
    if key not in _counted:
        _counted[key] = df.count()
    return _counted[key]


def broadcast_if_small(lookup: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``lookup`` for broadcast only when its counted size is within ``max_rows``.

    The count is one cheap pass over the (small) lookup, remembered for the
    same plan over the same files, so a job that enriches window by window
    counts its lookup once. A broadcast side avoids shuffling the fact table,
    and with it any skew from hot keys on the fact side. Beyond the bound the
    plan falls back to a shuffled join, where adaptive execution splits
    skewed partitions.
    """
    if _row_count(lookup) <= max_rows:
        return F.broadcast(lookup)
    return lookup


def _is_broadcast(lookup: DataFrame, max_rows: int) -> bool:
    return _row_count(lookup) <= max_rows


def _salted(facts: DataFrame, right: DataFrame, salts: int) -> tuple[DataFrame, DataFrame]:
    """Spread every key over ``salts`` buckets: facts by row position, lookup by copying.

    Each fact row takes the salt ``row id mod salts`` (row ids follow the
    rows' places in their input partitions, so a recomputed task assigns the
    same salts), so one hot key, and even a hot group of identical rows, is
    split over ``salts`` tasks; each lookup row is copied once per salt.
    """
    salted_facts = facts.withColumn("__salt", F.pmod(F.monotonically_increasing_id(), F.lit(salts)))
    salted_right = right.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_facts, salted_right


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    columns: list[str] | tuple[str, ...],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Inner equi-join on ``facts[left_key] == lookup[right_key]``.

    Exact comparison: NULL keys and unmatched rows give no row; a key that
    occurs twice in the lookup gives two rows. Output is the fact columns in
    order, then ``columns`` from the lookup; the lookup key is not kept.

    A lookup within ``max_broadcast_rows`` (counted first) is broadcast. A
    larger one is joined on (key, salt) so that hot keys are split over
    ``salts`` tasks instead of landing in one.
    """
    key = "__lookup_key"
    right = lookup.select(F.col(right_key).alias(key), *columns)
    out = [*[F.col(f"`{c}`") for c in facts.columns], *[F.col(c) for c in columns]]
    if _is_broadcast(right, max_broadcast_rows):
        joined = facts.join(F.broadcast(right), facts[left_key] == F.col(key), "inner")
        return joined.select(*out)
    salted_facts, salted_right = _salted(facts, right, salts)
    joined = salted_facts.join(
        salted_right,
        (salted_facts[left_key] == salted_right[key]) & (salted_facts["__salt"] == salted_right["__salt"]),
        "inner",
    )
    return joined.select(*[salted_facts[f"`{c}`"] for c in facts.columns], *[salted_right[c] for c in columns])


def unmatched_rows(
    facts: DataFrame,
    lookup: DataFrame,
    left_key: str,
    right_key: str,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Fact rows that :func:`lookup_join` would drop (anti-join; NULL keys included)."""
    keys = lookup.select(F.col(right_key).alias("__lookup_key")).distinct()
    if _is_broadcast(keys, max_broadcast_rows):
        return facts.join(F.broadcast(keys), facts[left_key] == keys["__lookup_key"], "left_anti")
    salted_facts, salted_keys = _salted(facts, keys, salts)
    missed = salted_facts.join(
        salted_keys,
        (salted_facts[left_key] == salted_keys["__lookup_key"]) & (salted_facts["__salt"] == salted_keys["__salt"]),
        "left_anti",
    )
    return missed.drop("__salt")
