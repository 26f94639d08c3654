"""Column-name normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame


class ColumnNameCollision(ValueError):
    """Two input columns normalise to the same name."""


def normalize_name(name: str) -> str:
    """Trim, turn each remaining space into ``_`` and upper-case.

    Two inner spaces give two underscores; accents and punctuation stay.
    """
    return name.strip().replace(" ", "_").upper()


def normalized_names(columns: list[str]) -> list[str]:
    """Normalise a list of names, refusing results that collide.

    Colliding names would otherwise surface much later as ambiguous
    references, far from their cause.
    """
    out = [normalize_name(c) for c in columns]
    seen: dict[str, str] = {}
    for src, dst in zip(columns, out):
        if dst in seen:
            raise ColumnNameCollision(
                f"columns {seen[dst]!r} and {src!r} both normalise to {dst!r}"
            )
        seen[dst] = src
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` by :func:`normalize_name` (a metadata-only projection)."""
    return df.toDF(*normalized_names(df.columns))


def name_mapping(df: DataFrame):
    """One row per column of ``df``: 1-based ``position``, ``source_name``, ``column_name``.

    Refuses colliding results before producing anything. The mapping is schema
    metadata, so it is built from the column list the driver already holds.
    """
    target = normalized_names(df.columns)
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(df.columns, target))]
    return df.sparkSession.createDataFrame(rows, "position int, source_name string, column_name string")
