"""Entity-attribute-value rows to wide records.

The pattern is: keep the latest version of each cell (one aggregate with map-side
reduction, see ``dedupe.latest_per_key``), decode it, then build every output column in
one conditional aggregate per entity, ``max(CASE WHEN attribute = id THEN value END)``.
Attribute ids are always given, so no pass is spent discovering pivot values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_cells(
    rows: DataFrame,
    cell_keys: Sequence[str | Column],
    version_order: Sequence[str],
    carry_max: Sequence[str] = (),
) -> DataFrame:
    """Newest version of each cell; ``carry_max`` columns also get their maximum over all versions.

    The output has the cell keys, every other column of the newest version, and
    ``max_<c>`` for each ``carry_max`` column.
    """
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in cell_keys]
    key_names = [f"__k{i}" for i in range(len(key_cols))]
    rest = [c for c in rows.columns]
    packed = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(version_order)], *[F.col(c) for c in rest])
    g = rows.groupBy(*[k.alias(n) for k, n in zip(key_cols, key_names)]).agg(
        F.max(packed).alias("__row"), *[F.max(c).alias(f"max_{c}") for c in carry_max]
    )
    return g.select(*[F.col(f"__row.{c}").alias(c) for c in rest], *[F.col(f"max_{c}") for c in carry_max])


@dataclass(frozen=True)
class PivotColumn:
    """One wide column: ``agg(value)`` over cells where ``when`` holds."""

    name: str
    when: Column
    value: Column
    agg: str = "max"


def eav_pivot(cells: DataFrame, entity: Sequence[str], columns: Sequence[PivotColumn]) -> DataFrame:
    """One row per entity with every ``PivotColumn`` computed in a single aggregate."""
    aggs = []
    for pc in columns:
        fn = {"max": F.max, "min": F.min, "first": F.first}[pc.agg]
        aggs.append(fn(F.when(pc.when, pc.value)).alias(pc.name))
    return cells.groupBy(*entity).agg(*aggs)
