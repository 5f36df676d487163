"""One row per key: the newest, the oldest, or exact repeats counted once.

``latest_per_key`` packs the ordering columns and the rest of the row into one struct and
takes its ``max`` per key. Unlike ``row_number() OVER (PARTITION BY key ...)``, this is an
ordinary aggregate: each task reduces its own rows first (partial aggregation), so a key
that holds a third of all rows still ships only one row per task to the shuffle. Struct
comparison is field by field with NULL lowest, which gives a complete, deterministic
tie-break.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _packed(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> tuple[list, list[str]]:
    """Struct fields: the ordering values first, then every non-key column."""
    order_exprs = [(F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)]
    rest = [c for c in df.columns if c not in keys]
    return order_exprs + [F.col(c) for c in rest], rest


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    keep: str = "last",
) -> DataFrame:
    """Keep one whole row per ``keys``: greatest (``keep="last"``) or least ``order``.

    Ties on ``order`` are broken by the remaining columns in table order, so the result
    never depends on how the input was partitioned.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep must be 'last' or 'first'")
    fields, rest = _packed(df, keys, order)
    agg = F.max if keep == "last" else F.min
    out = df.groupBy(*keys).agg(agg(F.struct(*fields)).alias("__row"))
    return out.select(*[F.col(k) for k in keys], *[F.col(f"__row.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; the one kept is the least whole row, so reruns agree."""
    return latest_per_key(df, keys, order=[], keep="first")
