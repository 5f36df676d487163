"""Closed form of ingesting dated drops one after another with an upsert.

Upserting drop after drop in date order, where a later drop replaces every column of a
matched row, ends in the same state as one pass over all drops that keeps, for each key,
the row of the newest drop. That single pass is one aggregation instead of one full
table rewrite per drop, so a backfill over years of drops costs about as much as one
load. ``tests/`` check it row for row against drop-by-drop merging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedupe import latest_per_key


def one_row_per_drop(
    rows: DataFrame,
    within: Sequence[str],
    on_conflict: str = "fail",
    drop_col: str = "file_date",
) -> DataFrame:
    """Within each drop keep one row per ``within`` key.

    ``on_conflict="fail"``: exact repeats count once, but the same key with different
    values in one drop fails the job (lazily, through ``raise_error`` in the plan, so no
    extra pass is spent on the check). ``"keep_one"``: keep the least row, deterministically.
    """
    vals = [c for c in rows.columns if c not in within and c != drop_col]
    packed = F.struct(*[F.col(c) for c in vals])
    g = rows.groupBy(drop_col, *within).agg(F.min(packed).alias("__lo"), F.max(packed).alias("__hi"))
    if on_conflict == "fail":
        msg = F.concat(
            F.lit("conflicting rows in one drop for key "),
            F.to_json(F.struct(F.col(drop_col), *[F.col(k) for k in within])),
        )
        row = F.when(~F.col("__lo").eqNullSafe(F.col("__hi")), F.raise_error(msg)).otherwise(F.col("__lo"))
    elif on_conflict == "keep_one":
        row = F.col("__lo")
    else:
        raise ValueError("on_conflict must be 'fail' or 'keep_one'")
    out = g.select(drop_col, *within, row.alias("__row"))
    return out.select(*[F.col(drop_col), *[F.col(k) for k in within], *[F.col(f"__row.{c}").alias(c) for c in vals]]).select(
        *rows.columns
    )


def replay_upserts(
    rows: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] | None = None,
    on_conflict: str = "fail",
    co_partition: Sequence[str] | None = None,
    drop_col: str = "file_date",
) -> DataFrame:
    """State after upserting every drop in ``rows`` in ``drop_col`` order on ``keys``.

    ``within`` is the per-drop de-duplication key (defaults to ``keys``). When
    ``co_partition`` names columns common to both keys, the rows are hash-partitioned on
    them once and both aggregations reuse that partitioning (one shuffle, not two).
    """
    within = list(within or keys)
    if co_partition:
        rows = rows.repartition(*co_partition)
    per_drop = one_row_per_drop(rows, within, on_conflict, drop_col)
    return latest_per_key(per_drop, list(keys), order=[drop_col])
