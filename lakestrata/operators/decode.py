"""Decode coded columns through one shared code table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_codes(codes: DataFrame, id_col: str = "code_id", name_col: str = "name") -> DataFrame:
    """One label per code id, so a lookup join can never repeat a fact row."""
    return codes.groupBy(F.col(id_col).alias("__code")).agg(F.min(name_col).alias("__label"))


def decode_codes(
    df: DataFrame,
    codes: DataFrame,
    columns: Mapping[str, str],
    id_col: str = "code_id",
    name_col: str = "name",
    keep_codes: bool = False,
) -> DataFrame:
    """Replace coded columns with labels: ``columns`` maps output name -> code column.

    Every coded column is a left join to the same de-duplicated, broadcast code table
    (Spark builds the broadcast once and reuses it), so the fact table is never shuffled
    and a heavily repeated code costs nothing extra. A NULL or unknown code gives NULL.
    The code table is the bounded kind (a fixed list of codes); callers with a code table
    that grows with the data should join without the hint.
    """
    # One lookup plan joined once per coded column: the identical plans let Spark build
    # and ship the de-duplicated table once and reuse that broadcast for every column.
    lookup = unique_codes(codes, id_col, name_col)
    out = df
    for i, (label, code_col) in enumerate(columns.items()):
        out = (
            out.join(F.broadcast(lookup), F.col(code_col) == lookup["__code"], "left")
            .drop("__code")
            .withColumnRenamed("__label", f"__label_{i}")
        )
    drop = [] if keep_codes else [c for c in columns.values() if c not in columns]
    out = out.drop(*drop)
    for i, label in enumerate(columns):
        out = out.withColumnRenamed(f"__label_{i}", label)
    return out
