"""Reshaping: profiles, pivots, nested records and their flattening."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column (table order): ``column_name``, ``null_count``, ``rows``.

    All counts come from a single aggregation pass; the one-row result is then turned
    into rows with ``stack``.
    """
    aggs = [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    pairs = []
    for i, c in enumerate(df.columns):
        pairs.append(F.lit(i))
        pairs.append(F.lit(c))
        pairs.append(F.col(f"n{i}"))
    stacked = one.select(
        F.col("rows"),
        F.inline(F.array(*[F.struct(pairs[3 * i].alias("ord"), pairs[3 * i + 1].alias("column_name"), pairs[3 * i + 2].alias("null_count")) for i in range(len(df.columns))])),
    )
    return stacked.orderBy("ord").select("column_name", F.col("null_count").cast("bigint"), F.col("rows").cast("bigint"))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column, in one pass."""
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).cast("double").alias(f"{c}__min"),
            F.max(c).cast("double").alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return one.select(F.inline(F.array(*rows)))


def flatten_nested(
    df: DataFrame,
    sep: str = "_",
    explode: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Expand structs to ``parent<sep>child`` columns and outer-explode arrays.

    ``explode`` names the array columns to expand (all arrays of structs or scalars when
    None); ``keep`` names columns left as they are (maps are always left alone). Arrays
    are expanded with ``posexplode_outer``, so NULL or empty arrays keep one row. Sibling
    arrays multiply rows. A name collision raises.
    """
    keep = set(keep)
    while True:
        changed = False
        cols = []
        names: list[str] = []
        to_explode = None
        for field in df.schema.fields:
            name = field.name
            if name in keep:
                cols.append(F.col(f"`{name}`"))
                names.append(name)
            elif isinstance(field.dataType, StructType):
                for sub in field.dataType.fields:
                    new = f"{name}{sep}{sub.name}"
                    cols.append(F.col(f"`{name}`").getField(sub.name).alias(new))
                    names.append(new)
                changed = True
            elif isinstance(field.dataType, ArrayType) and (explode is None or name in explode) and to_explode is None:
                to_explode = name
                cols.append(F.col(f"`{name}`"))
                names.append(name)
            else:
                cols.append(F.col(f"`{name}`"))
                names.append(name)
        dup = {n for n in names if names.count(n) > 1}
        if dup:
            raise ValueError(f"flattening produces duplicate column names: {sorted(dup)}")
        df = df.select(*cols)
        if to_explode is not None:
            others = [F.col(f"`{n}`") for n in df.columns if n != to_explode]
            df = df.select(*others, F.posexplode_outer(F.col(f"`{to_explode}`")).alias(f"{to_explode}{sep}pos", to_explode))
            keep = keep | {f"{to_explode}{sep}pos"}
            if explode is not None:
                explode = [e for e in explode if e != to_explode]
            changed = True
        if not changed:
            return df


def pivot_counts(df: DataFrame, keys: Sequence[str], col: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Long to wide counts for the given values (always passed, so no discovery pass)."""
    p = df.groupBy(*keys).pivot(col, list(values)).count()
    return p.select(*keys, *[F.col(f"`{v}`").alias(n) for v, n in zip(values, names)])
