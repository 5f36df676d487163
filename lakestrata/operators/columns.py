"""Column-level shaping: safe casts by alias, conforming a source to a shared schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Short type names accepted by ``cast_columns`` and the Spark types they stand for.
TYPE_ALIASES = {
    "int": "int",
    "integer": "int",
    "long": "bigint",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "decimal": "decimal(10,0)",
    "boolean": "boolean",
    "string": "string",
    "date": "date",
    "timestamp": "timestamp",
}


def cast_columns(df: DataFrame, casts: Mapping[str, str], out: Mapping[str, str] | None = None) -> DataFrame:
    """Cast columns by alias or DDL type; a value that does not convert becomes NULL.

    ``casts`` maps column -> type; ``out`` optionally maps column -> new column name, else
    the column is replaced in place. Uses ``try_cast``, so a bad value never fails the job.
    """
    out = dict(out or {})

    def casted(c: str) -> Column:
        t = casts[c]
        return F.col(f"`{c}`").try_cast(TYPE_ALIASES.get(t.lower(), t))

    in_place = {c for c in casts if out.get(c, c) == c}
    cols = [casted(c).alias(c) if c in in_place else F.col(f"`{c}`") for c in df.columns]
    cols += [casted(c).alias(out[c]) for c in casts if c not in in_place]
    return df.select(*cols)


def conform_schema(
    df: DataFrame,
    schema: StructType | str,
    mapping: Mapping[str, str | Column] | None = None,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Project a source onto a shared schema in one ``select``.

    Each target field comes from ``mapping`` (a source column name or an expression), a
    constant, or the same-named source column; a field with none of these is a typed NULL.
    Every value is cast to the target type.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    mapping = dict(mapping or {})
    constants = dict(constants or {})
    cols = []
    for f in st.fields:
        if f.name in mapping:
            src = mapping[f.name]
            expr = F.col(src) if isinstance(src, str) else src
        elif f.name in constants:
            expr = F.lit(constants[f.name])
        elif f.name in df.columns:
            expr = F.col(f.name)
        else:
            expr = F.lit(None)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace each measure by its per-key maximum, then drop repeated rows.

    Rows that differ in other columns stay apart. The maxima are an ordinary aggregate
    (reduced inside each task before the shuffle) joined back on the key, rather than a
    window that would send all rows of a large key to one task.
    """
    keys = list(keys)
    maxima = df.groupBy(*keys).agg(*[F.max(c).alias(f"__max_{c}") for c in cols])
    j = df.join(maxima, keys)
    return j.select(*[F.col(f"__max_{c}").alias(c) if c in cols else F.col(c) for c in df.columns]).distinct()


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, ties: bool = True) -> DataFrame:
    """The first ``n`` rows of each group by ``order``; with ``ties`` equal rows at the edge stay.

    Filtering on the rank lets Spark cut each group to its candidates inside every task
    before the shuffle (a group limit), so a large group never travels whole.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    r = F.rank().over(w) if ties else F.row_number().over(w)
    return df.withColumn("__r", r).where(F.col("__r") <= n).drop("__r")


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per physical partition, largest first: a quick look at skew before a write."""
    return df.groupBy(F.spark_partition_id().alias("partition")).count().orderBy(F.desc("count"))
