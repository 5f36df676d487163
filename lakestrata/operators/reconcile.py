"""Source-to-target reconciliation: counts, row differences and stored rules.

Row comparison is one tagged union and one ``groupBy`` over all compared columns
(grouping treats NULLs as equal), instead of two ``EXCEPT`` queries that scan each
side twice. It yields both directions and the copy counts in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _verdict(ok: Column) -> Column:
    return F.when(ok, F.lit("Success")).otherwise(F.lit("Failed"))


def reconcile_counts(source: DataFrame, target: DataFrame) -> DataFrame:
    """Both row counts and a verdict: one aggregate over the two sides tagged and unioned."""
    s = source.select(F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target.select(F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    c = s.unionByName(t).agg(
        F.coalesce(F.sum("__s"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("__t"), F.lit(0)).cast("bigint").alias("target_count"),
    )
    return c.select("source_count", "target_count", _verdict(F.col("source_count") == F.col("target_count")).alias("result"))


def row_differences(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str] | None = None,
    multiset: bool = False,
) -> DataFrame:
    """Distinct rows present on one side only: ``side``, the columns, and ``copies`` on that side.

    In multiset mode a row also differs when its number of copies differs; it is reported
    on the side holding more copies.
    """
    cols = list(columns or source.columns)
    s = source.select(*[F.col(c) for c in cols], F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    t = target.select(*[F.col(c).alias(c) for c in cols], F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    g = s.unionByName(t).groupBy(*cols).agg(F.sum("__s").alias("ns"), F.sum("__t").alias("nt"))
    if multiset:
        src_only = F.col("ns") > F.col("nt")
        tgt_only = F.col("nt") > F.col("ns")
    else:
        src_only = (F.col("ns") > 0) & (F.col("nt") == 0)
        tgt_only = (F.col("nt") > 0) & (F.col("ns") == 0)
    side = F.when(src_only, F.lit("source_only")).when(tgt_only, F.lit("target_only"))
    copies = F.when(src_only, F.col("ns")).otherwise(F.col("nt")).cast("bigint")
    return g.select(side.alias("side"), *cols, copies.alias("copies")).where(F.col("side").isNotNull())


def reconcile_window(
    source: DataFrame,
    target: DataFrame,
    columns: Sequence[str],
    mark=None,
    full: bool = False,
    time_cols: Sequence[str] = ("loaded_at", "updated_at"),
) -> DataFrame:
    """Counts and one-way differences of the rows changed since ``mark`` (all rows when ``full``).

    Both sides are windowed by the source's change times, which the target carries.
    """
    def window(df: DataFrame) -> DataFrame:
        if full:
            return df
        m = F.lit(mark)
        cond = None
        for c in time_cols:
            term = F.col(c) >= m.cast(df.schema[c].dataType)
            cond = term if cond is None else (cond | term)
        return df.where(cond)

    s, t = window(source), window(target)
    # Counts and both differences from one grouping of the tagged, unioned sides.
    cols = list(columns)
    ts = s.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__t"))
    tt = t.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__t"))
    g = ts.unionByName(tt).groupBy(*cols).agg(F.sum("__s").alias("ns"), F.sum("__t").alias("nt"))
    out = g.agg(
        F.coalesce(F.sum("ns"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.sum("nt"), F.lit(0)).cast("bigint").alias("target_count"),
        F.count(F.when((F.col("ns") > 0) & (F.col("nt") == 0), 1)).alias("source_only"),
        F.count(F.when((F.col("nt") > 0) & (F.col("ns") == 0), 1)).alias("target_only"),
    )
    ok = (F.col("source_count") == F.col("target_count")) & (F.col("source_only") == 0) & (F.col("target_only") == 0)
    return out.select("source_count", "target_count", "source_only", "target_only", _verdict(ok).alias("result"))


RULE_SCHEMA = (
    "rule_id INT, source_relation STRING, source_filter STRING, source_columns STRING, "
    "target_relation STRING, target_filter STRING, target_columns STRING, load_type STRING"
)


def _side(spark: SparkSession, tables, relation: str, condition: str | None) -> DataFrame:
    df = tables(relation)
    if condition and condition.strip():
        df = df.where(F.expr(condition))
    return df


def _projected(df: DataFrame, columns: str | None) -> DataFrame:
    exprs = [c.strip() for c in (columns or "").split(",") if c.strip()]
    if not exprs:
        exprs = df.columns
    p = df.selectExpr(*exprs)
    return p.toDF(*[f"c{i}" for i in range(len(p.columns))])


def run_quality_rules(
    spark: SparkSession,
    rules: DataFrame,
    tables,
    run_id: str,
    run_at,
    failed_only: bool = False,
) -> DataFrame:
    """Evaluate stored rules; one verdict row per rule, all rules in one job.

    ``tables(name)`` returns the DataFrame of a relation. Each rule becomes a one-row
    aggregate; the verdicts are unioned, so the caller can append them in one write.
    """
    verdicts = None
    run_ts = run_at.cast("timestamp") if isinstance(run_at, Column) else F.to_timestamp(F.lit(str(run_at)))
    for r in rules.orderBy("rule_id").collect():
        src = _side(spark, tables, r.source_relation, r.source_filter)
        tgt = _side(spark, tables, r.target_relation, r.target_filter)
        if r.load_type == "count":
            c = reconcile_counts(src, tgt).select(
                F.col("source_count").cast("bigint"), F.col("target_count").cast("bigint"), "result"
            )
        elif r.load_type == "rows":
            d = row_differences(_projected(src, r.source_columns), _projected(tgt, r.target_columns).distinct())
            c = d.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(None).cast("bigint").alias("source_count"),
                F.lit(None).cast("bigint").alias("target_count"),
                _verdict(F.col("n") == 0).alias("result"),
            )
        else:
            raise ValueError(f"rule {r.rule_id}: unknown load type {r.load_type!r}")
        row = c.select(F.lit(run_id).alias("run_id"), run_ts.alias("run_at"), F.lit(r.rule_id).cast("int").alias("rule_id"), "*")
        verdicts = row if verdicts is None else verdicts.unionByName(row)
    if verdicts is None:
        verdicts = spark.createDataFrame([], "run_id STRING, run_at TIMESTAMP, rule_id INT, source_count BIGINT, target_count BIGINT, result STRING")
    if failed_only:
        verdicts = verdicts.where(F.col("result") == "Failed")
    return verdicts


def append_verdicts(verdicts: DataFrame, log_path: str) -> None:
    """Append all verdicts of a run to the result log in one write."""
    verdicts.write.mode("append").parquet(log_path)
