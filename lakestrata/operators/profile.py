"""Checks to make before a table is joined or stored: keys without a partner, lopsided partitions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def orphan_keys(tables: Mapping[str, DataFrame], links: Sequence[tuple[str, Sequence[str], str]]) -> DataFrame:
    """For every link (child, key columns, parent): the child's rows and keys that the parent lacks, and parents never used.

    Each child table is counted once by all its key columns and every link works on these
    counts, so a key that fills a large part of the table is one row in the joins. Rows with
    a NULL in their key are orphans, as a join drops them.
    """
    used: dict[str, list[str]] = {}
    for child, key, _ in links:
        used.setdefault(child, []).extend(c for c in key if c not in used.get(child, []))
    counts = {child: tables[child].groupBy(*cols).agg(F.count("*").alias("rows")) for child, cols in used.items()}

    def check(child: str, key: Sequence[str], parent: str) -> DataFrame:
        held = counts[child].groupBy(*key).agg(F.sum("rows").alias("rows"))
        known = tables[parent].select(*key).dropna().distinct().withColumn("known", F.lit(True))
        both = held.join(known, list(key), "full")
        orphan = F.col("known").isNull()
        return both.agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("child_rows"), F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(orphan).alias("orphan_keys"), F.count_if(F.col("rows").isNull()).alias("unused_parents"),
        ).select(F.lit(child).alias("child"), F.lit(",".join(key)).alias("child_key"), F.lit(parent).alias("parent"), "*")

    return reduce(DataFrame.unionByName, [check(*link) for link in links])


def partition_skew(counts: DataFrame, text: Column | None = None) -> DataFrame:
    """Per candidate column: how many partitions it would give, the largest one, and how far that is above the mean.

    ``counts`` has one row (candidate, value, rows) for each value of each candidate; a NULL
    value is a partition too. Of equally large partitions the least value is named, NULL
    first. ``text`` says how a value is shown.
    """
    largest = F.min(F.struct((-F.col("rows")).alias("less"), "value"))
    out = counts.groupBy("candidate").agg(F.count("*").alias("partitions"), F.sum("rows").alias("total"), largest.alias("largest")).select("*", "largest.value")
    rows = -F.col("largest.less")
    shown = F.col("value").cast("string") if text is None else text
    return out.select("candidate", "partitions", rows.alias("largest_rows"), shown.alias("largest_value"), (rows * F.col("partitions") / F.col("total")).alias("skew"))
