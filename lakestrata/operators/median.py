"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(df: DataFrame, keys: Sequence[str], value: str, width: int) -> DataFrame:
    """(``keys``, median) of the integer column ``value``; an even count gives the mean of the middle two.

    Sorting a group would bring all of it to one task. Instead the rows of each stretch of
    ``width`` values are counted, which tells in which stretch the middle lies, and only the
    distinct values of that stretch are put in order. NULL values do not count.
    """
    keys = list(keys)
    stretch = F.floor(F.col(value) / width).alias("stretch")
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, stretch, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    whole = Window.partitionBy(*keys)
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # places from 0 of the middle row, or of the middle two
    low, high = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    holds = lambda place: (F.col("before") <= place) & (place < F.col("before") + F.col("n"))
    stretches = counts.groupBy(*keys, "stretch").agg(F.sum("n").alias("n"))
    stretches = stretches.withColumns({"before": before(whole.orderBy("stretch")), "total": F.sum("n").over(whole)})
    middle = stretches.where(holds(low) | holds(high)).select(F.struct(*keys, "stretch").alias("middle"), F.col("before").alias("start"), "total")
    values = counts.join(middle, F.struct(*keys, "stretch").eqNullSafe(F.col("middle")))
    placed = values.withColumn("before", F.col("start") + before(Window.partitionBy(*keys, "stretch").orderBy("value")))
    at = lambda place: F.max(F.when(holds(place), F.col("value")))
    return placed.groupBy(*keys).agg(((at(low) + at(high)) / 2).alias("median"))
