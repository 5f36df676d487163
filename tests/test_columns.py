"""Column shaping, per-key maxima, group limits and Z-order clustering on invented rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakestrata.operators import columns as C
from lakestrata.operators import layout


def test_cast_by_alias_gives_null_for_bad_values(spark):
    df = spark.createDataFrame([("1", "2024-01-02", "x"), ("b", "not a date", "y")], "a string, d string, s string")
    out = C.cast_columns(df, {"a": "long", "d": "date"}, out={"d": "day"})
    assert out.columns == ["a", "d", "s", "day"]
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][0] == 1 and str(rows[0][3]) == "2024-01-02" and rows[1][0] is None and rows[1][3] is None


def test_conform_schema_fills_typed_nulls(spark):
    df = spark.createDataFrame([(5, "t")], "rid long, body string")
    out = C.conform_schema(df, "record_id BIGINT, source_id INT, text STRING, extra DATE", {"record_id": "rid", "text": "body"}, {"source_id": 3})
    assert out.dtypes == [("record_id", "bigint"), ("source_id", "int"), ("text", "string"), ("extra", "date")]
    assert tuple(out.collect()[0]) == (5, 3, "t", None)


def test_collapse_max_keeps_rows_that_differ_elsewhere(spark):
    df = spark.createDataFrame([(1, "a", 10, 5), (1, "a", 20, 3), (1, "b", 15, 1), (2, "c", 1, 1)], "k long, name string, price int, disc int")
    got = sorted(tuple(r) for r in C.collapse_max(df, ["k"], ["price", "disc"]).collect())
    assert got == [(1, "a", 20, 5), (1, "b", 20, 5), (2, "c", 1, 1)]


def test_top_n_per_group_with_and_without_ties(spark):
    df = spark.createDataFrame([(1, 10), (1, 10), (1, 5), (1, 1), (2, 3)], "g long, v long")
    assert C.top_n_per_group(df, ["g"], [F.desc("v")], 1).where("g = 1").count() == 2
    assert C.top_n_per_group(df, ["g"], [F.desc("v")], 1, ties=False).where("g = 1").count() == 1


def test_partition_sizes_sum_to_rows(spark):
    df = spark.range(0, 100).repartition(4)
    assert sum(r["count"] for r in C.partition_sizes(df).collect()) == 100
