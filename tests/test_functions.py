"""Time-text parsing, character stripping, column statistics and JSON readers on invented rows."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakestrata.functions.text import strip_characters
from lakestrata.functions.timeparse import clock_text_ms, duration_ms, parse_timestamp, reformat_datetime, seconds_between
from lakestrata.operators.reshape import describe_columns
from lakestrata.sources import files as FS


def test_time_texts(spark):
    df = spark.createDataFrame([("1:23.456",), ("59.9995",), ("",), ("x:1",), (None,), ("2:00:01",)], "t string")
    got = [(r.c, r.d) for r in df.select(clock_text_ms(F.col("t")).alias("c"), duration_ms(F.col("t")).alias("d")).collect()]
    assert got == [(83456, 83456), (None, 60000), (None, None), (None, None), (None, None), (120000, None)]


def test_timestamps_and_reformatting(spark):
    df = spark.createDataFrame([("2024-03-05 07:08:09.5", "2024-03-05 07:00:00"), ("nonsense", None)], "a string, b string")
    out = df.select(
        parse_timestamp(F.col("a"), "yyyy-MM-dd HH:mm:ss.S").alias("ts"),
        reformat_datetime(F.col("a"), "yyyy-MM-dd HH:mm:ss.S", "dd/MM/yyyy HH:mm:ss").alias("txt"),
        seconds_between(F.col("a").try_cast("timestamp"), F.col("b").try_cast("timestamp")).alias("s"),
    ).collect()
    assert out[0].txt == "05/03/2024 07:08:09" and out[0].s == 489 and out[1].ts is None and out[1].txt is None


def test_strip_characters_is_literal(spark):
    df = spark.createDataFrame([("a.b*c(d)",)], "v string")
    assert df.select(strip_characters(F.col("v"), ".*(").alias("o")).collect()[0].o == "abcd)"


def test_describe_columns_one_pass(spark):
    df = spark.createDataFrame([(1.0, 10), (3.0, None), (None, 30)], "x double, y int")
    rows = {r.column_name: r for r in describe_columns(df, ["x", "y"]).collect()}
    assert (rows["x"]["count"], rows["x"]["mean"], rows["x"]["min"], rows["x"]["max"]) == (2, 2.0, 1.0, 3.0)
    assert round(rows["y"]["stddev"], 6) == round(((100 + 100) / 1) ** 0.5, 6)


def test_multiline_json_reader(spark):
    path = f"{spark.sparkContext.getCheckpointDir()}/tests/json-{uuid.uuid4().hex[:8]}"
    doc = '[\n {"raceId": 1, "driverId": 2, "stop": "1"},\n {"raceId": 1, "driverId": 3, "stop": "2"}\n]'
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(path)
    df = FS.read_json_multiline(spark, path, "raceId BIGINT, driverId BIGINT, stop STRING")
    assert sorted(tuple(r) for r in df.collect()) == [(1, 2, "1"), (1, 3, "2")]
