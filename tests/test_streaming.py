"""A restarted lap stream processes each file once and equals the batch result."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakestrata.streaming import files as SF


def test_restart_adds_no_duplicates(spark):
    base = f"{spark.sparkContext.getCheckpointDir()}/tests/stream-{uuid.uuid4().hex[:8]}"
    landing = f"{base}/landing"
    rows = [(1, 1, i, 1, "1:00.000", 60000 + i) for i in range(10)] + [(1, 2, 1, 2, "1:01.000", 61000)]
    df = spark.createDataFrame(rows, SF.LAP_CSV_SCHEMA)
    df.limit(5).coalesce(1).write.csv(f"{landing}/a")
    SF.lap_stream_ingest(spark, f"{landing}/*", f"{base}/sink", f"{base}/ck")
    SF.lap_running_totals(spark, f"{landing}/*", f"{base}/totals", f"{base}/ck2")
    df.subtract(df.limit(5)).coalesce(1).write.csv(f"{landing}/b")
    out = SF.lap_stream_ingest(spark, f"{landing}/*", f"{base}/sink", f"{base}/ck")
    assert out.count() == len(rows)
    assert out.select("race_id", "driver_id", "lap").distinct().count() == len(rows)
    assert out.select("source_file").distinct().count() == 2
    totals = {r.driver_id: (r.laps, r.total_ms) for r in SF.lap_running_totals(spark, f"{landing}/*", f"{base}/totals", f"{base}/ck2").collect()}
    expect = {r.driverId: (r.n, r.t) for r in df.groupBy("driverId").agg(F.count("*").alias("n"), F.sum("milliseconds").alias("t")).collect()}
    assert totals == expect
