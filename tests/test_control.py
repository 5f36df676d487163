"""Run log, watermarks, audited steps, config-driven loads and reconciliation on invented rows."""

from __future__ import annotations

import uuid

import pytest

from lakestrata.operators import reconcile as RC
from lakestrata.plans import control
from lakestrata.sources.tables import VersionedTable

LOG = "source string, table_name string, status string, ended_at timestamp"


def scratch(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{name}-{uuid.uuid4().hex[:8]}"


def log_df(spark, rows):
    import datetime as dt

    return spark.createDataFrame([(s, t, st, dt.datetime.fromisoformat(e)) for s, t, st, e in rows], LOG)


def test_failed_runs_never_move_the_mark(spark):
    log = log_df(spark, [("coded", "Complaints", "Completed", "2026-05-10 08:00:00"), ("coded", "Complaints", "Error", "2026-05-20 08:00:00")])
    mark = control.watermark_from_log(log, "coded", "complaints", -3).collect()[0].mark
    assert str(mark) == "2026-05-07 00:00:00"
    empty = control.watermark_from_log(log.limit(0), "coded", "complaints").collect()[0].mark
    assert str(empty) == "1900-01-01 01:00:00"


def test_watermark_from_target_keeps_time_and_falls_back(spark):
    import datetime as dt

    df = spark.createDataFrame([(dt.datetime(2026, 1, 5, 10, 30), None)], "loaded_at timestamp, updated_at timestamp")
    assert str(control.watermark_from_target(df, 2).collect()[0].mark) == "2026-01-03 10:30:00"
    assert str(control.watermark_from_target(df.limit(0)).collect()[0].mark) == "1900-01-01 01:00:00"


def test_load_ready(spark):
    log = log_df(spark, [("coded", "stage1", "Error", "2026-05-10 08:00:00")])
    r = control.load_ready(log, "2026-05-10", "stage1").collect()[0]
    assert (r.runs, r.ready) == (1, True)
    assert control.load_ready(log, "2026-05-11", "stage1").collect()[0].ready is False


def test_audited_load_logs_completed_and_error(spark):
    log = control.RunLog(spark, VersionedTable(spark, scratch(spark, "log")))
    data = spark.createDataFrame([(5,), (9,), (7,)], "id long")
    out = VersionedTable(spark, scratch(spark, "out"))
    control.audited_load(spark, log, "r1", "s1", "src", "t", "2026-01-01 00:00:00", lambda obs: out.write(obs(data)), "id")
    r = log.read().collect()[0]
    assert (r.status, r.row_count, r.min_id, r.max_id, r.error) == ("Completed", 3, 5, 9, None)

    def boom(obs):
        raise RuntimeError("source unreachable")

    with pytest.raises(RuntimeError):
        control.audited_load(spark, log, "r2", "s1", "src", "t", None, boom, "id")
    e = log.read().where("run_id = 'r2'").collect()
    assert len(e) == 1 and e[0].status == "Error" and "source unreachable" in e[0].error


def test_config_rejects_repeated_step_ids(spark):
    cfg = spark.createDataFrame([(1, "s", "a", "full", "", ""), (1, "s", "b", "full", "", "")], control.LOAD_CONFIG_SCHEMA)
    with pytest.raises(ValueError, match="repeated step ids"):
        control.config_driven_load(spark, cfg, lambda n: None, scratch(spark, "cfg"), "r")


def test_config_incremental_merges_since_target_mark(spark):
    import datetime as dt

    d = dt.datetime
    src1 = spark.createDataFrame([(1, "a", d(2026, 1, 1), None), (2, "b", d(2026, 1, 2), None)], "id long, v string, loaded_at timestamp, updated_at timestamp")
    src2 = spark.createDataFrame(
        [(1, "a", d(2026, 1, 1), None), (2, "B", d(2026, 1, 2), d(2026, 1, 5)), (3, "c", d(2026, 1, 6), None)],
        "id long, v string, loaded_at timestamp, updated_at timestamp",
    )
    cfg = spark.createDataFrame([(1, "s", "t", "incremental", " id ", "updated_at")], control.LOAD_CONFIG_SCHEMA)
    root = scratch(spark, "cfg")
    first = control.config_driven_load(spark, cfg, lambda n: src1, root, "r1").collect()[0]
    assert (first.load_type, first.rows_written) == ("full", 2)
    second = control.config_driven_load(spark, cfg, lambda n: src2, root, "r2").collect()[0]
    assert second.load_type == "incremental" and second.rows_written == 2
    state = sorted((r.id, r.v) for r in VersionedTable(spark, f"{root}/t").read().collect())
    assert state == [(1, "a"), (2, "B"), (3, "c")]


def test_row_differences_set_and_multiset(spark):
    s = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    t = spark.createDataFrame([(1, "a"), (2, None), (3, "c")], "k long, v string")
    assert [(r.side, r.k) for r in RC.row_differences(s, t).collect()] == [("target_only", 3)]
    multi = sorted((r.side, r.k, r.copies) for r in RC.row_differences(s, t, multiset=True).collect())
    assert multi == [("source_only", 1, 2), ("target_only", 3, 1)]
    c = RC.reconcile_counts(s, t).collect()[0]
    assert (c.source_count, c.target_count, c.result) == (3, 3, "Success")
