"""Physical plans: pushed filters, pruned columns, broadcast lookups, no Python in the hot path."""

from __future__ import annotations

import re

from lakestrata import jobs
from lakestrata.plans import complaints as C
from lakestrata.plans import racing as R
from lakestrata.sources.raw import read_drop, read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drop_filter_reaches_the_scan(spark, root):
    p = plan(read_drop(spark, root, "results", "2026-03-08").select("resultId"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date" in p
    assert "ReadSchema: struct<resultId:bigint,file_date:date>" in p


def test_code_lookups_are_broadcast_and_reused(spark, root):
    p = plan(jobs.complaint_decode(spark, root))
    assert p.count("BroadcastHashJoin") == 6
    assert "SortMergeJoin" not in p


def test_fixed_dimensions_are_broadcast(spark, root):
    p = plan(R.race_results(spark, root))
    assert p.count("BroadcastHashJoin") >= 3


def test_no_python_in_redaction_or_standings(spark, root):
    legacy = C.legacy_records(read_raw(spark, root, "complaint_attrs"), C.codes(spark, root))
    for df in (jobs.complaint_redact(spark, root), jobs.driver_standings(spark, root), legacy):
        p = plan(df)
        assert "ArrowEvalPython" not in p and "BatchEvalPython" not in p


def test_latest_per_key_reduces_before_the_shuffle(spark, root):
    p = plan(jobs.latest_note_per_type(spark, root))
    assert "partial_max" in p


def test_reports_read_only_the_columns_they_use(spark, root):
    def read(df) -> set[str]:
        found = re.findall(r"FileScan parquet \[(resultId[^\]]*)\]", plan(df))
        return {column.split("#")[0] for columns in found for column in columns.split(",")}

    # ids, and what decides which of two rows of one result counts
    deciding = {"resultId", "raceId", "driverId", "constructorId", "file_date", "positionOrder", "points", "position"}
    assert read(jobs.driver_standings(spark, root)) == deciding
    assert read(jobs.team_podium_pivot(spark, root)) == deciding


def test_trends_read_results_once(spark, root):
    for job in (jobs.dominant_driver_trend, jobs.dominant_team_trend):
        assert len(re.findall(r"FileScan parquet \[resultId", plan(job(spark, root)))) == 1


def test_code_table_is_shipped_once_for_all_coded_columns(spark, root):
    df = jobs.complaint_decode(spark, root)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("ReusedExchange") == 5
