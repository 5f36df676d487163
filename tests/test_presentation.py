"""Stored presentation tables: refreshed drop by drop they equal tables built at once."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakestrata import jobs
from lakestrata.plans import presentation, racing
from lakestrata.session import checkpoint_root
from lakestrata.sources.raw import SCHEMAS, drop_dates

from .conftest import spark_rows

TIMES = ("created_date", "updated_date")


def _rows(df):
    return spark_rows(df.drop(*TIMES))


def test_drop_by_drop_equals_all_at_once(spark, root):
    warehouse = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    dates = drop_dates(spark, root, ["results"])
    tables = presentation.open_tables(spark, root, warehouse, dates[-3], jobs.RUN_TS, rows_per_range=3)
    counts = {name: t.read().count() for name, t in tables.items()}
    for date in [*dates[-2:], dates[-1]]:
        report = {r.table_name: r for r in presentation.weekly_refresh(spark, root, date, tables, jobs.RUN_TS).collect()}
        assert all(r.row_count == counts[name] + r.rows_inserted and r.rows_merged == r.rows_inserted + r.rows_updated for name, r in report.items())
        counts = {name: r.row_count for name, r in report.items()}
    assert not any(r.rows_inserted for r in report.values())  # the newest drop came twice
    whole = presentation._states(spark, root, dates[-1], jobs.RUN_TS)
    for name, table in tables.items():
        assert _rows(table.read()) == _rows(whole[name]) and counts[name]


def test_the_first_failure_is_raised_and_later_tables_stay(spark, root, monkeypatch):
    warehouse = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    monkeypatch.setattr(racing, "recompute_seasons", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        presentation.refresh_newest(spark, root, warehouse, run_ts=jobs.RUN_TS)
    newest = F.col("file_date") == drop_dates(spark, root, ["results"])[-1]
    assert not spark.read.parquet(f"{warehouse}/race_results").where(newest).isEmpty()
    assert spark.read.parquet(f"{warehouse}/calculated_race_results").where("updated_date > created_date").isEmpty()


def test_standings_use_the_rows_of_the_race_results(spark, tmp_path, root):
    # one drop holds each result twice: made-up rows that differ in grid, and in points the other way round
    import shutil

    for t in ("races", "circuits", "drivers", "constructors"):
        shutil.copy(f"{root}/{t}.parquet", tmp_path / f"{t}.parquet")
    first = spark.read.schema(SCHEMAS["results"]).parquet(f"{root}/results.parquet").where("position = 1")
    one = first.withColumns({"grid": F.lit(1), "points": F.lit(25.0).cast("float")})
    other = first.withColumns({"grid": F.lit(2), "points": F.lit(10.0).cast("float")})
    one.union(other).write.parquet(str(tmp_path / "results.parquet"))
    results = racing.race_results(spark, str(tmp_path))
    assert {r.points for r in results.select("points").distinct().collect()} == {10.0}
    want = spark_rows(racing.driver_standings_from(results).select("race_year", "driver_id", "total_points", "wins", "rank"))
    assert spark_rows(racing.driver_standings(spark, str(tmp_path)).select("race_year", "driver_id", "total_points", "wins", "rank")) == want
