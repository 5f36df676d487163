"""Drop-by-drop merging into stored tables equals the one-pass replay used by the jobs."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakestrata.plans import racing as R
from lakestrata.sources.raw import drop_dates

from .conftest import data_dir, spark_rows


def _fresh(spark, name):
    base = spark.sparkContext.getCheckpointDir()
    return f"{base}/tests/{name}-{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("entity", ["results", "pit_stops", "lap_times", "qualifying"])
def test_incremental_ingest_equals_replay(spark, entity):
    root = data_dir("sf0.001")
    warehouse = _fresh(spark, entity)
    for d in drop_dates(spark, root):
        R.ingest_drop(spark, root, entity, d, warehouse, run_ts="2026-12-01 00:00:00")
    stored = R.read_processed(spark, warehouse, entity)
    closed = R.processed_fact(spark, root, entity, None, run_ts="2026-12-01 00:00:00")
    assert spark_rows(stored.select(*closed.columns)) == spark_rows(closed)


def test_rerunning_a_drop_changes_nothing(spark):
    root = data_dir("sf0.001")
    warehouse = _fresh(spark, "results")
    dates = drop_dates(spark, root)
    for d in dates:
        R.ingest_drop(spark, root, "results", d, warehouse, run_ts="2026-12-01 00:00:00")
    before = spark_rows(R.read_processed(spark, warehouse, "results"))
    R.ingest_drop(spark, root, "results", dates[-1], warehouse, run_ts="2026-12-01 00:00:00")
    assert spark_rows(R.read_processed(spark, warehouse, "results")) == before


def test_weekly_merge_rewrites_only_touched_buckets(spark):
    root = data_dir("sf0.01")
    warehouse = _fresh(spark, "laps")
    dates = drop_dates(spark, root)
    for d in dates[:-1]:
        R.ingest_drop(spark, root, "lap_times", d, warehouse)
    path = f"{warehouse}/lap_times"
    files_before = set(spark.read.parquet(path).inputFiles())
    R.ingest_drop(spark, root, "lap_times", dates[-1], warehouse)
    files_after = set(spark.read.parquet(path).inputFiles())
    touched = R.drop_batch(spark, root, "lap_times", dates[-1]).select(
        F.pmod(F.xxhash64("race_id"), F.lit(R.RACE_BUCKETS)).alias("b")).distinct().count()
    kept = files_before & files_after
    assert kept and len({f.split(R.BUCKET_COL + "=")[1].split("/")[0] for f in files_before - kept}) == touched


def test_replay_up_to_a_drop_matches_its_prefix(spark):
    root = data_dir("sf0.01")
    dates = drop_dates(spark, root)
    mid = dates[len(dates) // 2]
    upto = R.processed_fact(spark, root, "results", mid, run_ts="2026-12-01 00:00:00")
    assert upto.where(F.col("file_date") > F.lit(mid).cast("date")).count() == 0
    assert upto.count() <= R.processed_fact(spark, root, "results", None).count()


def test_conflicting_repeats_in_one_drop_fail(spark):
    rows = [(1, 1, 1, 5, "1:00.000", 60000, "2026-03-01"), (1, 1, 1, 6, "1:00.000", 60000, "2026-03-01")]
    df = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, position int, time string, milliseconds int, file_date string")
    df = df.withColumn("file_date", F.col("file_date").cast("date"))
    from lakestrata.operators.replay import replay_upserts

    with pytest.raises(Exception, match="conflicting rows"):
        replay_upserts(df, ["race_id", "driver_id", "lap"]).collect()


def test_exact_repeats_count_once(spark):
    rows = [(1, 1, 1, 5, "2026-03-01"), (1, 1, 1, 5, "2026-03-01"), (1, 1, 1, 7, "2026-03-08")]
    df = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, position int, file_date string")
    df = df.withColumn("file_date", F.col("file_date").cast("date"))
    from lakestrata.operators.replay import replay_upserts

    out = replay_upserts(df, ["race_id", "driver_id", "lap"]).collect()
    assert len(out) == 1 and out[0].position == 7


def test_standings_of_touched_seasons_merge_to_full_recompute(spark):
    root = data_dir("sf0.01")
    dates = drop_dates(spark, root)
    full = R.driver_standings_from(R.race_results(spark, root, None, "2026-12-01 00:00:00"))
    standings = None
    for d in dates:
        rr = R.race_results(spark, root, d, "2026-12-01 00:00:00")
        standings = R.update_standings(standings, rr, d, R.driver_standings_from, ["race_year", "driver_id"])
        standings = spark.createDataFrame(standings.collect(), standings.schema)
    assert spark_rows(standings.select(*full.columns)) == spark_rows(full)


def test_race_results_drop_by_drop_equals_closed_form(spark):
    root = data_dir("sf0.001")
    closed = R.race_results(spark, root, None, "2026-12-01 00:00:00")
    state = None
    for d in drop_dates(spark, root):
        upto = R.race_results(spark, root, d, "2026-12-01 00:00:00")
        batch = upto.where(F.col("file_date") == F.lit(d).cast("date"))
        if state is None:
            state = batch
        else:
            from lakestrata.operators.merge import merge_upsert

            state = merge_upsert(state, batch, ["race_id", "driver_id"])
        state = spark.createDataFrame(state.collect(), state.schema)
    assert spark_rows(state) == spark_rows(closed)


def test_weekly_presentation_steps_equal_the_closed_form(spark):
    root = data_dir("sf0.001")
    ts = "2026-12-01 00:00:00"
    processed = R.processed_fact(spark, root, "results", None, run_ts=ts)
    per_drop = R._per_drop_results(spark, root, None).withColumn("data_source", F.lit("feed"))
    target = R.VersionedTable(spark, _fresh(spark, "presentation"))
    calc = None
    for d in drop_dates(spark, root):
        rows_of_drop = per_drop.where(F.col("file_date") == F.lit(d).cast("date"))
        R.race_results_step(spark, root, rows_of_drop, d, target, ts)
        batch = R.score_results(spark, root, rows_of_drop).drop("file_date")
        calc = R.calculated_merge_step(calc, batch, ts)
        calc = spark.createDataFrame(calc.collect(), calc.schema)
    assert spark_rows(target.read()) == spark_rows(R.race_results(spark, root, None, ts))
    assert spark_rows(calc) == spark_rows(R.calculated_race_results(spark, root, None, ts))
    assert processed.count() >= target.read().count()


def test_rerunning_a_whole_drop_leaves_every_table_as_one_run(spark):
    from lakestrata import jobs

    root = data_dir("sf0.001")
    warehouse = _fresh(spark, "drop_rerun")
    d = drop_dates(spark, root)[-1]
    report = jobs.ingest_file_drop(spark, root, d, warehouse).collect()
    assert [r.status for r in report] == ["Success"] * 8
    entities = [r.entity for r in report]
    before = {e: spark_rows(R.read_processed(spark, warehouse, e).drop("ingestion_date")) for e in entities}
    jobs.ingest_file_drop(spark, root, d, warehouse).collect()
    after = {e: spark_rows(R.read_processed(spark, warehouse, e).drop("ingestion_date")) for e in entities}
    assert before == after


@pytest.mark.parametrize("entity", ["results", "pit_stops", "qualifying"])
def test_weekly_merge_keeps_one_row_per_key(spark, tmp_path, entity):
    """Drops that hold a merge key twice (two entrants under one result id) still give one row for it."""
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/{entity}.parquet")
    if entity == "results":
        twice = raw.where("resultId % 50 = 0").withColumn("driverId", F.col("driverId") + 100000)
        raw = raw.union(twice)
    root, warehouse = str(tmp_path / "raw"), _fresh(spark, entity)
    raw.write.parquet(f"{root}/{entity}.parquet")
    for d in [r[0] for r in raw.select(F.col("file_date").cast("string")).distinct().orderBy("file_date").collect()]:
        R.ingest_drop(spark, root, entity, d, warehouse, run_ts="2026-12-01 00:00:00")
    stored = R.read_processed(spark, warehouse, entity)
    closed = R.processed_fact(spark, root, entity, None, run_ts="2026-12-01 00:00:00")
    assert stored.count() == stored.select(*R.FACT_SPECS[entity].keys).distinct().count()
    assert spark_rows(stored.select(*closed.columns)) == spark_rows(closed)
