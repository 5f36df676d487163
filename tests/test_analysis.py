"""Analyses that SQL cannot state, or that must not depend on how their input comes."""

from __future__ import annotations

import random
import statistics
import uuid
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from lakestrata import jobs
from lakestrata.operators.median import grouped_median
from lakestrata.plans import note_history, racing_analysis
from lakestrata.session import checkpoint_root
from lakestrata.sources.files import delivery_lines
from lakestrata.sources.raw import RACING_SCHEMAS, read_raw

from .conftest import spark_rows


def _folder(spark) -> str:
    return f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"


def _solved(entries: list[tuple[int, int, int | None]]) -> dict[int, float]:
    """Scores of (race, driver, place) by a linear solver over all votes."""
    drivers = sorted({d for _, d, _ in entries})
    at = {d: i for i, d in enumerate(drivers)}
    votes = np.zeros((len(drivers), len(drivers)))
    for race, d, place in entries:
        for other, e, ahead in entries:
            if race == other and place is not None and ahead is not None and ahead < place:
                votes[at[e], at[d]] += 1
    cast = votes.sum(axis=0)
    passed = np.where(cast > 0, votes / np.maximum(cast, 1), 1 / len(drivers))
    scores = np.linalg.solve(np.eye(len(drivers)) - 0.85 * passed, np.full(len(drivers), 0.15 / len(drivers)))
    return dict(zip(drivers, scores))


def test_driver_strength_equals_a_solver(spark):
    # made-up races of two eras that share one driver, a tie, a driver without a place, and one who races alone
    rng = random.Random(5)
    entries = [(race, d, place) for race in range(12) for place, d in enumerate(rng.sample(range(8) if race < 6 else range(7, 15), 6), 1)]
    entries += [(20, 1, 1), (20, 2, 1), (20, 3, 2), (21, 99, 1), (22, 98, None), (22, 4, 1)]
    rows = spark.createDataFrame([(r, d, p, 2000 + r) for r, d, p in entries], "race_id long, driver_id long, position_order int, race_year int")
    found = {r.driver_id: r for r in racing_analysis.driver_strength(spark, rows).collect()}
    want = _solved(entries)
    assert found.keys() == want.keys()
    assert all(abs(found[d].score / s - 1) < 1e-3 for d, s in want.items()) and abs(sum(r.score for r in found.values()) - 1) < 1e-6
    assert (found[7].first_year, found[7].last_year, found[7].races) == (min(2000 + r for r, d, _ in entries if d == 7), max(2000 + r for r, d, _ in entries if d == 7), sum(d == 7 for _, d, _ in entries))
    assert racing_analysis.driver_strength(spark, rows.limit(0)).count() == 0


def test_median_of_groups(spark):
    rng = random.Random(2)
    rows = [(k or None, rng.choice([None, rng.randint(-50, 50), 7])) for k in range(12) for _ in range(rng.randint(1, 40))] + [(77, None)]
    found = {r.k: r.median for r in grouped_median(spark.createDataFrame(rows, "k int, v long"), ["k"], "v", 10).collect()}
    groups = {k: [v for g, v in rows if g == k and v is not None] for k in {k for k, _ in rows}}
    assert found == {k: statistics.median(v) for k, v in groups.items() if v}


def test_note_history_load_by_load_equals_all_at_once(spark, small_root):
    versions = read_raw(spark, small_root, "complaint_note_versions")
    loads = [r[0].isoformat() for r in versions.select("load_date").distinct().orderBy("load_date").collect()]
    early = versions.where(F.col("load_date") <= F.lit(loads[-4]).cast("date"))
    tables = note_history.NoteHistory.open(spark, _folder(spark), versions, rows_per_range=100)
    tables.fill(early)
    for load in [*loads[-3:], loads[-1]]:  # the newest load comes twice
        tables.apply(versions, load)
    assert spark_rows(tables.history.read()) == spark_rows(note_history.full_history(versions))


def test_late_and_equal_versions_open_no_period(spark):
    day = [date(2026, 3, d) for d in (1, 8, 15, 22)]
    note = lambda version, text, edited, load: (version, 1, 5, "customer", text, date(2026, 1, 1), edited, load)
    rows = [note(1, "first", None, day[0]), note(3, "third", date(2026, 2, 9), day[1]), note(2, "second", date(2026, 2, 2), day[2]), note(4, "third", date(2026, 2, 9), day[3])]
    schema = "version_id long, note_id long, complaint_id long, note_type string, note_text string, created_at date, edited_at date, load_date date"
    versions = spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("created_at", "edited_at")})
    found = sorted((r.start_date, r.end_date, r.active_status, r.summary.split("\n")[3]) for r in note_history.full_history(versions).collect())
    assert found == [(day[0], day[1], "N", "first"), (day[1], date(9999, 12, 31), "Y", "third")]


def test_every_complaint_is_complete_or_set_aside(spark, root):
    work = _folder(spark)
    complete = {r.complaint_id for r in jobs.complaint_complete_records(spark, root, work).collect()}
    aside = {r.complaint_id: r.missing for r in spark.read.parquet(f"{work}/incomplete").collect()}
    rows = jobs.C.complaints(spark, root).collect()
    assert complete | aside.keys() == {r.complaint_id for r in rows} and not complete & aside.keys()
    required = ("status_id", "product_code", "failure_code", "region_code", "reportable", "description")
    assert all(aside.get(r.complaint_id, "") == ",".join(c for c in required if r[c] is None) for r in rows)


def test_lines_do_not_depend_on_files(spark):
    lines = [f"{i},{i % 3},{i}" + ("" if i % 5 == 0 else ",1.0,2") for i in range(40)] * 2
    reports = []
    for files in (1, 7):
        path = _folder(spark)
        for k in range(files):
            part = spark.createDataFrame([("a,b,c,d,e",), *[(x,) for x in lines[k::files]]], "value string").coalesce(1)
            part.write.text(f"{path}/file_date=2026-03-01/{k}")
        reports.append([tuple(r) for r in delivery_lines(spark, path, 5, "a,b,c,d,e").collect()])
    assert reports[0] == reports[1] == [(date(2026, 3, 1), 80, 16, 40, 3)]


def test_more_laps_are_split_into_stints_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(racing_analysis, "STINT_ROWS_PER_TASK", 10)
    rows = [(race, 1, lap, 1, "", 90_000, date(2026, 3, 1)) for race in range(100) for lap in range(1, 11)]
    laps = spark.createDataFrame(rows, RACING_SCHEMAS["lap_times"])
    stops = spark.createDataFrame([(7, 1, 4)], "raceId long, driverId long, lap int")
    got = racing_analysis.stint_pace(laps, stops)
    assert got.rdd.getNumPartitions() == 100
    assert got.count() == 101
