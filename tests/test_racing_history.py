"""Race gaps, decided titles, spells and key checks on small tables made up for the tests."""

from __future__ import annotations

from datetime import date

from lakestrata.operators.profile import orphan_keys, partition_skew
from lakestrata.plans import racing_history as H

ENTRY = "race_id BIGINT, race_year INT, date DATE, round INT, driver_id BIGINT, constructor_id BIGINT, position_order INT, points FLOAT"


def _races(spark, year, n):
    return spark.createDataFrame([(i, year, date(year, 1, i), i) for i in range(1, n + 1)], "raceId BIGINT, year INT, date DATE, round INT")


def _entry(year, race, driver, points, team=1, place=1):
    return (race, year, date(year, 1, race), race, driver, team, place, float(points))


def test_a_missing_lap_ends_a_drivers_race_time(spark):
    laps = [(1, 1, 1, 100), (1, 1, 2, 100), (1, 1, 3, 100), (1, 2, 1, 90), (1, 2, 3, 90), (1, 3, 1, 100)]
    df = spark.createDataFrame([(*r, date(2024, 1, 1)) for r in laps], "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT, file_date DATE")
    got = {(r.driver_id, r.lap): (r.total_ms, r.place, r.gap_to_leader_ms, r.gap_ahead_ms) for r in H.race_gaps(df).collect()}
    assert got == {
        (2, 1): (90, 1, 0, None), (1, 1): (100, 2, 10, 10), (3, 1): (100, 2, 10, 10),
        (1, 2): (200, 1, 0, None), (1, 3): (300, 1, 0, None),
    }


def test_title_is_decided_only_when_the_lead_exceeds_what_is_left(spark):
    rows = [_entry(2005, 1, 1, 10), _entry(2005, 1, 2, 0), _entry(2005, 2, 1, 10), _entry(2005, 2, 2, 0.5), _entry(2005, 3, 2, 10)]
    got = H.title_deciders(spark.createDataFrame(rows, ENTRY), _races(spark, 2005, 3)).collect()
    # after race 2 the lead is 19.5, with 10 points to be won
    assert [tuple(r) for r in got] == [(2005, 1, 2, 1, 19.5)]


def test_level_or_unfinished_seasons_have_no_decider(spark):
    level = spark.createDataFrame([_entry(2012, 1, 1, 25), _entry(2012, 2, 2, 25)], ENTRY)
    assert [tuple(r) for r in H.title_deciders(level, _races(spark, 2012, 2)).collect()] == [(2012, None, None, None, None)]
    # 25 ahead with one race left is still within reach
    early = spark.createDataFrame([_entry(2012, 1, 1, 25)], ENTRY)
    assert [tuple(r) for r in H.title_deciders(early, _races(spark, 2012, 2)).collect()] == [(2012, None, None, None, None)]


def test_coming_back_to_a_team_starts_a_new_spell(spark):
    rows = [_entry(2020, n, 7, 1, team, place) for n, team, place in ((1, 1, 5), (3, 1, 4), (4, 2, 2), (5, 1, 3))]
    got = H.driver_team_spells(spark.createDataFrame(rows, ENTRY)).orderBy("first_date").collect()
    assert [(r.first_race_id, r.constructor_id, r.races, r.best_finish, r.career_best) for r in got] == [(1, 1, 2, 4, 2), (4, 2, 1, 2, 2), (5, 1, 1, 3, 2)]


def test_repeats_lose_no_figures_and_keep_disagreements(spark):
    rows = [(1, 1, 1, 5.0, 3, None, None, None), (1, 1, 1, 5.0, None, 50, None, 200.5), (1, 1, 2, 5.0, None, None, 7, None), (2, 1, 1, 0.0, 1, 1, 1, 1.0), (2, 1, 1, -0.0, 1, 1, 1, 1.0)]
    df = spark.createDataFrame(rows, "raceId BIGINT, driverId BIGINT, constructorId BIGINT, points FLOAT, grid INT, laps INT, milliseconds INT, fastestLapSpeed FLOAT")
    got = sorted(tuple(r) for r in H.results_repeats_merged(df).collect())
    assert got == [(1, 1, 1, 5.0, 3, 50, 7, 200.5), (1, 1, 2, 5.0, 3, 50, 7, 200.5), (2, 1, 1, 0.0, 1, 1, 1, 1.0)]


def test_rows_with_null_keys_are_orphans(spark):
    child = spark.createDataFrame([(1,), (1,), (3,), (None,), (None,)], "k INT")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k INT")
    got = orphan_keys({"child": child, "parent": parent}, [("child", ["k"], "parent")]).collect()
    assert [tuple(r) for r in got] == [("child", "k", "parent", 5, 3, 2, 1)]


def test_null_is_a_partition_and_comes_first_among_equals(spark):
    counts = spark.createDataFrame([("a", None, 2), ("a", 1, 2), ("a", 2, 2), ("b", 5, 9), ("b", 4, 1)], "candidate STRING, value BIGINT, rows BIGINT")
    assert sorted(tuple(r) for r in partition_skew(counts).collect()) == [("a", 3, 2, None, 1.0), ("b", 2, 9, "5", 1.8)]


def test_equalling_a_lap_record_does_not_set_one(spark):
    races = spark.createDataFrame([(i, 9, date(2020 + i, 1, 1), 1) for i in range(1, 5)], "raceId BIGINT, circuitId BIGINT, date DATE, round INT")
    laps = spark.createDataFrame([(1, 5, 3, 90), (1, 4, 3, 90), (1, 4, 7, 90), (2, 5, 1, 90), (4, 5, 2, 80), (99, 5, 1, 10)], "raceId BIGINT, driverId BIGINT, lap INT, milliseconds INT")
    got = sorted(tuple(r) for r in H.lap_records(laps, races).collect())
    assert got == [(9, 1, date(2021, 1, 1), 4, 3, 90, None, date(2024, 1, 1)), (9, 4, date(2024, 1, 1), 5, 2, 80, 90, None)]
