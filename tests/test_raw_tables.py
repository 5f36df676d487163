"""Delivered files as SQL tables, and the timing board kept from a stream, on rows made up for the tests."""

from __future__ import annotations

from lakestrata.operators.layout import BucketedTable
from lakestrata.session import run_folder
from lakestrata.sources import raw_tables as RT
from lakestrata.sources.files import SNAPSHOT_CSV
from lakestrata.sources.tables import list_files
from lakestrata.streaming.files import LAP_CSV_SCHEMA, live_timing_board


def test_tables_hold_the_rows_of_their_files_and_leave_them_when_dropped(spark):
    base = run_folder(spark, "raw_tables")
    rows = [(1, 'say "hi", twice\nplease'), (2, ""), (3, None), (3, None), (4, " x ")]
    df = spark.createDataFrame(rows, "id INT, text STRING")
    df.write.options(**SNAPSHOT_CSV).csv(f"{base}/csv")
    df.write.json(f"{base}/json")
    sets = {"quoted": RT.FileSet(f"{base}/csv", "id INT, text STRING", *RT.CSV_WITH_HEADER), "lines": RT.FileSet(f"{base}/json", "id INT, text STRING", *RT.JSON_LINES)}
    for _ in range(2):
        got = RT.set_up_raw_layer(spark, "raw_layer_test", f"{base}/database", sets).collect()
        assert sorted(tuple(r) for r in got) == [("lines", 5, 5, 4, 2), ("quoted", 5, 5, 4, 2)]
    assert sorted(map(tuple, spark.table("raw_layer_test.quoted").collect()), key=str) == sorted(rows, key=str)
    spark.sql("DROP TABLE raw_layer_test.quoted")
    assert spark.read.text(f"{base}/csv").count() > 0


def test_late_and_repeated_laps_never_set_the_board_back(spark):
    work = run_folder(spark, "board")
    board = BucketedTable(spark, f"{work}/board", key="race_id", buckets=2)
    deliveries = [[(1, 1, 2, 5, "", 90), (1, 1, 2, 4, "", 95)], [(1, 1, 1, 9, "", 80), (1, 1, 2, 5, "", 90)], [(1, 2, 1, 1, "", 70)]]
    expected = [[(1, 1, 1, 2, 4, 90)], [(1, 1, 2, 2, 4, 80)], [(1, 1, 2, 2, 4, 80), (1, 2, 1, 1, 1, 70)]]
    for n, (rows, after) in enumerate(zip(deliveries, expected)):
        spark.createDataFrame(rows, LAP_CSV_SCHEMA).coalesce(1).write.csv(f"{work}/landing/{n}")
        got = live_timing_board(spark, f"{work}/landing/*", board, f"{work}/checkpoint")
        assert sorted(tuple(r) for r in got.collect()) == after


def test_a_new_file_leaves_the_stored_board_as_it_is(spark):
    work = run_folder(spark, "board_files")
    board = BucketedTable(spark, f"{work}/board", key="race_id", buckets=1)
    stored: set[str] = set()
    for n in range(3):
        spark.createDataFrame([(n, 1, 1, 1, "", 90), (0, 1, n, 2, "", 80 + n)], LAP_CSV_SCHEMA).coalesce(1).write.csv(f"{work}/landing/{n}")
        got = live_timing_board(spark, f"{work}/landing/*", board, f"{work}/checkpoint")
        files = set(list_files(spark, board.root, ".parquet"))
        assert stored < files
        stored = files
    assert sorted(tuple(r) for r in got.collect()) == [(0, 1, 3, 2, 2, 80), (1, 1, 1, 1, 1, 90), (2, 1, 1, 1, 1, 90)]
