"""Jobs whose result is not a fixed table, checked by laws, round trips or brute force."""

from __future__ import annotations

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakestrata import jobs
from lakestrata.sources.raw import read_raw

from lakestrata.sources.files import read_snapshot, snapshot_export

from .conftest import spark_rows


def test_snapshot_export_round_trips(spark, root):
    out = jobs.results_snapshot_export(spark, root).collect()[0]
    raw = read_raw(spark, root, "results")
    assert out.row_count == raw.count() and out.path.endswith("results_20261201000000")
    assert spark_rows(read_snapshot(spark, out.path, raw.schema)) == spark_rows(raw)
    assert spark_rows(spark.read.schema(raw.schema).csv(out.path, header=True)) == spark_rows(raw)


def test_snapshot_keeps_every_text(spark):
    # made-up texts that plain CSV settings would change
    texts = [" outer spaces ", "", None, 'a "quoted" word', "two\nlines", "comma, and \\ backslash", "\\N", "NULL"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id INT, note STRING")
    folder = f"{spark.sparkContext.getCheckpointDir()}/tests/csv-{uuid.uuid4().hex[:8]}"
    out = snapshot_export(spark, df, folder, "notes", "2026-12-01 00:00:00").collect()[0]
    assert [r.note for r in read_snapshot(spark, out.path, df.schema).orderBy("id").collect()] == texts


def test_random_split_is_complete_disjoint_balanced_and_repeatable(spark, root):
    a = jobs.complaint_random_split(spark, root)
    b = jobs.complaint_random_split(spark, root)
    rows = {r.complaint_id: r.part for r in a.collect()}
    assert len(rows) == read_raw(spark, root, "complaints").count()
    assert set(rows.values()) <= {0, 1, 2}
    counts = [list(rows.values()).count(p) for p in range(3)]
    assert min(counts) > 0.25 * len(rows)
    assert rows == {r.complaint_id: r.part for r in b.repartition(3).collect()}


def test_note_numbers_match_brute_force(spark, root):
    got = {(r.complaint_id, r.seq_no, r.created_at) for r in jobs.note_sequence_numbers(spark, root).collect()}
    notes = read_raw(spark, root, "complaint_notes")
    w = Window.partitionBy("complaint_id").orderBy("created_at")
    want = {(r.complaint_id, r.s, r.created_at) for r in notes.select("complaint_id", "created_at", F.row_number().over(w).alias("s")).collect()}
    assert got == want and len(got) == notes.count()


def test_text_scrub_equals_the_cleaner_applied_in_python(spark, root):
    got = {r.complaint_id: (r.description, r.resolution) for r in jobs.complaint_text_scrub(spark, root).collect()}
    raw = read_raw(spark, root, "complaints").select("complaint_id", "description", "resolution").collect()
    for r in raw:
        want = tuple(None if v is None else jobs.collapse_spaces(v) for v in (r.description, r.resolution))
        assert got[r.complaint_id] == want


def test_nested_records_flatten_back_to_current_results(spark, root):
    nested = jobs.race_nested_results(spark, root)
    assert nested.count() == read_raw(spark, root, "races").count()
    for r in nested.where(F.col("entries").isNotNull()).limit(20).collect():
        orders = [(e.position_order, e.driver_id) for e in r.entries]
        assert orders == sorted(orders)
        assert r.driver_ids == [e.driver_id for e in r.entries]
        assert set(r.points_by_driver) == {str(d) for d in r.driver_ids}
    flat = jobs.flatten_race_entries(spark, root)
    assert flat.where(F.col("entries_driver_id").isNotNull()).count() == nested.select(F.sum(F.size("entries"))).collect()[0][0]
