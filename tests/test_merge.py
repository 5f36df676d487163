"""Merges, conditional changes and type 2 history on small invented rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import merge as M

SCHEMA = "id long, status long, note string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: (r[0] is None, r[0] or 0, str(r)))


def test_upsert_replaces_inserts_keeps(spark):
    t = spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (None, 0, "n")], SCHEMA)
    s = spark.createDataFrame([(2, 21, None), (3, 30, "c"), (None, 1, "m")], SCHEMA)
    out = rows(M.merge_upsert(t, s, ["id"]))
    # A batch NULL overwrites, a NULL key never matches (both NULL-key rows stay).
    assert out == [(1, 10, "a"), (2, 21, None), (3, 30, "c"), (None, 0, "n"), (None, 1, "m")]


def test_upsert_replay_changes_nothing(spark):
    t = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], SCHEMA)
    s = spark.createDataFrame([(2, 21, "x"), (3, 30, "c")], SCHEMA)
    once = M.merge_upsert(t, s, ["id"])
    assert rows(M.merge_upsert(once, s, ["id"])) == rows(once)


def test_ambiguous_batch_raises(spark):
    t = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    s = spark.createDataFrame([(1, 11, "x"), (1, 12, "y")], SCHEMA)
    with pytest.raises(ValueError, match="several batch rows"):
        M.merge_upsert(t, s, ["id"])


def test_key_list_text_is_trimmed():
    assert M.parse_keys(" id , other ") == ["id", "other"]


def test_preserve_keeps_first_load_time(spark):
    t = spark.createDataFrame([(1, 10, "2026-01-01", "2026-01-01")], "id long, status long, loaded_at string, updated_at string")
    t = t.select("id", "status", F.to_timestamp("loaded_at").alias("loaded_at"), F.to_timestamp("updated_at").alias("updated_at"))
    s = spark.createDataFrame([(1, 11), (2, 20)], "id long, status long")
    out = {r.id: r for r in M.merge_preserve(t, s, ["id"], F.to_timestamp(F.lit("2026-02-01"))).collect()}
    assert str(out[1].loaded_at).startswith("2026-01-01") and str(out[1].updated_at).startswith("2026-02-01")
    assert str(out[2].loaded_at).startswith("2026-02-01")


def test_assign_leaves_unlisted_insert_columns_null(spark):
    t = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    s = spark.createDataFrame([(1, 11, "x"), (2, 20, "y")], SCHEMA)
    out = M.merge_assign(t, s, ["id"], {"status": M.S("status")}, {"id": M.S("id"), "status": M.S("status")})
    assert rows(out) == [(1, 11, "a"), (2, 20, None)]


def test_update_and_delete_leave_unknown_conditions_alone(spark):
    df = spark.createDataFrame([(1, 10, "a"), (2, None, "b"), (3, 30, "c")], SCHEMA)
    up = M.update_where(df, F.col("status") >= 20, {"note": F.lit("big")})
    assert rows(up) == [(1, 10, "a"), (2, None, "b"), (3, 30, "big")]
    assert rows(M.delete_where(df, F.col("status") >= 20)) == [(1, 10, "a"), (2, None, "b")]


def test_changed_rows_compare_nulls_safely(spark):
    t = spark.createDataFrame([(1, None, "a"), (2, 20, None), (3, 30, "c")], SCHEMA)
    s = spark.createDataFrame([(1, None, "a"), (2, 20, "x"), (3, 30, "c"), (4, 1, None)], SCHEMA)
    out = {r.id: r.change for r in M.changed_rows(t, s, ["id"], ["status", "note"]).collect()}
    assert out == {2: "changed", 4: "new"}


def test_scd2_one_active_row_per_key_and_replay_is_harmless(spark):
    t = M.scd2_start(spark.createDataFrame([(1, 10, "a"), (2, 20, "b"), (3, 30, "c")], SCHEMA), F.to_timestamp(F.lit("2026-01-01")))
    s = spark.createDataFrame([(1, 10, "a"), (2, 21, "b"), (4, 40, "d")], SCHEMA)
    at = F.to_timestamp(F.lit("2026-02-01"))
    once = M.scd2_apply(t, s, ["id"], ["status", "note"], at)
    # Unchanged, changed (closed and reopened), absent and new: 3 rows become 5, with 4 active.
    assert once.count() == 5
    assert once.where("active_status = 'Y'").count() == 4
    assert once.where("active_status = 'Y'").groupBy("id").count().where("count > 1").count() == 0
    closed = once.where("id = 2 AND active_status = 'N'").collect()[0]
    opened = once.where("id = 2 AND active_status = 'Y'").collect()[0]
    assert closed.end_date == opened.start_date
    twice = M.scd2_apply(once, s, ["id"], ["status", "note"], F.to_timestamp(F.lit("2026-03-01")))
    assert twice.count() == 5


def test_insert_only_never_modifies_existing(spark):
    t = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    s = spark.createDataFrame([(1, 99, "z"), (2, 20, "b")], SCHEMA)
    assert rows(M.merge_insert_only(t, s, ["id"])) == [(1, 10, "a"), (2, 20, "b")]


def test_merge_metrics_counts_matches_as_updates(spark):
    t = spark.createDataFrame([(1, 10, "a")], SCHEMA)
    s = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], SCHEMA)
    m = M.merge_metrics(M.merge_actions(t, s, ["id"])).collect()[0]
    assert (m.rows_inserted, m.rows_updated, m.rows_deleted) == (1, 1, 0)
