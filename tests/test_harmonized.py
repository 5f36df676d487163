"""The shared complaint table: loads in any order, repeated loads, failures, and what a small batch rewrites."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from lakestrata.operators.layout import RangedTable
from lakestrata.plans import harmonized
from lakestrata.plans.control import RunLog
from lakestrata.session import checkpoint_root
from lakestrata.sources.tables import VersionedTable, list_files

from .conftest import spark_rows


def _tables(spark, root, rows_per_range=1_000_000):
    work = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    log = RunLog(spark, VersionedTable(spark, f"{work}/log"))
    return harmonized.open_table(spark, root, f"{work}/complaints", rows_per_range), log


def test_loads_in_any_order_give_the_same_table(spark, small_root):
    states = []
    for order in (["coded", "notes", "legacy"], ["legacy", "notes", "coded"], ["notes", "coded", "legacy"]):
        table, log = _tables(spark, small_root, 50)
        for name in order:
            harmonized.run_load(spark, small_root, name, table, log, "run-1", "2026-12-01 00:00:00")
        assert {r.status for r in log.read().collect()} == {"Completed"}
        states.append(spark_rows(table.read()))
    assert states[0] == states[1] == states[2] and sum(states[0].values()) > 0


def test_a_repeated_load_adds_no_rows_and_keeps_what_others_own(spark, small_root):
    table, log = _tables(spark, small_root)
    for name in harmonized.LOADS:
        harmonized.run_load(spark, small_root, name, table, log, "run-1", "2026-12-01 00:00:00")
    before = table.read().toPandas().set_index(["record_id", "source_id"]).sort_index()
    harmonized.run_load(spark, small_root, "coded", table, log, "run-2", "2026-12-08 00:00:00")
    after = table.read().toPandas().set_index(["record_id", "source_id"]).sort_index()
    assert after.drop(columns=["run_id", "updated_at"]).equals(before.drop(columns=["run_id", "updated_at"]))
    changed = after["run_id"] == "run-2"
    assert set(after[changed].index.get_level_values("source_id")) == {1} and changed.sum() == (before.index.get_level_values("source_id") == 1).sum()


def test_a_failing_load_is_logged_and_raised(spark, small_root, monkeypatch):
    table, log = _tables(spark, small_root)
    twice = lambda *a: harmonized.coded_rows(*a).union(harmonized.coded_rows(*a))
    monkeypatch.setitem(harmonized.LOADS, "coded", ("complaints", twice))
    with pytest.raises(Exception, match="several rows have the key"):
        harmonized.run_load(spark, small_root, "coded", table, log, "run-1")
    entry = log.read().first()
    assert entry.status == "Error" and "several rows have the key" in entry.error and table.read().isEmpty()


def test_a_small_batch_rewrites_only_its_ranges(spark):
    root = f"{checkpoint_root(spark)}/tests/{uuid.uuid4().hex[:12]}"
    rows = spark.range(1000).select("id", F.lit("old").alias("v")).union(spark.createDataFrame([(None, "old")], "id long, v string"))
    table = RangedTable.open(spark, root, "id", "id BIGINT, v STRING", rows, rows_per_range=100)
    table.merge(rows, lambda current, batch: current.union(batch))
    files = set(list_files(spark, root, ".parquet"))
    again = RangedTable.open(spark, root, "id", "id BIGINT, v STRING", rows.limit(5), rows_per_range=7)
    assert again == table
    batch = spark.range(950, 1050).select("id", F.lit("new").alias("v"))
    again.merge(batch, lambda current, new: current.join(new, "id", "left_anti").union(new))
    kept = files & set(list_files(spark, root, ".parquet"))
    assert len({f.rsplit("/", 2)[1] for f in files - kept}) == 1 and len({f.rsplit("/", 2)[1] for f in kept}) == 10
    assert {(r.v, r.n) for r in again.read().groupBy("v").agg(F.count("*").alias("n")).collect()} == {("old", 951), ("new", 100)}
