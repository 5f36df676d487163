"""Reruns and incremental runs of the complaint loads behave as a data team needs them to."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakestrata.plans import complaints as C
from lakestrata.plans import control
from lakestrata.sources.raw import read_raw
from lakestrata.sources.tables import VersionedTable

from .conftest import data_dir, spark_rows


def scratch(spark, name):
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{name}-{uuid.uuid4().hex[:8]}"


def test_coded_load_rerun_keeps_first_load_time(spark):
    root = data_dir("sf0.001")
    base = scratch(spark, "coded")
    log = control.RunLog(spark, VersionedTable(spark, f"{base}/log"))
    target = VersionedTable(spark, f"{base}/harmonized")
    first = C.coded_load(spark, root, target, log, "r1", "2026-12-01 00:00:00", mark="1900-01-01 01:00:00")
    second = C.coded_load(spark, root, target, log, "r2", "2026-12-02 00:00:00", mark="1900-01-01 01:00:00")
    a = {r.complaint_id: r for r in first.collect()}
    b = {r.complaint_id: r for r in second.collect()}
    assert a.keys() == b.keys()
    for k, r in b.items():
        assert r.loaded_at == a[k].loaded_at and str(r.updated_at).startswith("2026-12-02")
        assert (r.status, r.description, r.reportable) == (a[k].status, a[k].description, a[k].reportable)
    entries = {r.run_id: r for r in log.read().collect()}
    assert entries["r1"].status == "Completed" and entries["r1"].row_count == len(a)


def test_coded_load_mark_comes_from_completed_runs(spark):
    root = data_dir("sf0.001")
    base = scratch(spark, "coded_mark")
    log = control.RunLog(spark, VersionedTable(spark, f"{base}/log"))
    target = VersionedTable(spark, f"{base}/harmonized")
    C.coded_load(spark, root, target, log, "r1", "2026-12-01 00:00:00")
    mark = control.watermark_from_log(log.read(), "coded", "complaints", -3).collect()[0].mark
    assert mark is not None and mark.year >= 2026
    comp = read_raw(spark, root, "complaints")
    expected = C.extract_since(comp, str(mark)).count()
    C.coded_load(spark, root, target, log, "r2", "2026-12-02 00:00:00")
    assert log.read().where("run_id = 'r2'").collect()[0].row_count == expected


def test_legacy_records_are_appended_once(spark):
    root = data_dir("sf0.001")
    store = VersionedTable(spark, scratch(spark, "legacy"))
    once = C.legacy_load(spark, root, store).count()
    assert C.legacy_load(spark, root, store).count() == once


def test_backfill_and_keyed_reprocess_are_idempotent(spark):
    root = data_dir("sf0.001")
    comp = read_raw(spark, root, "complaints")
    target = VersionedTable(spark, scratch(spark, "backfill"))
    target.write(comp)
    C.range_backfill(spark, comp, target, "complaint_id", 10_000, C.complaint_redact)
    after = spark_rows(target.read())
    C.range_backfill(spark, comp, target, "complaint_id", 10_000, C.complaint_redact)
    assert spark_rows(target.read()) == after
    assert after == spark_rows(C.complaint_redact(comp))
    keys = comp.select("complaint_id").where(F.col("complaint_id") % 7 == 0)
    t = comp.select("complaint_id", "description", "resolution")
    once = C.keyed_reprocess(t, t, keys, "complaint_id", C.complaint_redact)
    twice = C.keyed_reprocess(t, once, keys, "complaint_id", C.complaint_redact)
    assert spark_rows(once) == spark_rows(twice)


def test_forced_full_config_run_copies_every_source(spark):
    root = data_dir("sf0.001")
    cfg = spark.createDataFrame(
        [(1, "s", "complaint_codes", "full", "", ""), (2, "s", "complaints", "incremental", "complaint_id", "updated_at")],
        control.LOAD_CONFIG_SCHEMA,
    )
    base = scratch(spark, "cfg")
    def read(name):
        return read_raw(spark, root, name)

    control.config_driven_load(spark, cfg, read, base, "r1")
    out = control.config_driven_load(spark, cfg, read, base, "r2", force_full=True).collect()
    assert [(r.table_name, r.load_type) for r in out] == [("complaint_codes", "full"), ("complaints", "full")]
    for name in ("complaint_codes", "complaints"):
        assert spark_rows(VersionedTable(spark, f"{base}/{name}").read()) == spark_rows(read_raw(spark, root, name))


def test_bucketed_coded_load_matches_the_versioned_one(spark):
    from lakestrata.operators.layout import BucketedTable

    root = data_dir("sf0.001")
    base = scratch(spark, "bucketed")
    results = []
    for name, target in (("v", VersionedTable(spark, f"{base}/v")), ("b", BucketedTable(spark, f"{base}/b", key="complaint_id", buckets=8))):
        log = control.RunLog(spark, VersionedTable(spark, f"{base}/{name}_log"))
        C.coded_load(spark, root, target, log, "r1", "2026-12-01 00:00:00", mark="1900-01-01 01:00:00")
        out = C.coded_load(spark, root, target, log, "r2", "2026-12-02 00:00:00", mark="2026-01-01 00:00:00")
        results.append(spark_rows(out.select(*sorted(out.columns))))
    assert results[0] == results[1]


def test_bucketed_notes_and_legacy_stores(spark):
    from lakestrata.operators.layout import BucketedTable

    root = data_dir("sf0.001")
    base = scratch(spark, "stores")
    legacy = BucketedTable(spark, f"{base}/legacy", key="record_id", buckets=8)
    once = spark_rows(C.legacy_load(spark, root, legacy))
    assert spark_rows(C.legacy_load(spark, root, legacy)) == once
    assert once == spark_rows(C.legacy_records(read_raw(spark, root, "complaint_attrs"), C.codes(spark, root)))
    notes = BucketedTable(spark, f"{base}/notes", key="complaint_id", buckets=8)
    # Count before the next merge: a merge replaces the bucket files an older read listed.
    first = C.notes_load(spark, root, "2025-01-01 00:00:00", False, "r1", notes).count()
    full = C.notes_load(spark, root, None, True, "r2", notes).count()
    assert full == read_raw(spark, root, "complaints").count() >= first
