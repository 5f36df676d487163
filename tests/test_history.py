"""Change history: states, restore, expiry and their guards, on invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakestrata.operators import history as H

SCHEMA = "id long, v string"


def state_rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def hist(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    h0 = H.seed_history(t, "2026-01-01 00:00:00")
    h1 = H.record_upsert(h0, spark.createDataFrame([(2, "B"), (4, "d")], SCHEMA), ["id"], 1, "2026-01-02 00:00:00")
    h01 = h0.unionByName(h1)
    h2 = H.record_delete(h01, ["id"], F.col("id") == 1, 2, "2026-01-03 00:00:00")
    return h01.unionByName(h2)


def test_states(hist):
    assert state_rows(H.state_at(hist, ["id"], 0)) == [(1, "a"), (2, "b"), (3, "c")]
    assert state_rows(H.state_at(hist, ["id"], 1)) == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
    assert state_rows(H.state_at(hist, ["id"])) == [(2, "B"), (3, "c"), (4, "d")]
    assert state_rows(H.state_as_of(hist, ["id"], ts="2026-01-02 12:00:00")) == state_rows(H.state_at(hist, ["id"], 1))


def test_time_before_start_raises(hist):
    with pytest.raises(ValueError, match="before the first version"):
        H.state_as_of(hist, ["id"], ts="2025-12-31 00:00:00")


def test_operations_per_batch(hist):
    rows = [tuple(r) for r in H.change_history(hist).select("batch_id", "operation", "rows_inserted", "rows_updated", "rows_deleted").collect()]
    assert rows == [(2, "DELETE", 0, 0, 1), (1, "MERGE", 1, 1, 0), (0, "WRITE", 3, 0, 0)]
    assert H.change_history(hist, last=1).count() == 1


def test_restore_brings_back_an_earlier_state(spark, hist):
    batch = H.restore_state(hist, ["id"], 0, 3, "2026-01-04 00:00:00")
    ops = {r.id: r.op for r in batch.collect()}
    assert ops == {1: "INSERT", 2: "UPDATE", 4: "DELETE"}
    after = hist.unionByName(batch)
    assert state_rows(H.state_at(after, ["id"])) == state_rows(H.state_at(hist, ["id"], 0))


def test_expiry_keeps_every_later_state(hist):
    cutoff = "2026-01-02 00:00:00"
    gone = H.superseded_rows(hist, ["id"], cutoff)
    assert sorted((r.id, r.batch_id) for r in gone.collect()) == [(2, 0)]
    kept = H.expire_history(hist, ["id"], cutoff)
    for b in (1, 2):
        assert state_rows(H.state_at(kept, ["id"], b)) == state_rows(H.state_at(hist, ["id"], b))
    with pytest.raises(ValueError, match="cutoff"):
        H.state_as_of(kept, ["id"], ts="2026-01-01 12:00:00", cutoff=dt.datetime(2026, 1, 2))


def test_seeding_twice_raises(spark, hist):
    with pytest.raises(ValueError, match="already has a change history"):
        H.seed_history(spark.createDataFrame([(1, "a")], SCHEMA), "2026-01-01 00:00:00", existing=hist)


def test_stored_expiry_records_its_cutoff(spark, hist):
    import uuid

    from lakestrata.sources.tables import VersionedTable

    base = f"{spark.sparkContext.getCheckpointDir()}/tests/hist-{uuid.uuid4().hex[:8]}"
    table, control = VersionedTable(spark, f"{base}/h"), VersionedTable(spark, f"{base}/c")
    table.write(hist)
    dropped = H.expire_history_table(table, control, ["id"], "2026-01-02 00:00:00")
    assert [(r.id, r.batch_id) for r in dropped.collect()] == [(2, 0)]
    cutoff = H.recorded_cutoff(control)
    assert cutoff == dt.datetime(2026, 1, 2)
    assert table.read().count() == hist.count() - 1
    with pytest.raises(ValueError, match="cutoff"):
        H.state_as_of(table.read(), ["id"], ts="2026-01-01 06:00:00", cutoff=cutoff)
