"""Change history kept as an ordinary append-only table.

History rows are the business columns plus ``batch_id``, ``batch_ts`` and ``op``
(``INSERT``, ``UPDATE`` or ``DELETE``). Any past state is the newest row per key at or
before a batch, minus deleted keys. There is no log format or commit protocol here: a
history table is just rows, so every state can be rebuilt with one aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import VersionedTable
from .dedupe import latest_per_key
from .merge import S, T, parse_keys

HISTORY_COLS = ("batch_id", "batch_ts", "op")


def _ts(v) -> Column:
    return v.cast("timestamp") if isinstance(v, Column) else F.to_timestamp(F.lit(str(v)))


def seed_history(target: DataFrame, at, existing: DataFrame | None = None) -> DataFrame:
    """Batch 0: one ``INSERT`` row per current row. Seeding a table that has history raises."""
    if existing is not None and existing.limit(1).count() > 0:
        raise ValueError("the table already has a change history")
    return target.select(*target.columns, F.lit(0).alias("batch_id"), _ts(at).alias("batch_ts"), F.lit("INSERT").alias("op"))


def business_columns(history: DataFrame) -> list[str]:
    return [c for c in history.columns if c not in HISTORY_COLS]


def state_at(history: DataFrame, keys: Sequence[str], batch_id: int | None = None) -> DataFrame:
    """The table as of ``batch_id`` (latest when None): newest row per key, deletes dropped."""
    h = history if batch_id is None else history.where(F.col("batch_id") <= batch_id)
    latest = latest_per_key(h, list(keys), order=["batch_id"])
    return latest.where(F.col("op") != "DELETE").select(*business_columns(history))


def resolve_batch(history: DataFrame, batch_id: int | None = None, ts=None, cutoff=None) -> int:
    """The batch a version number or a time points to; raises before the start or a cutoff.

    Only the small per-batch summary reaches the driver.
    """
    batches = history.groupBy("batch_id").agg(F.min("batch_ts").alias("batch_ts")).orderBy("batch_id").collect()
    if not batches:
        raise ValueError("empty history")
    first_ts = batches[0].batch_ts
    if ts is not None:
        import datetime as _dt

        t = ts if isinstance(ts, _dt.datetime) else _dt.datetime.fromisoformat(str(ts))
        if t < first_ts:
            raise ValueError(f"{t} is before the first version at {first_ts}")
        if cutoff is not None and t < cutoff:
            raise ValueError(f"{t} is before the history cutoff {cutoff}; earlier states were expired")
        eligible = [b.batch_id for b in batches if b.batch_ts <= t]
        return max(eligible)
    if batch_id is None:
        return batches[-1].batch_id
    if batch_id not in {b.batch_id for b in batches}:
        raise ValueError(f"no version {batch_id}")
    if cutoff is not None:
        bts = {b.batch_id: b.batch_ts for b in batches}[batch_id]
        later_ok = [b for b in batches if b.batch_ts <= cutoff]
        if bts < cutoff and later_ok and batch_id < later_ok[-1].batch_id:
            raise ValueError(f"version {batch_id} is before the history cutoff {cutoff}")
    return batch_id


def state_as_of(history: DataFrame, keys: Sequence[str], batch_id: int | None = None, ts=None, cutoff=None) -> DataFrame:
    """The table at a version or a time (the newest batch at or before it)."""
    return state_at(history, keys, resolve_batch(history, batch_id, ts, cutoff))


def record_upsert(history: DataFrame, batch: DataFrame, keys: Sequence[str], batch_id: int, at) -> DataFrame:
    """History rows for an upsert batch: ``UPDATE`` for keys in the current state, else ``INSERT``."""
    keys = parse_keys(keys)
    present = state_at(history, keys).select(*keys).withColumn("__hit", F.lit(True))
    tagged = batch.join(present, keys, "left")
    op = F.when(F.col("__hit"), F.lit("UPDATE")).otherwise(F.lit("INSERT"))
    return tagged.select(*batch.columns, F.lit(batch_id).alias("batch_id"), _ts(at).alias("batch_ts"), op.alias("op"))


def record_delete(history: DataFrame, keys: Sequence[str], condition: Column, batch_id: int, at) -> DataFrame:
    """History rows for a conditional delete: the matching current rows, last values, ``DELETE``."""
    current = state_at(history, keys)
    gone = current.where(F.coalesce(condition, F.lit(False)))
    return gone.select(*current.columns, F.lit(batch_id).alias("batch_id"), _ts(at).alias("batch_ts"), F.lit("DELETE").alias("op"))


def change_history(history: DataFrame, last: int | None = None) -> DataFrame:
    """One row per batch: time, operation and row counts by ``op``, newest first.

    Batch 0 is the initial ``WRITE``; a batch of deletes only is a ``DELETE``; any other
    batch is a ``MERGE``.
    """
    g = history.groupBy("batch_id").agg(
        F.min("batch_ts").alias("batch_ts"),
        F.count(F.when(F.col("op") == "INSERT", 1)).alias("rows_inserted"),
        F.count(F.when(F.col("op") == "UPDATE", 1)).alias("rows_updated"),
        F.count(F.when(F.col("op") == "DELETE", 1)).alias("rows_deleted"),
    )
    operation = (
        F.when(F.col("batch_id") == 0, F.lit("WRITE"))
        .when((F.col("rows_deleted") > 0) & (F.col("rows_inserted") + F.col("rows_updated") == 0), F.lit("DELETE"))
        .otherwise(F.lit("MERGE"))
    )
    out = g.select(
        F.col("batch_id").cast("int"), "batch_ts", operation.alias("operation"), "rows_inserted", "rows_updated", "rows_deleted"
    ).orderBy(F.desc("batch_id"))
    return out.limit(last) if last is not None else out


def restore_state(history: DataFrame, keys: Sequence[str], version: int, batch_id: int, at) -> DataFrame:
    """The batch that brings the current state back to ``version``, as history rows.

    One full outer join of the two states: keys only in the old state are re-inserted,
    keys in both with different values (NULL-safe) are updated to the old values, keys only
    in the current state are deleted with their current values.
    """
    keys = parse_keys(keys)
    biz = business_columns(history)
    old = state_at(history, keys, version)
    cur = state_at(history, keys)
    o = old.select(*[F.col(c).alias(f"s__{c}") for c in biz], F.lit(True).alias("s__present"))
    c = cur.select(*[F.col(x).alias(f"t__{x}") for x in biz], F.lit(True).alias("t__present"))
    on = None
    for k in keys:
        term = S(k) == T(k)
        on = term if on is None else (on & term)
    j = o.join(c, on, "full")
    in_old = F.col("s__present").isNotNull()
    in_cur = F.col("t__present").isNotNull()
    differs = None
    for x in biz:
        term = ~S(x).eqNullSafe(T(x))
        differs = term if differs is None else (differs | term)
    op = F.when(in_old & ~in_cur, F.lit("INSERT")).when(in_old & in_cur & differs, F.lit("UPDATE")).when(~in_old & in_cur, F.lit("DELETE"))
    rows = j.select(
        *[F.when(in_old, S(x)).otherwise(T(x)).alias(x) for x in biz],
        F.lit(batch_id).alias("batch_id"),
        _ts(at).alias("batch_ts"),
        op.alias("op"),
    )
    return rows.where(F.col("op").isNotNull())


def superseded_rows(history: DataFrame, keys: Sequence[str], cutoff) -> DataFrame:
    """History rows of a key that has a later row with ``batch_ts <= cutoff``.

    The newest batch at or before the cutoff per key is an ordinary aggregate (reduced
    inside each task before the shuffle, so a key with very many versions stays cheap);
    rows older than it can go without changing any state at or after the cutoff.
    """
    keys = list(keys)
    keep_from = (
        history.where(F.col("batch_ts") <= _ts(cutoff)).groupBy(*keys).agg(F.max("batch_id").alias("__keep_from"))
    )
    return history.join(keep_from, keys).where(F.col("batch_id") < F.col("__keep_from")).select(*history.columns)


def expire_history(history: DataFrame, keys: Sequence[str], cutoff) -> DataFrame:
    """History without the rows superseded before ``cutoff`` (record the cutoff alongside)."""
    gone = superseded_rows(history, keys, cutoff).select(*keys, "batch_id")
    return history.join(gone, [*keys, "batch_id"], "left_anti")


CUTOFF_SCHEMA = "cutoff TIMESTAMP, expired_rows BIGINT"


def expire_history_table(history: VersionedTable, control: VersionedTable, keys: Sequence[str], cutoff) -> DataFrame:
    """Drop superseded rows from a stored history and record the cutoff in a control table.

    The trimmed history is written as the history's next version; the control row is what
    ``recorded_cutoff`` reads, so later reads before the cutoff raise instead of returning
    a partial table. Returns the rows that were dropped (read from the previous version).
    """
    spark = history.spark
    before = history.read()
    version = history.current_version()
    gone = superseded_rows(before, keys, cutoff)
    n = gone.count()
    history.write(expire_history(before, keys, cutoff))
    row = spark.createDataFrame([(None, n)], CUTOFF_SCHEMA).withColumn("cutoff", _ts(cutoff))
    control.write(control.read().unionByName(row) if control.exists() else row)
    return superseded_rows(history.read(version), keys, cutoff)


def recorded_cutoff(control: VersionedTable):
    """The latest expiry cutoff recorded for a history (None when nothing was expired)."""
    if not control.exists():
        return None
    return control.read().agg(F.max("cutoff")).collect()[0][0]
