"""Row changes on DataFrames: upserts, conditional updates and deletes, type 2 history.

Each operator takes the current state of a target as a DataFrame and returns its next
state; a sink (``sources.tables.VersionedTable``) writes it. Merges are one full outer
join on the keys with a presence flag per side: the flag, never ``coalesce``, decides
which side a value comes from, so a NULL in the batch does overwrite. Keys compare with
plain equality, so a NULL key never matches and is inserted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def S(c: str) -> Column:
    """The batch (source) side's value of ``c`` inside a merge assignment."""
    return F.col(f"s__{c}")


def T(c: str) -> Column:
    """The target side's value of ``c`` inside a merge assignment."""
    return F.col(f"t__{c}")


def parse_keys(keys: str | Sequence[str]) -> list[str]:
    """Accept a comma-separated key list (spaces trimmed) or a sequence of names."""
    if isinstance(keys, str):
        keys = keys.split(",")
    out = [k.strip() for k in keys if k and k.strip()]
    if not out:
        raise ValueError("at least one merge key is required")
    return out


def assert_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise when several batch rows share one non-NULL key (an ambiguous merge)."""
    cond = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    dup = source.where(cond).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"several batch rows match one target key: {dup[0].asDict()}")


def sole_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df``, failing where it is computed if several rows share one key without NULLs.

    The check is part of the plan and needs no pass of its own.
    """
    known = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    # rows without a key are spread, so that they do not meet in one task
    spread = F.when(~known, F.xxhash64(*df.columns)).otherwise(0)
    rows = df.withColumn("__spread", spread).withColumn("__copies", F.count(F.when(known, 1)).over(Window.partitionBy(*keys, "__spread")))
    message = F.concat(F.lit("several rows have the key "), F.to_json(F.struct(*keys)))
    return rows.where(F.when(F.col("__copies") > 1, F.raise_error(message).cast("boolean")).otherwise(True)).select(*df.columns)


def _joined(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("s__present"))
    on = reduce(lambda a, b: a & b, [T(k) == S(k) for k in keys])
    return t.join(s, on, "full")


def merge_frames(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    on_match: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
    insert_unlisted_null: bool = False,
    check_unique: bool = True,
) -> DataFrame:
    """General merge. Output has the target's columns.

    * matched rows: ``on_match[c]`` when given, else the batch value when the batch has
      column ``c``, else the target value;
    * batch rows with no match: ``on_insert[c]`` when given, else the batch value (or NULL
      when ``insert_unlisted_null``);
    * target rows with no match: unchanged.
    """
    keys = parse_keys(keys)
    on_match = dict(on_match or {})
    on_insert = dict(on_insert or {})
    if check_unique:
        assert_unique_keys(source, keys)
    j = _joined(target, source, keys)
    matched = F.col("t__present").isNotNull() & F.col("s__present").isNotNull()
    inserted = F.col("t__present").isNull()
    src_cols = set(source.columns)
    out = []
    for c in target.columns:
        m = on_match.get(c, S(c) if c in src_cols else T(c))
        if c in keys:
            m = T(c)
        if c in on_insert:
            i = on_insert[c]
        elif c in src_cols and (not insert_unlisted_null or c in keys):
            i = S(c)
        else:
            i = F.lit(None)
        typ = target.schema[c].dataType
        out.append(F.when(matched, m.cast(typ)).when(inserted, i.cast(typ)).otherwise(T(c)).alias(c))
    return j.select(*out)


def merge_upsert(target: DataFrame, source: DataFrame, keys: str | Sequence[str], check_unique: bool = True) -> DataFrame:
    """Type 1 upsert: matches take every batch value, new keys are inserted, the rest stay."""
    return merge_frames(target, source, keys, check_unique=check_unique)


def merge_preserve(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    run_ts: Column,
    preserve: Sequence[str] = ("loaded_at",),
    stamp: Sequence[str] = ("updated_at",),
    check_unique: bool = True,
) -> DataFrame:
    """Upsert that keeps ``preserve`` columns (first-load time) from the target on a match.

    ``stamp`` columns get ``run_ts`` on match and insert; ``preserve`` columns get
    ``run_ts`` on insert.
    """
    on_match = {c: T(c) for c in preserve}
    on_match.update({c: run_ts for c in stamp})
    on_insert = {c: run_ts for c in (*preserve, *stamp)}
    return merge_frames(target, source, keys, on_match=on_match, on_insert=on_insert, check_unique=check_unique)


def merge_assign(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    on_update: Mapping[str, Column],
    on_insert: Mapping[str, Column],
) -> DataFrame:
    """Merge with separate assignment lists; columns not listed for insert are NULL."""
    keys = parse_keys(keys)
    upd = {c: e for c, e in on_update.items()}
    for c in target.columns:
        if c not in upd and c not in keys:
            upd[c] = T(c)
    return merge_frames(target, source, keys, on_match=upd, on_insert=on_insert, insert_unlisted_null=True)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Add only batch rows whose key is missing from the target; existing rows never change."""
    keys = parse_keys(keys)
    missing = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(missing.select(*target.columns))


def update_where(df: DataFrame, condition: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set columns where ``condition`` is true, computed from the old row; NULL changes nothing."""
    cond = F.coalesce(condition, F.lit(False))
    return df.select(
        *[
            (F.when(cond, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType) if c in assignments else F.col(c)).alias(c)
            for c in df.columns
        ]
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def null_safe_differs(cols: Sequence[str], left=T, right=S) -> Column:
    """True when any column differs, two NULLs counting as equal."""
    return reduce(lambda a, b: a | b, [~left(c).eqNullSafe(right(c)) for c in cols])


def changed_rows(target: DataFrame, source: DataFrame, keys: str | Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Batch rows that are new (``change='new'``) or differ in ``tracked`` columns (``'changed'``)."""
    keys = parse_keys(keys)
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in [*keys, *tracked]], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns])
    on = reduce(lambda a, b: a & b, [T(k) == S(k) for k in keys])
    j = s.join(t, on, "left")
    change = F.when(F.col("t__present").isNull(), F.lit("new")).when(null_safe_differs(tracked), F.lit("changed"))
    return j.select(*[S(c).alias(c) for c in source.columns], change.alias("change")).where(F.col("change").isNotNull())


OPEN_END = "9999-12-31 00:00:00"


def scd2_start(df: DataFrame, start: Column, end: Column | None = None) -> DataFrame:
    """First state of a type 2 table: every row active from ``start`` to the open end."""
    end = F.to_timestamp(F.lit(OPEN_END)) if end is None else end
    return df.select(
        *df.columns,
        F.lit("Y").alias("active_status"),
        start.cast("timestamp").alias("start_date"),
        end.cast("timestamp").alias("end_date"),
    )


def scd2_apply(
    target: DataFrame,
    source: DataFrame,
    keys: str | Sequence[str],
    tracked: Sequence[str],
    at: Column,
) -> DataFrame:
    """Apply one batch to a type 2 table (columns + active_status, start_date, end_date).

    A changed key closes its active row (``N``, end = ``at``) and opens a new one from
    ``at``; a new key opens a row; unchanged and absent keys are untouched. One join of the
    active rows with the batch; history rows pass straight through.
    """
    keys = parse_keys(keys)
    assert_unique_keys(source, keys)
    biz = [c for c in target.columns if c not in ("active_status", "start_date", "end_date")]
    history = target.where(F.col("active_status") != "Y")
    active = target.where(F.col("active_status") == "Y")
    j = _joined(active, source.select(*biz), keys)
    t_present = F.col("t__present").isNotNull()
    s_present = F.col("s__present").isNotNull()
    changed = t_present & s_present & null_safe_differs(tracked)
    at_ts = at.cast("timestamp")
    open_end = F.to_timestamp(F.lit(OPEN_END))
    # Active rows after the batch: closed when changed, else unchanged.
    kept = j.where(t_present).select(
        *[T(c).alias(c) for c in biz],
        F.when(changed, F.lit("N")).otherwise(T("active_status")).alias("active_status"),
        T("start_date").alias("start_date"),
        F.when(changed, at_ts).otherwise(T("end_date")).alias("end_date"),
    )
    opened = j.where(s_present & (~t_present | changed)).select(
        *[S(c).alias(c) for c in biz],
        F.lit("Y").alias("active_status"),
        at_ts.alias("start_date"),
        open_end.alias("end_date"),
    )
    return history.unionByName(kept).unionByName(opened)


def merge_actions(target: DataFrame, source: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Tag each batch row ``insert`` or ``update`` by whether its key is in the target."""
    keys = parse_keys(keys)
    present = target.select(*keys).distinct().withColumn("__hit", F.lit(True))
    return source.join(present, keys, "left").select(
        *source.columns, F.when(F.col("__hit"), F.lit("update")).otherwise(F.lit("insert")).alias("action")
    )


def merge_metrics(actions: DataFrame, action_col: str = "action") -> DataFrame:
    """One audit row of inserted, updated and deleted counts from a tagged batch."""
    a = F.col(action_col)
    return actions.agg(
        F.count(F.when(a == "insert", 1)).alias("rows_inserted"),
        F.count(F.when(a == "update", 1)).alias("rows_updated"),
        F.count(F.when(a == "delete", 1)).alias("rows_deleted"),
    )
