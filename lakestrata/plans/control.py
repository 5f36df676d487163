"""Control tables: run log, watermarks, audited steps, load readiness, config-driven loads.

Control tables are small (one row per run and step), so they are the only data that
reaches the Python driver; the loads they describe run as ordinary Spark jobs.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import T, merge_frames, parse_keys
from ..sources.tables import VersionedTable, remove_own_folder, stage

DEFAULT_MARK = "1900-01-01 01:00:00"

RUN_LOG_SCHEMA = (
    "run_id STRING, step_id STRING, source STRING, table_name STRING, status STRING, row_count BIGINT, "
    "min_id BIGINT, max_id BIGINT, error STRING, source_mark TIMESTAMP, started_at TIMESTAMP, ended_at TIMESTAMP"
)


def _ts(v) -> Column:
    if v is None:
        return F.current_timestamp()
    if isinstance(v, Column):
        return v.cast("timestamp")
    return F.to_timestamp(F.lit(str(v)))


def watermark_from_log(
    log: DataFrame,
    source: str,
    table_name: str,
    offset_days: int = -3,
    default: str = DEFAULT_MARK,
) -> DataFrame:
    """Midnight of the last completed run's end date plus ``offset_days``; ``default`` without one.

    Only ``Completed`` runs count, so a failed run never moves the mark. The table name is
    matched case-insensitively.
    """
    runs = log.where(
        (F.col("status") == "Completed")
        & (F.col("source") == source)
        & (F.lower(F.col("table_name")) == table_name.lower())
    )
    last = F.max(F.to_date(F.col("ended_at")))
    mark = F.coalesce(F.date_add(last, offset_days).cast("timestamp"), F.to_timestamp(F.lit(default)))
    return runs.agg(mark.alias("mark")).select(F.lit(source).alias("source"), F.lit(table_name).alias("table_name"), "mark")


def watermark_from_target(
    target: DataFrame,
    lookback_days: int = 0,
    update_col: str = "updated_at",
    load_col: str = "loaded_at",
    default: str = DEFAULT_MARK,
) -> DataFrame:
    """Newest source change already in ``target`` (or newest load when no change), minus a look-back.

    The time of day is kept and the mark stays a typed timestamp.
    """
    newest = F.coalesce(F.max(update_col), F.max(load_col)).cast("timestamp")
    mark = newest - F.make_interval(days=F.lit(lookback_days))
    return target.agg(F.coalesce(mark, F.to_timestamp(F.lit(default))).alias("mark"))


def load_ready(log: DataFrame, date: str, stage: str) -> DataFrame:
    """Whether any run of ``stage`` ended on ``date`` (any status)."""
    d = F.lit(date).cast("date")
    runs = log.where((F.col("table_name") == stage) & (F.to_date(F.col("ended_at")) == d))
    return runs.agg(F.count(F.lit(1)).alias("runs")).select(
        d.alias("date"), F.lit(stage).alias("stage"), "runs", (F.col("runs") > 0).alias("ready")
    )


def incremental_extract(df: DataFrame, mark: Column, time_cols=("loaded_at", "updated_at")) -> DataFrame:
    """Rows where any listed time is at or after ``mark`` (boundary rows are read again)."""
    cond = None
    for c in time_cols:
        term = F.col(c) >= mark.cast(df.schema[c].dataType)
        cond = term if cond is None else (cond | term)
    return df.where(cond)


def empty_run_log(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RUN_LOG_SCHEMA)


@dataclass
class RunLog:
    """The run log kept as a versioned table; one row per (run_id, step_id)."""

    spark: SparkSession
    table: VersionedTable

    def read(self) -> DataFrame:
        return self.table.read_or(empty_run_log(self.spark))

    def upsert(self, entry: DataFrame) -> None:
        state = merge_frames(self.read(), entry.select(*self.read().columns), ["run_id", "step_id"], check_unique=False)
        self.table.write(state)


def _entry(spark: SparkSession, **values) -> DataFrame:
    cols = []
    schema = {f.split()[0]: f.split()[1] for f in (s.strip() for s in RUN_LOG_SCHEMA.split(","))}
    for name, typ in schema.items():
        v = values.get(name)
        if isinstance(v, Column):
            cols.append(v.cast(typ).alias(name))
        else:
            cols.append(F.lit(v).cast(typ).alias(name))
    return spark.range(1).select(*cols)


def audited_load(
    spark: SparkSession,
    log: RunLog,
    run_id: str,
    step_id: str,
    source: str,
    table_name: str,
    mark: Column | str | None,
    load: Callable[[Callable[[DataFrame], DataFrame]], None],
    id_col: str | None,
) -> dict:
    """Run one load step between two run-log entries and return its observed figures.

    ``Inprogress`` is logged first; ``load`` receives an ``observe`` function to wrap the
    DataFrame it writes, so the row count and id range (of ``id_col``, when given) are
    gathered during that write, not by a second pass. The final entry (``Completed`` or
    ``Error`` with the message) replaces the first; after an error the exception is
    raised again.
    """
    started = datetime.datetime.now()
    mark_col = _ts(mark) if mark is not None else F.lit(None)
    log.upsert(
        _entry(spark, run_id=run_id, step_id=step_id, source=source, table_name=table_name, status="Inprogress",
               source_mark=mark_col, started_at=F.lit(started))
    )
    obs = Observation(f"audit_{run_id}_{step_id}".replace("-", "_"))

    def observe(df: DataFrame) -> DataFrame:
        lo = F.min(id_col).cast("bigint") if id_col else F.min(F.lit(None).cast("bigint"))
        hi = F.max(id_col).cast("bigint") if id_col else F.max(F.lit(None).cast("bigint"))
        return df.observe(obs, F.count(F.lit(1)).alias("row_count"), lo.alias("min_id"), hi.alias("max_id"))

    try:
        load(observe)
        m = obs.get
    except Exception as exc:
        log.upsert(
            _entry(spark, run_id=run_id, step_id=step_id, source=source, table_name=table_name, status="Error",
                   error=str(exc), source_mark=mark_col, started_at=F.lit(started), ended_at=F.current_timestamp())
        )
        raise
    log.upsert(
        _entry(spark, run_id=run_id, step_id=step_id, source=source, table_name=table_name, status="Completed",
               row_count=m.get("row_count", 0), min_id=m.get("min_id"), max_id=m.get("max_id"),
               source_mark=mark_col, started_at=F.lit(started), ended_at=F.current_timestamp())
    )
    return m


# --------------------------------------------------------------------------- config-driven loads

LOAD_CONFIG_SCHEMA = "step_id INT, source STRING, table_name STRING, load_type STRING, merge_keys STRING, update_column STRING"


def config_driven_load(
    spark: SparkSession,
    config: DataFrame,
    read_source: Callable[[str], DataFrame],
    target_root: str,
    run_id: str,
    force_full: bool = False,
    load_col: str = "loaded_at",
    log: RunLog | None = None,
) -> DataFrame:
    """Load every table of a config by its own mode and report one row per table.

    ``full`` tables are overwritten with all source rows. ``incremental`` tables read rows
    changed since the target's own watermark and merge them on their (trimmed) keys,
    keeping each row's first load time; they are overwritten when the target is empty or
    ``force_full`` is set. Repeated step ids are rejected. Each table is one audited step
    in the run log (``target_root/_run_log`` unless ``log`` is given); a failing table is
    reported as ``Error`` and the run raises after the report is built.
    """
    rows = config.orderBy("step_id").collect()
    ids = [r.step_id for r in rows]
    if len(ids) != len(set(ids)):
        raise ValueError(f"repeated step ids in load config: {ids}")
    log = log or RunLog(spark, VersionedTable(spark, f"{target_root}/_run_log"))
    report = []
    failure = None
    for r in rows:
        table = VersionedTable(spark, f"{target_root}/{r.table_name}")
        src = read_source(r.table_name)
        incremental = r.load_type == "incremental" and not force_full and table.exists() and not table.read().isEmpty()
        keys = parse_keys(r.merge_keys) if r.load_type == "incremental" else []
        mark = None
        if incremental:
            mark = watermark_from_target(table.read(), 0, r.update_column, load_col).collect()[0].mark

        def load(observe, table=table, src=src, incremental=incremental, keys=keys, mark=mark, r=r):
            if r.load_type not in ("full", "incremental"):
                raise ValueError(f"unknown load type {r.load_type!r}")
            if incremental:
                current = table.read()
                # Staged once (and observed while written), so the merge reads files.
                staging = f"{target_root}/_stage_{r.table_name}_{uuid.uuid4().hex[:12]}"
                batch = stage(observe(incremental_extract(src, F.lit(mark), (load_col, r.update_column))), staging)
                state = merge_frames(current, batch.select(*current.columns), keys, on_match={load_col: T(load_col)})
                table.write(state)
                remove_own_folder(spark, staging)
            else:
                table.write(observe(src))

        used = "incremental" if incremental else "full"
        try:
            m = audited_load(spark, log, run_id, str(r.step_id), r.source, r.table_name, mark, load, keys[0] if len(keys) == 1 else None)
            report.append((r.table_name, used, int(m.get("row_count", 0)), "Completed", run_id))
        except Exception as exc:
            report.append((r.table_name, used, None, "Error", run_id))
            failure = exc
            break
    out = spark.createDataFrame(report, "table_name STRING, load_type STRING, rows_written BIGINT, status STRING, run_id STRING")
    if failure is not None:
        out.collect()
        raise failure
    return out
