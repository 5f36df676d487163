"""Type 2 history of each complaint's notes: the summary as it stood at any weekly load.

Two tables are stored: the newest version of every note, and the history. A load brings some
notes; the summaries of their complaints are made anew, and where one differs from the
active row, that row is closed and a new one opened. Versions that arrive after a newer one
change nothing.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import redact
from ..operators.dedupe import latest_per_key
from ..operators.layout import RangedTable
from ..sources.tables import remove_own_folder, stage
from .complaints import note_streams, notes_summary

OPEN_END = "9999-12-31"
HISTORY_SCHEMA = "complaint_id BIGINT, summary STRING, active_status STRING, start_date DATE, end_date DATE"
NOTES_SCHEMA = "complaint_id BIGINT, note_id BIGINT, edited_at TIMESTAMP_NTZ, version_id BIGINT, note_type STRING, note_text STRING, created_at TIMESTAMP_NTZ"
_NOTE = ["complaint_id", "note_id"]
_NEWEST = ["edited_at", "version_id"]


def _date(d: str) -> Column:
    return F.lit(d).cast("date")


def _status(end: Column) -> Column:
    return F.when(end == _date(OPEN_END), "Y").otherwise("N")


def full_history(versions: DataFrame) -> DataFrame:
    """The history after all loads in ``versions``, in one pass.

    Each note stands in one version from the load that brought it until a newer one comes. A
    complaint's summary can change only at such loads, so it is made once for each, and
    equal neighbours become one period.
    """
    fields = [F.col(c) for c in (*_NEWEST, "note_type", "note_text", "created_at")]
    loads = versions.groupBy(*_NOTE, "load_date").agg(F.max(F.struct(*fields)).alias("note"))
    by_load = Window.partitionBy(*_NOTE).orderBy("load_date")
    standing = loads.withColumn("best", F.max("note").over(by_load)).withColumn("last", F.lag("best").over(by_load))
    standing = standing.where(F.col("last").isNull() | (F.col("last") < F.col("best")))
    standing = standing.withColumn("until", F.coalesce(F.lead("load_date").over(by_load), _date(OPEN_END)))
    dates = F.collect_set("load_date").over(Window.partitionBy("complaint_id"))
    moments = standing.withColumn("dates", dates).select("complaint_id", F.explode(F.filter("dates", lambda d: (F.col("load_date") <= d) & (d < F.col("until")))).alias("start_date"), "best.*")
    rows = note_streams(moments, ["complaint_id", "start_date"]).select("complaint_id", "start_date", redact(notes_summary()).alias("summary"))
    own = Window.partitionBy("complaint_id").orderBy("start_date")
    rows = rows.withColumn("last", F.lag("summary").over(own)).where("last IS NULL OR last <> summary")
    end = F.coalesce(F.lead("start_date").over(own), _date(OPEN_END))
    return rows.withColumn("end_date", end).select("complaint_id", "summary", _status(F.col("end_date")).alias("active_status"), "start_date", "end_date")


def _next_history(current: DataFrame, batch: DataFrame, load_date: str) -> DataFrame:
    """``current`` after ``batch`` (complaint_id, summary), the summaries made at ``load_date``."""
    at, forever = _date(load_date), _date(OPEN_END)
    old = current.join(batch.withColumnRenamed("summary", "fresh"), "complaint_id", "left")
    # what an earlier run of this load did to these complaints is taken back first
    old = old.where(F.col("fresh").isNull() | (F.col("start_date") < at))
    old = old.withColumn("end_date", F.when(F.col("fresh").isNotNull() & (F.col("end_date") >= at), forever).otherwise(F.col("end_date")))
    active = F.col("fresh").isNotNull() & (F.col("end_date") == forever)
    old = old.withColumn("end_date", F.when(active & (F.col("fresh") != F.col("summary")), at).otherwise(F.col("end_date")))
    columns = ["complaint_id", "summary", _status(F.col("end_date")).alias("active_status"), "start_date", "end_date"]
    same = old.where(active).select("complaint_id")
    opened = batch.join(same, "complaint_id", "left_anti").withColumns({"start_date": at, "end_date": forever})
    return old.select(*columns).unionByName(opened.select(*columns))


@dataclass(frozen=True)
class NoteHistory:
    """The stored notes and their history."""

    notes: RangedTable
    history: RangedTable

    @staticmethod
    def open(spark: SparkSession, path: str, versions: DataFrame, rows_per_range: int = 1_000_000) -> NoteHistory:
        """The tables below ``path``, laid out in ranges of complaint ids."""
        table = lambda name, schema: RangedTable.open(spark, f"{path}/{name}", "complaint_id", schema, versions, rows_per_range)
        return NoteHistory(table("notes", NOTES_SCHEMA), table("history", HISTORY_SCHEMA))

    def fill(self, versions: DataFrame) -> None:
        """Fill the empty tables with all loads in ``versions`` at once."""
        notes = latest_per_key(versions.drop("load_date"), _NOTE, order=_NEWEST)
        self.notes.merge(notes, lambda _, new: new)
        self.history.merge(full_history(versions), lambda _, new: new)

    def apply(self, versions: DataFrame, load_date: str) -> None:
        """Apply one load, which must not be older than the newest one applied; repeating it changes nothing."""
        spark, staging = versions.sparkSession, f"{self.history.root}_stage_{uuid.uuid4().hex[:12]}"
        batch = versions.where(F.col("load_date") == _date(load_date)).drop("load_date")
        newest = lambda rows: latest_per_key(rows, _NOTE, order=_NEWEST)
        self.notes.merge(batch, lambda current, new: newest(current.unionByName(new)))
        touched = self.notes.touched_by(batch).join(batch.select("complaint_id").distinct(), "complaint_id", "left_semi")
        summaries = stage(note_streams(touched).select("complaint_id", redact(notes_summary()).alias("summary")), staging)
        self.history.merge(summaries, lambda current, new: _next_history(current, new, load_date))
        remove_own_folder(spark, staging)


def load_newest(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """The history below ``path`` after all loads: earlier ones at once, if it is new, then the newest."""
    newest = versions.agg(F.max("load_date")).first()[0]
    tables = NoteHistory.open(spark, path, versions)
    if newest is not None:
        earlier = versions.where(F.col("load_date") < F.lit(newest))
        if tables.notes.read().isEmpty() and not earlier.isEmpty():
            tables.fill(earlier)
        tables.apply(versions, newest.isoformat())
    return tables.history.read()
