"""One table of complaints from all sources, in which each load owns some of the columns.

Coded records and free-text notes describe the same complaints, and legacy records are
complaints of their own. Each source is loaded by itself: its load fills the columns it owns,
adds rows for records that no load has brought yet, and leaves everything else as it is. So
the loads may run in any order, together or weeks apart, and may be repeated.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.eav import PivotColumn
from ..operators.layout import RangedTable
from ..operators.merge import merge_preserve, sole_rows
from ..sources.raw import read_raw
from ..sources.tables import remove_own_folder, stage
from . import complaints as C
from .control import RunLog, audited_load

KEYS = ["record_id", "source_id"]
SCHEMA = (
    "record_id BIGINT, source_id INT, status STRING, product STRING, failure STRING, region STRING, hazard STRING, "
    "outcome STRING, part STRING, evaluation STRING, reportable STRING, patient_involved STRING, description STRING, "
    "resolution STRING, notes STRING, opened_at TIMESTAMP_NTZ, source_updated_at TIMESTAMP_NTZ, run_id STRING, "
    "loaded_at TIMESTAMP, updated_at TIMESTAMP"
)


def coded_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """What the coded records fill: labels, flags, masked texts and times."""
    rows = C.harmonize_coded(C.complaints(spark, root), C.codes(spark, root), run_id, None)
    labels = [*C.COMPLAINT_CODE_COLUMNS, *C.COMPLAINT_FLAG_COLUMNS, *C.COMPLAINT_TEXT_COLUMNS]
    return rows.select(F.col("complaint_id").alias("record_id"), "source_id", *labels, "opened_at", "source_updated_at", "run_id")


def notes_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """What the notes fill: the masked summary of each known complaint."""
    rows = C.notes_load(spark, root, None, True, run_id)
    return rows.select(F.col("complaint_id").alias("record_id"), F.lit(C.CODED_SOURCE_ID).alias("source_id"), F.col("all_notes").alias("notes"), "run_id")


def legacy_rows(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """What the legacy store fills: its records under the shared names."""
    changed = PivotColumn("source_updated_at", F.lit(True), F.col("updated_at"))
    rows = C.legacy_records(read_raw(spark, root, "complaint_attrs"), C.codes(spark, root), [changed])
    names = {"description": "text_1", "resolution": "text_2", "reportable": "flag_1", "patient_involved": "flag_2", "opened_at": "date_1"}
    return rows.select(*KEYS, *C.LEGACY_CODED_FIELDS.values(), *[F.col(own).alias(name) for name, own in names.items()], "source_updated_at", F.lit(run_id).alias("run_id"))


#: The loads by name: what each reads, and the rows it makes of it.
LOADS: dict[str, tuple[str, Callable[[SparkSession, str, str], DataFrame]]] = {
    "coded": ("complaints", coded_rows),
    "notes": ("complaint_notes", notes_rows),
    "legacy": ("complaint_attrs", legacy_rows),
}


def open_table(spark: SparkSession, root: str, path: str, rows_per_range: int = 1_000_000) -> RangedTable:
    """The shared table below ``path``, with folders for each source and range of record ids."""
    like = C.complaints(spark, root).select(F.col("complaint_id").alias("record_id"))
    return RangedTable.open(spark, path, "record_id", SCHEMA, like, rows_per_range, lead=("source_id",))


def run_load(spark: SparkSession, root: str, name: str, target: RangedTable, log: RunLog, run_id: str, run_ts=None) -> None:
    """One load of ``LOADS`` into the shared table, with its start and outcome in the run log.

    Matched rows take the columns that the load owns, and keep the time of their first load.
    Two rows of one record fail the load. A failure is logged and raised, and the table
    stays as it was.
    """
    table_name, rows = LOADS[name]

    def load(observe: Callable[[DataFrame], DataFrame]) -> None:
        staging = f"{target.root}_stage_{uuid.uuid4().hex[:12]}"
        batch = stage(observe(sole_rows(rows(spark, root, run_id), KEYS)), staging)
        target.merge(batch, lambda current, new: merge_preserve(current, new, KEYS, C._ts(run_ts), check_unique=False))
        remove_own_folder(spark, staging)

    audited_load(spark, log, run_id, name, name, table_name, None, load, "record_id")
