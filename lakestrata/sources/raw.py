"""Declared schemas of the two raw source areas and a typed reader for them.

Every raw entity is read with a declared schema, never an inferred one: inference costs an
extra pass over the data and lets one odd file change a column's type.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Racing feed, as delivered. Column names are the feed's own.
RACING_SCHEMAS = {
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
        "lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
        "time STRING, url STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "grid INT, position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, "
        "time STRING, milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING, file_date DATE"
    ),
    "lap_times": (
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT, "
        "file_date DATE"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
        "milliseconds INT, file_date DATE"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
        "position INT, q1 STRING, q2 STRING, q3 STRING, file_date DATE"
    ),
}

# Complaint-records system, as delivered.
COMPLAINT_SCHEMAS = {
    "complaint_codes": "code_id BIGINT, category STRING, name STRING, active BOOLEAN",
    "complaints": (
        "complaint_id BIGINT, project_id INT, status_id BIGINT, product_code BIGINT, "
        "failure_code BIGINT, region_code BIGINT, hazard_code BIGINT, outcome_code BIGINT, "
        "reportable STRING, patient_involved STRING, description STRING, resolution STRING, "
        "opened_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "complaint_notes": (
        "complaint_id BIGINT, note_type STRING, note_text STRING, created_at TIMESTAMP_NTZ, "
        "edited_at TIMESTAMP_NTZ"
    ),
    "complaint_note_versions": (
        "version_id BIGINT, note_id BIGINT, complaint_id BIGINT, note_type STRING, note_text STRING, "
        "created_at TIMESTAMP_NTZ, edited_at TIMESTAMP_NTZ, load_date DATE"
    ),
    "complaint_attrs": (
        "value_id BIGINT, record_id BIGINT, field_id INT, seq_no INT, code_value BIGINT, "
        "text_value STRING, date_value TIMESTAMP_NTZ, grid_id INT, grid_row INT, "
        "updated_at TIMESTAMP_NTZ"
    ),
}

SCHEMAS = {**RACING_SCHEMAS, **COMPLAINT_SCHEMAS}

# The four racing entities delivered whole in every drop, and the four delivered as
# increments that are merged into the processed tables.
SNAPSHOT_ENTITIES = ("circuits", "races", "constructors", "drivers")
INCREMENTAL_ENTITIES = ("results", "pit_stops", "lap_times", "qualifying")


def read_raw(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read one raw entity from ``root/<entity>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[entity]).parquet(f"{root}/{entity}.parquet")


def read_drop(spark: SparkSession, root: str, entity: str, file_date: str) -> DataFrame:
    """Rows of one dated drop of an incremental entity.

    The equality on ``file_date`` is a plain column-to-literal comparison, so it reaches the
    Parquet scan as a pushed filter and row groups of other drops are skipped.
    """
    return read_raw(spark, root, entity).where(F.col("file_date") == F.lit(file_date).cast("date"))


def read_upto(spark: SparkSession, root: str, entity: str, file_date: str | None) -> DataFrame:
    """Rows of every drop up to and including ``file_date`` (all drops when None)."""
    df = read_raw(spark, root, entity)
    if file_date is None:
        return df
    return df.where(F.col("file_date") <= F.lit(file_date).cast("date"))


def drop_dates(spark: SparkSession, root: str, entities: Sequence[str] = INCREMENTAL_ENTITIES) -> list[str]:
    """The distinct drop dates of the incremental entities, ascending.

    Only the small set of distinct dates reaches the driver; the aggregation runs on the
    cluster and reads the one ``file_date`` column.
    """
    dates = None
    for entity in entities:
        d = read_raw(spark, root, entity).select("file_date").distinct()
        dates = d if dates is None else dates.union(d)
    rows = dates.distinct().where(F.col("file_date").isNotNull()).orderBy("file_date").collect()
    return [r.file_date.isoformat() for r in rows]


def last_drop(spark: SparkSession, root: str) -> str:
    """The newest drop date of the racing feed: one ``max`` over the ``file_date`` columns.

    A scheduled run passes its drop date in; this default only serves ad-hoc runs.
    """
    parts = [read_raw(spark, root, e).agg(F.max("file_date").alias("d")) for e in INCREMENTAL_ENTITIES]
    union = parts[0]
    for p in parts[1:]:
        union = union.union(p)
    return union.agg(F.max("d")).collect()[0][0].isoformat()
