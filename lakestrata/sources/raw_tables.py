"""Delivered files as SQL tables: each file set is registered where it lies, in its own format."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import SNAPSHOT_CSV

#: Reader options of the formats that files are delivered in. NULL in CSV is an empty field and
#: empty text a pair of quotes; no field needs to hold the name that NULL is given here.
_CSV = {**SNAPSHOT_CSV, "multiLine": True, "nullValue": "␀"}
CSV_WITH_HEADER = ("csv", _CSV)
CSV_WITHOUT_HEADER = ("csv", {**_CSV, "header": False})
JSON_LINES = ("json", {})
JSON_DOCUMENTS = ("json", {"multiLine": True})


@dataclass(frozen=True)
class FileSet:
    """Files of one table: their folder, columns (a schema string), format and reader options."""

    path: str
    schema: str
    format: str
    options: Mapping[str, object] = field(default_factory=dict)

    def sql_options(self) -> str:
        """The options as a list for SQL; a format without any names its default text encoding."""
        shown = {k: str(v).lower() if isinstance(v, bool) else v for k, v in self.options.items()} or {"encoding": "UTF-8"}
        return ", ".join(f"'{k}' = '{v}'" for k, v in shown.items())


def count_file_rows(spark: SparkSession, files: FileSet) -> int:
    """Rows of a file set, by SQL on the files themselves."""
    return spark.sql(f"SELECT count(*) FROM {files.format}.`{files.path}` WITH ({files.sql_options()})").first()[0]


def register(spark: SparkSession, database: str, name: str, files: FileSet) -> None:
    """(Re)create table ``database.name`` over the files. Dropping it leaves them as they are."""
    spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")
    spark.sql(f"CREATE TABLE {database}.{name} ({files.schema}) USING {files.format} OPTIONS ({files.sql_options()}) LOCATION '{files.path}'")


def _profile(spark: SparkSession, table: str) -> DataFrame:
    rows = spark.table(table)
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in rows.columns])
    # equal rows are counted together, so one pass gives all figures
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies")).select("copies", (nulls * F.col("copies")).alias("nulls"))
    none = F.lit(0).cast("long")
    return distinct.agg(F.coalesce(F.sum("copies"), none).alias("row_count"), F.count("*").alias("distinct_rows"), F.coalesce(F.sum("nulls"), none).alias("null_values"))


def set_up_raw_layer(spark: SparkSession, database: str, location: str, file_sets: Mapping[str, FileSet]) -> DataFrame:
    """Register every file set as a table of ``database`` and report what each table holds.

    ``file_rows`` is counted on the files before the table exists, the other figures by
    reading the table: rows, distinct rows, and NULLs over all columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    reports = []
    for name, files in file_sets.items():
        found = count_file_rows(spark, files)
        register(spark, database, name, files)
        reports.append(_profile(spark, f"{database}.{name}").select(F.lit(name).alias("table_name"), F.lit(found).cast("long").alias("file_rows"), "*"))
    return reduce(DataFrame.unionByName, reports)
