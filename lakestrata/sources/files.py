"""Delimited and JSON file readers and writers for raw deliveries.

Schemas are always declared. Malformed lines are handled in one of three modes:
quarantine (keep the raw line), drop, or fail fast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT_COL = "corrupt_record"


def _with_corrupt(schema: StructType | str, spark: SparkSession) -> StructType:
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return StructType([*st.fields, StructField(CORRUPT_COL, StringType(), True)])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, sep: str = ",", mode: str = "PERMISSIVE") -> DataFrame:
    """CSV with a declared schema. ``mode`` is PERMISSIVE, DROPMALFORMED or FAILFAST."""
    return spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", mode).csv(path)


def read_csv_quarantine(spark: SparkSession, path: str, schema: StructType | str, stage_path: str, header: bool = True) -> DataFrame:
    """Parse every line once, keeping malformed ones with their raw text in ``corrupt_record``.

    The full parse (every column plus the raw-line column) is written to ``stage_path``
    before anything is filtered. Spark's CSV reader parses only the columns a query needs,
    so whether a line counts as malformed would otherwise depend on the projection;
    staging the complete parse makes good and bad rows the same for every later query.
    """
    parsed = (
        spark.read.schema(_with_corrupt(schema, spark))
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COL)
        .csv(path)
    )
    parsed.write.mode("errorifexists").parquet(stage_path)
    return spark.read.parquet(stage_path)


def split_quarantine(staged: DataFrame, good_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write typed good rows and quarantined raw lines to their own tables; return both."""
    good_rows(staged).write.mode("errorifexists").parquet(good_path)
    quarantined_rows(staged).write.mode("errorifexists").parquet(quarantine_path)
    spark = staged.sparkSession
    return spark.read.parquet(good_path), spark.read.parquet(quarantine_path)


def good_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col(CORRUPT_COL).isNull()).drop(CORRUPT_COL)


def quarantined_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col(CORRUPT_COL).isNotNull())


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV read with no schema and no inference: text columns ``_c0``, ``_c1``, ..."""
    return spark.read.option("header", False).option("inferSchema", False).csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_json_multiline(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Whole-file JSON documents (one task per file)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def with_source_file(df: DataFrame) -> DataFrame:
    """Tag each row with the full path of the file it was read from."""
    return df.withColumn("source_file", F.col("_metadata.file_path"))


def date_in_name(path_col, pattern: str = r"(\d{4}-\d{2}-\d{2})"):
    """The date embedded in a file name (NULL when there is none)."""
    return F.to_date(F.nullif(F.regexp_extract(path_col, pattern, 1), F.lit("")))


def delivery_lines(spark: SparkSession, path: str, fields: int, header: str) -> DataFrame:
    """What text files below ``path`` hold before anything is parsed, for each drop named in their folders.

    Counts lines other than the ``header``, lines without exactly ``fields`` comma-separated
    values, repeats, and distinct second values. Files are read as plain lines; how a drop is
    spread over files does not matter.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select("value", date_in_name(F.col("_metadata.file_path")).alias("file_date"))
    # equal lines are counted together first, so that one very common line is no burden
    distinct = lines.where(F.col("value") != header).groupBy("file_date", "value").agg(F.count("*").alias("n"))
    values = F.split("value", ",")
    return distinct.groupBy("file_date").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum(F.when(F.size(values) != fields, F.col("n"))), F.lit(0)).alias("cut_lines"),
        (F.sum("n") - F.count("*")).alias("repeated_lines"), F.count_distinct(F.get(values, 1)).alias("races"),
    )


def append_with_policy(target: DataFrame, batch: DataFrame, policy: str) -> DataFrame:
    """Next state when appending ``batch`` whose schema may differ from ``target``.

    ``reject`` raises on any new or missing column (the target stays as it is); ``add``
    appends by name, old rows getting NULL in new columns; ``replace`` keeps the batch only.
    """
    new_cols = [c for c in batch.columns if c not in target.columns]
    if policy == "reject":
        if new_cols or [c for c in target.columns if c not in batch.columns]:
            raise ValueError(f"schema mismatch on append; new columns {new_cols}")
        return target.unionByName(batch)
    if policy == "add":
        return target.unionByName(batch, allowMissingColumns=True)
    if policy == "replace":
        return batch
    raise ValueError("policy must be 'reject', 'add' or 'replace'")


#: CSV options under which text is written unchanged, outer spaces included. NULL is an empty
#: field and empty text a pair of quotes, so any reader finds NULL where it belongs.
SNAPSHOT_CSV = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """A snapshot written by ``snapshot_export``, with the rows it was written from.

    Spark's reader takes empty text for NULL unless NULL has a name of its own; no field
    needs to hold the name given here.
    """
    return spark.read.schema(schema).options(**SNAPSHOT_CSV, multiLine=True, nullValue="\u2400").csv(path)


def snapshot_export(spark: SparkSession, df: DataFrame, root: str, name: str, at: str) -> DataFrame:
    """Write ``df`` as CSV with header to a new ``root/<name>_<yyyyMMddHHmmss>`` folder.

    Never overwrites an earlier snapshot (the write fails if the folder exists). The row
    count is observed during the write, not by a second pass. Returns (path, row_count).
    """
    import datetime as _dt

    t = _dt.datetime.fromisoformat(str(at))
    path = f"{root}/{name}_{t.strftime('%Y%m%d%H%M%S')}"
    obs = Observation(f"snapshot_{name}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").options(**SNAPSHOT_CSV).csv(path)
    return spark.createDataFrame([(path, int(obs.get["n"]))], "path STRING, row_count BIGINT")


def write_plain_lines(rows: DataFrame, path: str, sep: str = "|") -> None:
    """Text columns as lines of a new folder, each file with a header line; nothing is quoted, escaped or trimmed.

    The values must hold no separator, quote or line break.
    """
    plain = {"sep": sep, "header": True, "nullValue": "", "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.write.mode("errorifexists").options(**plain).csv(path)
