"""File streams: pick up delimited files as they land, append them, keep running totals and a timing board.

The jobs are Structured Streaming queries with a checkpoint, so a stopped job resumes
where it left off: each file is processed exactly once. They run with the
``availableNow`` trigger, which processes everything that has landed and then stops;
scheduled repeatedly, that is an incremental batch job with streaming's bookkeeping.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.layout import BucketedTable
from ..sources.tables import VersionedTable


def stream_csv(spark: SparkSession, source_dir: str, schema: StructType | str, header: bool = False) -> DataFrame:
    """A streaming DataFrame over CSV files landing in ``source_dir`` (schema declared)."""
    return spark.readStream.schema(schema).option("header", header).csv(source_dir)


def append_stream(
    stream: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Append the (optionally transformed) stream to a Parquet folder; resumes from its checkpoint."""
    df = transform(stream) if transform else stream
    q = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def running_totals(
    stream: DataFrame,
    keys: list[str],
    aggs: list,
    sink_root: str,
    checkpoint_dir: str,
) -> None:
    """Stateful totals per key with no expiry, kept in the checkpoint's state store.

    Each micro-batch emits the complete result, which is written as a new version of a
    versioned table; the newest version is the current total. State grows with the number
    of distinct keys (one row per key), never with the number of input rows.
    """
    table = VersionedTable(stream.sparkSession, sink_root)
    result = stream.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, epoch: int) -> None:
        table.write(batch)

    q = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


LAP_CSV_SCHEMA = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"


def lap_rows(stream: DataFrame) -> DataFrame:
    """Raw lap-time columns renamed as in the processed table, tagged with their file."""
    return stream.select(
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        "lap",
        "position",
        "time",
        "milliseconds",
        F.col("_metadata.file_path").alias("source_file"),
    )


def lap_stream_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process every lap file landed so far into the sink, then return the whole sink."""
    append_stream(stream_csv(spark, source_dir, LAP_CSV_SCHEMA), sink_dir, checkpoint_dir, lap_rows)
    return spark.read.parquet(sink_dir)


def lap_running_totals(spark: SparkSession, source_dir: str, sink_root: str, checkpoint_dir: str) -> DataFrame:
    """Laps and total lap time per driver over every lap file landed so far."""
    s = stream_csv(spark, source_dir, LAP_CSV_SCHEMA)
    running_totals(
        s,
        ["driverId"],
        [F.count(F.lit(1)).alias("laps"), F.sum("milliseconds").cast("bigint").alias("total_ms")],
        sink_root,
        checkpoint_dir,
    )
    table = VersionedTable(spark, sink_root)
    return table.read().select(F.col("driverId").alias("driver_id"), "laps", "total_ms")


def timing_entries(rows: DataFrame, lap_numbers: Column) -> DataFrame:
    """One entry per driver and race: the lap numbers seen, the latest lap, the place there and the best time."""
    newest = F.max(F.struct("last_lap", (-F.col("position")).alias("behind"))).alias("newest")
    found = rows.groupBy("race_id", "driver_id").agg(lap_numbers.alias("lap_numbers"), newest, F.min("best_ms").alias("best_ms"))
    return found.select("race_id", "driver_id", "lap_numbers", "newest.last_lap", (-F.col("newest.behind")).alias("position"), "best_ms")


def read_timing_board(board: BucketedTable) -> DataFrame:
    """The board as it stands: the entries that the files left for a driver in a race, made into one."""
    whole = timing_entries(board.read(), F.array_distinct(F.flatten(F.collect_list("lap_numbers"))))
    return whole.select("race_id", "driver_id", F.size("lap_numbers").cast("long").alias("laps"), "last_lap", "position", "best_ms")


def live_timing_board(spark: SparkSession, source_dir: str, board: BucketedTable, checkpoint_dir: str) -> DataFrame:
    """Each driver's laps, latest lap, place and best time per race, brought up to date file by file.

    Each file adds one entry per driver and race it tells of, and nothing stored is read or
    rewritten for it, so its cost does not depend on the size of the board. Entries can be
    joined in any order and any number of times: repeated and late lines change nothing they
    should not, nor does a file that is stored again after a failure. Read the board with
    ``read_timing_board``.
    """
    laps = spark.readStream.schema(LAP_CSV_SCHEMA).option("maxFilesPerTrigger", 1).csv(source_dir)
    lines = laps.toDF("race_id", "driver_id", "last_lap", "position", "time", "best_ms")

    def store(batch: DataFrame, epoch: int) -> None:
        board.append(timing_entries(batch, F.collect_set("last_lap")))

    q = lines.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    q.awaitTermination()
    return read_timing_board(board)
