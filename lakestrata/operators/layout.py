"""File layout jobs: partition overwrite, partitioned export, compaction and clustering."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import VersionedTable, list_dirs, list_files, remove_own_folder, stage


def task_count(df: DataFrame, rows_per_task: int) -> int:
    """Tasks for a shuffle of ``df``: one per core at least, and more once they would get over ``rows_per_task`` rows."""
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows_per_task))


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], tasks: int | None = None) -> None:
    """Replace only the partitions present in ``df`` under ``path``; create it on first use.

    Dynamic overwrite is set on the writer, not the session, so no session setting is
    changed and other partitions survive. Rows are gathered by partition first, so tasks
    do not each write a small file into every folder; adaptive execution splits a large one.
    It goes by size alone and would leave thousands of small folders to one task, so name the
    number of ``tasks`` for those: each then writes whole folders.
    """
    gathered = df.repartition(tasks, *partition_cols) if tasks else df.hint("rebalance", *partition_cols)
    (
        gathered.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def partitioned_export(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    max_records: int | None = None,
    fmt: str = "parquet",
    spread_by: Sequence[str] = (),
) -> None:
    """One folder per partition value, at most ``max_records`` rows per file.

    Rows are first range-partitioned on the partition columns and then ``spread_by``, so
    each task writes the files of a few neighbouring folders (not a small file into every
    folder), and a folder holding a large share of the rows is split across several tasks
    instead of landing in one.
    """
    keys = [F.col(c) for c in (*partition_cols, *spread_by)]
    w = df.repartitionByRange(*keys).write.mode("errorifexists").partitionBy(*partition_cols)
    if max_records:
        w = w.option("maxRecordsPerFile", int(max_records))
    w.format(fmt).save(path)


def compact_files(spark: SparkSession, source_path: str, dest_path: str, target_rows: int) -> DataFrame:
    """Rewrite a folder of many small files as ``ceil(rows / target_rows)`` even files.

    The copy goes to ``dest_path`` (a new location); the source is untouched, so readers
    switch only once the copy is complete. The row count is answered from the Parquet
    footers, without reading the data.
    """
    src = spark.read.parquet(source_path)
    rows = src.count()
    n = max(1, math.ceil(rows / max(1, target_rows)))
    src.repartition(n).write.mode("errorifexists").parquet(dest_path)
    return spark.read.parquet(dest_path)


def compact_table(table: VersionedTable, target_rows: int) -> DataFrame:
    """Compact a versioned table: the compacted copy is written as its next version.

    Readers keep reading the current version until the new one is complete (staging and
    swap in one step); no file of the old version is touched. Each task joins neighbouring
    files, so nothing is shuffled, and no file gets over ``target_rows`` rows.
    """
    cur = table.read()
    target = max(1, target_rows)
    n = max(1, math.ceil(cur.count() / target))
    table.write(cur.coalesce(n), max_records=target)
    return table.read()


def cluster_rows(spark: SparkSession, df: DataFrame, dest_path: str, cols: Sequence[str], n_files: int, rows_per_sort: int = 1_000_000) -> DataFrame:
    """Write ``n_files`` files, each covering a narrow range of ``cols`` (range partitioning).

    Sorted within each file, so Parquet min/max statistics let a filtered read skip most
    files and row groups. A file may hold far more rows than one task should sort: tasks then
    sort ranges of about ``rows_per_sort`` rows and pack them into compressed blocks, and the
    task that writes a file only has to put its blocks in order.
    """
    ranges = n_files * max(1, math.ceil(df.count() / (n_files * rows_per_sort)))
    in_order = df.repartitionByRange(ranges, *[F.col(c) for c in cols]).sortWithinPartitions(*cols)
    if ranges == n_files:
        in_order.write.mode("errorifexists").parquet(dest_path)
        return spark.read.parquet(dest_path)
    staging = f"{dest_path}_stage_{uuid.uuid4().hex[:12]}"
    blocks = stage(_packed(in_order), staging)
    found = blocks.agg(F.max("part")).first()[0] + 1  # fewer than asked for if there are few different keys
    file = F.floor(F.col("part") * min(n_files, found) / found).cast("int")
    joined = blocks.repartitionById(n_files, file).sortWithinPartitions("part", "block")
    _unpacked(joined, df.schema).write.mode("errorifexists").parquet(dest_path)
    remove_own_folder(spark, staging)
    return spark.read.parquet(dest_path)


def _packed(df: DataFrame) -> DataFrame:
    """Blocks of compressed rows, numbered in the order of ``df``: by its partition, then within it."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for block, rows in enumerate(batches):
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_batch(rows)
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()), "rows": [out.getvalue().to_pybytes()]})

    return df.mapInArrow(pack, "part INT, block INT, rows BINARY")


def _unpacked(blocks: DataFrame, schema: StructType) -> DataFrame:
    """The rows of ``_packed`` blocks, in the order of the blocks."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for rows in b.column("rows"):
                yield from pa.ipc.open_stream(rows.as_buffer())

    return blocks.select("rows").mapInArrow(unpack, schema)


def file_count(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    return len(list_files(spark, path, suffix))



def bucket_of(col: str, buckets: int):
    """A stable hash bucket of ``col`` in ``[0, buckets)``, used as a partition column."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def merge_into_partitions(
    spark: SparkSession,
    target_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    partition_col: str,
    stage_path: str,
    merge=None,
) -> None:
    """Upsert ``batch`` into a partitioned Parquet table, rewriting only touched partitions.

    The target rows of the partitions the batch touches are read through a semi join with
    the (broadcast, at most one row per partition) list of touched partitions, so dynamic
    partition pruning skips every other partition at the scan. The merged rows are staged
    first, because a path cannot be overwritten while it is being read, and then written
    back with dynamic partition overwrite: partitions the batch does not touch are never
    read or rewritten. ``keys`` must determine ``partition_col``. ``merge(current, batch)``
    replaces the plain upsert when given (for example one that keeps first-load times).
    """
    from .merge import merge_frames
    from ..sources.tables import remove_own_folder

    repeated = batch.dropna(subset=list(keys)).groupBy(*keys).count().where("count > 1")
    if not repeated.isEmpty():
        raise ValueError(f"the batch has several rows for one key of {list(keys)}")
    if not list_files(spark, target_path, ".parquet"):
        overwrite_partitions(batch, target_path, [partition_col])
        return
    touched = batch.select(partition_col).distinct()
    current = spark.read.parquet(target_path).join(F.broadcast(touched), partition_col, "left_semi")
    current = current.select(*batch.columns)
    if merge is None:
        merged = merge_frames(current, batch, list(keys), check_unique=False)
    else:
        merged = merge(current, batch).select(*batch.columns)
    merged.write.mode("errorifexists").parquet(stage_path)
    overwrite_partitions(spark.read.parquet(stage_path), target_path, [partition_col])
    remove_own_folder(spark, stage_path)


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet table laid out in hash buckets of one key column.

    Merges rewrite only the buckets a batch touches (``merge_into_partitions``); readers see
    the table's own columns (the bucket folder column is dropped). The bucket count bounds
    the number of folders however many keys the table holds. A merge replaces the files of
    the buckets it touches, so a DataFrame read before a merge is to be read again after it.
    """

    spark: SparkSession
    root: str
    key: str
    buckets: int = 16
    bucket_col: str = "bucket"

    def exists(self) -> bool:
        return bool(list_files(self.spark, self.root, ".parquet"))

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.root).drop(self.bucket_col)

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.bucket_col, bucket_of(self.key, self.buckets))

    def merge(self, batch: DataFrame, keys: Sequence[str], merge=None) -> None:
        """Upsert ``batch`` (``merge(current, batch)`` when given) into the touched buckets."""
        import uuid

        stage_path = f"{self.root}_stage_{uuid.uuid4().hex[:12]}"
        merge_into_partitions(
            self.spark, self.root, self.with_bucket(batch), [*keys, self.bucket_col], self.bucket_col, stage_path, merge
        )

    def append_new(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose keys are not in the table yet; nothing is rewritten.

        Existing keys are read from the touched buckets only (a semi join on the bucket
        list lets partition pruning skip the rest); new rows are added as new files in
        their bucket folders, so a rerun adds nothing and no existing file changes.
        """
        new = self.with_bucket(rows)
        if self.exists():
            touched = new.select(self.bucket_col).distinct()
            existing = (
                self.spark.read.parquet(self.root)
                .join(F.broadcast(touched), self.bucket_col, "left_semi")
                .select(*keys, self.bucket_col)
            )
            new = new.join(existing, [*keys, self.bucket_col], "left_anti").select(*new.columns)
        self._add(new)

    def append(self, rows: DataFrame) -> None:
        """Add all rows as new files in their bucket folders; stored files are neither read nor changed."""
        self._add(self.with_bucket(rows))

    def _add(self, rows: DataFrame) -> None:
        rows.hint("rebalance", self.bucket_col).write.mode("append").partitionBy(self.bucket_col).parquet(self.root)


@dataclass(frozen=True)
class RangedTable:
    """A Parquet table in folders of ``width`` consecutive values of an integer key.

    Rows that arrive together mostly have neighbouring keys, so merging a small batch reads
    and rewrites few folders, however large the table is. ``lead`` names columns that have
    folders of their own above the ranges. Rows without a key share one folder. A merge
    replaces files, so a DataFrame read before it is to be read again.
    """

    spark: SparkSession
    root: str
    key: str
    schema: str
    width: int
    lead: tuple[str, ...] = ()

    @staticmethod
    def open(spark: SparkSession, root: str, key: str, schema: str, like: DataFrame, rows_per_range: int = 1_000_000, lead: tuple[str, ...] = ()) -> RangedTable:
        """The table below ``root``; a new one gets ranges that hold about ``rows_per_range`` rows of ``like``.

        The folders' names tell the width, so it stays the same for the table's whole life.
        """
        folder = root
        for _ in lead:
            below = [d for d in list_dirs(spark, folder) if "=" in d]
            folder = f"{folder}/{below[0]}" if below else folder
        for name in list_dirs(spark, folder):
            if name.startswith(f"{key}_per_"):
                return RangedTable(spark, root, key, schema, int(name.split("=")[0].rsplit("_", 1)[1]), lead)
        r = like.agg(F.count(key).alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).first()
        width = math.ceil((r.high - r.low + 1) * rows_per_range / r.n) if r.n else rows_per_range
        return RangedTable(spark, root, key, schema, width, lead)

    @property
    def folders(self) -> list[str]:
        """The partition columns."""
        return [*self.lead, f"{self.key}_per_{self.width}"]

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self.folders[-1], F.floor(F.col(self.key) / self.width).cast("long"))

    def read(self) -> DataFrame:
        """All rows, with the columns of ``schema``; none before the first merge."""
        fields = StructType.fromDDL(self.schema)
        if not list_files(self.spark, self.root, ".parquet"):
            return self.spark.createDataFrame([], fields)
        return self._stored().select(*fields.names)

    def _stored(self) -> DataFrame:
        return self.spark.read.schema(StructType.fromDDL(f"{self.schema}, {self.folders[-1]} BIGINT")).parquet(self.root)

    def touched_by(self, batch: DataFrame) -> DataFrame:
        """The stored rows of the folders that hold keys of ``batch``; other folders are not read."""
        if not list_files(self.spark, self.root, ".parquet"):
            return self.read()
        touched = self._placed(batch).select(*self.folders).distinct()  # one row for each folder at most
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in self.folders]
        return self._stored().alias("old").join(F.broadcast(touched.alias("new")), same, "left_semi").select(*StructType.fromDDL(self.schema).names)

    def merge(self, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Store ``merge(current, batch)``, where ``current`` holds the rows of the folders that the batch touches.

        ``batch`` is read several times: stage it first. The new rows are staged as well, as
        files cannot be replaced while they are read.
        """
        current = self.touched_by(batch)
        staging = f"{self.root}_stage_{uuid.uuid4().hex[:12]}"
        overwrite_partitions(stage(self._placed(merge(current, batch).select(*current.columns)), staging), self.root, self.folders)
        remove_own_folder(self.spark, staging)
