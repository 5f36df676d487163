"""Versioned Parquet tables: each write is a new complete version folder.

Parquet has no transactions, so a table here is a root folder holding ``v00001``,
``v00002``, ... Each write goes to the next version folder and becomes current only once
Spark has written its ``_SUCCESS`` marker, so a reader never sees a half-written state
and the state it reads from is never overwritten while it is read. Older versions are
kept; the only folders ever removed are staging folders a job created itself in the same
run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Full paths of data files below ``path``, recursively, skipping hidden files."""
    fs, p, _ = _fs(spark, path)
    out = []
    if not fs.exists(p):
        return out
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or not name.endswith(suffix):
            continue
        out.append(st.getPath().toString())
    return sorted(out)


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table kept as numbered, complete version folders under ``root``."""

    spark: SparkSession
    root: str
    partition_by: tuple[str, ...] = ()

    def versions(self) -> list[int]:
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v") and name[1:].isdigit():
                if path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                    out.append(int(name[1:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:05d}"

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v is None:
            raise FileNotFoundError(f"table {self.root} has no complete version")
        return self.spark.read.parquet(self.path(v))

    def read_or(self, empty: DataFrame) -> DataFrame:
        """The current state, or ``empty`` (typed, zero rows) when the table is new."""
        return self.read() if self.exists() else empty

    def next_version(self) -> int:
        """The number past every version folder, complete or not.

        So a write that died half way (no ``_SUCCESS``) neither blocks the retry nor is ever read.
        """
        taken = [int(n[1:]) for n in list_dirs(self.spark, self.root) if n.startswith("v") and n[1:].isdigit()]
        return max(taken, default=0) + 1

    def write(self, df: DataFrame, max_records: int = 0) -> int:
        """Write ``df`` as the next version, with ``max_records`` rows a file at most (0: as the session says), and return its number."""
        v = self.next_version()
        w = df.write.mode("errorifexists")
        if max_records:
            w = w.option("maxRecordsPerFile", max_records)
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(self.path(v))
        return v


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling job created itself in this run."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to a new staging folder and read it back.

    Cuts the lineage (later steps read files, not the plan) and makes every step that
    observes ``df`` run in full, even when a later join would let the planner skip it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
