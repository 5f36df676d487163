"""Publishing staged rows source by source, each only after a check against its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import VersionedTable


def check_staged(staged: DataFrame, expected: DataFrame) -> DataFrame:
    """One verdict per source: 'Success' if each of its ids is staged exactly once and no others are.

    ``staged`` and ``expected`` have the columns source_id and record_id; repeated expected
    ids count once. Only sources with expected ids are judged.
    """
    keys = ["source_id", "record_id"]
    ids = expected.select(*keys).distinct().withColumn("known", F.lit(1))
    both = staged.groupBy(*keys).agg(F.count("*").alias("copies")).join(ids, keys, "full")
    found = both.groupBy("source_id").agg(
        F.count("known").alias("source_ids"), F.coalesce(F.sum("copies"), F.lit(0)).alias("staged_rows"),
        F.count_if(F.col("copies").isNull()).alias("missing_ids"), F.count_if(F.col("known").isNull() | (F.col("copies") > 1)).alias("wrong"),
    )
    good = (F.col("missing_ids") == 0) & (F.col("wrong") == 0)
    return found.where("source_ids > 0").select("source_id", "source_ids", "staged_rows", "missing_ids", F.when(good, "Success").otherwise("Failed").alias("result"))


class PublishedSources:
    """Published rows below ``root``, a versioned table for each source.

    A source changes by one complete new version, so readers never see part of it, and a
    source that fails its check keeps the version it had.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def source(self, source_id: int) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/source_{source_id}")

    def rows(self, source_id: int) -> int:
        table = self.source(source_id)
        return table.read().count() if table.exists() else 0

    def publish(self, staged: DataFrame, expected: DataFrame, run_id: str) -> DataFrame:
        """Check ``staged`` (a stored table), log a verdict per source, and publish those that passed.

        Returns the verdicts with the number of rows published afterwards. They are a row for
        each source and steer the run, so they are the only rows brought to the driver.
        """
        verdicts = check_staged(staged, expected)
        found = verdicts.orderBy("source_id").collect()
        log = self.spark.createDataFrame(found, verdicts.schema).withColumn("run_id", F.lit(run_id))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/verdicts")
        for v in found:
            if v.result == "Success":
                self.source(v.source_id).write(staged.where(F.col("source_id") == v.source_id))
        after = [(*v, self.rows(v.source_id)) for v in found]
        return self.spark.createDataFrame(after, "source_id INT, source_ids BIGINT, staged_rows BIGINT, missing_ids BIGINT, result STRING, published_rows BIGINT")
