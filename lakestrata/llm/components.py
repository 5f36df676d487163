"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v), component being its smallest reachable node.

    Alternates two contractions until nothing changes: every node points its larger
    neighbours, then its smaller ones, to its smallest neighbour. Edges never outnumber the
    input's, and the count of steps grows with the logarithm of the longest path. Each
    step's edges are written to the shared checkpoint folder, so a lost executor costs one
    step. Self-links and NULLs are ignored.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    edges = edges.select("u", "v").where("u <> v")
    before = None
    for step in range(200):
        both = edges.union(edges.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        path = f"{folder}/{step}"
        smaller.union(low).distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("components did not settle")
    return edges.toDF("node", "component").union(edges.select("v", "v").distinct())
