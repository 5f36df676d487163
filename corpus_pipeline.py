"""A training corpus from raw documents: reject, deduplicate, decontaminate, mask, and cut into pieces.

Each stage takes (spark, docs, folder) and returns a DataFrame. ``run`` writes every
stage's result as Parquet under the shared checkpoint folder and reads it again for the next
one, so a lost executor never costs more than the stage it was working on.

Documents have doc_id, text, n_chars, lang and source. All stages but the last return the
columns they were given, others included, whatever their names. NULL and empty texts count as
empty: they are near duplicates of each other and hold no benchmark item and no secret.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import decontaminate, queries, sampled_pieces, secret_scan, simhash
from lakestrata.session import run_folder


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return queries.with_quality(docs, folder, "__quality").where("__quality >= 0.5").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, distance=3)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontaminate.without_contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets masked and their lengths counted anew."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def segmented_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Per document: the piece ids of one sampled segmentation."""
    return sampled_pieces.with_pieces(docs, sampled_pieces.model_path(), F.col("doc_id")).select("doc_id", "lang", "source", "pieces")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark", clean_documents),
    ("secrets", masked_documents),
    ("pieces", segmented_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
