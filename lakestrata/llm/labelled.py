"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows of each class that a classifier is fitted on, at most.
ROWS_PER_CLASS = 2_000


def id_remainder(doc_id: str, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % modulus


def bag_sample(docs: DataFrame, labels: DataFrame, label: str, bags, per_class: int = ROWS_PER_CLASS) -> tuple[list[np.ndarray], np.ndarray, float]:
    """Feature bags of up to ``per_class`` labelled documents of each class, their labels, and the share of label 1 in all labels.

    ``bags`` maps a list of UTF-8 texts to one integer array for each; it runs on the
    executors, so whole texts never reach the caller. Which rows are taken depends only on
    the hash of their ids. Rows with a NULL id or label are not used.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)").distinct()
    share = known.agg(F.avg("label")).first()[0] or 0.0
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [r for k in (0, 1) for r in known.where(F.col("label") == k).orderBy(*order).limit(per_class).collect()]
    if not chosen:
        return [], np.zeros(0, int), share
    picked = docs.sparkSession.createDataFrame(chosen, known.schema)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = bags([t or b"" for t in b["text"].to_pylist()])
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["label"], pa.array([x.astype(np.int32).tobytes() for x in found], pa.binary())], ["doc_id", "label", "bag"])

    # at most 2 * per_class ids: a bounded broadcast
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(picked), "doc_id")
    found = sorted(texts.mapInArrow(rows, "doc_id bigint, label int, bag binary").collect(), key=lambda r: (r.doc_id, r.label, bytes(r.bag)))
    return [np.frombuffer(r.bag, np.int32) for r in found], np.array([r.label for r in found], int), share
