"""The corpus pipeline from documents to pieces."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_extra_columns_of_any_name(spark, root):
    names = ["fingerprint", "component", "component_id", "score", "row", "secrets"]
    docs = spark.read.parquet(f"{root}/documents.parquet").where("doc_id < 300")
    rows = docs.union(docs.where("doc_id < 5")).withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    odd = rows.where("doc_id = 7").withColumns({"text": F.lit(None).cast("string"), "doc_id": F.lit(None).cast("long")})
    left = rows.union(odd)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, left, root)
        assert out.columns == left.columns
        assert out.where(" OR ".join(f"{n} <> concat('{n}', coalesce(doc_id, 7))" for n in names)).isEmpty()
        assert out.count() <= left.count()
        left = out
    ids = [r.doc_id for r in left.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) > 50


def test_pipeline_ends_in_pieces(spark, small_root):
    found = corpus_pipeline.run(spark, small_root)
    assert found.columns == ["doc_id", "lang", "source", "pieces"] and found.where("size(pieces) > 0").count() > 50


def test_no_documents(spark, small_root):
    none = spark.read.parquet(f"{small_root}/documents.parquet").limit(0)
    assert all(stage(spark, none, small_root).count() == 0 for _, stage in corpus_pipeline.STAGES)
