"""The corpus operators applied to the tables of a corpus folder, each over its whole table.

A corpus folder holds ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding) as Parquet.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm import decontaminate, main_text, merge_replay, merkle, personal_data, quality, sampled_pieces, secret_scan, simhash, token_alignment, token_store, toxicity
from lakestrata.llm.labelled import bag_sample, id_remainder
from lakestrata.llm.nearest import nearest_by_product
from lakestrata.llm.spans import in_order, spans_text
from lakestrata.llm.textmap import with_text_columns
from lakestrata.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _kind_counts(spans: str, kinds: list[str]) -> list[Column]:
    return [F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}") for k in kinds]


def _span_columns(found: DataFrame, spans: str, base: list[str], kinds: list[str], *more: Column) -> DataFrame:
    """Counts and a digest of the ``base`` kinds' spans, and all spans as text."""
    own = F.filter(spans, lambda s: s["kind"].isin(base))
    return found.select("doc_id", *_kind_counts(spans, kinds), F.sha2(spans_text(own, base), 256).alias("base_sha256"), spans_text(F.col(spans), kinds).alias("spans"), *more)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each kind of personal data, all spans and their scores, and a digest of the base kinds' spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scores = in_order(F.col("personal_data"), personal_data.KINDS, lambda s: F.round(s["score"], 2)).alias("scores")
    return _span_columns(personal_data.with_personal_data(docs), "personal_data", personal_data.KINDS[:4], personal_data.KINDS, scores)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hex and the smallest document id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def with_quality(docs: DataFrame, folder: str, column: str = "score") -> DataFrame:
    """``docs`` with a quality score (0 to 1) as ``column``, learned from the folder's labels.

    Documents whose id's crc32 leaves 1 modulo 3 are kept out of the training.
    """
    known = _table(docs.sparkSession, folder, "labels").where(id_remainder("doc_id", 3) != 1)
    model = quality.fit(*bag_sample(_table(docs.sparkSession, folder, "documents"), known, "quality", quality.ngram_sets))
    return with_text_columns(docs, f"{column} double", lambda texts, _: [pa.array(model.scores(texts))])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its quality score, whether it was held out of training, and the decision at 0.5."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs, folder).select("doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, whether it was held out of training, and the decision at 0.3.

    Documents whose id's crc32 leaves 2 modulo 4 are kept out of the training.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    known = _table(spark, folder, "labels").where(id_remainder("doc_id", 4) != 2)
    model = toxicity.fit(*bag_sample(docs, known, "toxic", toxicity.subword_bags))
    scored = with_text_columns(docs, "score double", lambda texts, _: [pa.array(model.scores(texts))])
    return scored.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) where the document contains the item."""
    found = decontaminate.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "containment", "item_shingles")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each kind of secret, all spans, and a digest of the base kinds' spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _span_columns(secret_scan.with_secrets(docs), "secrets", secret_scan.BASE_KINDS, secret_scan.KINDS)


def token_digests(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Per document: where its token ids start in the whole corpus, how many there are, and their crc32, read back from the written shards."""
    path = run_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), path, tokenizer or token_store.tokenizer_path())
    return token_store.read_tokens(spark, path, digests=True)


def sampled_segmentations(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Per document: the piece ids of one sampled segmentation, and whether decoding them gives the text back."""
    model = model or sampled_pieces.model_path()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    cut = sampled_pieces.with_pieces(docs, model, F.col("doc_id"), check="lossless")
    return cut.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all other vectors."""
    return nearest_by_product(_table(spark, folder, "embeddings").select("vec_id", "embedding"), F.col("vec_id") % 50 == 0)


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: the text of its article without what surrounds it, and its length in code points."""
    model = main_text.trained()
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    read = lambda texts, _: [pa.array([t for at in range(0, len(texts), 500) for t in main_text.main_texts(model, [x.decode("utf-8", "replace") for x in texts[at : at + 500]])], pa.string())]
    found = with_text_columns(pages, "text string", read, "html")
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def replayed_tokens(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Per document: the number of its token ids, their digest, and the digest of the bytes that they decode to."""
    ranks = ranks or merge_replay.ranks_path()

    def digests(texts: list[bytes], _) -> list[pa.Array]:
        own = merge_replay.vocabulary(ranks)
        ids = own.encode([t.decode("utf-8", "replace") for t in texts])
        sha256 = lambda values: pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())
        return [pa.array(list(map(len, ids)), pa.int64()), sha256(ids), sha256(map(own.decode, ids))]

    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return with_text_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", digests).drop("text")


def tamper_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its leaf, roots and proof in the Merkle manifest, and whether a changed copy still verifies.

    In the copy, documents whose id's crc32 is a multiple of 7 have one character more on record.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = _table(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, merkle.row_digest([*fields[:3], F.col("n_chars") + 1, "text"]))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(fields).alias("leaf"), changed.alias("changed"))
    proven = merkle.with_proofs(leaves, "lang", "doc_id")
    folded = merkle.folded_root(F.coalesce("changed", "leaf"), F.col("proof"))
    found = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(merkle.siblings(F.col("proof")), ""), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def tokenizer_links(spark: SparkSession, folder: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Per document: how two tokenizers cut it, and how common the pairs of ids that they link are in all documents."""
    own_tokenizer, own_model = (tokenizer, model) if tokenizer and model else token_alignment.tokenizer_paths()
    return token_alignment.aligned_documents(_table(spark, folder, "documents"), tokenizer or own_tokenizer, model or own_model)
