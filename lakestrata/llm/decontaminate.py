"""Finding short benchmark items inside long documents by MinHash containment.

Texts are sets of five-word shingles. Under one shared hash order, an item's smallest
hashes are a uniform sample of its shingles, so each of them lies in a document with the
probability that is the item's containment there, however long the document is. Items are
partitioned by size: an item of q shingles is represented by its floor((1 - t) q) + 1
smallest hashes. A document that holds the share t of the item's shingles can miss
no more than floor((1 - t) q), so at least one of these hashes is always in it and
no containment is overlooked. Documents too small to hold that share are left out. What
the search proposes is then verified on the shingles themselves.

All work is Spark column expressions and joins. What the search proposes and what is found is
written to the shared folder first. So Spark knows its size before it joins it with the texts,
and moves the texts only if there is too much of it to be sent to every task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.session import run_folder
from lakestrata.sources.tables import stage

SHINGLE = 5
CONTAINMENT = 0.8


def _with_words(rows: DataFrame) -> DataFrame:
    """Lower-case runs of letters and digits of ``text``."""
    return rows.withColumn("words", F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), ""))


def _shingles(make) -> Column:
    """One value for each run of five words; a shorter text is one run, a blank one has none."""
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE, F.lit(0))), make)
    return F.when(F.size("words") > 0, F.array_distinct(runs)).otherwise(F.array())


def _hashes() -> Column:
    return _shingles(lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE))))


def _strings() -> Column:
    return _shingles(lambda i: F.array_join(F.slice("words", i + 1, F.lit(SHINGLE)), " "))


def _stored(rows: DataFrame) -> DataFrame:
    return stage(rows, f"{run_folder(rows.sparkSession, 'decontaminate')}/rows")


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, text_hash, item_id, containment, item_shingles) of every item that a document contains.

    An item is contained if the document has at least ``containment`` of its distinct
    shingles. Items of fewer than five words match only a text of those same words; blank
    and NULL texts match nothing. ``text_hash`` (xxhash64) tells rows of the same id apart;
    repeated rows give one result.
    """
    known = _with_words(items.select("item_id", "text").distinct()).select("item_id", _strings().alias("shingles"), _hashes().alias("hashes"))
    needed = F.ceil(F.size("hashes") * F.lit(containment) - F.lit(1e-9)).cast("int")
    probes = known.select("item_id", needed.alias("needed"), F.explode(F.slice(F.array_sort("hashes"), F.lit(1), F.size("hashes") - needed + 1)).alias("hash"))

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where("text IS NOT NULL")
    hashed = _with_words(texts).select("doc_id", "text_hash", F.size("words").alias("n_words"), F.explode(_hashes()).alias("hash"))
    proposed = hashed.join(probes, "hash").where("coalesce(n_words, 0) >= needed").select("doc_id", "text_hash", "item_id").distinct()

    proposed = _stored(proposed.toDF("__id", "__hash", "item_id"))
    same = F.col("__id").eqNullSafe(F.col("doc_id")) & (F.col("__hash") == F.col("text_hash"))
    found = _with_words(texts.join(proposed, same)).select("doc_id", "text_hash", "item_id", _strings().alias("held"))
    shared = F.size(F.array_intersect("shingles", "held"))
    return (
        found.join(known, "item_id")
        .select("doc_id", "text_hash", "item_id", (shared / F.size("shingles")).alias("containment"), F.size("shingles").alias("item_shingles"))
        .where(F.col("containment") >= containment - 1e-9)
        .distinct()
    )


def without_contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` whose texts contain none of the items."""
    found = _stored(contained_items(docs, items, containment).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct())
    return docs.join(found, F.col("__id").eqNullSafe(F.col("doc_id")) & (F.col("__hash") == F.xxhash64("text")), "left_anti")
