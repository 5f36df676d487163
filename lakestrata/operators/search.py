"""Ranked full-text search of many search texts over a table at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import stage

_WORD = r"[\p{L}\p{Nd}]+"
#: How fast repeats of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters and digits of any script, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)), F.lower)


def ranked_search(rows: DataFrame, keys: Sequence[str], texts: Sequence[str], searches: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best rows for each search (search_id, text): search_id, place, the row's keys and score.

    Scores are BM25: rare words count for more, repeats for less and less, and long texts
    need more of them. Scores are compared after rounding to six decimals, then by ``keys``.
    Rows without any search word are never found.

    Only words that some search asks for leave the scan, so what is shuffled grows with the
    hits and not with the texts. The best rows of a search are picked inside each task first.
    """
    spark = rows.sparkSession
    whole = F.concat_ws("\n", *texts)
    asked = searches.select("search_id", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))
    held = rows.select(*keys, words(whole).alias("words")).select(*keys, F.size("words").alias("length"), F.explode("words").alias("word"))
    hits = held.join(asked.select("word").distinct(), "word").groupBy(*keys, "length", "word").agg(F.count("*").alias("times"))
    hits = stage(hits, f"{run_folder(spark, 'search')}/hits")

    total, mean = rows.agg(F.count("*"), F.avg(F.regexp_count(whole, F.lit(_WORD)))).first()
    rarity = F.log(1 + (F.lit(total) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    known = asked.join(hits.groupBy("word").agg(F.count("*").alias("holders")), "word").select("search_id", "word", rarity.alias("rarity"))
    long = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean)
    gain = F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * long)
    scores = hits.join(known, "word").groupBy("search_id", *keys).agg(F.round(F.sum(gain), 6).alias("score"))
    best = Window.partitionBy("search_id").orderBy(F.desc("score"), *keys)
    return scores.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top).select("search_id", "place", *keys, "score")
