"""Exact top-k search by inner product, pruned by segment statistics at several resolutions.

A vector is cut into segments, and each segment is summed up by its mean and deviation.
For two vectors these give a lower bound of their distance, and so an upper bound of their
inner product: over segments of length L, L (m m' + s s'). Bounds are taken coarse to fine;
a candidate leaves as soon as its bound falls below the k-th best exact score found so far,
and only the survivors' products are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Segments at each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
#: Candidates and queries that meet in one task.
CANDIDATE_BLOCK, QUERY_BLOCK = 50_000, 5_000


def _statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each row's segments, scaled so that a plain product sums L (m m' + s s')."""
    cuts = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    length = np.diff(cuts)
    mean = np.add.reduceat(x, cuts[:-1], axis=1) / length
    spread = np.sqrt(np.maximum(np.add.reduceat(x * x, cuts[:-1], axis=1) / length - mean**2, 0))
    return np.concatenate([mean, spread], axis=1) * np.sqrt(np.concatenate([length, length]))


def top_products(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's place, row ids, scores) of the ``k`` largest inner products of integer vectors.

    Equal scores go to the smaller id. Of the rows that equal the query in id and vector, one
    is the query's own and is left out.
    """
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    real, asked = rows.astype(np.float64), queries.astype(np.float64)
    levels = [(_statistics(asked, s), _statistics(real, s)) for s in RESOLUTIONS]
    size = np.sqrt((real**2).sum(axis=1).max(initial=0)) * np.sqrt((asked**2).sum(axis=1))
    for q in range(len(queries)):
        own = np.arange(*np.searchsorted(row_ids, [query_ids[q], query_ids[q] + 1]))
        left = np.delete(np.arange(len(rows)), own[(rows[own] == queries[q]).all(axis=1)][:1])
        if not len(left):
            continue
        slack = 1e-9 * size[q] + 1e-6  # for rounding in the bounds
        bound = levels[0][1][left] @ levels[0][0][q]
        first = left[np.argpartition(-bound, min(4 * k, len(left)) - 1)[: 4 * k]]
        least = np.sort(rows[first] @ queries[q])[-k] if len(first) >= k else -np.inf
        left = left[bound >= least - slack]
        for own, theirs in levels[1:]:
            left = left[theirs[left] @ own[q] >= least - slack]
        score = rows[left] @ queries[q]
        best = np.lexsort((row_ids[left], -score))[:k]
        yield q, row_ids[left][best], score[best]


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, candidate_block: int = CANDIDATE_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of each query row among all other rows.

    ``vectors`` has vec_id and embedding. Components become floor(scale * x), and scores
    are their integer inner products. Vectors that are NULL or hold a NULL or non-finite
    component, or have no id, take no part; vectors of different lengths are not compared.
    Every row is a candidate, whatever its id; a query that occurs n times has its results n
    times. Queries and candidates meet in blocks of bounded size, every query block with every
    candidate block.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(scale)))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & sound & (F.size("embedding") > 0)).select("vec_id", whole.alias("v"), is_query.alias("asked")).withColumn("length", F.size("v"))
    n = vectors.count()
    row_blocks, query_blocks = max(1, -(-n // candidate_block)), max(1, -(-vectors.where(is_query).count() // query_block))
    block = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("length", block(row_blocks).alias("i"), every(query_blocks).alias("j"), "vec_id", "v")
    asked = rows.where("asked").groupBy("length", "vec_id", "v").agg(F.count("*").alias("times"))
    queries = asked.select("length", every(row_blocks).alias("i"), block(query_blocks).alias("j"), "vec_id", F.xxhash64("v").alias("vector"), "times", "v")

    columns = ["query_id", "vector", "times", "vec_id", "score"]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame(columns=columns, dtype="int64")
        found = [
            pd.DataFrame({"query_id": asked["vec_id"].iloc[q], "vector": asked["vector"].iloc[q], "times": asked["times"].iloc[q], "vec_id": ids, "score": score})
            for q, ids, score in top_products(np.stack(asked["v"]), asked["vec_id"].to_numpy(), np.stack(held["v"]), held["vec_id"].to_numpy(), k)
        ]
        return pd.concat(found) if found else pd.DataFrame(columns=columns, dtype="int64")

    keys = ["length", "i", "j"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(search, ", ".join(f"{c} long" for c in columns))
    rank = F.row_number().over(Window.partitionBy("query_id", "vector").orderBy(F.desc("score"), "vec_id"))
    ranked = best.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("query_id", "rank", "vec_id", "score")
