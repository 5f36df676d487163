"""Near-duplicate documents by SimHash fingerprints and a binary-trie self-join.

Every distinct fingerprint is a path in a binary trie. The self-join walks pairs of trie
nodes at equal depth together, adds up the bits in which their paths differ, and drops a
pair as soon as it exceeds the allowed distance. To spread the walk over tasks, the 64 bits
are cut into one block more than the distance: two linked fingerprints agree in at least
one block, so there is one trie for each block, with that block's bits first, and a task
holds whole subtrees below them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.llm.components import connected_components
from lakestrata.session import run_folder

#: Fingerprints below one block value that a task takes; larger subtrees are dealt out as pairs of parts.
SUBTREE_ROWS = 200_000
#: Pairs of trie nodes that one numpy pass holds.
FRONTIER = 1_000_000

_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of one UTF-8 text, as a signed integer."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    else:
        grams = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(g, 42) for g in grams), np.uint64)
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text", column: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of each whole text (a long) as one more column.

    A-Z are lower-cased, words are cut at ASCII white space, and ``shingle`` consecutive
    words make a shingle; a shorter text is one shingle. NULL and blank texts get 0.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(b.num_columns - 1).cast(pa.binary())
            value = pa.array([fingerprint(t.as_py() or b"", shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], value], [*b.schema.names[:-1], column])

    keep = [c for c in docs.columns if c != column]
    schema = T.StructType([*(docs.schema[c] for c in keep), T.StructField(column, T.LongType())])
    return docs.select(*keep, F.col(text).cast("binary").alias("__text")).mapInArrow(rows, schema)


def trie_links(prints: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of a group within ``distance`` bits, as two index arrays.

    ``prints`` (uint64) are sorted within each group, and groups lie one after another. The
    links form a star over each connected set, so there are fewer links than fingerprints.
    """
    n = len(prints)
    root = np.arange(n)
    edge = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1], [True]])) if n else np.zeros(1, int)
    low, high = edge[:-1], edge[1:]
    ones: dict[int, np.ndarray] = {}

    def split(lo: np.ndarray, hi: np.ndarray, depth: int) -> np.ndarray:
        if depth not in ones:
            ones[depth] = np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        return hi - (ones[depth][hi] - ones[depth][lo])

    def link(a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            ra, rb = root[a], root[b]
            apart = ra != rb
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while not np.array_equal(up := root[root], root):
                root[:] = up

    # a pair of nodes is two ranges of rows and the bits in which their paths differ
    todo = [(0, low, high, low, high, np.zeros(len(low), np.int64))]
    while todo:
        depth, al, ah, bl, bh, used = todo.pop()
        if len(al) > FRONTIER:
            half = len(al) // 2
            todo += [(depth, al[s], ah[s], bl[s], bh[s], used[s]) for s in (slice(half, None), slice(0, half))]
            continue
        leaf = (ah - al == 1) & (bh - bl == 1)
        a, b = al[leaf], bl[leaf]
        near = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        link(a[near], b[near])
        al, ah, bl, bh, used = (x[~leaf] for x in (al, ah, bl, bh, used))
        if not len(al) or depth == 64:
            continue
        am, bm = split(al, ah, depth), split(bl, bh, depth)
        same = al == bl
        parts = [(al, am, bl, bm, used), (am, ah, bm, bh, used), (al, am, bm, bh, used + 1), tuple(x[~same] for x in (am, ah, bl, bm, used + 1))]
        al, ah, bl, bh, used = (np.concatenate(x) for x in zip(*parts))
        keep = (ah > al) & (bh > bl) & (used <= distance)
        todo.append((depth + 1, *(x[keep] for x in (al, ah, bl, bh, used))))
    linked = np.flatnonzero(root != np.arange(n))
    return linked, root[linked]


def fingerprint_links(prints: DataFrame, distance: int, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints of column ``fingerprint`` within ``distance`` bits."""
    blocks = distance + 1
    width = 64 // blocks
    value = F.col("fingerprint")
    turned = F.array(*[
        F.struct(
            F.lit(k).alias("trie"),
            (F.shiftleft(value, k * width).bitwiseOR(F.shiftrightunsigned(value, 64 - k * width)) if k else value).alias("path"),
        )
        for k in range(blocks)
    ])
    top = min(width, 16)
    paths = prints.select(F.inline(turned)).withColumn("top", F.shiftrightunsigned("path", 64 - top))
    # at most (distance + 1) * 65536 rows
    large = paths.groupBy("trie", "top").count().where(F.col("count") > subtree_rows).select("trie", "top", F.ceil(F.col("count") / subtree_rows).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("path"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1))
    dealt = (
        paths.join(F.broadcast(large), ["trie", "top"], "left")
        .select("trie", "top", "path", F.coalesce(part, F.lit(0)).alias("part"), other.alias("other"))
        .select("trie", F.xxhash64("trie", "top", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "path")
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def walked(rows: np.ndarray) -> pa.RecordBatch:
            paths_, shift = rows[2].view(np.uint64), (rows[0] * width).astype(np.uint64)
            a, b = trie_links(paths_, rows[1], distance)
            back = lambda i: ((paths_[i] >> shift[i]) | (paths_[i] << ((np.uint64(64) - shift[i]) % np.uint64(64)))).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(back(a)), pa.array(back(b))], ["u", "v"])

        for b in batches:
            held.append(np.stack([b.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1, 2)]))
            if sum(x.shape[1] for x in held) >= SUBTREE_ROWS:
                rows = np.concatenate(held, axis=1)
                cut = np.searchsorted(rows[1], rows[1, -1])  # the last cell may go on
                if cut:
                    yield walked(rows[:, :cut])
                held = [rows[:, cut:]]
        if held:
            yield walked(np.concatenate(held, axis=1))

    # paths are unsigned: the sign bit turned over sorts them as such
    ordered = dealt.repartition("cell").sortWithinPartitions("cell", F.col("path").bitwiseXOR(F.lit(-(1 << 63))))
    return ordered.select(F.col("trie").cast("long"), "cell", "path").mapInArrow(links, "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own included.
    Equal fingerprints are joined once, however many documents share them. Repeated rows
    stay repeated; rows with a NULL id take part, and have a NULL component only where no
    row they reach has an id.
    """
    path = run_folder(docs.sparkSession, "fingerprints")
    with_fingerprint(docs.select(F.col(doc_id).alias("doc_id"), "text"), shingle).select("doc_id", "fingerprint").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    return rows.join(fingerprint_components(rows, distance), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_components(rows: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, component, component_id) of each distinct fingerprint in ``rows`` (doc_id, fingerprint).

    ``component`` names the connected set by one of its fingerprints, ``component_id`` by
    its smallest document id.
    """
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    found = connected_components(fingerprint_links(prints, distance))
    named = prints.join(found, prints["fingerprint"] == found["node"], "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return named.join(least, "component").select("fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, doc_id: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``.

    The document with the smallest id stays (an id before NULL, then the smaller text hash).
    """
    spark = docs.sparkSession
    path = run_folder(spark, "fingerprints")
    with_fingerprint(docs, shingle, column="__fingerprint").withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    prints = rows.select(F.col(doc_id).alias("doc_id"), F.col("__fingerprint").alias("fingerprint"), F.xxhash64("text").alias("text_hash"), "__row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "__row")
    # a minimum is combined within each task first, so a group of copies never meets in one
    first = prints.join(fingerprint_components(prints, distance), "fingerprint").groupBy("component").agg(F.min(order).alias("first")).select("first.__row")
    # only row numbers are moved; the texts stay where they are as long as few rows go
    rest = prints.select("__row").join(first, "__row", "left_anti")
    return rows.join(rest, "__row", "left_anti").select(*docs.columns)
