"""A Merkle manifest of a dataset, with a proof for every row.

The rows of each group are the leaves of a binary tree, and the groups' roots are the leaves
of one more. A row's proof holds the digests beside its way up; with them, anyone who has
the row and the dataset's root can tell whether the row is unchanged.

Proofs come from pointer jumping. At first every node knows its own sibling and its parent.
Joining the nodes to themselves then doubles how far up each one reaches: it takes over the
siblings that the ancestor it points to has gathered, and that ancestor's pointer. A tree of
a billion rows needs five such joins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestrata.session import run_folder

#: Levels of a tree that one task builds above each stretch of nodes.
STRETCH = 10
#: A step of a proof: one byte for the sibling's side (0 for no sibling), then its digest.
_NONE, _LEFT, _RIGHT = b"\0", b"\1", b"\2"
_WIDTH = 33


def row_digest(values: Sequence[Column | str]) -> Column:
    """Hex SHA-256 of a row: of each value its length in bytes, a colon and its text, or a dash for NULL."""
    text = lambda v: (F.col(v) if isinstance(v, str) else v).cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(v)).cast("string"), F.lit(":"), text(v)), F.lit("-")).cast("binary") for v in values]), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their place in their ``tree`` (from 0, by ``order``) and its size; and (tree, size) of all trees.

    Rows are sorted across tasks, and a task's places begin where those of the tasks before
    it end, so a tree that holds most rows is numbered by many tasks.
    """
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "leaves")
    keys = ["tree", *order]
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("__task", F.shiftright("__at", 33))
    # one row for each tree, and one more for each task at most
    stretches = rows.groupBy("tree", "__task").agg(F.min("__at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(own.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = stretches.select("tree", "__task", (before - F.col("first")).alias("shift"), F.sum("n").over(own).alias("size"))
    placed = rows.join(starts, ["tree", "__task"]).withColumn("place", F.col("__at") + F.col("shift")).drop("__at", "__task", "shift")
    return placed, stretches.groupBy("tree").agg(F.sum("n").alias("size"))


def _stretch(nodes: list[bytes], levels: int) -> tuple[list[tuple[int, int, bytes]], bytes]:
    """(level, place, proof step) of all nodes below the top of a stretch of hex digests, and its top."""
    steps = []
    for level in range(levels):
        for i, _ in enumerate(nodes):
            side = _RIGHT if i % 2 == 0 else _LEFT
            steps.append((level, i, side + bytes.fromhex(nodes[i ^ 1].decode()) if i ^ 1 < len(nodes) else _NONE + bytes(_WIDTH - 1)))
        nodes = [hashlib.sha256(b"".join(nodes[i : i + 2])).hexdigest().encode() for i in range(0, len(nodes), 2)]
    return steps, nodes[0]


def _built(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """(tree, level, place, path) of every node below a root, the path being its first proof step; and (tree, root)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[tuple] = []
            for tree, size, base, place, nodes in zip(*(b[c].to_pylist() for c in ("tree", "size", "base", "place", "nodes"))):
                height = min(STRETCH, (size - 1).bit_length() - base)
                steps, top = _stretch([n["digest"].encode() for n in nodes], height)
                out += [(tree, size, base + level, (place << STRETCH - level) + i, step, None) for level, i, step in steps]
                out.append((tree, size, base + height, place, None, top.decode()))
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.string()]
            columns = zip(*out) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["tree", "size", "level", "place", "path", "digest"])

    spark, path = leaves.sparkSession, run_folder(leaves.sparkSession, "tree")
    rows, tables = leaves.select("tree", "size", "place", "digest"), []
    for base in range(0, max(1, (largest - 1).bit_length()), STRETCH):
        # no stretch has more than 2 ** STRETCH nodes
        stretches = rows.groupBy("tree", "size", F.lit(base).alias("base"), F.shiftright("place", STRETCH).alias("above")).agg(F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("nodes"))
        stretches.withColumnRenamed("above", "place").mapInArrow(build, "tree string, size long, level int, place long, path binary, digest string").write.parquet(f"{path}/{base}")
        tables.append(spark.read.parquet(f"{path}/{base}"))
        rows = tables[-1].where(f"digest IS NOT NULL AND level = {base + STRETCH} AND size > {1 << base + STRETCH}").select("tree", "size", "place", "digest")
    nodes = reduce(DataFrame.union, tables)
    height = F.ceil(F.log2("size") - 1e-9)
    roots = nodes.where(F.col("digest").isNotNull() & (F.col("level") == height)).select("tree", F.col("digest").alias("root"))
    return nodes.where("path IS NOT NULL").select("tree", "level", "place", "path"), roots


def _paths(nodes: DataFrame, largest: int) -> DataFrame:
    """(tree, place, path) of every leaf below a root: the proof steps of its whole way up.

    When pointers span ``reach`` levels, only nodes on every ``reach``-th level are
    pointed to, so the others take no part in the next join. Each join's result is written to
    the shared folder, so a lost executor costs one step.
    """
    spark, folder, reach = nodes.sparkSession, run_folder(nodes.sparkSession, "proofs"), 1
    while reach < (largest - 1).bit_length():
        own = nodes.where(F.col("level") % (2 * reach) == 0)
        above = nodes.where(F.col("level") % (2 * reach) == reach).select("tree", (F.col("level") - reach).alias("level"), F.col("place").alias("ancestor"), F.col("path").alias("further"))
        joined = own.withColumn("ancestor", F.shiftright("place", reach)).join(above, ["tree", "level", "ancestor"], "left")
        joined.select("tree", "level", "place", F.concat("path", F.coalesce("further", F.lit(b""))).alias("path")).write.parquet(f"{folder}/{reach}")
        nodes = spark.read.parquet(f"{folder}/{reach}")
        reach *= 2
    return nodes.where("level = 0").select("tree", "place", "path")


def _proven(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` (tree, digest, ...) with their ``place`` and the ``path`` to the root; and (tree, size, root) of all trees."""
    leaves, trees = _numbered(rows, order)
    largest = trees.agg(F.max("size")).first()[0] or 1
    nodes, roots = _built(leaves, largest)
    found = leaves.drop("size").join(_paths(nodes, largest), ["tree", "place"], "left")
    return found.withColumn("path", F.coalesce("path", F.lit(b""))), trees.join(roots, "tree")


def _with_tree(leaves: DataFrame, trees: DataFrame) -> DataFrame:
    """``leaves`` with the columns of their tree, which is copied for each stretch, so that a large one is joined by many tasks."""
    copies = trees.withColumn("stretch", F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("size") - 1, STRETCH)))).drop("size")
    return leaves.withColumn("stretch", F.shiftright("place", STRETCH)).join(copies, ["tree", "stretch"])


def with_proofs(rows: DataFrame, group: str, order: str, digest: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot`` (of their group), ``root`` (of the dataset) and ``proof``.

    ``digest`` holds the rows' hex digests. Leaves ascend by ``order`` within a group, equal
    ones by digest, and subroots by ``group``; NULL comes first in both, and text is ordered
    by its UTF-8 bytes. Every two consecutive nodes become the SHA-256 of their joined hex
    digests, as does a last one without a partner, until one is left; a lone leaf is its own
    root. Repeated rows are leaves of their own. Columns named like the new ones are
    replaced. An empty table gives an empty result.
    """
    keep = [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    packed = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*keep).alias("row"))
    leaves, trees = _proven(packed, ["order", "digest"])
    groups, whole = _proven(trees.select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("size").alias("rows"), F.col("root").alias("digest")), ["group"])
    groups = _with_tree(groups, whole).select(F.col("group").alias("tree"), F.col("rows").alias("size"), F.col("digest").alias("subroot"), "root", F.col("path").alias("upper"))
    return _with_tree(leaves, groups).select("row.*", "subroot", "root", F.concat("path", "upper").alias("proof"))


def _steps(proof: Column) -> Column:
    """Side and hex digest of each step of a proof."""
    step = lambda i: F.struct(F.substring(proof, i * _WIDTH + 1, F.lit(1)).alias("side"), F.lower(F.hex(F.substring(proof, i * _WIDTH + 2, F.lit(_WIDTH - 1)))).alias("digest"))
    return F.transform(F.sequence(F.lit(0), (F.length(proof) / _WIDTH).cast("int") - 1), step)


def siblings(proof: Column) -> Column:
    """The hex digests of a proof from the leaf's sibling up to the root's children."""
    with_one = F.filter(_steps(proof), lambda s: s["side"] != F.lit(_NONE))
    return F.when(F.length(proof) > 0, F.transform(with_one, lambda s: s["digest"])).otherwise(F.array().cast("array<string>"))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf's hex digest and its proof; another root than the dataset's tells of a change."""
    left, right = (lambda s: F.when(s["side"] == F.lit(_LEFT), s["digest"]).otherwise("")), (lambda s: F.when(s["side"] == F.lit(_RIGHT), s["digest"]).otherwise(""))
    return F.when(F.length(proof) > 0, F.aggregate(_steps(proof), leaf, lambda node, s: F.sha2(F.concat(left(s), node, right(s)), 256))).otherwise(leaf)
