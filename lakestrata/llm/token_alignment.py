"""How two tokenizers cut the same texts, and which of their ids meet most often in a corpus.

Token A of one tokenizer and token B of the other are linked where their bytes overlap. How
strong a link is depends on the whole corpus: on how often these two ids are linked anywhere.
There are more such records than fit in memory, so they are counted on disk:

1. Tasks align their documents and gather (B id, A id, document) records in blocks. Each
   block is sorted by B id, then A id, dealt by B id into partitions, and written as
   zstd-compressed runs.
2. A heap merges the runs of a partition, a bounded number at a time, and adds up each
   pair. As B is the major side of the order, all pairs of a B id pass one after another,
   which gives its highest count.
3. The runs are read once more beside the finished counts, and each sends back to its block
   what its documents gain.

A B id with a third of all records is no burden: its runs are spread over tasks in every
step, and only counts, one for each pair of ids, come together.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import merge
from itertools import chain, compress, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.bytegrams import passes
from lakestrata.session import run_folder

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Partitions that B ids are dealt into, links of a block, and runs that one heap merges (on average).
PARTITIONS, BLOCK_LINKS, FAN_IN = 32, 2_000_000, 32
#: Bytes of runs that are scored in one task, about.
SCORED_BYTES = 64 << 20
#: Words whose alignment a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 100

#: Neither tokenizer joins what stands before a single space with what follows it.
_CUT = re.compile(r"(?<=\S) (?=\S)")
#: How byte-level vocabularies write the bytes that have no visible Latin-1 character.
_BYTE_CHARACTERS = {chr(256 + n): byte for n, byte in enumerate([*range(33), *range(127, 161), 173])}


class Aligner:
    """A byte-level tokenizer (A) and a piece model (B), with the alignments of words met so far.

    A word's alignment is its groups as text, each ending in a semicolon, its links (B id in
    the upper, A id in the lower half of a 64-bit number) and its number of A tokens; None
    where the tokens of either side do not spell the word.
    """

    def __init__(self, tokenizer: str, model: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(tokenizer)
        self.a.encode_special_tokens = True  # their strings are ordinary text here
        self.b = SentencePieceProcessor(model_file=model)
        byte = lambda c: _BYTE_CHARACTERS.get(c, ord(c) & 255)
        pieces = {i: bytes(map(byte, piece)) for piece, i in self.a.get_vocab().items()}
        self.a_table = _Vocabulary([pieces.get(i, b"") for i in range(max(pieces) + 1)], b"|")
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_table = _Vocabulary([bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], b";")
        self.known: dict[str, tuple[bytes, bytes, int] | None] = {}

    def align(self, words: list[str]) -> Iterator[tuple[str, tuple[bytes, bytes, int] | None]]:
        """Each word, read with a space before it, and its alignment."""
        text = [b" " + w.encode() for w in words]
        a = [e.ids for e in self.a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        if not (self.a_table.spell(a, text) and self.b_table.spell(b, text)):
            sound = [self.a_table.spell([x], [t]) and self.b_table.spell([y], [t]) for x, y, t in zip(a, b, text)]
            yield from ((w, None) for w, s in zip(words, sound) if not s)
            words, text, a, b = (list(compress(x, sound)) for x in (words, text, a, b))
        if not words:
            return
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (a, b))
        # words lie one after another, so the end of each is an end on both sides
        ends_a, ends_b = np.cumsum(self.a_table.size[ids_a]), np.cumsum(self.b_table.size[ids_b])
        sides = np.zeros(ends_a[-1] + 1, np.uint8)
        sides[ends_a] = 1
        sides[ends_b] += 2
        # between two neighbouring ends of either side lies exactly one pair of overlapping tokens
        ends, both = np.flatnonzero(sides), np.flatnonzero(sides == 3)
        links = ids_b[np.searchsorted(ends_b, ends)] << 32 | ids_a[np.searchsorted(ends_a, ends)]
        # the text of a group is that of its A tokens, then of its B tokens
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        labels = np.zeros(len(ids_a) + len(ids_b), self.a_table.label.dtype)
        labels[np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)] = self.a_table.label[(sides[ends_a] == 3).view(np.int8), ids_a]
        labels[np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")] = self.b_table.label[(sides[ends_b] == 3).view(np.int8), ids_b]
        word_ends = np.cumsum(list(map(len, text)))
        tokens = np.searchsorted(ends_a, word_ends, "right") + np.searchsorted(ends_b, word_ends, "right")
        groups = labels.tobytes().translate(None, b"\0")
        label_at = np.cumsum(np.char.str_len(labels))[tokens - 1].tolist()
        link_at, linked = (8 * np.searchsorted(ends, word_ends, "right")).tolist(), links.tobytes()
        for w, x, g, h, k, m in zip(words, a, [0, *label_at], label_at, [0, *link_at], link_at):
            yield w, (groups[g:h], linked[k:m], len(x))

    def align_texts(self, texts: list[str]) -> Iterator[tuple[str, np.ndarray, int, int, int]]:
        """Digest of the groups, links, and numbers of A tokens, B tokens and groups of each text.

        Empty texts, and texts that either tokenizer's tokens do not spell, have none.
        """
        if len(self.known) > REMEMBERED:  # the words met first are the most frequent ones
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        cut = [_CUT.split(t) if t else [] for t in texts]
        new = list(set().union(*cut).difference(self.known))
        known = self.known
        found = {w: x for part in passes(map(len, new), 200_000) for w, x in self.align(new[part])}
        known.update((w, x) for w, x in found.items() if len(w) <= REMEMBERED_LENGTH)
        for words in cut:
            parts = [known[w] if w in known else found[w] for w in words]
            if not parts or None in parts:
                yield "", np.zeros(0, np.int64), 0, 0, 0
                continue
            groups = b"".join([p[0] for p in parts])
            links = np.frombuffer(b"".join([p[1] for p in parts]), np.int64)
            n_a, n_groups = sum([p[2] for p in parts]), groups.count(b";")
            # a group of i and j tokens has i + j - 1 links
            yield hashlib.sha256(groups[:-1]).hexdigest(), links, n_a, len(links) + n_groups - n_a, n_groups


class _Vocabulary:
    """The bytes of each id, their number, and the id as text, followed by a comma or by what ends a group."""

    def __init__(self, pieces: list[bytes], end: bytes):
        self.pieces = pieces
        self.size = np.array([len(p) for p in pieces])
        self.label = np.array([[b"%d%s" % (i, mark) for i in range(len(pieces))] for mark in (b",", end)], "S12")

    def spell(self, ids: list[list[int]], texts: list[bytes]) -> bool:
        """Whether each list of ids stands for its text."""
        pieces = [list(map(self.pieces.__getitem__, x)) for x in ids]
        return list(map(b"".join, pieces)) == texts


@lru_cache(maxsize=1)
def aligner(tokenizer: str, model: str) -> Aligner:
    """The two tokenizers, loaded once in each process."""
    return Aligner(tokenizer, model)


def tokenizer_paths(folder: str | None = None) -> tuple[str, str]:
    """The files of both tokenizers in ``folder``, by default the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL)


def _packed(*columns: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)


def _unpacked(data: bytes, *kinds: str) -> list[np.ndarray]:
    """Columns of equal length and the given kinds."""
    raw = zstandard.decompress(data)
    n, at, out = len(raw) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for k in kinds:
        out.append(np.frombuffer(raw, k, n, at))
        at += out[-1].nbytes
    return out


_RUNS = "block long, part int, docs array<struct<doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>>, pairs binary, records binary"
_DOC = pa.list_(pa.struct([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]))


def _runs(block: int, docs: list[dict], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A block's documents (as part -1) and its runs, one for each partition of B ids."""
    row = lambda *values: pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, (pa.int64(), pa.int32(), _DOC, pa.binary(), pa.binary()))], ["block", "part", "docs", "pairs", "records"])
    yield row(block, -1, docs, None, None)
    pair, doc = np.concatenate(links), np.repeat(np.arange(len(links), dtype=np.uint32), [len(x) for x in links])
    order = np.argsort(pair, kind="stable")  # documents stay in order within a pair
    pair, doc = pair[order], doc[order]
    first = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (doc[1:] != doc[:-1])])) if len(pair) else np.zeros(0, int)
    times = np.diff(first, append=len(pair)).astype(np.uint32)
    pair, doc = pair[first], doc[first]
    part = (pair >> 32) % PARTITIONS
    for p in np.unique(part).tolist():
        own = part == p
        key, d, n = pair[own], doc[own], times[own]
        start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        counts = np.add.reduceat(n.astype(np.int64), start)
        width = np.diff(start, append=len(key)).astype(np.uint32)
        yield row(block, p, None, _packed(key[start], counts, width), _packed(d, n))


def _write_runs(docs: DataFrame, path: str, tokenizer: str, model: str, block_links: int) -> None:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, block = aligner(tokenizer, model), TaskContext.get().partitionId() << 32
        held: list[dict] = []
        links: list[np.ndarray] = []
        size = 0
        for b in batches:
            texts = [(t or b"").decode("utf-8", "replace") for t in b["text"].to_pylist()]
            ids = b["doc_id"].to_pylist()
            for part in passes(map(len, texts)):
                for i, (digest, found, n_a, n_b, n_groups) in zip(ids[part], own.align_texts(texts[part])):
                    held.append({"doc_id": i, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": len(found), "groups_sha256": digest})
                    links.append(found)
                    size += len(found)
                    if size >= block_links:
                        yield from _runs(block, held, links)
                        held, links, size, block = [], [], 0, block + 1
        if held:
            yield from _runs(block, held, links)

    docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(runs, _RUNS).write.parquet(path)


def _entries(run: bytes) -> Iterator[tuple[int, int]]:
    pairs, counts = _unpacked(run, "i8", "i8")
    for at in range(0, len(pairs), 10_000):
        yield from zip(pairs[at : at + 10_000].tolist(), counts[at : at + 10_000].tolist())


def merge_runs(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of sorted runs in order, each with the sum of its counts."""
    pairs, counts = [], []
    for pair, entries in groupby(merge(*map(_entries, runs)), itemgetter(0)):
        pairs.append(pair)
        counts.append(sum([n for _, n in entries]))
    return np.array(pairs, "i8"), np.array(counts, "i8")


def _merged(runs: DataFrame) -> DataFrame:
    """(part, heap, pairs): one run for each part and heap, from all the runs they have."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["part"], r["heap"], r["pairs"]) for b in batches for r in b.to_pylist())
        for (part, heap), group in groupby(rows, itemgetter(0, 1)):
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([heap], pa.int64()), pa.array([_packed(*merge_runs(r[2] for r in group))], pa.binary())], ["part", "heap", "pairs"])

    return runs.repartition("part", "heap").sortWithinPartitions("part", "heap").mapInArrow(merged, "part int, heap long, pairs binary")


def pair_counts(runs: DataFrame, blocks: int, fan_in: int = FAN_IN) -> DataFrame:
    """(part, pairs): one run of all pairs of each part with their counts in the whole corpus."""
    def counts_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            runs = [_packed(*_unpacked(x, "i8", "i8", "u4")[:2]) for x in b["pairs"].to_pylist()]
            yield pa.RecordBatch.from_arrays([b["part"], b["heap"], pa.array(runs, pa.binary())], ["part", "heap", "pairs"])

    left = blocks
    rows = runs.select("part", F.xxhash64("block").alias("heap"), "pairs").mapInArrow(counts_only, "part int, heap long, pairs binary")
    while True:
        left = -(-left // fan_in)
        rows = _merged(rows.withColumn("heap", F.pmod("heap", F.lit(max(left, 1)))))
        if left <= 1:
            return rows.select("part", "pairs")


def _gains(counts: tuple[np.ndarray, np.ndarray, np.ndarray], pairs: bytes, records: bytes) -> tuple[np.ndarray, np.ndarray]:
    """What a run's documents gain: links whose pair is the best of its B id, and the sum of their pairs' counts."""
    key, _, width = _unpacked(pairs, "i8", "i8", "u4")
    doc, times = _unpacked(records, "u4", "u4")
    known, total, best = counts
    at = np.repeat(np.searchsorted(known, key), width)
    out = np.zeros((2, int(doc.max()) + 1), np.int64)
    np.add.at(out[0], doc, times * best[at])
    np.add.at(out[1], doc, times * total[at])
    return out[0], out[1]


def aligned_documents(docs: DataFrame, tokenizer: str, model: str, block_links: int = BLOCK_LINKS, fan_in: int = FAN_IN, scored_bytes: int = SCORED_BYTES) -> DataFrame:
    """How both tokenizers cut each whole text of ``docs`` (doc_id, text), one row for each row.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between places where tokens
    of both end), n_links (overlapping tokens), n_best (links whose pair of ids is the most
    frequent of its B id in all texts, ties included), count_sum (the sum over links of how
    often their pairs are linked in all texts) and groups_sha256 (of the groups' ids as text).

    Texts are read with a space before them, and strings of special tokens are ordinary
    text. NULL and empty texts, and texts that the tokens of either side do not spell, have
    zeros and an empty digest. Repeated rows and NULL ids count like all others; other
    columns are not used.
    """
    spark = docs.sparkSession
    path = run_folder(spark, "alignment")
    _write_runs(docs, path, tokenizer, model, block_links)
    table = spark.read.parquet(path)
    runs = table.where("part >= 0").select("block", "part", "pairs", "records")
    # one row for each of the few partitions
    sizes = runs.groupBy("part").agg(F.ceil(F.sum(F.length("records")) / scored_bytes).cast("int").alias("cells"))
    counts = pair_counts(runs, table.where("part < 0").count(), fan_in).join(F.broadcast(sizes), "part")
    cell = F.pmod(F.xxhash64("block"), "cells").cast("int").alias("cell")
    placed = runs.join(F.broadcast(sizes), "part").select("part", cell, "block", "pairs", "records")
    known = counts.select("part", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)).alias("cell"), F.lit(None).cast("long").alias("block"), "pairs", F.lit(None).cast("binary").alias("records"))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for b in batches:
            for block, pairs, records in zip(b["block"].to_pylist(), b["pairs"], b["records"]):
                if block is None:  # the counts come before the runs they belong to
                    pair, total = _unpacked(pairs.as_py(), "i8", "i8")
                    side = pair >> 32
                    first = np.flatnonzero(np.concatenate([[True], side[1:] != side[:-1]]))
                    highest = np.repeat(np.maximum.reduceat(total, first), np.diff(first, append=len(pair)))
                    own = pair, total, (total == highest).astype(np.int64)
                else:
                    best, total = _gains(own, pairs.as_py(), records.as_py())
                    yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), pa.array([_packed(best, total)], pa.binary())], ["block", "gains"])

    gained = known.unionByName(placed).repartition("part", "cell").sortWithinPartitions("part", "cell", F.col("block").asc_nulls_first()).mapInArrow(gains, "block long, gains binary")
    fields = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(b["block"].to_pylist(), b["docs"], b["gains"]))
        for _, group in groupby(rows, itemgetter(0)):
            held = next(group)[1].values  # a block's documents come before their gains
            best, total = np.zeros(len(held), np.int64), np.zeros(len(held), np.int64)
            for _, _, data in group:
                more_best, more_total = _unpacked(data.as_py(), "i8", "i8")
                best[: len(more_best)] += more_best
                total[: len(more_total)] += more_total
            columns = dict(zip((f.name for f in held.type), held.flatten())) | {"n_best": pa.array(best), "count_sum": pa.array(total)}
            yield pa.RecordBatch.from_arrays([columns[f] for f in fields], fields)

    held = table.where("part < 0").select("block", "docs", F.lit(None).cast("binary").alias("gains"))
    both = held.unionByName(gained.select("block", F.lit(None).cast(held.schema["docs"].dataType).alias("docs"), "gains"))
    schema = ", ".join(f"{f} {'string' if f == 'groups_sha256' else 'long'}" for f in fields)
    return both.repartition("block").sortWithinPartitions("block", F.col("docs").isNull()).mapInArrow(summed, schema)
