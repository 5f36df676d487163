"""Token ids of a corpus as wavelet matrices: compressed shards that answer queries without unpacking.

A shard holds the ids of consecutive documents. Its wavelet matrix keeps one plane for
each bit of an id, most significant first; after each plane the ids are ordered by that
bit, zeros before ones. With counts of ones at fixed steps, a plane answers rank and select,
which give single ids, counts of an id, and its occurrences. Shards are rows of
compressed Parquet files that Spark writes and reads, so any shared store and any lost
executor is handled by Spark.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOKENIZER = "byte_bpe_50k.json"
#: Ids of a shard; one longer document is a shard of its own.
SHARD_TOKENS = 500_000
#: Words whose ids a task remembers.
REMEMBERED = 1_000_000
#: How byte-level vocabularies write the bytes that have no visible Latin-1 character.
_BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
_SPACE = chr(_BYTE_CHARACTERS[ord(" ")])
#: Letters with ASCII punctuation after them, at most twice with a line break between.
_LETTERS = r"([^\W\d_]+)([!-/:-@\[-`{-~]*)(?:\n([^\W\d_]+)([!-/:-@\[-`{-~]*))?"
_STEP = 64  # bytes of a plane between two stored counts


@dataclass
class WaveletMatrix:
    """Bit planes (packed), zeros in each plane, and the ones before every ``_STEP`` bytes."""

    size: int
    planes: np.ndarray
    zeros: np.ndarray
    counts: np.ndarray

    @staticmethod
    def of(ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, zeros = [], []
        ids = ids.astype(np.uint16 if bits <= 16 else np.uint32)
        for b in range(bits - 1, -1, -1):
            one = (ids >> b & 1).astype(bool)
            planes.append(np.packbits(one))
            ids = np.concatenate([ids[~one], ids[one]])
            zeros.append(len(ids) - int(np.count_nonzero(one)))
        return WaveletMatrix._with_counts(len(ids), np.stack(planes), np.array(zeros, np.int64))

    @staticmethod
    def _with_counts(size: int, planes: np.ndarray, zeros: np.ndarray) -> WaveletMatrix:
        ones = np.cumsum(np.bitwise_count(planes), axis=1, dtype=np.int64)
        return WaveletMatrix(size, planes, zeros, np.concatenate([np.zeros((len(planes), 1), np.int64), ones], axis=1)[:, ::_STEP])

    def to_bytes(self) -> bytes:
        head = np.array([self.size, len(self.planes)], "<i8")
        return b"".join(x.tobytes() for x in (head, self.zeros.astype("<i8"), self.counts.astype("<u4"), self.planes))

    @staticmethod
    def from_bytes(data: bytes) -> WaveletMatrix:
        size, bits = np.frombuffer(data, "<i8", 2).tolist()
        width = -(-size // 8)
        steps = width // _STEP + 1
        at = 16 + 8 * bits
        counts = np.frombuffer(data, "<u4", bits * steps, at).reshape(bits, steps).astype(np.int64)
        planes = np.frombuffer(data, np.uint8, bits * width, at + 4 * bits * steps).reshape(bits, width)
        return WaveletMatrix(size, planes, np.frombuffer(data, "<i8", bits, 16), counts)

    def _ones(self, plane: int, i: int) -> int:
        """Ones before place ``i`` of a plane."""
        start = i // 8 // _STEP
        part = np.unpackbits(self.planes[plane, start * _STEP : i // 8 + 1])[: i - start * _STEP * 8]
        return int(self.counts[plane, start]) + int(part.sum())

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        out = 0
        for p in range(len(self.planes)):
            bit = int(self.planes[p, i // 8]) >> (7 - i % 8) & 1
            ones = self._ones(p, i)
            i = int(self.zeros[p]) + ones if bit else i - ones
            out = out << 1 | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        start = 0
        for p in range(len(self.planes)):
            a, b = self._ones(p, start), self._ones(p, end)
            if token >> (len(self.planes) - 1 - p) & 1:
                start, end = int(self.zeros[p]) + a, int(self.zeros[p]) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before place ``end``."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def places(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        at = np.arange(*self._range(token, self.size))
        for p in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[p])[: self.size].astype(bool)
            at = np.flatnonzero(one)[at - self.zeros[p]] if token >> (len(self.planes) - 1 - p) & 1 else np.flatnonzero(~one)[at]
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        out = np.zeros(self.size, np.uint32)
        for p in range(len(self.planes) - 1, -1, -1):
            one = np.unpackbits(self.planes[p])[: self.size].astype(bool)
            above, zeros = np.empty(self.size, np.uint32), self.zeros[p]
            above[~one] = out[:zeros]
            above[one] = out[zeros:] | np.uint32(1 << (len(self.planes) - 1 - p))
            out = above
        return out


class WordEncoder:
    """A tokenizer that remembers the ids of words, which is exact for byte-level BPE.

    Such a tokenizer never joins what stands before a single space with what follows, so
    each word with its space has ids of its own. It also cuts between letters and
    punctuation or a line break, so runs of either go straight to the merge rules. Texts
    with other white space beside a space are encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.known: dict[str, bytes] = {}
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        cuts_words = self.tokenizer.normalizer is None and isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel) and self.tokenizer.pre_tokenizer.use_regex
        self.letters = re.compile(_LETTERS if cuts_words else "(?!)")
        self.mark = lru_cache(maxsize=10_000)(self._merge)

    def _merge(self, piece: str, space: str = "") -> bytes:
        """The ids of letters or of punctuation alone, which the tokenizer does not cut."""
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [t.id for t in self.model.tokenize(space + piece)]).tobytes()

    def _after_space(self, letters: str) -> bytes:
        if letters not in self.known:
            self.known[letters] = self._merge(letters, _SPACE)
        return self.known[letters]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        if len(self.known) > REMEMBERED:  # the words met first are the most frequent ones
            self.known = {w: self.known[w] for w in islice(self.known, REMEMBERED // 2)}
        known, others = self.known, []
        for w in words.difference(known):
            found = self.letters.fullmatch(w)
            first, stop, second, last = found.groups("") if found else ("", "", "", "")
            if not (first + second).isalpha():  # numerals such as a half count as letters above
                others.append(w)
            elif second:
                known[w] = self._after_space(first) + self.mark(stop) + self.mark("\n") + self._merge(second) + self.mark(last)
            else:
                known[w] = self._after_space(first) + self.mark(stop)
        known.update(zip(others, self._encode([" " + w for w in others])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer itself gives them."""
        plain = [not (t[:1].isspace() or t[-1:].isspace() or any(s in t for s in ("  ", " \n", "\n ", *self.special)) or not t) for t in texts]
        cut = [t.split(" ") if p else [t] for t, p in zip(texts, plain)]
        heads = self._encode([words[0] for words in cut])
        tails = [words[1:] for words in cut]
        self._learn(set().union(*tails))
        return [np.frombuffer(b"".join([head, *map(self.known.__getitem__, tail)]), np.uint32) for head, tail in zip(heads, tails)]


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, followed by ``end_id``, into shards below ``path`` in ascending doc_id order.

    Each shard row has its place (part, shard), the ids and token counts of its documents,
    and the wavelet matrix. NULL texts count as empty; NULL ids come first; rows that
    repeat an id lie side by side, in the order of their text hashes.
    """
    schema = "part int, shard int, doc_ids array<long>, n_tokens array<long>, tokens long, matrix binary"

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, shard = encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        held: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            ids, sizes = np.concatenate(held), [len(x) for x in held]
            columns = [[part], [shard], [doc_ids], [sizes], [len(ids)], [WaveletMatrix.of(ids, own.bits).to_bytes()]]
            kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "shard", "doc_ids", "n_tokens", "tokens", "matrix"])

        size = 0
        for b in batches:
            for at in range(0, b.num_rows, 500):
                rows = b.slice(at, 500)
                for i, ids in zip(rows["doc_id"].to_pylist(), own.encode([t or "" for t in rows["text"].to_pylist()])):
                    if held and size + len(ids) + 1 > shard_tokens:
                        yield packed()
                        doc_ids, held, size, shard = [], [], 0, shard + 1
                    doc_ids.append(i)
                    held.append(np.append(ids, np.uint32(end_id)))
                    size += len(ids) + 1
        if held:
            yield packed()

    order = ["doc_id", F.xxhash64("text")]
    docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(shards, schema).write.option("compression", "zstd").parquet(path)


def read_tokens(spark, path: str, digests: bool = False) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the shards below ``path``.

    With ``digests``, the column ids_crc32 stands in place of the ids.
    """
    shards = spark.read.parquet(path)
    own = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written part, so this window over all of them stays small
    parts = shards.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", F.coalesce(F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    starts = shards.select("part", "shard", F.coalesce(F.sum("tokens").over(own), F.lit(0)).alias("inside")).join(parts, "part").select("part", "shard", (F.col("before") + F.col("inside")).alias("start"))

    value = "ids_crc32 long" if digests else "ids array<int>"

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for start, doc_ids, sizes, matrix in zip(*(b[c] for c in ("start", "doc_ids", "n_tokens", "matrix"))):
                ids = WaveletMatrix.from_bytes(matrix.as_py()).ids()
                cut = np.concatenate([[0], np.cumsum(sizes.as_py())])
                columns = [pa.array(doc_ids.as_py(), pa.int64()), pa.array(start.as_py() + cut[:-1]), pa.array(np.diff(cut))]
                if digests:
                    columns.append(pa.array([ids_crc32(ids[a:b]) for a, b in pairwise(cut.tolist())], pa.int64()))
                else:
                    columns.append(pa.ListArray.from_arrays(cut.astype(np.int32), ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", value.split()[0]])

    placed = shards.select("part", "shard", "doc_ids", "n_tokens", "matrix").join(F.broadcast(starts), ["part", "shard"])
    return placed.select("start", "doc_ids", "n_tokens", "matrix").mapInArrow(documents, f"doc_id long, start long, n_tokens long, {value}")


def ids_crc32(ids: np.ndarray) -> int:
    """crc32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())
