"""Sampled subword segmentation over a SentencePiece vocabulary, and its lossless decoding.

All ways to cut a word into vocabulary pieces form a lattice. Forward filtering sums, for
each place in a word, the probability of all ways to reach it; backward sampling then walks
from the word's end, choosing each piece in proportion to that sum. Choices are drawn from
a hash of the row's key, the word's place and the step, so a row is cut the same way in
every run, whatever rows share its batch.

Words are cut before each run of spaces, where no piece reaches across; the run stays with
the word after it, so that pieces for several spaces take part.
Characters without a piece, and a space mark of the text's own, become byte pieces, so that
decoding gives back the exact text.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.llm.bytegrams import passes
from lakestrata.llm.textmap import with_text_columns

MODEL = "piece_bpe_32k.model"
MARK = "▁"
_SLOTS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BYTE = 1 << 24
_OWN_MARK = np.uint64(0x1FFFFF)
_WORD = re.compile(" +[^ ]*")


def _slot(key: np.ndarray) -> np.ndarray:
    return ((key * _MIX) >> np.uint64(64 - _SLOTS)).astype(np.int64)


@dataclass
class Vocabulary:
    """Pieces as a trie of code points in a hash table, their log weights, and their bytes."""

    keys: np.ndarray
    nodes: np.ndarray
    piece: np.ndarray
    weight: np.ndarray
    text: list[bytes]
    byte_id: np.ndarray

    def step(self, node: np.ndarray, char: np.ndarray) -> np.ndarray:
        """The trie node that follows each ``node`` by ``char``, or -1."""
        key = (node.astype(np.uint64) << np.uint64(21)) | char
        slot = _slot(key)
        out = np.where(self.keys[slot] == key, self.nodes[slot], -1)
        todo = np.flatnonzero((out < 0) & (self.nodes[slot] >= 0))
        while len(todo):
            slot[todo] = (slot[todo] + 1) & ((1 << _SLOTS) - 1)
            out[todo] = np.where(self.keys[slot[todo]] == key[todo], self.nodes[slot[todo]], -1)
            todo = todo[(out[todo] < 0) & (self.nodes[slot[todo]] >= 0)]
        return out


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The pieces of a SentencePiece model file.

    Scores of a byte-pair model are merge ranks, not log probabilities; a piece of rank r
    then weighs 1 / (r + 2), as word frequencies fall with their rank.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    score = np.array([model.get_score(i) for i in range(n)])
    usual = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    ranks = np.all(score[usual] == np.round(score[usual]))
    score = np.maximum(score, -float(n)) if ranks else score
    trie: dict[tuple[int, int], int] = {}
    ends: dict[int, int] = {}
    for i in usual:
        node = 0
        for c in map(ord, model.id_to_piece(i)):
            node = trie.setdefault((node, c), len(trie) + 1)
        ends[node] = i
    keys, nodes = np.zeros(1 << _SLOTS, np.uint64), np.full(1 << _SLOTS, -1, np.int64)
    pairs = np.array(list(trie), np.uint64)
    key = (pairs[:, 0] << np.uint64(21)) | pairs[:, 1]
    for k, s, node in zip(key.tolist(), _slot(key).tolist(), trie.values()):
        while nodes[s] >= 0:
            s = (s + 1) & ((1 << _SLOTS) - 1)
        keys[s], nodes[s] = k, node
    piece = np.full(len(trie) + 1, -1, np.int64)
    piece[list(ends)] = list(ends.values())
    byte_id = np.zeros(256, np.int64)
    text = [b""] * n
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:5], 16)
            byte_id[value], text[i] = i, bytes([value])
        elif not (model.is_control(i) or model.is_unknown(i)):
            text[i] = model.id_to_piece(i).replace(MARK, " ").encode()
    return Vocabulary(keys, nodes, piece, -np.log(2.0 - score) if ranks else score, text, byte_id)


def _lattice(v: Vocabulary, words: list[str]) -> tuple[np.ndarray, ...]:
    """Edges of all words' lattices sorted by their end: first edge of each place, and start, piece and running share of each edge."""
    chars = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    first = np.concatenate([[0], np.cumsum(size)])
    inside = np.arange(len(chars)) - np.repeat(first[:-1], size)
    chars = np.where(chars == ord(MARK), _OWN_MARK, np.where(chars == ord(" "), np.uint64(ord(MARK)), chars))  # a mark of the text's own isn't a space
    left = np.repeat(size, size) - inside
    # place i of the text is before character i; the end of a word is a place of its own
    place = (np.arange(len(chars)) + np.repeat(np.arange(len(words)), size)).astype(np.int32)
    starts, ends, pieces = [], [], []
    at, node, length = np.arange(len(chars)), np.zeros(len(chars), np.int64), 0
    single = np.zeros(len(chars), bool)
    while len(at):
        node = v.step(node, chars[at + length])
        at, node, length = at[node >= 0], node[node >= 0], length + 1
        found = v.piece[node]
        hit = found >= 0
        starts.append(place[at[hit]])
        ends.append(place[at[hit]] + length)
        pieces.append(found[hit].astype(np.int32))
        if length == 1:
            single[at[hit]] = True
        more = left[at] > length
        at, node = at[more], node[more]
    bare = np.flatnonzero(~single)
    starts.append(place[bare])
    ends.append(place[bare] + 1)
    pieces.append(_BYTE + chars[bare].astype(np.int32))
    # edges far outnumber characters: 32-bit places, and no second copies, keep a pass small
    end = np.concatenate(ends)
    order = np.argsort(end, kind="stable")
    end = end[order]
    start = np.concatenate(starts)[order]
    piece = np.concatenate(pieces)[order]
    del starts, ends, pieces, order
    log = np.where(piece < _BYTE, v.weight[np.minimum(piece, len(v.weight) - 1)], -12.0)

    total = len(chars) + len(words)
    head = np.searchsorted(end, np.arange(total + 1))
    reach = np.zeros(total)
    depth = np.empty(total, np.int64)  # places at the same depth of their words are summed together
    depth[place], depth[first[1:] + np.arange(len(words))] = inside, size
    by_depth = np.argsort(depth, kind="stable")
    level = np.searchsorted(depth[by_depth], np.arange(size.max(initial=0) + 2))
    share = np.empty(len(start))
    for d in range(1, len(level) - 1):
        here = by_depth[level[d] : level[d + 1]]
        many = head[here + 1] - head[here]
        cut = np.concatenate([[0], np.cumsum(many)[:-1]])
        edge = np.arange(many.sum()) + np.repeat(head[here] - cut, many)
        value = reach[start[edge]] + log[edge]
        top = np.maximum.reduceat(value, cut)
        part = np.exp(value - np.repeat(top, many))
        summed = np.add.reduceat(part, cut)
        reach[here] = top + np.log(summed)
        share[edge] = part / np.repeat(summed, many)
    running = np.cumsum(share)
    running -= np.repeat(np.concatenate([[0.0], running])[head[:-1]], np.diff(head))
    return first[1:] + np.arange(len(words)), size, head, start, piece, running


def sample_pieces(v: Vocabulary, texts: list[str], keys: list[int]) -> list[np.ndarray]:
    """One sampled segmentation of each text, as piece ids; an empty text is the lone space mark."""
    index: defaultdict[str, int] = defaultdict(count().__next__)
    cut = [_WORD.findall(" " + t) for t in texts]
    word = np.fromiter(map(index.__getitem__, chain.from_iterable(cut)), np.int64)
    words_of = np.fromiter(map(len, cut), np.int64, len(cut))
    last, size, head, start, piece, running = _lattice(v, list(index))
    offset = np.concatenate([[0], np.cumsum(words_of)])
    nth = np.arange(len(word)) - np.repeat(offset[:-1], words_of)
    seed = np.repeat(np.array([k & (2**64 - 1) for k in keys], np.uint64), words_of) + nth.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)

    at, active, drawn = last[word], np.arange(len(word)), []
    floor = at - size[word]
    steps = np.zeros(len(word), np.int64)
    step = 0
    while len(active):
        h = (seed[active] + np.uint64(step)) * np.uint64(0xFF51AFD7ED558CCD)
        h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        u = ((h ^ (h >> np.uint64(29))) >> np.uint64(11)) / 2.0**53
        edge, end = head[at], head[at + 1] - 1
        on = np.flatnonzero((running[edge] <= u) & (edge < end))
        while len(on):
            edge[on] += 1
            on = on[(running[edge[on]] <= u[on]) & (edge[on] < end[on])]
        drawn.append((active, piece[edge]))
        steps[active] += 1
        at = start[edge]
        more = at > floor[active]
        active, at, step = active[more], at[more], step + 1
    to = np.concatenate([[0], np.cumsum(steps)])
    out = np.empty(to[-1], np.int64)
    for i, (words, ids) in enumerate(drawn):
        out[to[words + 1] - 1 - i] = ids
    ends = to[offset]

    bare = np.flatnonzero(out >= _BYTE)
    if len(bare):
        chars, which = np.unique(out[bare] - _BYTE, return_inverse=True)
        coded = [v.byte_id[np.frombuffer((MARK if c == _OWN_MARK else chr(c)).encode("utf-8", "surrogatepass"), np.uint8)] for c in chars]
        width = np.ones(len(out), np.int64)
        width[bare] = np.array([len(c) for c in coded])[which]
        place = np.concatenate([[0], np.cumsum(width)])
        wide = np.repeat(out, width)
        for k in range(4):
            has = np.array([len(c) > k for c in coded])[which]
            wide[place[bare[has]] + k] = np.array([c[k] if len(c) > k else 0 for c in coded])[which[has]]
        out, ends = wide, place[ends]
    return [out[a:b].astype(np.int32) for a, b in zip(ends[:-1], ends[1:])]


def decode_pieces(v: Vocabulary, ids) -> bytes:
    """The UTF-8 text whose segmentation ``ids`` is."""
    return b"".join(map(v.text.__getitem__, ids))[1:]


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


def with_pieces(docs: DataFrame, model: str, key: Column, text: str = "text", column: str = "pieces", check: str | None = None) -> DataFrame:
    """``docs`` with the piece ids of one sampled segmentation of each whole text, seeded by ``key``.

    ``model`` is a SentencePiece file that every executor can open. NULL texts count as empty.
    A column named ``check`` says whether decoding the ids gives the text back.
    """
    def ids(texts: list[bytes], keys: list) -> list[pa.Array]:
        v, out = vocabulary(model), []
        for part in passes(map(len, texts), 1_000_000):
            out += sample_pieces(v, [t.decode("utf-8", "replace") for t in texts[part]], keys[part])
        flat = np.concatenate(out) if out else np.zeros(0, np.int32)
        return [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum([len(x) for x in out])]).astype(np.int32), flat)] + (
            [pa.array([decode_pieces(v, x.tolist()) == t for x, t in zip(out, texts)], pa.bool_())] if check else []
        )

    return with_text_columns(docs, f"{column} array<int>" + (f", {check} boolean" if check else ""), ids, text, F.xxhash64(key))


def with_decoded(rows: DataFrame, model: str, pieces: str = "pieces", column: str = "decoded") -> DataFrame:
    """``rows`` with the text that each row's piece ids stand for; NULL ids give an empty text."""
    keep = [f for f in rows.schema if f.name.lower() != column.lower()]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = vocabulary(model)
        for b in batches:
            # one row's ids at a time: as Python integers, those of a batch would take hundreds of megabytes
            texts = [decode_pieces(v, ids.as_py() or []).decode("utf-8", "replace") for ids in b.column(b.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(texts, pa.string())], [*b.schema.names[:-1], column])

    inputs = rows.select(*(rows[f.name] for f in keep), rows[pieces].alias("__pieces"))
    return inputs.mapInArrow(decoded, T.StructType([*keep, T.StructField(column, T.StringType())]))
