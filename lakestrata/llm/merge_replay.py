"""Byte-level BPE by replaying the merges over a whole slice of a corpus at once.

A vocabulary of ranks says which neighbouring pieces join, lowest rank first. Instead of
working through one word after another, the distinct words of a slice of texts lie side by
side, and an inverted index leads from each mergeable pair, named by its rank, to its places
in all words. The merges are then replayed in rank order: each is applied at all of its
places, and only the pairs beside a merged one are looked up anew. A merge now and then
makes a pair of a lower rank than its own; that one goes first, as it would within a word.

Slices are bounded, every task works on its own, and nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lakestrata.llm.bytegrams import passes
from lakestrata.llm.textmap import with_text_columns

RANKS = "byte_bpe_50k.tiktoken"
#: Where words are cut; merges never cross these cuts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose ids a task remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 100
_NONE = 1 << 31


class MergeReplay:
    """A vocabulary of ranks (lines of base64 bytes and rank, the rank being the id), with the words met so far."""

    def __init__(self, path: str, pattern: str = PATTERN):
        with open(path, "rb") as f:
            self.rank = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(None, map(bytes.strip, f)))}
        self.piece = {rank: piece for piece, rank in self.rank.items()}
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)])
        self.pair = np.array([self.rank.get(bytes([a, b]), _NONE) for a in range(256) for b in range(256)]).reshape(256, 256)
        self.cut = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}

    def replay(self, words: list[bytes]) -> list[np.ndarray]:
        """The ids of each word; words must not be empty."""
        text = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        first = np.full(len(text), _NONE)
        first[:-1] = self.pair[text[:-1], text[1:]]
        first[ends - 1] = _NONE
        left, right = np.arange(-1, len(text) - 1), np.arange(1, len(text) + 1)
        right[ends - 1] = -1
        left[0], left[ends[:-1]] = -1, -1
        order = np.argsort(first, kind="stable")[: np.count_nonzero(first < _NONE)]
        starts = np.flatnonzero(np.diff(first[order], prepend=-1))
        heap = first[order[starts]].tolist()  # ranks with places left, lowest first
        places = dict(zip(heap, (part.tolist() for part in np.split(order, starts[1:]))))
        ids, due, left, right = self.byte[text].tolist(), first.tolist(), left.tolist(), right.tolist()
        rank, piece = self.rank.get, self.piece

        while heap:
            r = heappop(heap)
            at, lower = places[r], False
            while at and not lower:
                p = heappop(at)
                if due[p] != r:
                    continue  # one of its halves has joined another piece
                n = right[p]
                ids[p], ids[n], due[n] = r, -1, _NONE
                right[p] = n = right[n]
                before = left[p]
                due[p] = _NONE
                if n >= 0:
                    left[n] = p
                    touched = [(p, rank(piece[r] + piece[ids[n]], _NONE))]
                else:
                    touched = []
                if before >= 0:
                    touched.append((before, rank(piece[ids[before]] + piece[r], _NONE)))
                for q, new in touched:
                    due[q] = new
                    if new < _NONE:
                        lower |= new < r
                        if new in places:
                            heappush(places[new], q)
                        else:
                            places[new] = [q]
                            heappush(heap, new)
            if at:
                heappush(heap, r)
            else:
                del places[r]

        found = np.array(ids, np.int64)
        alive = found >= 0
        return np.split(found[alive].astype("<u4"), np.cumsum(alive)[ends - 1][:-1])

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """The ids of words not met before, as bytes; short ones are remembered."""
        if len(self.known) > REMEMBERED:  # the words met first are the most frequent ones
            self.known = dict(islice(self.known.items(), REMEMBERED // 2))
        new = [w for w in words if w not in self.known]
        found, others = {}, []
        for w, b in zip(new, map(str.encode, new)):
            if b in self.rank:
                found[w] = self.rank[b].to_bytes(4, "little")
            else:
                others.append((w, b))
        for part in passes((len(b) for _, b in others)):
            group = others[part]
            found.update((w, ids.tobytes()) for (w, _), ids in zip(group, self.replay([b for _, b in group])))
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= REMEMBERED_LENGTH)
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens."""
        out = []
        for part in passes(map(len, texts)):
            cut = [self.cut(t) for t in texts[part]]
            new = self._learn(set().union(*cut))
            known = self.known
            if len(new) and max(map(len, new)) > REMEMBERED_LENGTH:
                known = known | new
            out += [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in cut]
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.piece.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def vocabulary(path: str) -> MergeReplay:
    """The vocabulary of a rank file, read once in each process."""
    return MergeReplay(path)


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)
