"""Vectorized n-gram hashing over the UTF-8 bytes of many texts at once (numpy, inside tasks)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that one numpy pass holds; a longer text is a pass of its own.
PASS_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)

#: Which bytes are ASCII white space.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_bytes(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow binary column, NULL as empty text."""
    return [t or b"" for t in column.to_pylist()]


def passes(sizes: Iterable[int], limit: int = PASS_BYTES) -> Iterator[slice]:
    """Consecutive slices of items whose sizes add up to ``limit`` at most, or of one larger item."""
    start = total = n = 0
    for n, size in enumerate(sizes, 1):
        if total + size > limit and n - 1 > start:
            yield slice(start, n - 1)
            start, total = n - 1, 0
        total += size
    if n > start:
        yield slice(start, n)


def mix(h: np.ndarray, bits: int) -> np.ndarray:
    """Buckets of ``bits`` bits from 64-bit values."""
    h = h * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    return (h >> np.uint64(64 - bits)).astype(np.int32)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(size, b)]), dtype=np.uint64) for b in (_BASE, inverse))


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array with a space before each and after the last, and where each begins."""
    buf = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    starts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return buf, starts


def words(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and 64-bit hash of every white-space-delimited word."""
    space = IS_SPACE[buf]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    size = 1 << max(21, int(len(buf)).bit_length())
    power, inverse = _powers(size)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((buf.astype(np.uint64) + np.uint64(1)) * power[: len(buf)], dtype=np.uint64)])
    return start, end, (total[end] - total[start]) * inverse[start]


def char_grams(buf: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and value of every ``n``-byte gram (n up to 7) that has white space at its edges only."""
    m = len(buf) - n + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.full(m, n, np.uint64)
    for i in range(n):
        value = (value << np.uint64(8)) | buf[i : i + m]
    space = IS_SPACE[buf]
    inner = np.zeros(m, bool)
    for i in range(1, n - 1):
        inner |= space[i : i + m]
    at = np.flatnonzero(~inner)
    return at, value[at]
