"""Toxicity scores from subword embeddings averaged into a linear softmax.

A document is the bag of its words' character n-grams. Each n-gram bucket has an embedding;
their mean feeds a two-class softmax, and embeddings and output weights are trained
together. An unseen misspelling shares most of its n-grams with the word it stands for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.llm import bytegrams as bg
from lakestrata.llm.labelled import bag_sample

BITS = 17
GRAMS = (3, 4, 5, 6)


def subword_bags(texts: list[bytes]) -> list[np.ndarray]:
    """The n-gram buckets of each text, repeats included; letters of A-Z in lower case."""
    out: list[np.ndarray] = []
    for part in bg.passes(map(len, texts)):
        buf, starts = bg.joined([t.lower() for t in texts[part]])
        at, bucket = _grams(buf)
        out += np.split(bucket, np.searchsorted(at, starts[1:-1] - 1))
    return out


def _grams(buf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = [bg.char_grams(buf, n) for n in GRAMS]
    at = np.concatenate([a for a, _ in found])
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate([bg.mix(v, BITS) for _, v in found])[order]


@dataclass
class SubwordModel:
    """What each bucket adds to the log odds of label 1 when averaged, and the constant part."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 of each text; an empty text gets the constant part's."""
        out = []
        for part in bg.passes(map(len, texts)):
            buf, starts = bg.joined([t.lower() for t in texts[part]])
            total, count = np.zeros(len(starts) - 1), np.zeros(len(starts) - 1)
            for n in GRAMS:
                at, value = bg.char_grams(buf, n)
                cut = np.searchsorted(at, starts - 1)
                total += np.diff(np.concatenate([[0.0], np.cumsum(self.weight[bg.mix(value, BITS)], dtype=np.float64)])[cut])
                count += np.diff(cut)
            out.append(total / np.maximum(count, 1))
        z = np.concatenate(out) + self.bias if out else np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit(bags: list[np.ndarray], labels: np.ndarray, share: float, dim: int = 4, epochs: int = 5, rate: float = 1.0, least_steps: int = 8_000, seed: int = 7) -> SubwordModel:
    """Train embeddings and softmax together by stochastic gradient steps, one document at a time.

    The sample may hold the classes in another proportion than the corpus; ``share``, the
    corpus's share of label 1, shifts the constant so that scores are its probabilities.
    With one class only, every text gets that class's share.
    """
    prior = float(np.clip(share, 1e-3, 1 - 1e-3))
    if len(set(labels.tolist())) < 2:
        return SubwordModel(np.zeros(1 << BITS), float(np.log(prior / (1 - prior))))
    rng = np.random.default_rng(seed)
    embed = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim)).astype(np.float32)
    out, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    docs = [(ids, n.astype(np.float32)) for ids, n in (np.unique(b, return_counts=True) for b in bags)]
    # the rarer class is gone through as often as the other
    classes = [np.flatnonzero(labels == k) for k in (0, 1)]
    size = max(map(len, classes))
    passes = max(epochs, least_steps // (2 * size))
    steps, done = passes * 2 * size, 0
    for _ in range(passes):
        for i in rng.permutation(np.concatenate([np.resize(rng.permutation(c), size) for c in classes])):
            step = np.float32(rate * (1 - done / steps))
            done += 1
            ids, n = docs[i]
            if not len(ids):
                continue
            part = n / n.sum()
            rows = embed[ids]
            mean = part @ rows
            z = mean @ out + bias
            p = np.exp(z - z.max())
            p /= p.sum()
            p[labels[i]] -= 1
            back = out @ p
            out -= step * np.outer(mean, p)
            bias -= step * p
            # the mean's gradient is spread by n/total; scaling by the bag's size keeps rare n-grams learning
            embed[ids] = rows - step * np.outer(n / np.sqrt(n @ n), back)
    shift = np.log(prior / (1 - prior))
    return SubwordModel(embed @ (out[:, 1] - out[:, 0]), float(bias[1] - bias[0] + shift))
