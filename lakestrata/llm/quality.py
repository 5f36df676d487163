"""Document quality from Naive Bayes support vectors.

A document is the set of its n-grams. Each indicator is scaled by the log ratio of how
often the two classes hold that n-gram, and a linear hinge-loss model is fitted over the
scaled indicators by dual coordinate descent. The n-grams are of words, and of word forms
(letter case, last byte, whether a word repeats the one before it), so that layout debris
and stuttering show in words never seen before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lakestrata.llm import bytegrams as bg

BITS = 18
FORM_GRAMS = 4

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_LETTER = np.zeros(256, np.int64)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


def ngram_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct n-gram buckets of each text."""
    out: list[np.ndarray] = []
    for part in bg.passes(map(len, texts)):
        buf, starts = bg.joined(texts[part])
        start, end, value = bg.words(buf)
        owner = np.searchsorted(starts, start, side="right") - 1
        grams = [bg.mix(value, BITS), _chained(value, owner, 2, 11)]
        form = _forms(buf, start, end, value, owner)
        grams += [_chained(form, owner, n, 20 + n) for n in range(1, FORM_GRAMS + 1)]
        cut = np.searchsorted(owner, np.arange(len(starts)))
        seen = np.zeros(1 << BITS, np.int32)
        for i in range(len(starts) - 1):
            # grams of k words are fewer than words; those that would cross texts are -1
            ids = np.concatenate([g[cut[i] : cut[i + 1]] for g in grams])
            ids = ids[ids >= 0]
            seen[ids] = at = np.arange(len(ids), dtype=np.int32)
            out.append(ids[seen[ids] == at])
    return out


def _forms(buf: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A small code for the look of each word."""
    upper, letter = (np.concatenate([[0], np.cumsum(t[buf])]) for t in (_UPPER, _LETTER))
    uppers, letters, size = upper[end] - upper[start], letter[end] - letter[start], end - start
    case = np.where(letters == 0, 0, np.where(uppers == 0, 1, np.where((uppers > 1) & (2 * uppers > letters), 3, 2)))
    last = np.where(_LETTER[buf[end - 1]] == 1, 0, buf[end - 1]).astype(np.int64)
    ending = np.minimum(size - letters, 3)
    again = np.zeros(len(start), np.int64)
    again[1:] = (value[1:] == value[:-1]) & (owner[1:] == owner[:-1])
    return (((last * 4 + case) * 4 + ending) * 2 + again).astype(np.uint64) + np.uint64(1)


def _chained(value: np.ndarray, owner: np.ndarray, n: int, salt: int) -> np.ndarray:
    """Buckets of n consecutive values of one text, at the first one's place; -1 where the text ends before."""
    h = np.full(len(value), salt, np.uint64)
    for i in range(n):
        h = h * np.uint64(0x100000001B3) + np.concatenate([value[i:], np.zeros(min(i, len(value)), np.uint64)])
    out = bg.mix(h, BITS)
    if n > 1:
        out[max(0, len(out) - n + 1) :] = -1
        out[: len(out) - n + 1][owner[n - 1 :] != owner[: len(owner) - n + 1]] = -1
    return out


@dataclass
class QualityModel:
    """Weights over n-gram indicators, and the scale and shift that turn a margin into log odds."""

    weight: np.ndarray
    norm: np.ndarray
    scale: float
    shift: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 of each text; an empty text gets the constant part's."""
        z = np.array([self.scale * _margin(self.weight, self.norm, ids) + self.shift for ids in ngram_sets(texts)])
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _margin(weight: np.ndarray, norm: np.ndarray, ids: np.ndarray) -> float:
    length = float(np.sqrt(norm[ids].sum()))
    return float(weight[ids].sum()) / length if length else 0.0


def fit(sets: list[np.ndarray], labels: np.ndarray, share: float, cost: float = 1.0, epochs: int = 15, seed: int = 5) -> QualityModel:
    """Log-count ratios, then the hinge-loss weights by dual coordinate descent, then calibration.

    Every fifth document is kept from the weights and used to calibrate margins; ``share``,
    the corpus's share of label 1, sets the level. With one class only, every text gets
    that class's share.
    """
    prior = float(np.clip(share, 1e-3, 1 - 1e-3))
    zero = np.zeros(1 << BITS)
    if min(np.bincount(labels, minlength=2)) < 1:
        return QualityModel(zero, zero, 0.0, float(np.log(prior / (1 - prior))))
    sizes = np.bincount(labels, minlength=2)
    rest = np.array([i % 5 == 4 for i in range(len(sets))]) if min(sizes) >= 10 else np.zeros(len(sets), bool)
    train = np.flatnonzero(~rest)
    count = [1.0 + np.bincount(np.concatenate([sets[i] for i in train if labels[i] == k] or [np.zeros(0, int)]), minlength=1 << BITS) for k in (0, 1)]
    ratio = np.log(count[1] / max(1, (labels[train] == 1).sum())) - np.log(count[0] / max(1, (labels[train] == 0).sum()))
    ratio[(count[0] + count[1]) == 2] = 0
    norm = ratio**2

    # dual coordinate descent for the L2-regularized hinge loss; rows have length 1
    rng, w, alpha = np.random.default_rng(seed), np.zeros(1 << BITS), np.zeros(len(sets))
    rows = {i: ratio[sets[i]] / max(1e-9, np.sqrt(norm[sets[i]].sum())) for i in train}
    for _ in range(epochs):
        for i in rng.permutation(train):
            ids, x, y = sets[i], rows[i], 2 * labels[i] - 1
            new = min(max(alpha[i] - (y * float(w[ids] @ x) - 1), 0.0), cost)
            if new != alpha[i]:
                w[ids] += (new - alpha[i]) * y * x
                alpha[i] = new
    weight = w * ratio
    held = np.flatnonzero(rest) if rest.any() else train
    scale, shift = _calibrated(np.array([_margin(weight, norm, sets[i]) for i in held]), labels[held], prior)
    return QualityModel(weight, norm, scale, shift)


def _calibrated(margin: np.ndarray, labels: np.ndarray, prior: float) -> tuple[float, float]:
    """Logistic scale and shift of margins, each class weighted to its share in the corpus."""
    part = np.bincount(labels, minlength=2) / len(labels)
    weight = np.where(labels == 1, prior / max(part[1], 1e-9), (1 - prior) / max(part[0], 1e-9))
    scale, shift = 1.0, float(np.log(prior / (1 - prior)))
    x = np.stack([margin, np.ones(len(margin))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scale * margin + shift, -50, 50)))
        # a little shrinkage keeps separable classes finite
        grad = x @ (weight * (p - labels)) + 0.01 * np.array([scale, 0.0])
        curve = (x * (weight * p * (1 - p))) @ x.T + np.diag([0.01, 1e-6])
        step = np.linalg.solve(curve, grad)
        size = min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
        scale, shift = scale - size * step[0], shift - size * step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(max(scale, 0.0)), float(shift)
