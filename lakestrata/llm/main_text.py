"""The main text of web pages, by a recurrent labeller of text blocks.

A page becomes the sequence of its leaf blocks. Each block is a vector of hashed tag-path
entries (tags, classes and ids of its ancestors), hashed words, and a few measures. A
bidirectional LSTM reads the whole sequence, so every block is judged in the light of all
others, and labels it as main text or not. Forward and backward passes are plain numpy.

The labeller is trained on page layouts built here from a seed: articles with headings,
paragraphs, lists and tables among menus, notices, adverts, forms, comments and footers,
named in the many ways that sites name them. Each page is learned twice, the second time
nested in wrappers with layout classes, so that the names far up a long path still count.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np

from lakestrata.llm.bytegrams import passes

PATH_SIZE, WORD_SIZE, EXTRA = 256, 24, 4
WIDTH = PATH_SIZE + WORD_SIZE + EXTRA
#: Blocks whose vectors are held at once.
CELLS = 25_000

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>|<[!?/][^>]*+>""", re.S)
_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
#: Tags that a head can hold; any other tag, or text, ends a head that is left open.
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_HIDDEN = frozenset("head script style noscript template svg iframe object textarea select button".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr input".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags that an opening tag of the same group closes.
_SIBLINGS = {"li": "li", "p": "p", "td": "td", "th": "td", "tr": "tr", "dt": "dt", "dd": "dt", "option": "option"}


@lru_cache(maxsize=100_000)
def _slot(word: str, size: int) -> tuple[int, int]:
    h = zlib.crc32(word.encode("utf-8", "replace"))
    return h % size, 1 if h >> 20 & 1 else -1


@lru_cache(maxsize=300_000)
def _word_slot(word: str) -> int:
    return zlib.crc32(word.encode("utf-8", "replace")) % (2 * WORD_SIZE)


class _TagPath:
    """The hashed tags, classes and ids around a place, each name once: repeated layout classes would drown the others."""

    def __init__(self, names: Iterable[str] = ()):
        self.slots = array("h", bytes(2 * PATH_SIZE))
        self.open: dict[str, int] = {}
        self.enter(names)

    def enter(self, names: Iterable[str]) -> None:
        for x in names:
            n = self.open.get(x, 0)
            self.open[x] = n + 1
            if not n:
                i, sign = _slot(x, PATH_SIZE)
                self.slots[i] += sign

    def leave(self, names: Iterable[str]) -> None:
        for x in names:
            self.open[x] -= 1
            if not self.open[x]:
                i, sign = _slot(x, PATH_SIZE)
                self.slots[i] -= sign


def blocks(html: str) -> list[tuple[str, bytes, float]]:
    """(text, hashed tag path, share of text in links) of every leaf block in page order.

    Inline tags do not break a block; white space in it becomes one space. Scripts, styles,
    form controls and the head hold no blocks. The path is carried along while tags open and
    close, so deep nesting costs no more than shallow.
    """
    out: list[tuple[str, bytes, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    path, paths, opened = _TagPath(), {}, Counter()
    linked = at = hidden = links = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            here = path.slots.tobytes()
            out.append((text, paths.setdefault(here, here), min(1.0, linked / len(text))))
        pieces.clear()
        linked = 0

    def close(depth: int) -> None:
        nonlocal hidden, links
        for tag, names in stack[depth:]:
            hidden -= tag in _HIDDEN
            links -= tag == "a"
            opened[tag] -= 1
            path.leave(names)
        del stack[depth:]

    while True:
        m = _TOKEN.search(html, at)
        between = html[at : m.start() if m else len(html)]
        if stack and stack[-1][0] == "head" and (between.strip() or m and not m[1] and m[2] and m[2].lower() not in _IN_HEAD):
            close(len(stack) - 1)
        if not hidden and between:
            pieces.append(between)
            linked += len(between) if links else 0
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag not in _INLINE:
            flush()
        elif tag in ("br", "img", "input") and not hidden:
            pieces.append(" ")
        if m[1]:
            if opened[tag]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag))
            continue
        if tag in _VOID:
            continue
        if tag not in _INLINE:
            while stack and (stack[-1][0] in _INLINE or stack[-1][0] == "p"):
                close(len(stack) - 1)
            if stack and _SIBLINGS.get(tag, tag) == _SIBLINGS.get(stack[-1][0]):
                close(len(stack) - 1)
        names = tuple("." + w for found in _NAME.findall(m[3]) for w in _PART.findall("".join(found).lower())) if m[3] else ()
        around = () if tag in _INLINE else (tag, *names)
        stack.append((tag, around))
        opened[tag] += 1
        path.enter(around)
        hidden += tag in _HIDDEN
        links += tag == "a"
        if tag in _RAW:  # holds no tags until its own end
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.start() if end else len(html)
    flush()
    return out


def vectors(page: list[tuple[str, bytes | tuple[str, ...], float]]) -> np.ndarray:
    """One row for each block: hashed path, hashed words, and its length, link share, place and full stops.

    A path may also be given by its names.
    """
    out = np.zeros((len(page), WIDTH), np.float32)
    for row, (text, path, links), place in zip(out, page, range(len(page))):
        row[:PATH_SIZE] = np.frombuffer(path if isinstance(path, bytes) else _TagPath(path).slots, np.int16)
        words = text.lower().split()
        counts = np.bincount(np.fromiter(map(_word_slot, words), np.int64, len(words)), minlength=2 * WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = (counts[:WORD_SIZE] - counts[WORD_SIZE:]) / len(words)
        row[-EXTRA:] = np.log1p(len(words)) / 4, links, place / len(page), min(1.0, 10 * text.count(".") / len(words))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(x: np.ndarray, mask: np.ndarray, w: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (time, page, unit) of one LSTM; w has input, recurrent and bias rows."""
    size = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], size), np.float32)
    states, saved = np.empty((*x.shape[:2], size), np.float32), []
    inputs = x @ w[: x.shape[2]] + w[-1]
    for t in range(len(x)):
        z = inputs[t] + h @ w[x.shape[2] : -1]
        i, f, o = (_sigmoid(z[:, k * size : (k + 1) * size]) for k in range(3))
        g, on = np.tanh(z[:, 3 * size :]), mask[t][:, None]
        new = f * c + i * g
        if keep:
            saved.append((h, c, i, f, o, g, new, on))
        h, c = np.where(on, o * np.tanh(new), h), np.where(on, new, c)
        states[t] = h
    return states, saved


def _unread(x: np.ndarray, w: np.ndarray, saved: list, back: np.ndarray) -> np.ndarray:
    """The gradient of w, given that of the hidden states."""
    out, dh, dc = np.zeros_like(w), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, new, on = saved[t]
        top, dh_in, dc_in = np.tanh(new), back[t] + dh, dc
        up = np.where(on, dh_in, 0)
        cell = np.where(on, dc_in, 0) + up * o * (1 - top**2)
        z = np.concatenate([cell * g * i * (1 - i), cell * c * f * (1 - f), up * top * o * (1 - o), cell * i * (1 - g**2)], axis=1)
        out[: x.shape[2]] += x[t].T @ z
        out[x.shape[2] : -1] += h.T @ z
        out[-1] += z.sum(axis=0)
        dh, dc = z @ w[x.shape[2] : -1].T + np.where(on, 0, dh_in), cell * f + np.where(on, 0, dc_in)
    return out


def _batch(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, mask = np.zeros((longest, len(pages), WIDTH), np.float32), np.zeros((longest, len(pages)), bool)
    for i, p in enumerate(pages):
        x[: len(p), i], mask[: len(p), i] = p, True
    return x, mask


@dataclass
class BlockLabeller:
    """Weights of the forward and the backward LSTM and of the output."""

    ahead: np.ndarray
    behind: np.ndarray
    out: np.ndarray

    def _states(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        one, a = _read(x, mask, self.ahead, keep)
        two, b = _read(x[::-1], mask[::-1], self.behind, keep)
        return np.concatenate([one, two[::-1]], axis=2), a, b

    def labels(self, pages: list[np.ndarray], cells: int = CELLS) -> list[np.ndarray]:
        """Which blocks of each page are main text; pages of like length are read together."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = [i for i in sorted(range(len(pages)), key=lambda i: -len(pages[i])) if len(pages[i])]
        while order:
            n = max(1, cells // len(pages[order[0]]))
            part, order = order[:n], order[n:]
            states, _, _ = self._states(*_batch([pages[i] for i in part]))
            score = states @ self.out[:-1] + self.out[-1]
            for k, i in enumerate(part):
                found[i] = score[: len(pages[i]), k] > 0
        return found


def fit(pages: list[np.ndarray], labels: list[np.ndarray], units: int = 12, epochs: int = 8, batch: int = 16, rate: float = 0.01, seed: int = 3) -> BlockLabeller:
    """Train all weights by Adam on the cross entropy of every block's label."""
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (WIDTH + units + 1, 4 * units)).astype(np.float32) for _ in range(2)] + [np.zeros(2 * units + 1, np.float32)]
    for w in weights[:2]:
        w[-1, units : 2 * units] = 1  # remember at first
    model, first, second, step = BlockLabeller(*weights), [0.0] * 3, [0.0] * 3, 0
    for _ in range(epochs):
        order = rng.permutation(len(pages))
        for at in range(0, len(order), batch):
            part = order[at : at + batch]
            x, mask = _batch([pages[i] for i in part])
            y = np.zeros(mask.shape, np.float32)
            for k, i in enumerate(part):
                y[: len(labels[i]), k] = labels[i]
            states, a, b = model._states(x, mask, keep=True)
            error = np.where(mask, _sigmoid(states @ model.out[:-1] + model.out[-1]) - y, 0) / mask.sum()
            back = error[:, :, None] * model.out[:-1]
            grads = [_unread(x, model.ahead, a, back[:, :, :units]), _unread(x[::-1], model.behind, b, back[::-1, :, units:])]
            grads.append(np.append(np.einsum("tp,tph->h", error, states), error.sum()))
            step += 1
            for k, (w, g) in enumerate(zip((model.ahead, model.behind, model.out), grads)):
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g**2
                w -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


#: Names that sites give to parts around the main text, by the tag that usually holds them.
AROUND = {
    "top": ["<nav>", "<header>", '<div class="menu">', '<ul class="nav">', '<div id="header">', '<div class="cookie notice">', '<div class="ad">', '<div class="breadcrumb">', '<div class="banner">', '<form class="search">'],
    "within": ['<div class="ad">', "<aside>", '<div class="share">', '<form class="newsletter">', '<div class="related">', '<div class="advert">', '<div class="promo">'],
    "bottom": ["<footer>", "<aside>", '<div class="sidebar">', '<div class="comments">', '<section id="comments">', '<div id="footer">', '<div class="related">', '<div class="comment">', '<form class="subscribe">', '<div class="ad">', '<div class="cookie">'],
}
MAIN = ["<article>", "<main>", '<div class="content">', '<div class="post">', '<div id="article">', '<div class="entry body">', "<main><article>", '<div class="wrapper"><article class="story">']


def training_pages(count: int, seed: int = 11) -> tuple[list[str], list[list[bool]]]:
    """Made-up layouts with random words, and which of their blocks are main text."""
    rng = np.random.default_rng(seed)
    pick = lambda x: x[rng.integers(len(x))]
    word = lambda: "".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.integers(low, high))).capitalize() + pick([".", ".", ""])
    pages, labels = [], []
    for _ in range(count):
        html, main = ["<html><body>"], []

        def around(kind: str, most: int) -> None:
            for _ in range(rng.integers(0, most + 1)):
                start = pick(AROUND[kind])
                body = pick(["text", "text", "p", "li"])
                n = 1 if body == "text" else int(rng.integers(1, 7))
                tag = {"text": "", "p": "p", "li": "li"}[body]
                link = rng.random() < (0.8 if tag == "li" else 0.2)
                inner = [f"<a href='/x'>{words(1, 4)}</a>" if link else words(1, 40) for _ in range(n)]
                html.extend([start, *(f"<{tag}>{x}</{tag}>" if tag else x for x in inner), f"</{start[1:].split()[0].strip('>')}>"])
                main.extend([False] * n)

        around("top", 4)
        start = pick(MAIN)
        html.append(start)
        for i in range(int(rng.integers(1, pick([13, 13, 60])))):
            tag = "h1" if i == 0 and rng.random() < 0.7 else pick(["p", "p", "p", "p", "p", "h2", "li", "blockquote", "td", "pre"])
            html.append(f"<{tag}>{words(1, 12) if tag[0] == 'h' else words(1, pick([4, 20, 90]))}</{tag}>")
            main.append(True)
            if rng.random() < 0.08:
                around("within", 1)
        html.append("".join(f"</{t}>" for t in reversed(re.findall(r"<(\w+)", start))))
        around("bottom", 4)
        pages.append("".join(html) + pick(["</body></html>", ""]))
        labels.append(main)
    return pages, labels


def nested_pages(pages: list[str], seed: int = 12, names: list[str] | None = None) -> list[str]:
    """Pages of ``training_pages`` with layout classes on their tags and wrappers around their paragraphs.

    The blocks stay the same. Classes are made of ``names``, by default of random words for each page.
    """
    rng = np.random.default_rng(seed)
    out = []
    for page in pages:
        known = names or ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 8))) for _ in range(40)]
        some = lambda: " ".join(known[i] for i in rng.integers(0, len(known), rng.integers(2, 9)))
        depth = int(rng.integers(1, 5))
        wrappers = "".join(f'<div class="{some()}">' for _ in range(depth))
        page = re.sub(r"<(p|h1|h2|blockquote|pre)>.*?</\1>", lambda m: wrappers + m[0] + "</div>" * depth, page)
        out.append(re.sub(r"<(nav|header|footer|aside|article|main|section|form|div|p)\b(?: class=\"([^\"]*)\")?", lambda m: f'<{m[1]} class="{some()} {m[2] or ""}"', page))
    return out


@lru_cache(maxsize=1)
def trained(count: int = 600) -> BlockLabeller:
    """A labeller trained on ``count`` made-up layouts, plain and nested; trained once in each process."""
    pages, labels = training_pages(count)
    return fit([vectors(blocks(p)) for p in pages + nested_pages(pages)], [np.array(x) for x in labels + labels])


def main_texts(model: BlockLabeller, pages: list[str]) -> list[str]:
    """The main text of each page: its blocks in page order, an empty line between them."""
    found = [blocks(p) for p in pages]
    labels = [x for part in passes(map(len, found), CELLS) for x in model.labels([vectors(p) for p in found[part]])]
    return ["\n\n".join(b[0] for b, on in zip(page, keep) if on) for page, keep in zip(found, labels)]
