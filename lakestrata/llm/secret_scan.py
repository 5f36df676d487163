"""Credentials in texts: strong patterns alone, weak ones only where their other parts are near.

Assignments to names such as ``token``, access-key ids and long hexadecimal strings are
reported as they are. A random-looking string, a login name or a service address means
little alone. These weak parts are linked within scopes: sorted by place, each random-looking string is
joined to the identifiers, access-key ids and addresses whose intervals lie within reach and
in the same paragraph. Only strings with such a complement are reported, together with it.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from itertools import accumulate
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from lakestrata.llm.textmap import with_text_columns

BASE_KINDS = ["assign", "access", "hex"]
LINKED_KINDS = ["identifier", "secret", "endpoint"]
KINDS = BASE_KINDS + LINKED_KINDS

#: Code points between a random-looking string and the parts that complement it, at most.
REACH = 200
#: Bits per character below which a string does not look random.
RANDOMNESS = 3.5

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Names may have a prefix that ends in an underscore, as in DB_USER.
_IDENTIFIER = re.compile(r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key_?id)\b["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9_.@-]{3,}""", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"\b(?:https?|ftp|ssh|jdbc|amqp|redis|postgres(?:ql)?|mysql|mongodb)(?::[a-z]{1,16})?://[^\s\"'<>]+", re.ASCII)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?![A-Za-z0-9+/_-])")
#: Parts of file names, addresses and identifiers that people write: words, numbers, versions, short hexadecimal groups.
_PLAIN = re.compile(r"(?:[A-Z]?[a-z]++)*+[0-9]{0,8}|[A-Z]++[0-9]{0,8}|[0-9]++[a-z]{0,3}|[0-9a-f]{1,12}|[0-9A-F]{1,12}")
#: Characters that the other parts must have together for a string to be a secret.
_LEAST_RANDOM = 16
_PARAGRAPH = re.compile(r"\n\s*\n")


def _entropy(s: str) -> float:
    return -sum(n / len(s) * log2(n / len(s)) for n in (s.count(c) for c in set(s)))


def _looks_random(s: str) -> bool:
    """Whether the string is random once plain words and numbers between ``-``, ``_``, ``/`` and ``+`` are left out.

    Stretches of it are judged too, so that padding or headers around a key do not hide it.
    """
    s = "".join(part for part in re.split("[-_/+]+", s) if not _PLAIN.fullmatch(part))
    if len(s) < _LEAST_RANDOM:
        return False
    stretches = (s[i : i + n] for n in (len(s), 256, 64) if n <= len(s) for i in (*range(0, len(s) - n, n // 2), len(s) - n))
    return any(_entropy(x) >= RANDOMNESS for x in stretches)


def base_spans(text: str, lowered: bytes) -> list[tuple[int, int, str]]:
    """The strong spans (start, end, kind); ``lowered`` is the text's UTF-8 in lower case."""
    out = []
    if any(w in lowered for w in _ASSIGN_WORDS):
        out += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if b"akia" in lowered:
        out += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    return out + [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]


def linked_spans(text: str, strong: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Random-looking strings with an identifier, access-key id or endpoint in reach, and those complements.

    Access-key ids are strong spans already and are not repeated.
    """
    identifiers = [(m.start(), m.end(), "identifier") for m in _IDENTIFIER.finditer(text)]
    endpoints = [(m.start(), m.end(), "endpoint") for m in _ENDPOINT.finditer(text)] if "://" in text else []
    access = [p for p in strong if p[2] == "access"]
    if not identifiers and not endpoints and not access:
        return []
    # parts of one kind do not overlap, so their ends ascend as their starts do
    kinds = [(parts, [p[0] for p in parts], [p[1] for p in parts]) for parts in (identifiers, endpoints, access)]
    breaks = [m.start() for m in _PARAGRAPH.finditer(text)]
    # the value of a prefixed name, as in service_account, may be the secret itself
    plain = [p for p in identifiers if text[p[0] - 1 : p[0]] != "_"]
    taken = sorted((s, e) for s, e, _ in [*strong, *plain, *endpoints])
    taken_starts = [s for s, _ in taken]
    taken_until = [0, *accumulate((e for _, e in taken), max)]
    out: set[tuple[int, int, str]] = set()
    for m in _RANDOM.finditer(text):
        s, e = m.span()
        if not re.search("[0-9]", m[0]) or not _looks_random(m[0]):
            continue
        if taken_until[bisect_left(taken_starts, e)] > s:
            continue  # part of a span that is known already
        scope = bisect_right(breaks, s)
        near = [p for parts, starts, ends in kinds for p in parts[bisect_left(ends, s - REACH) : bisect_right(starts, e + REACH)] if bisect_right(breaks, p[0]) == scope and (p[1] <= s or e <= p[0])]
        if near:
            out.update((p for p in near if p[2] != "access"), [(s, e, "secret")])
    return sorted(out)


def find_secrets(text: str, lowered: bytes | None = None) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) of one text by start, then in the order of ``KINDS``."""
    strong = base_spans(text, text.lower().encode("utf-8", "replace") if lowered is None else lowered)
    return sorted([*strong, *linked_spans(text, strong)], key=lambda s: (s[0], KINDS.index(s[2])))


def with_secrets(docs: DataFrame, text: str = "text", column: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, end, kind), the secrets of each whole text.

    Places are code points, the end exclusive. NULL and empty texts have an empty array.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def spans(texts: list[bytes], _) -> list[pa.Array]:
        found = (find_secrets(t.decode("utf-8", "replace"), t.lower()) for t in texts)
        return [pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found], kind)]

    return with_text_columns(docs, f"{column} array<struct<start:int,end:int,kind:string>>", spans, text)


def without_secrets(docs: DataFrame, text: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``, overlapping ones by one; NULL texts become empty."""
    def masked(texts: list[bytes], _) -> list[pa.Array]:
        out = []
        for t in texts:
            s = t.decode("utf-8", "replace")
            pieces, at = [], 0
            for start, end, _ in find_secrets(s, t.lower()):
                if start >= at:
                    pieces += [s[at:start], mask]
                at = max(at, end)
            out.append("".join([*pieces, s[at:]]))
        return [pa.array(out, pa.string())]

    return with_text_columns(docs, f"{text} string", masked, text).select(*docs.columns)
