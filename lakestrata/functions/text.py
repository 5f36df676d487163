"""Text column expressions: redaction, yes/no flags, fingerprints, labelled summaries.

Everything here is a built-in Spark expression (``regexp_replace``, ``md5``, ...), so it
runs inside whole-stage code generation on the executors; no Python touches the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phone number shapes, tried in this order at each position; the last is a fallback that
# takes "+" and one to three digits.
PHONE_PATTERNS = [
    r"\+\d{6,18}",
    r"\+\d{1,3}\s\d{3}-\d{3}-\d{3,4}",
    r"\+\d{1,3}\s\(\d{3}\)\s\d{3}-\d{3,4}",
    r"\+\d{1,3}-\d{6,9}",
    r"\+\d{1,3}-\d{2,5}\s\d{3,5}",
    r"\+\d{4}-\d{3}-\d{4}",
    r"\+\d{1,3}-\d{2,3}-\d{2,3}-\d{2,5}",
    r"\+\d{3}-\d{3}-\d{4}",
    r"\+\d{3}-\d-\d{4}-\d{3}",
    r"\+\d{3}-\d{2}-\d{7}",
    r"\+\d{3}-\d{3}-\d{5}",
    r"\+\d{1,3}",
]

# E-mail address: local part, "@", domain, and a suffix of two or more letters.
EMAIL_PATTERN = r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"

# Titles that may precede a name with an optional white-space (longest first) ...
NAME_TITLES_OPTIONAL_SPACE = [
    "Prof. Dr.", "Prof.Dr.", "Prof. dr.", "Prof.dr.", "Mr./Mrs.", "Mr./Ms.", "Mrs.", "Prof.", "Dr.", "Mr.", "Ms.",
]
# ... and titles that need exactly one white-space before the name.
NAME_TITLES_SPACE = ["Miss", "Herr", "Frau", "Fräulein"]

PHONE_TOKEN = "{{PHONE}}"
EMAIL_TOKEN = "{{EMAIL}}"
NAME_TOKEN = "{{NAME}}"

# ASCII classes are spelled out so the expression means the same in every regex engine.
_WORD = "[A-Za-z0-9_]+"
_DIGIT = "[0-9]"
_SPACE = r"[ \t\n\x0B\f\r]"
_W = "[A-Za-z0-9_]"
_BOUNDARY = f"(?:(?<!{_W})(?={_W})|(?<={_W})(?!{_W}))"


def _ascii(pattern: str) -> str:
    """The pattern with ``\\d``, ``\\s`` and ``\\b`` restricted to ASCII, as Java's defaults are not."""
    return pattern.replace(r"\d", _DIGIT).replace(r"\s", _SPACE).replace(r"\b", _BOUNDARY)


def phone_regex() -> str:
    return "|".join(_ascii(p) for p in PHONE_PATTERNS)


def email_regex() -> str:
    return _ascii(EMAIL_PATTERN)


def name_regex() -> str:
    def esc(t: str) -> str:
        return t.replace(".", r"\.").replace("/", r"\/")

    opt = "|".join(esc(t) for t in NAME_TITLES_OPTIONAL_SPACE)
    req = "|".join(esc(t) for t in NAME_TITLES_SPACE)
    return f"(?:{opt}){_SPACE}?{_WORD}|(?:{req}){_SPACE}{_WORD}"


@dataclass(frozen=True)
class RedactionRule:
    """A pattern and its placeholder; ``needs`` lists literals of which every match holds one.

    When a text holds none of ``needs`` the pattern cannot match, so the regular expression
    is skipped for it (a plain substring test is far cheaper than a regex scan).
    """

    pattern: str
    token: str
    needs: tuple[str, ...] = ()


def _title_words() -> tuple[str, ...]:
    """The leading word of every title: each name match starts with one of them."""
    words = []
    for t in [*NAME_TITLES_OPTIONAL_SPACE, *NAME_TITLES_SPACE]:
        w = t.replace("/", ".").split(".")[0].split(" ")[0]
        if w not in words:
            words.append(w)
    return tuple(words)


def default_rules() -> list[RedactionRule]:
    """Phones first, then e-mails, then titled names."""
    return [
        RedactionRule(phone_regex(), PHONE_TOKEN, ("+",)),
        RedactionRule(email_regex(), EMAIL_TOKEN, ("@",)),
        RedactionRule(name_regex(), NAME_TOKEN, _title_words()),
    ]


def redact(col: Column, rules: Sequence[RedactionRule] | None = None) -> Column:
    """Replace every leftmost non-overlapping match of each rule, rule by rule; NULL stays NULL.

    Untitled names, second names and local numbers pass through: this masks, it does not
    anonymize.
    """
    out = col
    for r in default_rules() if rules is None else rules:
        replaced = F.regexp_replace(out, F.lit(r.pattern), F.lit(r.token))
        if r.needs:
            hit = None
            for lit in r.needs:
                term = out.contains(lit)
                hit = term if hit is None else (hit | term)
            replaced = F.when(hit, replaced).otherwise(out)
        out = replaced
    return out


def normalize_flag(col: Column) -> Column:
    """Free-text yes/no to ``Y``/``N``: trimmed, case ignored; anything else is NULL."""
    v = F.lower(F.trim(col))
    return F.when(v == "yes", F.lit("Y")).when(v == "no", F.lit("N"))


def hash_key(cols: Sequence[Column], sep: str = "||", null_marker: str | None = None) -> Column:
    """Lower-case hex MD5 of the columns' text joined by ``sep``.

    By default NULL parts are skipped (``concat_ws``), so different rows can share a key;
    pass ``null_marker`` to write NULLs as that text instead.
    """
    parts = [c.cast("string") for c in cols]
    if null_marker is not None:
        parts = [F.coalesce(p, F.lit(null_marker)) for p in parts]
    return F.md5(F.concat_ws(sep, *parts))


def labelled_concat(sections: Sequence[tuple[str, Column]]) -> Column:
    """``LABEL:`` newline body, sections joined by newlines; a NULL body is one space."""
    parts = []
    for i, (label, body) in enumerate(sections):
        if i:
            parts.append(F.lit("\n"))
        parts += [F.lit(f"{label}:\n"), F.coalesce(body, F.lit(" "))]
    return F.concat(*parts)


def strip_characters(col: Column, charset: str) -> Column:
    """Delete each listed character (literal characters, not a pattern)."""
    return F.translate(col, charset, "")
