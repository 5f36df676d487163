"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

All work is Spark column expressions. E-mail and IP addresses, card numbers (Luhn), phone
numbers and bank accounts (IBAN, mod-97) are found. Patterns use possessive repeats and
start only where a run of their first characters starts (or where the last match ended), so
that very long runs cost linear time; the matches are the same as without.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestrata.llm.spans import with_matches

KINDS = ["email", "ip", "card", "phone", "iban"]

#: Countries by the length of their IBANs, which tells an account from capitals and digits that follow it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(f"(?:{'|'.join(codes.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, codes in IBAN_LENGTHS.items())

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # at least the 12 digits that a card number has: shorter runs never count
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_ACCOUNTS})(?![A-Za-z0-9])",
}

#: Words nearby that make a span of each kind likelier.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|write|address)",
    "ip": r"(?i)\b(ip|host|server|login|client)\b",
    "card": r"(?i)\b(card|credit|debit|visa|payment)",
    "phone": r"(?i)\b(phone|tel|call|mobile|fax)",
    "iban": r"(?i)\b(iban|account|bank|transfer)",
}

#: Scores before context: a checksum is stronger proof than a form.
FORM_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.6, "iban": 0.9}
CONTEXT_SCORE = 0.1


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def mod_97(account: Column) -> Column:
    """The remainder that is 1 for a valid IBAN: first four characters last, letters as 10 to 35."""
    s = F.replace(account, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(s, F.lit(5)), F.left(s, F.lit(4))), "")
    value = lambda c: F.when(c.between("0", "9"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
    return F.aggregate(turned, F.lit(0), lambda r, c: F.when(c == "", r).otherwise((r * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97))


def _confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return match.rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.length(_digits(match)).between(9, 15)
    if kind == "iban":
        return mod_97(match) == 1
    return F.lit(True)


def with_personal_data(docs: DataFrame, text: str = "text", column: str = "personal_data") -> DataFrame:
    """``docs`` with an array of (kind, start, end, match, score) found in each whole text.

    Places are code points, the end exclusive. Within a kind, matches are leftmost first
    and do not overlap; a match that fails its check is dropped. NULL and empty texts have
    an empty array.
    """
    found = with_matches(docs.withColumn("__text", F.coalesce(text, F.lit(""))), "__text", {f"__found_{k}": p for k, p in PATTERNS.items()})

    def spans(kind: str) -> Column:
        near = lambda s: s["before"].rlike(CONTEXT[kind]) | s["after"].rlike(CONTEXT[kind])
        score = lambda s: F.lit(FORM_SCORE[kind]) + F.when(near(s), CONTEXT_SCORE).otherwise(0.0)
        return F.transform(
            F.filter(f"__found_{kind}", lambda s: _confirmed(kind, s["match"])),
            lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"), score(s).alias("score")),
        )

    return found.withColumn(column, F.concat(*map(spans, KINDS))).drop("__text", *(f"__found_{k}" for k in KINDS))
