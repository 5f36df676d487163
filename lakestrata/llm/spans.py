"""Regular-expression matches with their places, as Spark column expressions, and text forms of spans."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUN = 128


def _total(a: Column) -> Column:
    return F.aggregate(a, F.lit(0), lambda s, x: s + x)


def with_running_sums(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each array column replaced by the sums of its items and all before them.

    Sums of runs of items come first, in a projection of their own, so that the work grows
    far slower than the square of an array's size.
    """
    run = lambda i: F.floor(i / _RUN).cast("int")
    sums = lambda c: F.transform(F.sequence(F.lit(0), run(F.size(c) - 1)), lambda k: _total(F.slice(c, k * _RUN + 1, F.lit(_RUN))))
    rows = rows.withColumns({f"{c}_runs": F.when(F.size(c) > 0, sums(c)) for c in columns})
    ends = lambda c: F.transform(c, lambda _, i: _total(F.slice(f"{c}_runs", F.lit(1), run(i))) + _total(F.slice(c, run(i) * _RUN + 1, i % _RUN + 1)))
    # named twice, the runs are computed once before this projection, not again for each item
    return rows.withColumns({c: F.when(F.size(f"{c}_runs") > 0, ends(c)) for c in columns}).drop(*(f"{c}_runs" for c in columns))


def with_matches(rows: DataFrame, text: str, patterns: dict[str, str], context: int = 40) -> DataFrame:
    """``rows`` with one array column for each pattern: its matches, leftmost first and not overlapping.

    A match has ``start`` and ``end`` (code points, end exclusive), ``match`` and up to
    ``context`` characters ``before`` and ``after`` it. Texts without a match take one pass
    over the text for each pattern.
    """
    def pieces(p: str) -> Column:
        return F.when(F.col(text).rlike(p), F.struct(F.split(text, p, -1).alias("gap"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("match")))

    rows = rows.withColumns({f"__{k}": pieces(p) for k, p in patterns.items()})
    sizes = lambda k: F.zip_with(F.slice(f"__{k}.gap", F.lit(1), F.size(f"__{k}.match")), f"__{k}.match", lambda g, m: F.length(g) + F.length(m))
    rows = rows.withColumns({f"__{k}_ends": F.when(F.col(f"__{k}").isNotNull(), sizes(k)) for k in patterns})
    rows = with_running_sums(rows, [f"__{k}_ends" for k in patterns])

    def placed(k: str) -> Column:
        gap, match = F.col(f"__{k}.gap"), F.col(f"__{k}.match")
        return F.transform(
            f"__{k}_ends",
            lambda end, i: F.struct(
                (end - F.length(F.get(match, i))).alias("start"), end.alias("end"), F.get(match, i).alias("match"),
                F.right(F.get(gap, i), F.lit(context)).alias("before"), F.left(F.get(gap, i + 1), F.lit(context)).alias("after"),
            ),
        )

    found = {k: F.coalesce(placed(k), F.array().cast("array<struct<start:int,end:int,match:string,before:string,after:string>>")) for k in patterns}
    return rows.withColumns(found).drop(*(f"__{k}{x}" for k in patterns for x in ("", "_ends")))


def in_order(spans: Column, kinds: list[str], value: Callable[[Column], Column]) -> Column:
    """``value`` of every span by start, then by the order of ``kinds``."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).alias("rank"), s["end"], value(s).alias("value")))
    return F.transform(F.array_sort(keyed), lambda s: s["value"])


def spans_text(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, comma-joined, by start and then by the order of ``kinds``."""
    return F.array_join(in_order(spans, kinds, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
