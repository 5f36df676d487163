"""Column expressions that read times held as text. They return NULL, never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(text: Column) -> Column:
    return F.trim(text).try_cast("decimal(20,6)")


def clock_text_ms(text: Column) -> Column:
    """Milliseconds from lap-time text ``m:ss.fff``: minutes * 60000 + seconds * 1000.

    Rounded to whole milliseconds; NULL when a piece is missing or not a number.
    """
    parts = F.split(text, ":")
    minutes = _num(F.get(parts, 0))
    seconds = _num(F.get(parts, 1))
    return F.round(minutes * 60000 + seconds * 1000, 0).try_cast("bigint")


def duration_ms(text: Column) -> Column:
    """Milliseconds from a stop duration: ``ss.fff`` seconds or ``m:ss.fff`` minutes and seconds."""
    parts = F.split(text, ":")
    one = F.size(parts) == 1
    two = F.size(parts) == 2
    seconds_only = _num(F.get(parts, 0)) * 1000
    with_minutes = _num(F.get(parts, 0)) * 60000 + _num(F.get(parts, 1)) * 1000
    v = F.when(one, seconds_only).when(two, with_minutes)
    return F.round(v, 0).try_cast("bigint")


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Text to a timestamp by ``pattern``; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern))


def reformat_datetime(text: Column, source_fmt: str, target_fmt: str) -> Column:
    """Re-write date-time text from one pattern to another at whole-second precision."""
    return F.date_format(F.date_trunc("second", F.try_to_timestamp(text, F.lit(source_fmt))), target_fmt)


def seconds_between(end: Column, start: Column) -> Column:
    """Whole seconds between two timestamps, each truncated to the second first."""
    e = F.date_trunc("second", end.cast("timestamp"))
    s = F.date_trunc("second", start.cast("timestamp"))
    return F.unix_timestamp(e) - F.unix_timestamp(s)


def micros_between(end: Column, start: Column) -> Column:
    """Exact microseconds between two timestamps without a time zone, negative if ``end`` is earlier."""
    part = lambda unit, micros: F.date_part(F.lit(unit), end - start).cast("decimal(18,6)") * micros
    return (part("DAY", 86_400_000_000) + part("HOUR", 3_600_000_000) + part("MINUTE", 60_000_000) + part("SECOND", 1_000_000)).cast("long")
