"""Exact parsing of ``yyyy-MM-dd HH:mm:ss`` text into a time without zone."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_exact_timestamp(text: Column) -> Column:
    """The time written as exactly ``yyyy-MM-dd HH:mm:ss``, else null.

    Other layouts (ISO with ``T`` or ``Z``, epoch seconds, day-first dates,
    extra text) and impossible dates or times give null. No time zone is
    involved, so the result does not depend on the session zone.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, EXACT_PATTERN, i).cast("int")

    ok = text.rlike(EXACT_PATTERN) & (part(6) < 60)
    return F.when(ok, F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6)))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds as a double, microseconds kept."""
    return (F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)).cast("double")
