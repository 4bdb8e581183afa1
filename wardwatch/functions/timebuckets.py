"""Fixed-width time buckets, used to turn time-range joins into equi-joins."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MICROS = 60 * 1_000_000
HOUR_MICROS = 60 * MINUTE_MICROS


def micros_since_epoch(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to ``t`` (a time without zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)


def bucket_of(t: Column, width_micros: int) -> Column:
    """Index of the ``width_micros`` bucket holding ``t``."""
    return F.floor(micros_since_epoch(t) / F.lit(width_micros)).cast("bigint")


def buckets_between(start: Column, end: Column, width_micros: int) -> Column:
    """Array of the bucket indexes from ``start``'s bucket to ``end``'s, inclusive."""
    return F.sequence(bucket_of(start, width_micros), bucket_of(end, width_micros))


def minus_minutes(t: Column, minutes: int) -> Column:
    return t - F.make_dt_interval(mins=F.lit(minutes))


def ntz_literal(text: str) -> Column:
    """A constant time without zone, folded at planning time so scans can use it."""
    return F.lit(text).cast("timestamp_ntz")
