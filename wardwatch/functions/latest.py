"""Ordering of stored events by recency.

Latest means greatest event_time, then greatest id; a null time ranks below
every real time. The ordering is a struct so that ``max`` / ``max_by`` can pick
the latest row per group in one partial-then-final aggregation. Each task sorts
its rows for that, so large tables are narrowed down to the rows in question first.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def recency_key(time_col: str = "event_time", id_col: str = "id") -> Column:
    return F.struct(F.col(time_col).isNotNull().alias("has_time"), F.col(time_col).alias("t"),
                    F.col(id_col).alias("i"))


def latest_value(col: str, time_col: str = "event_time", id_col: str = "id") -> Column:
    """Value of ``col`` from the latest row where ``col`` is not null."""
    return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), recency_key(time_col, id_col)))


def latest_row(cols: list[str], time_col: str = "event_time", id_col: str = "id") -> Column:
    """The whole latest row (as a struct of ``cols``), nulls included."""
    return F.max_by(F.struct(*[F.col(c) for c in cols]), recency_key(time_col, id_col))
