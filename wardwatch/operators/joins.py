"""Joins against dimension tables and other small sides."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.session import ensure_checkpoint_dir


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``facts`` to ``dim``; the planner broadcasts ``dim`` if its size in bytes allows it."""
    return facts.join(dim, on, how)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Compute ``df`` now, and have joins broadcast it if it has at most ``max_rows`` rows.

    The planner can't tell how few rows an aggregate of a large table leaves, and would shuffle the large side of the join.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= max_rows else df
