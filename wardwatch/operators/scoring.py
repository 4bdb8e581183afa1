"""Scoring windows: lookback selection and the periodic runs' coverage.

A periodic scoring run looks back ``minutes`` from its start. Matching events
to run windows is a range join; it is turned into an equi-join on fixed time
buckets: each window is exploded into the few buckets it spans (the run log
is a small, fixed-size table, broadcast after a size check), each event falls
into exactly one bucket, and the exact range test is applied after the
bucket match. The big side is never replicated and no all-pairs product is
formed.
"""
from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardwatch.functions.timebuckets import (HOUR_MICROS, bucket_of, buckets_between, minus_minutes,
                                             ntz_literal)
from wardwatch.operators.joins import join_dimension

LOOKBACK_MINUTES = 10
WINDOW_BUCKET = 10 * 60 * 1_000_000  # ten minutes, the lookback width
INTERVAL_BUCKET = HOUR_MICROS


def cutoff_text(as_of: str, minutes: int = 0, hours: int = 0) -> str:
    """``as_of`` minus the given span, as ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    t = datetime.fromisoformat(as_of) - timedelta(minutes=minutes, hours=hours)
    return t.isoformat(sep=" ")


def lookback(events: DataFrame, as_of: str, minutes: int = 0, hours: int = 0) -> DataFrame:
    """Events with event_time at or after ``as_of`` minus the span; no upper bound.

    The cutoff is a literal, so the comparison reaches the parquet scan as a
    pushed filter and row groups before the cutoff are skipped.
    """
    cutoff = ntz_literal(cutoff_text(as_of, minutes=minutes, hours=hours))
    return events.where(F.col("event_time") >= cutoff)


def run_windows(runs: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """run_id, window_start, window_end (= started_at), completed."""
    return runs.select("run_id", minus_minutes(F.col("started_at"), minutes).alias("window_start"),
                       F.col("started_at").alias("window_end"),
                       F.col("finished_at").isNotNull().alias("completed"))


def _window_buckets(windows: DataFrame) -> DataFrame:
    return windows.withColumn("bucket", F.explode(buckets_between(F.col("window_start"), F.col("window_end"),
                                                                  WINDOW_BUCKET)))


def _timed(events: DataFrame) -> DataFrame:
    return (events.where(F.col("event_time").isNotNull()).select("id", "event_time")
            .withColumn("bucket", bucket_of(F.col("event_time"), WINDOW_BUCKET)))


def _in_window() -> F.Column:
    return (F.col("event_time") >= F.col("window_start")) & (F.col("event_time") <= F.col("window_end"))


def events_in_windows(events: DataFrame, windows: DataFrame) -> DataFrame:
    """(id, event_time, run_id) for every event inside a run's window (both ends inclusive)."""
    wb = _window_buckets(windows.select("run_id", "window_start", "window_end"))
    return (join_dimension(_timed(events), wb, "bucket")
            .where(_in_window()).select("id", "event_time", "run_id"))


def scoring_window_counts(events: DataFrame, runs: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Per run: its window, how many events it held, whether it was empty and completed."""
    windows = run_windows(runs, minutes)
    counts = events_in_windows(events, windows).groupBy("run_id").agg(F.count(F.lit(1)).alias("events"))
    # ``counts`` comes from the events; the planner (with adaptive execution)
    # chooses how to join it, rather than counting it first.
    return (windows.join(counts, "run_id", "left")
            .select("run_id", "window_start", "window_end",
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                    (F.coalesce(F.col("events"), F.lit(0)) == 0).alias("empty"), "completed"))


def first_scoring_run(events: DataFrame, runs: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """(id, run_id) of the run that scores each event when runs go in run_id order.

    Runs that crashed score nothing; every completed run skips events an
    earlier run already scored. Carrying the set of scored ids from run to run
    therefore assigns each event to the first completed run whose window holds
    it, which is what this computes, for all runs at once.
    """
    windows = run_windows(runs, minutes).where(F.col("completed"))
    return events_in_windows(events, windows).groupBy("id").agg(F.min("run_id").alias("run_id"))


def prior_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``prior_run_id``: the largest run_id of a completed run started before event_time.

    An as-of lookup against the small run log: consecutive completed starts
    cut time into intervals (start, next start]; each interval is exploded
    into hour buckets and matched to the event's bucket. Events after the last
    start are clipped into its bucket so the open last interval stays finite.
    """
    starts = (runs.where(F.col("finished_at").isNotNull()).groupBy("started_at")
              .agg(F.max("run_id").alias("prior_run_id")))
    order = Window.orderBy("started_at")
    # A run with a smaller number may start later, so the largest number so far counts.
    intervals = starts.withColumns({"next_start": F.lead("started_at").over(order),
                                    "prior_run_id": F.max("prior_run_id").over(order)})
    last_bucket = starts.agg(F.max(bucket_of(F.col("started_at"), INTERVAL_BUCKET)).alias("_last")).first()
    if last_bucket is None or last_bucket["_last"] is None:
        return events.withColumn("prior_run_id", F.lit(None).cast("bigint"))
    last = int(last_bucket["_last"])
    ib = intervals.withColumn("_b", F.explode(buckets_between(
        F.col("started_at"), F.coalesce(F.col("next_start"), F.col("started_at")), INTERVAL_BUCKET)))
    keyed = events.withColumn("_b", F.least(bucket_of(F.col("event_time"), INTERVAL_BUCKET), F.lit(last)))
    ibr = ib.withColumnRenamed("_b", "_ib")
    cond = ((keyed["_b"] == ibr["_ib"]) & (keyed["event_time"] > ibr["started_at"])
            & (ibr["next_start"].isNull() | (keyed["event_time"] <= ibr["next_start"])))
    return join_dimension(keyed, ibr, cond, "left").select(*events.columns, "prior_run_id")


def scoring_gaps(events: DataFrame, runs: DataFrame, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Events with a time that no completed run's window covered, with the run before them."""
    windows = run_windows(runs, minutes).where(F.col("completed"))
    wb = _window_buckets(windows.select("window_start", "window_end"))
    timed = _timed(events)
    inside = ((timed["bucket"] == wb["bucket"]) & (timed["event_time"] >= wb["window_start"])
              & (timed["event_time"] <= wb["window_end"]))
    gaps = join_dimension(timed, wb, inside, "left_anti").select("id", "event_time")
    return prior_runs(gaps, runs).select("id", "event_time", F.col("prior_run_id").cast("bigint"))
