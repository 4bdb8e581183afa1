"""Queries over scoring runs and the predictions table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.functions.timeparse import seconds_between
from wardwatch.operators import predictions as preds
from wardwatch.operators import reports, scoring
from wardwatch.sources import tables


def scoring_window_counts(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Per scoring run, the events its lookback held and whether it had nothing to score."""
    return scoring.scoring_window_counts(tables.read_events(spark, data_dir),
                                         tables.read_scoring_runs(spark, data_dir), minutes)


def scoring_gaps(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Events that no completed run's lookback covered, with the completed run before each."""
    return scoring.scoring_gaps(tables.read_events(spark, data_dir),
                                tables.read_scoring_runs(spark, data_dir), minutes)


def scoring_run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scoring run, how long it ran, whether it crashed and how many events were missed after it."""
    runs = tables.read_scoring_runs(spark, data_dir)
    missed = (scoring_gaps(spark, data_dir).groupBy(F.col("prior_run_id").alias("run_id"))
              .agg(F.count(F.lit(1)).alias("missed")))
    return runs.join(missed, "run_id", "left").select(
        "run_id", "started_at", seconds_between(F.col("started_at"), F.col("finished_at")).alias("duration_seconds"),
        F.col("finished_at").isNull().alias("crashed"), F.coalesce("missed", F.lit(0)).cast("bigint").alias("missed_events"))


def replay_scoring_runs(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Which run scores each event when the runs are replayed in order."""
    return scoring.first_scoring_run(tables.read_events(spark, data_dir),
                                     tables.read_scoring_runs(spark, data_dir), minutes)


def newest_predictions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` predictions with the largest event ids, newest first."""
    return reports.newest_first(tables.read_predictions(spark, data_dir), n)


def unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events with no prediction row."""
    return preds.unscored(tables.read_events(spark, data_dir), tables.read_predictions(spark, data_dir))


def anomaly_rate_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored events flagged anomalous, per location."""
    return preds.anomaly_rate(tables.read_events(spark, data_dir), tables.read_predictions(spark, data_dir),
                              "location")


def anomaly_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of scored events flagged anomalous, per event type and severity."""
    return preds.anomaly_rate(tables.read_events(spark, data_dir), tables.read_predictions(spark, data_dir),
                              "event_type", "severity")


def recent_flagged_events(spark: SparkSession, data_dir: str, as_of: str = "2025-03-22 00:00:00",
                          hours: int = 24) -> DataFrame:
    """Events of the last ``hours`` before ``as_of`` (no upper bound) flagged anomalous."""
    recent = scoring.lookback(tables.read_events(spark, data_dir), as_of, hours=hours)
    return preds.flagged(recent, tables.read_predictions(spark, data_dir)).select(
        "id", "event_type", "severity", "location", "event_time")


# SQL statements of the expected results over views health_events, scoring_runs and prior_predictions,
# written independently of the DataFrame code; tests compare the two.
SCORING_WINDOW_COUNTS_SQL = """
SELECT r.run_id, r.started_at - INTERVAL 10 MINUTE AS window_start, r.started_at AS window_end,
       count(e.id) AS events, count(e.id) = 0 AS empty, r.finished_at IS NOT NULL AS completed
FROM scoring_runs r LEFT JOIN health_events e
  ON e.event_time BETWEEN r.started_at - INTERVAL 10 MINUTE AND r.started_at
GROUP BY r.run_id, r.started_at, r.finished_at
"""

SCORING_GAPS_SQL = """
SELECT e.id, e.event_time,
       (SELECT max(r.run_id) FROM scoring_runs r
        WHERE r.finished_at IS NOT NULL AND r.started_at < e.event_time) AS prior_run_id
FROM health_events e
WHERE e.event_time IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM scoring_runs r WHERE r.finished_at IS NOT NULL
    AND e.event_time BETWEEN r.started_at - INTERVAL 10 MINUTE AND r.started_at)
"""

REPLAY_SCORING_RUNS_SQL = """
SELECT e.id, min(r.run_id) AS run_id FROM health_events e JOIN scoring_runs r
  ON r.finished_at IS NOT NULL AND e.event_time BETWEEN r.started_at - INTERVAL 10 MINUTE AND r.started_at
GROUP BY e.id
"""

NEWEST_PREDICTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, id, is_anomaly
FROM (SELECT id, is_anomaly FROM prior_predictions ORDER BY id DESC LIMIT 100)
"""

UNSCORED_EVENTS_SQL = """
SELECT id, event_time FROM health_events e WHERE NOT EXISTS (SELECT 1 FROM prior_predictions p WHERE p.id = e.id)
"""

ANOMALY_RATE_BY_LOCATION_SQL = """
SELECT e.location, count(*) AS scored, sum(CASE WHEN p.is_anomaly = 1 THEN 1 ELSE 0 END) AS anomalies,
       sum(CASE WHEN p.is_anomaly = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM health_events e JOIN prior_predictions p ON p.id = e.id
WHERE p.is_anomaly IS NOT NULL AND e.location IS NOT NULL GROUP BY e.location
"""

ANOMALY_RATE_BY_TYPE_SQL = """
SELECT e.event_type, e.severity, count(*) AS scored, sum(CASE WHEN p.is_anomaly = 1 THEN 1 ELSE 0 END) AS anomalies,
       sum(CASE WHEN p.is_anomaly = 1 THEN 1 ELSE 0 END) / count(*) AS rate
FROM health_events e JOIN prior_predictions p ON p.id = e.id
WHERE p.is_anomaly IS NOT NULL AND e.event_type IS NOT NULL AND e.severity IS NOT NULL
GROUP BY e.event_type, e.severity
"""

RECENT_FLAGGED_EVENTS_SQL = """
SELECT id, event_type, severity, location, event_time FROM health_events e
WHERE event_time >= TIMESTAMP '2025-03-22 00:00:00' - INTERVAL 24 HOUR
  AND EXISTS (SELECT 1 FROM prior_predictions p WHERE p.id = e.id AND p.is_anomaly = 1)
"""
