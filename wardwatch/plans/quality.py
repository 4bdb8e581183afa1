"""Data-quality and storage jobs over the stored event table."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.operators import quality, storage
from wardwatch.session import new_run_dir
from wardwatch.sources import tables


def duplicate_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events that repeat an earlier event within a second, with the original's id."""
    return quality.duplicate_events(tables.read_events(spark, data_dir))


def late_stored_events(spark: SparkSession, data_dir: str, min_late_seconds: int = 3600) -> DataFrame:
    """Stored events whose time is over an hour before the newest time stored under a smaller id."""
    return quality.late_events(tables.read_events(spark, data_dir), min_late_seconds)


def write_events_by_date(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the event table partitioned by event date; return the rows stored per date.

    ``out_dir`` defaults to a new folder under the session's shared work folder.
    """
    path = out_dir or f"{new_run_dir(spark, 'events_by_date')}/health_events"
    storage.write_by_date(tables.read_events(spark, data_dir), path)
    return storage.rows_per_date(storage.read_by_date(spark, path))


# SQL statements of the expected results over the view health_events, written independently of the
# DataFrame code; tests compare the two.
DUPLICATE_STORED_EVENTS_SQL = """
SELECT r.id, max(o.id) AS original_id
FROM health_events r JOIN health_events o
  ON o.id < r.id
 AND o.event_type IS NOT DISTINCT FROM r.event_type AND o.severity IS NOT DISTINCT FROM r.severity
 AND o.details IS NOT DISTINCT FROM r.details AND o.location IS NOT DISTINCT FROM r.location
 AND o.event_time <= r.event_time AND o.event_time >= r.event_time - INTERVAL 1 SECOND
GROUP BY r.id
"""

EVENTS_BY_DATE_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events FROM health_events GROUP BY 1
"""

LATE_STORED_EVENTS_SQL = """
SELECT id, event_time, newest_before,
       date_diff('microsecond', event_time, newest_before) / 1000000.0 AS late_seconds
FROM (SELECT id, event_time,
             max(event_time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
      FROM health_events WHERE event_time IS NOT NULL)
WHERE newest_before > event_time + INTERVAL 1 HOUR
"""
