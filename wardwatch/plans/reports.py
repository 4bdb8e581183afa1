"""Dashboard report queries over the stored event table and the city dimension."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.calendar import with_calendar
from wardwatch.operators import reports
from wardwatch.sources import tables


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_events(spark, data_dir)


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per location (null locations left out)."""
    return reports.location_counts(_events(spark, data_dir))


def severity_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per (location, severity) that occurs."""
    return reports.severity_by_location(_events(spark, data_dir))


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per event type, whatever the location."""
    return reports.type_counts(_events(spark, data_dir))


def type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event type's count and share of all stored events."""
    return reports.type_share(_events(spark, data_dir))


def type_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per (event type, severity)."""
    return reports.type_severity_counts(_events(spark, data_dir))


def daily_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per day and severity, the trend behind the dashboard's severity chart."""
    return reports.daily_severity_counts(_events(spark, data_dir))


def location_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location and day beside those of the week before, to see rising case numbers early."""
    return reports.location_surges(_events(spark, data_dir))


def event_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of stored events."""
    return reports.event_total(_events(spark, data_dir))


def most_recent_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single latest stored event."""
    return reports.most_recent(_events(spark, data_dir))


def newest_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` stored events with the largest ids, newest first."""
    return reports.newest_first(_events(spark, data_dir), n)


def latest_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, the latest non-null value of each column."""
    return reports.latest_per_location(_events(spark, data_dir))


def latest_row_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per location, its latest stored event as a whole row."""
    return reports.latest_row_per_location(_events(spark, data_dir))


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map points of the mapped cities that have events."""
    return reports.heat_points(_events(spark, data_dir), tables.read_cities(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map markers from each mapped city's latest event."""
    return reports.map_markers(_events(spark, data_dir), tables.read_cities(spark, data_dir))


def unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locations with events but no coordinates."""
    return reports.unmapped_locations(_events(spark, data_dir), tables.read_cities(spark, data_dir))


def located_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity counts per mapped city, with coordinates."""
    return reports.located_severity_counts(_events(spark, data_dir), tables.read_cities(spark, data_dir))


def approx_vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values of the stored categorical columns."""
    return reports.approx_vocabulary_sizes(_events(spark, data_dir))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day and hour of each stored event's time."""
    return with_calendar(_events(spark, data_dir).select("id", "event_time")).drop("event_time")


def lookback_events(spark: SparkSession, data_dir: str, as_of: str = "2025-03-31 00:00:00",
                    minutes: int = 10) -> DataFrame:
    """Stored events at or after ``as_of`` minus ``minutes`` (no upper bound)."""
    from wardwatch.operators.scoring import lookback
    return lookback(_events(spark, data_dir), as_of, minutes=minutes)


# SQL statements of the expected results over views health_events and city_coordinates,
# written independently of the DataFrame code; tests compare the two.
LOCATION_COUNTS_SQL = """
SELECT location, count(*) AS count FROM health_events WHERE location IS NOT NULL GROUP BY location
"""

SEVERITY_BY_LOCATION_SQL = """
SELECT location, severity, count(*) AS count FROM health_events
WHERE location IS NOT NULL AND severity IS NOT NULL GROUP BY location, severity
"""

TYPE_COUNTS_SQL = """
SELECT event_type, count(*) AS count FROM health_events WHERE event_type IS NOT NULL GROUP BY event_type
"""

TYPE_SHARE_SQL = """
SELECT event_type, count(*) AS count, count(*) / sum(count(*)) OVER () AS share
FROM health_events WHERE event_type IS NOT NULL GROUP BY event_type
"""

TYPE_SEVERITY_COUNTS_SQL = """
SELECT event_type, severity, count(*) AS count FROM health_events
WHERE event_type IS NOT NULL AND severity IS NOT NULL GROUP BY event_type, severity
"""

EVENT_TOTAL_SQL = """
SELECT count(*) AS events FROM health_events
"""

MOST_RECENT_EVENT_SQL = """
SELECT id, event_type, severity, details, location, event_time FROM health_events
ORDER BY event_time DESC NULLS LAST, id DESC LIMIT 1
"""

NEWEST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank, *
FROM (SELECT id, event_type, severity, details, location, event_time FROM health_events ORDER BY id DESC LIMIT 100)
"""

LATEST_PER_LOCATION_SQL = """
SELECT
  first(id ORDER BY event_time DESC NULLS LAST, id DESC) AS id,
  first(event_type ORDER BY event_time DESC NULLS LAST, id DESC) FILTER (WHERE event_type IS NOT NULL) AS event_type,
  first(severity ORDER BY event_time DESC NULLS LAST, id DESC) FILTER (WHERE severity IS NOT NULL) AS severity,
  first(details ORDER BY event_time DESC NULLS LAST, id DESC) FILTER (WHERE details IS NOT NULL) AS details,
  location,
  max(event_time) AS event_time
FROM health_events WHERE location IS NOT NULL GROUP BY location
"""

LATEST_ROW_PER_LOCATION_SQL = """
SELECT id, event_type, severity, details, location, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY event_time DESC NULLS LAST, id DESC) AS rn
  FROM health_events WHERE location IS NOT NULL) WHERE rn = 1
"""

HEAT_POINTS_SQL = """
SELECT c.location, c.lat, c.lon, 1 AS weight FROM city_coordinates c
WHERE EXISTS (SELECT 1 FROM health_events e WHERE e.location = c.location)
"""

MAP_MARKERS_SQL = """
WITH latest AS (
  SELECT location,
         first(severity ORDER BY event_time DESC NULLS LAST, id DESC) FILTER (WHERE severity IS NOT NULL) AS severity,
         max(event_time) AS event_time
  FROM health_events WHERE location IS NOT NULL GROUP BY location)
SELECT l.location, c.lat, c.lon, l.severity, l.event_time,
       CASE WHEN l.severity = 'high' THEN 'red' WHEN l.severity = 'medium' THEN 'orange' ELSE 'green' END AS color,
       'Location: ' || l.location || '<br>Severity: ' || coalesce(l.severity, 'None') || '<br>Timestamp: ' ||
       CASE WHEN l.event_time IS NULL THEN 'NaT'
            WHEN microsecond(l.event_time) % 1000000 = 0 THEN strftime(l.event_time, '%Y-%m-%d %H:%M:%S')
            ELSE strftime(l.event_time, '%Y-%m-%d %H:%M:%S.%f') END AS popup
FROM latest l JOIN city_coordinates c ON c.location = l.location
"""

UNMAPPED_LOCATIONS_SQL = """
SELECT location, count(*) AS count FROM health_events e
WHERE location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM city_coordinates c WHERE c.location = e.location)
GROUP BY location
"""

LOCATED_SEVERITY_COUNTS_SQL = """
SELECT e.location, c.lat, c.lon, e.severity, count(*) AS count
FROM health_events e JOIN city_coordinates c ON c.location = e.location
WHERE e.severity IS NOT NULL GROUP BY e.location, c.lat, c.lon, e.severity
"""

CALENDAR_FEATURES_SQL = """
SELECT id, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour
FROM health_events
"""

LOOKBACK_EVENTS_SQL = """
SELECT id, event_type, severity, details, location, event_time FROM health_events
WHERE event_time >= TIMESTAMP '2025-03-31 00:00:00' - INTERVAL 10 MINUTE
"""

DAILY_SEVERITY_COUNTS_SQL = """
SELECT CAST(event_time AS DATE) AS event_date, severity, count(*) AS count FROM health_events
WHERE event_time IS NOT NULL AND severity IS NOT NULL GROUP BY 1, 2
"""

LOCATION_SURGES_SQL = """
WITH daily AS (
  SELECT location, CAST(event_time AS DATE) AS day, count(*) AS events FROM health_events
  WHERE location IS NOT NULL AND event_time IS NOT NULL GROUP BY 1, 2)
SELECT d.location, d.day, d.events, CAST(coalesce(sum(p.events), 0) AS BIGINT) AS prior_week
FROM daily d LEFT JOIN daily p ON p.location = d.location AND p.day BETWEEN d.day - 7 AND d.day - 1
GROUP BY d.location, d.day, d.events
"""
