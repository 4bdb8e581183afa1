"""Whole jobs that write their outputs: ingest and dashboard refresh."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import reports
from wardwatch.session import new_run_dir
from wardwatch.sources import tables
from wardwatch.sources.sinks import is_dir
from wardwatch.streaming.ingest import IngestPaths, run_ingest_files


def ingest_event_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the ingest job over the landed topic records in ``data_dir``; return the event table.

    The records are read as a stream (``event_messages.parquet`` in the
    folder) from the beginning; routed copies, the event table, the quarantine
    and the handled offsets go under ``out_root`` (a new folder under the shared work
    folder by default), with the checkpoint beside them.
    """
    paths = IngestPaths(out_root or new_run_dir(spark, "ingest"))
    table = tables.table_path(data_dir, "event_messages")
    if is_dir(spark, table):          # a table written as a folder of part files
        job = run_ingest_files(spark, table, paths)
    else:                             # a single file: stream its folder, filtered to the file
        job = run_ingest_files(spark, data_dir, paths, glob="event_messages.parquet")
    return job.events().select("source_partition", "source_offset", "source_position", "id", "event_type",
                               "severity", "details", "location", "event_time")


def refresh_dashboard(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Rebuild every dashboard table from the full event table; return the per-location overview.

    One scan of the event table counts (location, type, severity) triples and
    finds their greatest times; that small result is kept in memory, and the
    reports are derived from it. The latest severities and the most recent event are then looked up by time.
    The reports are written as tables under ``out_root``; an empty event table gives empty tables.
    """
    root = out_root or new_run_dir(spark, "dashboard")
    return write_dashboard(tables.read_events(spark, data_dir), tables.read_cities(spark, data_dir), root)


def write_dashboard(events: DataFrame, cities: DataFrame, root: str) -> DataFrame:
    """Write every dashboard table of ``events`` under ``root``; return the per-location overview."""
    cube = reports.report_cube(events).persist()
    summary = None
    try:
        summary = reports.summary_from_cube(cube, events).persist()
        outputs = {
            "location_counts": reports.counts_from_cube(cube, "location"),
            "severity_by_location": reports.counts_from_cube(cube, "location", "severity"),
            "type_counts": reports.with_share(reports.counts_from_cube(cube, "event_type")),
            "most_recent_event": reports.most_recent(events),
            "map_markers": reports.markers_from_latest(reports.latest_from_summary(summary), cities),
            "heat_points": reports.heat_points_from_cube(cube, cities),
        }
        for name, df in outputs.items():
            reports.in_display_order(name, df).write.mode("overwrite").parquet(f"{root}/{name}")
        overview = reports.overview(summary, cities)
        reports.in_display_order("location_overview", overview).write.mode("overwrite") \
            .parquet(f"{root}/location_overview")
    finally:
        if summary:
            summary.unpersist()
        cube.unpersist()
    return events.sparkSession.read.parquet(f"{root}/location_overview").select(
        "location", "events", "latest_severity", "latest_event_time", "lat", "lon",
        F.col("color").cast("string"))


# SQL statement of the expected dashboard overview over views health_events and
# city_coordinates; tests compare the job's result with it.
REFRESH_DASHBOARD_SQL = """
WITH per AS (
  SELECT location, count(*) AS events,
         first(severity ORDER BY event_time DESC NULLS LAST, id DESC) FILTER (WHERE severity IS NOT NULL) AS latest_severity,
         max(event_time) AS latest_event_time
  FROM health_events WHERE location IS NOT NULL GROUP BY location)
SELECT p.location, p.events, p.latest_severity, p.latest_event_time, c.lat, c.lon,
       CASE WHEN c.location IS NULL THEN NULL WHEN p.latest_severity = 'high' THEN 'red'
            WHEN p.latest_severity = 'medium' THEN 'orange' ELSE 'green' END AS color
FROM per p LEFT JOIN city_coordinates c ON c.location = p.location
"""
