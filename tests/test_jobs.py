"""Jobs that write: date partitions, dashboard refresh on empty and full tables, estimates."""
import tempfile

from pyspark.sql import functions as F

from compare import assert_same
from wardwatch import schemas
from wardwatch.operators import storage
from wardwatch.plans import jobs, quality, reports
from wardwatch.sources import tables


def test_rewriting_a_date_replaces_its_partition(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/by_date"
    first = {r["event_date"]: r["events"] for r in quality.write_events_by_date(spark, odd, out).collect()}
    events = tables.read_events(spark, odd)
    one_day = events.where(F.to_date("event_time") == F.lit("2025-03-10").cast("date"))
    storage.write_by_date(one_day, out)
    again = {r["event_date"]: r["events"] for r in storage.rows_per_date(storage.read_by_date(spark, out)).collect()}
    assert again == first
    assert sum(first.values()) == events.count()


def test_refresh_dashboard_matches_sql(spark, odd):
    assert_same(jobs.refresh_dashboard(spark, odd), jobs.REFRESH_DASHBOARD_SQL, odd)


def test_refresh_dashboard_on_an_empty_table(spark, odd):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], schemas.EVENT_SCHEMA).write.parquet(f"{folder}/health_events.parquet")
    tables.read_cities(spark, odd).write.parquet(f"{folder}/city_coordinates.parquet")
    out = f"{folder}/dashboard"
    assert jobs.refresh_dashboard(spark, folder, out).count() == 0
    for name in ("location_counts", "severity_by_location", "type_counts", "most_recent_event", "map_markers",
                 "heat_points"):
        assert spark.read.parquet(f"{out}/{name}").count() == 0
    assert reports.most_recent_event(spark, folder).count() == 0
    assert reports.event_total(spark, folder).first()["events"] == 0


def test_dashboard_tables_are_written_in_display_order(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/dash"
    jobs.refresh_dashboard(spark, sf001, out)
    counts = [r["count"] for r in spark.read.parquet(f"{out}/location_counts").collect()]
    assert counts == sorted(counts, reverse=True)


def test_approximate_vocabulary_within_five_percent(spark, sf001):
    events = tables.read_events(spark, sf001)
    exact = {c: events.select(c).where(F.col(c).isNotNull()).distinct().count()
             for c in ("event_type", "severity", "details", "location")}
    for r in reports.approx_vocabulary_sizes(spark, sf001).collect():
        assert abs(r["approx_values"] - exact[r["column"]]) <= 0.05 * exact[r["column"]]
