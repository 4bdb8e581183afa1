"""Live reports publish the groups that a batch changed, and read as a whole."""
from datetime import datetime

from wardwatch.sources.sinks import list_batches
from wardwatch.sources.tables import read_event_files_stream
from wardwatch.streaming.reports import read_report, report_writer
from wardwatch.streaming.runner import run_until_caught_up

SCHEMA = "id bigint, event_type string, severity string, details string, location string, event_time timestamp_ntz"


def _land(spark, folder, *rows):
    """Events made up for the tests: id, severity, location and hour."""
    spark.createDataFrame([(i, "visit", severity, None, place, datetime(2025, 3, 3, hour)) for i, severity, place, hour in rows],
                          SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(spark, root, report, **options):
    """Start the report's stream anew, from its checkpoint."""
    events = read_event_files_stream(spark, f"{root}/events", 1)
    run_until_caught_up(report_writer(events, report, f"{root}/out", f"{root}/checkpoint", **options))
    return {r.location: r for r in read_report(spark, f"{root}/out", report).collect()}


def test_a_batch_writes_only_the_groups_it_changed(spark, tmp_path):
    root = str(tmp_path)
    _land(spark, f"{root}/events", (1, "low", "Accra", 5), (2, "low", "Lima", 5), (3, "high", "Oslo", 5))
    _run(spark, root, "latest_per_location")
    _land(spark, f"{root}/events", (4, "high", "Lima", 6), (5, "medium", "Lima", 4))
    got = _run(spark, root, "latest_per_location")
    assert {place: (r.id, r.severity) for place, r in got.items()} == {"Accra": (1, "low"), "Lima": (4, "high"), "Oslo": (3, "high")}
    newest = list_batches(spark, f"{root}/out")[-1]
    assert [r.location for r in spark.read.parquet(f"{root}/out/batch={newest}").collect()] == ["Lima"]


def test_old_batches_go_once_the_whole_report_is_published(spark, tmp_path):
    root = str(tmp_path)
    for i in range(7):
        _land(spark, f"{root}/events", (i, "low", f"Town {i % 3}", i))
    got = _run(spark, root, "location_counts", whole_every=2)
    assert {place: r["count"] for place, r in got.items()} == {"Town 0": 3, "Town 1": 2, "Town 2": 2}
    assert len(list_batches(spark, f"{root}/out")) <= 4
