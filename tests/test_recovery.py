"""Rebuilding from the topic: what it returns, a stop between two steps, and records in another order."""
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardwatch.plans import ingest, jobs, recovery
from wardwatch.sources import tables


def test_a_stopped_run_is_continued_after_its_last_finished_step(spark, sf0001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "write_dashboard", stop)
        with pytest.raises(KeyboardInterrupt):
            recovery.rebuild_from_topic(spark, sf0001, root)
    done = {name: recovery.finished(spark, f"{root}/{name}") for name in ("decoded_events", "health_events", "training_summary", "predictions")}
    assert all(done.values()) and not recovery.finished(spark, f"{root}/dashboard_overview")
    with monkeypatch.context() as patch:
        patch.setattr(tables, "read_messages", stop)        # the topic isn't decoded again
        patch.setattr(recovery.model, "train_detector", stop)
        result = recovery.rebuild_from_topic(spark, sf0001, root)
    assert {name: recovery.finished(spark, f"{root}/{name}") for name in done} == done

    events = spark.read.parquet(done["health_events"])
    ids = [r.id for r in events.select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) == sorted(r.id for r in ingest.assign_event_ids(spark, sf0001).collect())
    assert sorted(r.id for r in spark.read.parquet(done["predictions"]).collect()) == sorted(ids)
    assert spark.read.parquet(recovery.finished(spark, f"{root}/rejected_events")).count() == ingest.rejected_events(spark, sf0001).count()
    rows = {r.location: r for r in result.collect()}
    assert {k: r.events for k, r in rows.items()} == {r.location: r["count"] for r in events.where("location is not null").groupBy("location").count().collect()}
    latest = events.where("location is not null").groupBy("location").agg(F.max_by("severity", F.struct("event_time", "id")).alias("severity"))
    assert {k: r.latest_severity for k, r in rows.items()} == {r.location: r.severity for r in latest.collect()}
    assert all(0 <= r.anomalies <= r.events for r in rows.values()) and any(r.anomalies for r in rows.values())


def test_order_and_copies_of_records_change_nothing(spark, odd, monkeypatch):
    messages = tables.read_messages(spark, odd)
    first = Counter(map(tuple, recovery.rebuild_from_topic(spark, odd).collect()))
    monkeypatch.setattr(tables, "read_messages", lambda *_: messages.union(messages.where("offset % 3 = 0")).orderBy(F.desc("offset")))
    assert Counter(map(tuple, recovery.rebuild_from_topic(spark, odd).collect())) == first
