"""Ingest queries over the landed input topic (``event_messages``)."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import ingest
from wardwatch.session import ensure_checkpoint_dir, new_run_dir
from wardwatch.sources import tables
from wardwatch.sources.sinks import write_topic_folders


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.spread(tables.read_messages(spark, data_dir))


def _fields(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return ingest.fields_from_messages(_messages(spark, data_dir), keep)


def _messages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """For queries that return text: no later step has to shuffle it to drop redelivered copies."""
    return tables.spread(tables.read_messages_once(spark, data_dir))


def _fields_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.fields_from_messages(_messages_once(spark, data_dir))


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each distinct input record decodes, and how many events it yields."""
    return ingest.decode_messages(_messages(spark, data_dir))


def message_shape_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records and the events they yield, per decode shape."""
    return ingest.message_shape_counts(_messages(spark, data_dir))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return ingest.redelivered(tables.read_messages(spark, data_dir).select("partition", "offset"))


def flatten_message_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event carried by the records, as JSON object text."""
    return ingest.event_json(ingest.events_from_messages(_messages_once(spark, data_dir)))


def unrouted_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types and severities that miss their topic only by case or padding, by sending system."""
    return ingest.near_misses(ingest.events_from_messages(_messages(spark, data_dir)))


def extract_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four event fields of every decoded event, with the count of invalid ones."""
    return _fields_once(spark, data_dir).select(*ingest.SOURCE_KEY, "event_type", "severity", "details", "location",
                                                "invalid_fields")


def route_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose EventType names an output topic."""
    return ingest.route_by_field(_fields(spark, data_dir), "event_type")


def route_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose Severity names an output topic."""
    return ingest.route_by_field(_fields(spark, data_dir), "severity")


def routed_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """All routed copies of the decoded events (not written anywhere)."""
    return ingest.route_copies(_fields_once(spark, data_dir))


def route_event_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every routed copy into its topic's folder; return the copies written.

    ``out_dir`` defaults to a new folder under the shared work folder. For a
    Kafka deployment, :func:`wardwatch.sources.sinks.write_topics_kafka` sends
    the same rows to the six topics.
    """
    path = out_dir or f"{new_run_dir(spark, 'routing')}/routed"
    copies = routed_copies(spark, data_dir)
    write_topic_folders(copies, path)
    return spark.read.schema(copies.schema).parquet(path).select(*ingest.SOURCE_KEY, "copy", "topic", "value")


def routed_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routed copies per output topic over the whole input."""
    copies = ingest.route_copies(_fields(spark, data_dir)).select(*ingest.SOURCE_KEY, "copy", "topic")
    return ingest.routed_topic_counts(ingest.once(copies))


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded events the event table refuses, with the first reason (not written anywhere)."""
    return ingest.rejects(ingest.check_constraints(_fields_once(spark, data_dir)))


def constraint_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the refused events with their first reason to a quarantine table and return them."""
    path = out_dir or f"{new_run_dir(spark, 'quarantine')}/rejected_events"
    rejected_events(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused events per reason."""
    checked = ingest.check_constraints(_fields(spark, data_dir))
    reasons = checked.where(F.col("reason").isNotNull()).select(*ingest.SOURCE_KEY, "reason")
    return ingest.reject_reason_counts(ingest.once(reasons))


def assign_event_ids(spark: SparkSession, data_dir: str, start_id: int = 0) -> DataFrame:
    """Dense ids for accepted events in (partition, offset, position) order after ``start_id``."""
    ok = ingest.accepted(ingest.check_constraints(_fields(spark, data_dir)))
    # The keys are read twice (bucket counts, then ranks); writing them to the
    # shared checkpoint folder once keeps the decoding from running twice.
    ensure_checkpoint_dir(spark)
    keys = ingest.once(ok.select(*ingest.SOURCE_KEY)).checkpoint()
    return ingest.assign_ids(keys, start_id)


def reconcile_topic_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that were sent but never stored, or stored more often than sent, by their four fields."""
    sent = ingest.accepted(ingest.check_constraints(_fields_once(spark, data_dir)))
    return ingest.unequal_counts(sent, tables.read_events(spark, data_dir))


def payload_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys used in decoded events, with the number of events holding each."""
    return ingest.payload_key_counts(ingest.events_from_messages(_messages_once(spark, data_dir)))


def payload_time_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay between each event's own time and its record's broker time."""
    events = ingest.events_from_messages(_messages(spark, data_dir), keep=("message_time",))
    return ingest.payload_time_lag(events)


# SQL statement of the expected result over the view event_messages (values play no part here).
REDELIVERED_MESSAGES_SQL = """
SELECT "partition", "offset", count(*) AS copies FROM event_messages GROUP BY 1, 2 HAVING count(*) > 1
"""
