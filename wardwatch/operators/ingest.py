"""Ingest operators: records -> events -> routed copies, stored rows, rejects.

Pipeline over landed topic records ``(partition, offset, message_time, value)``:

  decode_records -> flatten_events -> extract_fields
      -> route_copies                 (copies for the six topics)
      -> check_constraints            (accepted rows / rejects with a reason)
      -> assign_ids                   (dense ids in (partition, offset, position) order)

Each step is a column expression or a generator, so the whole chain runs as
one scan and JVM-side projections. Redelivered copies of a record are
identical and decode to identical events. Batch queries that keep few columns (a key and a topic, a reason,
...) drop them at the end; those that keep text read each record once to begin with
(``sources.tables.read_messages_once``), so neither shuffles message texts. The streaming ingest
drops them per micro-batch before anything is written.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.functions import json_events
from wardwatch.functions.spelling import folded
from wardwatch.functions.timeparse import parse_exact_timestamp, seconds_between

SOURCE_KEY = ["source_partition", "source_offset", "source_position"]


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Redelivered copies are identical rows, so a plain ``distinct`` keeps one:
    it groups by the whole row with no aggregate buffers, which plans as a
    hash aggregate (a key-only ``dropDuplicates`` would keep the other columns
    with ``first`` and fall back to sorting).
    """
    return messages.distinct()


# Offsets per block of handled ranges. No range crosses a block, so an old record that arrives again needs one block only.
RANGE_BLOCK = 1 << 16


def offset_ranges(records: DataFrame) -> DataFrame:
    """(partition, first_offset, last_offset): the unbroken runs of offsets that the records hold, within blocks."""
    block = F.floor(F.col("offset") / F.lit(RANGE_BLOCK)).alias("_block")
    place = F.row_number().over(Window.partitionBy("partition", "_block").orderBy("offset"))
    return (records.select("partition", "offset", block).withColumn("_run", F.col("offset") - place)
            .groupBy("partition", "_block", "_run").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
            .select("partition", "first_offset", "last_offset"))


def without_handled(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the ranges. Only ranges in the records' own blocks are spelt out."""
    touched = records.select("partition", F.floor(F.col("offset") / F.lit(RANGE_BLOCK)).alias("_block")).distinct()
    near = ranges.withColumn("_block", F.floor(F.col("first_offset") / F.lit(RANGE_BLOCK))).join(touched, ["partition", "_block"], "left_semi")
    handled = near.select("partition", F.explode(F.sequence("first_offset", "last_offset")).alias("offset"))
    return records.join(handled, ["partition", "offset"], "left_anti")


def redelivered(messages: DataFrame) -> DataFrame:
    """(partition, offset, copies) for records that occur more than once."""
    return (messages.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def decode_records(records: DataFrame) -> DataFrame:
    """Add doc, shape, events and n_events to each record (see functions.json_events)."""
    return json_events.with_decoded(records)


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset, shape, events for every distinct record."""
    return (decode_records(messages)
            .select("partition", "offset", "shape", F.col("n_events").alias("events"))
            .distinct())


def message_shape_counts(messages: DataFrame) -> DataFrame:
    """shape, messages, events over distinct records."""
    return (decode_messages(messages).groupBy("shape")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("events").cast("bigint").alias("events")))


def flatten_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per event: source_partition, source_offset, source_position, event (variant).

    The outer form of the generator is used and its empty rows dropped after
    it: the plain form makes the optimizer add a non-empty test in front of the
    generator, which would decode every record a second time.
    """
    return (decoded.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        *keep, F.posexplode_outer("events").alias("source_position", "event"))
        .where(F.col("source_position").isNotNull()))


def events_from_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records -> decoded -> one row per event.

    Redelivered copies are not removed here: callers drop them with
    :func:`once` after projecting the columns they need.
    """
    return flatten_events(decode_records(messages), keep)


def once(rows: DataFrame) -> DataFrame:
    """Drop the rows that redelivered copies of a record produced.

    Copies decode to identical rows, so ``distinct`` over the projected row
    keeps one row per event (or per copy, key, ...), and plans as a hash
    aggregate.
    """
    return rows.distinct()


def near_misses(events: DataFrame) -> DataFrame:
    """Types and severities that would name a topic without outer white space and in lower case, with their number."""
    def text(key: str) -> Column:
        return F.when(json_events.is_json_string(F.col("event"), key), F.variant_get("event", f"$.{key}", "string"))

    sent = F.explode(F.array(*[F.struct(F.lit(k).alias("field"), text(k).alias("value")) for k in ("EventType", "Severity")]))
    rows = once(events.select(*SOURCE_KEY, text("SourceSystem").alias("source_system"), sent.alias("sent")))
    return (rows.withColumn("topic", folded(F.col("sent.value"))).where(F.col("topic").isin(*schemas.TOPICS) & ~F.col("sent.value").isin(*schemas.TOPICS))
            .groupBy(F.col("sent.field").alias("field"), F.col("sent.value").alias("value"), "source_system", "topic")
            .agg(F.count(F.lit(1)).alias("events")))


def json_text(events: DataFrame) -> Column:
    """Each event object as JSON text. Events that were stored are text already."""
    return F.col("event") if events.schema["event"].dataType == T.StringType() else F.to_json("event")


def event_json(events: DataFrame) -> DataFrame:
    """The flattened events with each event object as JSON text."""
    return events.select(*SOURCE_KEY, F.to_json("event").alias("event"))


def extract_fields(events: DataFrame) -> DataFrame:
    """Add event_type, severity, details, location (text or null) and invalid flags.

    ``invalid_fields`` counts the four fields that hold an object or array;
    ``route_blocked`` is true when EventType or Severity does.
    """
    out = events
    flags = []
    for key, name in schemas.WIRE_FIELDS:
        text, invalid = json_events.field_value(F.col("event"), key)
        out = out.withColumn(name, text).withColumn(f"_{name}_invalid", invalid)
        flags.append(F.col(f"_{name}_invalid").cast("int"))
    out = out.withColumn("invalid_fields", sum(flags[1:], flags[0]).cast("int"))
    out = out.withColumn("route_blocked", F.col("_event_type_invalid") | F.col("_severity_invalid"))
    return out.drop(*[f"_{name}_invalid" for _, name in schemas.WIRE_FIELDS])


def fields_from_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return extract_fields(events_from_messages(messages, keep))


def _topic_if_named(value: str) -> F.Column:
    topics = F.array(*[F.lit(t) for t in schemas.TOPICS])
    return F.when(F.array_contains(topics, F.col(value)) & ~F.col("route_blocked"), F.col(value))


def route_by_field(fields: DataFrame, field: str) -> DataFrame:
    """Events whose ``field`` (event_type or severity) names a topic, with that topic."""
    return once(fields.withColumn("topic", _topic_if_named(field)).where(F.col("topic").isNotNull())
                .select(*SOURCE_KEY, "topic"))


def route_copies(fields: DataFrame) -> DataFrame:
    """One row per routed copy: source key, copy (0 type, 1 severity), topic, value.

    Both copies come from one pass over the events: the candidate topics form a
    two-element array that is exploded with its position, so a type and a
    severity naming the same topic give two copies. The value is the event
    object itself as JSON, with no id or time added.
    """
    candidates = F.array(_topic_if_named("event_type"), _topic_if_named("severity"))
    return (fields.select(*SOURCE_KEY, "event", F.posexplode(candidates).alias("copy", "topic"))
            .where(F.col("topic").isNotNull())
            .select(*SOURCE_KEY, F.col("copy").cast("int"), "topic",
                    json_text(fields).alias("value")))


def routed_topic_counts(copies: DataFrame) -> DataFrame:
    return copies.groupBy("topic").agg(F.count(F.lit(1)).alias("copies"))


def _too_long(col: str, limit: int) -> F.Column:
    return F.length(F.rtrim(F.col(col))) > F.lit(limit)


def _fit(col: str, limit: int) -> F.Column:
    return F.when(F.length(F.col(col)) > F.lit(limit), F.substring(F.col(col), 1, limit)).otherwise(F.col(col))


def check_constraints(fields: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the event table accepts the event) and fit accepted values.

    Reasons, first applying: an object or array in any field, missing type,
    missing severity, then type, severity or location longer than 50, 20 or
    100 characters once trailing spaces are ignored. Accepted values longer
    than the limit are cut to it, which only removes trailing spaces.
    """
    reason = (F.when(F.col("invalid_fields") > 0, "invalid_field")
              .when(F.col("event_type").isNull(), "missing_event_type")
              .when(F.col("severity").isNull(), "missing_severity")
              .when(_too_long("event_type", schemas.EVENT_TYPE_MAX), "event_type_too_long")
              .when(_too_long("severity", schemas.SEVERITY_MAX), "severity_too_long")
              .when(_too_long("location", schemas.LOCATION_MAX), "location_too_long"))
    return (fields.withColumn("reason", reason)
            .withColumn("event_type", _fit("event_type", schemas.EVENT_TYPE_MAX))
            .withColumn("severity", _fit("severity", schemas.SEVERITY_MAX))
            .withColumn("location", _fit("location", schemas.LOCATION_MAX)))


def rejects(checked: DataFrame) -> DataFrame:
    """Rejected events with their first reason and JSON text."""
    return (checked.where(F.col("reason").isNotNull())
            .select(*SOURCE_KEY, "reason", json_text(checked).alias("event")))


def reject_reason_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("events"))


def accepted(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted events with their four stored fields (and any ``keep`` columns)."""
    return (checked.where(F.col("reason").isNull())
            .select(*SOURCE_KEY, "event_type", "severity", "details", "location", *keep))


def unequal_counts(sent: DataFrame, stored: DataFrame, *keys: str) -> DataFrame:
    """Combinations of the four stored fields and ``keys`` that ``sent`` and ``stored`` hold a different number of times.

    Nulls equal nulls. ``missing`` is sent minus stored, negative where more rows were stored.
    """
    fields = ["event_type", "severity", "details", "location", *keys]
    both = (sent.select(*fields, F.lit(1).alias("sent"), F.lit(0).alias("stored"))
            .unionByName(stored.select(*fields, F.lit(0).alias("sent"), F.lit(1).alias("stored"))))
    counts = both.groupBy(*fields).agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"))
    return counts.withColumn("missing", F.col("sent") - F.col("stored")).where(F.col("missing") != 0)


# Offsets per id bucket. A bucket covers a range of offsets of one topic
# partition, so its size is bounded by the range no matter how hot the
# partition is, and the bucket table stays small (offset span / range).
ID_BUCKET_OFFSETS = 1 << 20


def assign_ids(rows: DataFrame, start_id, bucket_offsets: int = ID_BUCKET_OFFSETS) -> DataFrame:
    """Add ``id``: start_id + 1, + 2, ... in (partition, offset, position) order, no gaps.

    A single global row_number would run in one task. Instead rows are grouped
    into buckets of offset ranges; the per-bucket counts (a small table) get
    running totals, and each row's id is its bucket's base plus its rank within
    the bucket. Ids depend only on the rows, not on how they are partitioned.
    ``start_id`` may be an int or a column (e.g. from a one-row join).
    """
    bucket = F.floor(F.col("source_offset") / F.lit(bucket_offsets)).cast("bigint")
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy("source_partition", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy("source_partition", "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(order), F.lit(0))).drop("_n")
    within = Window.partitionBy("source_partition", "_bucket").orderBy("source_offset", "source_position")
    start = start_id if isinstance(start_id, F.Column) else F.lit(int(start_id))
    # A left join (every bucket has a base) keeps the optimizer from adding
    # null tests to one side only, so both uses of ``rows`` share one shuffle.
    return (rows.join(bases, ["source_partition", "_bucket"], "left")
            .withColumn("id", (start + F.col("_base") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_base"))


# Microseconds of event time per id bucket where events have no place in a topic.
ID_BUCKET_TIME = 10 * 60 * 1_000_000


def missing_events(sent: DataFrame, stored: DataFrame, largest_id: int) -> DataFrame:
    """The events that ``stored`` lacks, as often as it lacks them, with ids above ``largest_id`` that rise with event time.

    An event is told by its four stored fields and its time, as the event table keeps no trace of the record it came from.
    """
    lacking = unequal_counts(sent, stored, "event_time").where(F.col("missing") > 0)
    copies = lacking.select("event_type", "severity", "details", "location", "event_time",
                            F.explode(F.sequence(F.lit(1), F.col("missing").cast("int"))).alias("_copy"))
    # Events of one time follow one another by a hash of their text, so a repeated task numbers them alike.
    placed = copies.select("*", F.lit(0).alias("source_partition"),
                           F.coalesce(F.unix_micros(F.col("event_time").cast("timestamp")), F.lit(0)).alias("source_offset"),
                           F.xxhash64("event_type", "severity", "details", "location", "_copy").alias("source_position"))
    return assign_ids(placed, largest_id, ID_BUCKET_TIME).select(*schemas.EVENT_COLUMNS)


def payload_key_counts(events: DataFrame) -> DataFrame:
    """key, events: how many events hold each top-level key. Needs each record once, so that only counts are kept and moved."""
    return (events.select(F.explode(json_events.top_level_keys(F.col("event"))).alias("key"))
            .groupBy("key").agg(F.count(F.lit(1)).alias("events")))


def payload_time_lag(events: DataFrame) -> DataFrame:
    """Per event with an exact ``yyyy-MM-dd HH:mm:ss`` Timestamp string: its lag behind the broker time."""
    ts_text = F.when(json_events.is_json_string(F.col("event"), "Timestamp"),
                     F.variant_get("event", "$.Timestamp", "string"))
    return once(events.withColumn("payload_time", parse_exact_timestamp(ts_text))
                .where(F.col("payload_time").isNotNull())
                .select(*SOURCE_KEY, "payload_time", "message_time",
                        seconds_between(F.col("payload_time"), F.col("message_time")).alias("lag_seconds")))
