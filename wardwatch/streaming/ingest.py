"""Continuous ingest: topic records -> routed copies, event table, quarantine.

Per micro-batch (``IngestJob.process_batch``):

1. drop redelivered copies within the batch, and records an earlier batch
   already handled (looked up in the table of handled offset ranges, read only
   where these meet the batch's own offsets);
2. decode, flatten and extract fields once, into a table that lasts as long as the batch, of which each output reads the
   columns it needs;
3. deliver routed copies, to one folder per topic or to a message broker;
4. check the table constraints; write rejects with their reason to the
   quarantine table and accepted events, with dense ids continuing after the
   largest stored id and the batch's ingestion time, to the event table;
5. write per-batch counts of copies per topic and rejects per reason;
6. record the largest id given out and, last, the handled offsets of each
   topic partition as ranges.

Steps 3-6 each replace only their ``batch=<id>`` partition, so a batch
re-run after a failure overwrites its own partial output, and records of a
portion delivered again are recognised by their offsets and skipped.
"""
from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch.operators import ingest
from wardwatch.schemas import MESSAGE_SCHEMA
from wardwatch.sources import tables
from wardwatch.sources.batch_tables import compact, read_batches
from wardwatch.sources.sinks import (ensure_table, first_number, list_batches, path_exists, remove_own_folder, write_batch,
                                     write_topic_folders, write_topics_kafka)
from wardwatch.streaming.runner import run_until_caught_up

EVENT_TABLE_SCHEMA = T.StructType([
    T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType()),
    T.StructField("source_position", T.IntegerType()), T.StructField("id", T.LongType()),
    T.StructField("event_type", T.StringType()), T.StructField("severity", T.StringType()),
    T.StructField("details", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()), T.StructField("batch", T.StringType()),
])

HANDLED_SCHEMA = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("first_offset", T.LongType()),
                               T.StructField("last_offset", T.LongType()), T.StructField("batch", T.StringType())])

_KEY_FIELDS = [T.StructField("source_partition", T.IntegerType()), T.StructField("source_offset", T.LongType()),
               T.StructField("source_position", T.IntegerType())]
ROUTED_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("copy", T.IntegerType()), T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()), T.StructField("batch", T.StringType())])
QUARANTINE_SCHEMA = T.StructType(_KEY_FIELDS + [
    T.StructField("reason", T.StringType()), T.StructField("event", T.StringType()),
    T.StructField("batch", T.StringType())])
TOPIC_COUNT_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("copies", T.LongType()),
                                   T.StructField("batch", T.StringType())])
REJECT_COUNT_SCHEMA = T.StructType([T.StructField("reason", T.StringType()), T.StructField("events", T.LongType()),
                                    T.StructField("batch", T.StringType())])

BATCH_DIGITS = 20
# Batches between two merges of the handled offsets' files.
MERGE_EVERY = 100
TASKS_PER_CORE = 4

Send = Callable[[DataFrame, str], None]


def batch_label(batch_id: int) -> str:
    return str(batch_id).zfill(BATCH_DIGITS)


@dataclass(frozen=True)
class IngestPaths:
    """Folders of one ingest deployment under ``root``."""
    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/health_events"

    @property
    def routed(self) -> str:
        return f"{self.root}/routed"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/rejected_events"

    @property
    def handled(self) -> str:
        return f"{self.root}/handled_offsets"

    @property
    def topic_counts(self) -> str:
        return f"{self.root}/routed_topic_counts"

    @property
    def reject_counts(self) -> str:
        return f"{self.root}/reject_reason_counts"

    @property
    def id_marks(self) -> str:
        return f"{self.root}/id_marks"

    @property
    def decoded(self) -> str:
        return f"{self.root}/_decoded"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


class IngestJob:
    """The ingest job's per-batch logic and its readers.

    ``time_from`` names a record column (e.g. ``message_time``) to store as the
    event time instead of the batch's ingestion time. ``send`` delivers a batch's routed copies, given
    with the batch's number; by default they are written to one folder per topic. It is called before the batch's events are
    stored. If it fails, the stream stops, and the batch is tried again at the next start. Then copies that had arrived
    come again, but none is lost.
    """

    def __init__(self, spark: SparkSession, paths: IngestPaths, time_from: str | None = None, send: Send | None = None):
        self.spark = spark
        self.paths = paths
        self.time_from = time_from
        self.send = send or (lambda copies, label: write_topic_folders(copies, paths.routed, label))
        self.first: int | None = None

    def ensure_tables(self) -> None:
        """Create the event table if it is absent."""
        ensure_table(self.spark, self.paths.events, EVENT_TABLE_SCHEMA, partition_by=["batch"])

    def _unseen(self, records: DataFrame, batch: DataFrame, label: str) -> DataFrame:
        """Records of this batch that no earlier batch handled.

        Handled ranges are read only where they meet the span of the batch's offsets in a topic partition (one row per
        topic partition is collected to build that filter), so a batch of new records finds none.
        """
        if not path_exists(self.spark, self.paths.handled):
            return records
        bounds = batch.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()
        if not bounds:
            return records
        spans = [(F.col("partition") == F.lit(b["partition"])) & (F.col("last_offset") >= F.lit(b["lo"]))
                 & (F.col("first_offset") <= F.lit(b["hi"])) for b in bounds]
        ranges = read_batches(self.spark, self.paths.handled, HANDLED_SCHEMA).where(F.col("batch") < F.lit(label))
        return ingest.without_handled(records, ranges.where(reduce(Column.__or__, spans)))

    def _dealt(self, batch: DataFrame) -> DataFrame:
        """The batch's records dealt by offset to several tasks a core.

        Left to itself, the planner merges them to about one task a core, and decoding then waits for the few tasks beyond that.
        """
        tasks = max(int(self.spark.conf.get("spark.sql.shuffle.partitions")), TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism)
        return batch.repartition(tasks, "partition", "offset")

    def _next_id_base(self, label: str) -> int:
        """Largest id stored by earlier batches: the id mark of the newest one."""
        earlier = [b for b in list_batches(self.spark, self.paths.id_marks) if b < label]
        if not earlier:
            return 0
        return self.spark.read.schema("max_id bigint").parquet(f"{self.paths.id_marks}/batch={earlier[-1]}").first()["max_id"]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.first is None:
            self.first = first_number(self.spark, self.paths.checkpoint)
        label = batch_label(self.first + batch_id)
        self.ensure_tables()
        batch = batch.select("partition", "offset", "message_time", "value")
        decoded = f"{self.paths.decoded}/{uuid.uuid4().hex}"
        try:
            keep = (self.time_from,) if self.time_from else ()
            records = self._unseen(ingest.distinct_records(self._dealt(batch)), batch, label)
            fields = ingest.extract_fields(ingest.flatten_events(ingest.decode_records(records), keep))
            fields = fields.withColumn("event", ingest.json_text(fields))
            fields.write.parquet(decoded)
            fields = self.spark.read.schema(fields.schema).parquet(decoded)
            copies = ingest.route_copies(fields)
            self.send(copies, label)
            checked = ingest.check_constraints(fields)
            rejected = ingest.rejects(checked)
            write_batch(rejected, self.paths.quarantine, label)
            accepted = ingest.accepted(checked, keep)
            base = self._next_id_base(label)
            ids = ingest.assign_ids(accepted, base)
            stamp = F.col(self.time_from) if self.time_from else F.current_timestamp()
            stamped = ids.withColumn("event_time", stamp.cast("timestamp_ntz"))
            write_batch(stamped.select(*[f.name for f in EVENT_TABLE_SCHEMA.fields if f.name != "batch"]),
                        self.paths.events, label)
            mark = self.spark.createDataFrame([(base + accepted.count(),)], "max_id bigint")
            write_batch(mark, self.paths.id_marks, label)
            write_batch(ingest.routed_topic_counts(copies), self.paths.topic_counts, label)
            write_batch(ingest.reject_reason_counts(rejected), self.paths.reject_counts, label)
            offsets = self._unseen(batch.select("partition", "offset").distinct(), batch, label)
            write_batch(ingest.offset_ranges(offsets), self.paths.handled, label)
            if (batch_id + 1) % MERGE_EVERY == 0:
                compact(self.spark, self.paths.handled, HANDLED_SCHEMA, "first_offset")
        finally:
            remove_own_folder(self.spark, decoded)

    # Readers of the job's tables (empty before the first batch writes them).
    def _read(self, path: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def events(self) -> DataFrame:
        if not path_exists(self.spark, self.paths.events):
            return self.spark.createDataFrame([], EVENT_TABLE_SCHEMA).drop("batch")
        return read_batches(self.spark, self.paths.events, EVENT_TABLE_SCHEMA).drop("batch")

    def routed(self) -> DataFrame:
        return self._read(self.paths.routed, ROUTED_SCHEMA).drop("batch")

    def rejected(self) -> DataFrame:
        return self._read(self.paths.quarantine, QUARANTINE_SCHEMA).drop("batch")

    def topic_counts(self) -> DataFrame:
        return (self._read(self.paths.topic_counts, TOPIC_COUNT_SCHEMA).groupBy("topic")
                .agg(F.sum("copies").cast("bigint").alias("copies")))

    def reject_counts(self) -> DataFrame:
        return (self._read(self.paths.reject_counts, REJECT_COUNT_SCHEMA).groupBy("reason")
                .agg(F.sum("events").cast("bigint").alias("events")))


def ingest_writer(spark: SparkSession, records: DataFrame, paths: IngestPaths, time_from: str | None = None,
                  send: Send | None = None):
    """The streaming writer of the ingest job over a stream of topic records."""
    job = IngestJob(spark, paths, time_from, send)
    return records.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", paths.checkpoint)


def run_ingest_files(spark: SparkSession, source: str, paths: IngestPaths, glob: str | None = None,
                     max_files_per_trigger: int | None = None, send: Send | None = None) -> IngestJob:
    """Ingest every landed record file now in ``source`` and stop; resumes from the checkpoint."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_until_caught_up(ingest_writer(spark, reader.parquet(source), paths, send=send))
    return IngestJob(spark, paths)


def run_ingest_topic(spark: SparkSession, bootstrap_servers: str, paths: IngestPaths, topic: str = "health_events",
                     interval: str = "10 seconds", max_offsets_per_trigger: int | None = None,
                     time_from: str | None = None, send_to_topics: bool = False):
    """Start the ingest job on a Kafka topic from its earliest offset; returns the running query.

    With ``send_to_topics``, routed copies go to the outgoing topics of the same broker instead of folders.

    ``max_offsets_per_trigger`` bounds a micro-batch, so a backlog is worked
    off in batches of a known size rather than in one very large batch.
    """
    records = tables.read_topic_stream(spark, bootstrap_servers, topic,
                                       max_offsets_per_trigger=max_offsets_per_trigger)
    send = (lambda copies, _: write_topics_kafka(copies, bootstrap_servers)) if send_to_topics else None
    return ingest_writer(spark, records, paths, time_from, send).trigger(processingTime=interval).start()
