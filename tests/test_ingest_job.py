"""The ingest job's micro-batch step: replays, retries, id continuity and the time column."""
import os
import tempfile

from pyspark.sql import functions as F

from wardwatch.operators import ingest as ingest_operators
from wardwatch.plans import ingest
from wardwatch.sources import tables
from wardwatch.sources.batch_tables import read_batches
from wardwatch.streaming import ingest as ingest_job
from wardwatch.streaming.ingest import IngestJob, IngestPaths


def _portions(spark, folder):
    msgs = tables.read_messages(spark, folder)
    return msgs.where(F.col("offset") % 2 == 0), msgs.where(F.col("offset") % 2 == 1)


def test_batches_replays_and_retries(spark, odd):
    first, second = _portions(spark, odd)
    job = IngestJob(spark, IngestPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    job.process_batch(first, 0)
    job.process_batch(first, 0)        # the same batch run again after a failure
    job.process_batch(second, 1)
    job.process_batch(first, 2)        # a portion delivered a second time
    one = IngestJob(spark, IngestPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    one.process_batch(tables.read_messages(spark, odd), 0)
    key = ["source_partition", "source_offset", "source_position"]
    cols = key + ["event_type", "severity", "details", "location"]
    got = sorted(map(tuple, job.events().select(*cols).collect()), key=str)
    assert got == sorted(map(tuple, one.events().select(*cols).collect()), key=str)
    ids = [r["id"] for r in job.events().select("id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    assert sorted(map(tuple, job.topic_counts().collect())) == sorted(map(tuple, one.topic_counts().collect()))
    assert sorted(map(tuple, job.reject_counts().collect())) == sorted(map(tuple, one.reject_counts().collect()))
    assert job.routed().count() == one.routed().count()
    assert job.rejected().count() == one.rejected().count()


def test_decoding_takes_several_tasks_a_core(spark):
    # Records made up for the test.
    records = spark.range(4000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.current_timestamp().cast("timestamp_ntz").alias("message_time"),
        F.lit('{"EventType": "vaccination", "Severity": "low"}').cast("binary").alias("value"))
    root, parts = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    records.write.parquet(f"{root}/records")
    job = IngestJob(spark, IngestPaths(f"{root}/out"), send=lambda copies, _: parts.append(len(copies.inputFiles())))
    job.process_batch(spark.read.parquet(f"{root}/records"), 0)
    assert parts[0] > 2 * spark.sparkContext.defaultParallelism      # each task writes one file of decoded events
    assert job.events().count() == 4000


def test_event_time_from_a_record_column(spark, sf0001):
    job = IngestJob(spark, IngestPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp")), time_from="message_time")
    msgs = tables.read_messages(spark, sf0001)
    job.process_batch(msgs, 0)
    stored = job.events().join(msgs.dropDuplicates(["partition", "offset"]).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "message_time"),
        ["source_partition", "source_offset"])
    assert stored.where(F.col("event_time") != F.col("message_time")).count() == 0
    assert stored.count() == job.events().count()


def test_handled_offsets_are_few_ranges(spark, odd, monkeypatch):
    monkeypatch.setattr(ingest_job, "MERGE_EVERY", 2)
    messages = tables.read_messages(spark, odd)
    middle = messages.agg(F.percentile_approx("offset", 0.5)).first()[0]
    older, newer = messages.where(F.col("offset") <= middle), messages.where(F.col("offset") > middle)
    job = IngestJob(spark, IngestPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp")))
    for number, batch in enumerate((older, newer, older.where("offset % 5 = 0"))):      # the last one comes late, after a merge
        job.process_batch(batch, number)
    ranges = read_batches(spark, job.paths.handled, ingest_job.HANDLED_SCHEMA)
    offsets = messages.select("partition", "offset").distinct()
    spelt = ranges.select("partition", F.explode(F.sequence("first_offset", "last_offset")).alias("offset"))
    assert sorted(map(tuple, spelt.collect())) == sorted(map(tuple, offsets.collect()))
    assert ranges.count() < offsets.count() / 50
    ids = sorted(r.id for r in job.events().select("id").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) == ingest.assign_event_ids(spark, odd).count()


def test_ranges_stop_at_gaps_and_blocks(spark):
    block = ingest_operators.RANGE_BLOCK
    offsets = [0, 1, 2, 5, block - 1, block, block + 1]
    records = spark.createDataFrame([(p, o) for p in (0, 1) for o in offsets], "partition int, offset bigint")
    ranges = ingest_operators.offset_ranges(records)
    want = [(0, 2), (5, 5), (block - 1, block - 1), (block, block + 1)]
    assert sorted(map(tuple, ranges.collect())) == [(p, *r) for p in (0, 1) for r in want]
    probes = spark.createDataFrame([(0, 1), (0, 3), (1, block), (1, block + 2), (2, 0)], "partition int, offset bigint")
    left = ingest_operators.without_handled(probes, ranges)
    assert sorted(map(tuple, left.collect())) == [(0, 3), (1, block + 2), (2, 0)]


def test_outputs_read_their_columns_of_the_decoded_batch(spark, odd):
    seen = []
    paths = IngestPaths(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    job = IngestJob(spark, paths, send=lambda copies, label: seen.append(
        copies.select("topic")._jdf.queryExecution().executedPlan().toString()))
    job.process_batch(tables.read_messages(spark, odd), 0)
    assert "InMemoryTableScan" not in seen[0]
    assert "ReadSchema: struct<event_type:string,severity:string,route_blocked:boolean>" in seen[0]
    assert os.listdir(paths.decoded) == []
