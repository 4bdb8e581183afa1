"""Merging the small batches of a table: rows, streams, a stop midway, and jobs that go on writing."""
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardwatch.operators import predictions as preds
from wardwatch.sources import batch_tables, tables
from wardwatch.sources.sinks import write_batch
from wardwatch.streaming.ingest import EVENT_TABLE_SCHEMA, IngestJob, IngestPaths
from wardwatch.streaming.runner import run_until_caught_up

SCHEMA = preds.TABLE_SCHEMA


def rows(df):
    return Counter(map(tuple, df.collect()))


def add(spark, path, numbers):
    for n in numbers:
        write_batch(spark.createDataFrame([(10 * n + i, i % 2 or None) for i in range(3)], "id long, is_anomaly int"), path, preds.batch_name(n))


def files_read(df):
    return len(df.inputFiles())


@pytest.fixture()
def path():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def test_merged_batches_hold_the_same_rows_in_few_files(spark, path):
    add(spark, path, range(12))
    before = rows(batch_tables.read_batches(spark, path, SCHEMA))
    assert batch_tables.compact(spark, path, SCHEMA) == 12
    after = batch_tables.read_batches(spark, path, SCHEMA)
    assert rows(after) == before and files_read(after) == 1
    assert batch_tables.compact(spark, path, SCHEMA) == 0
    add(spark, path, range(12, 15))
    assert rows(batch_tables.read_batches(spark, path, SCHEMA)) - before == rows(
        spark.read.schema(SCHEMA).parquet(path).where("batch >= 12"))
    assert batch_tables.compact(spark, path, SCHEMA) == 4
    assert files_read(batch_tables.read_batches(spark, path, SCHEMA)) == 1
    assert rows(preds.read_raw(spark, path)) == rows(spark.read.schema(SCHEMA).parquet(path))


def test_large_files_stay_and_ranges_are_kept_apart(spark, path):
    add(spark, path, range(4))
    batch_tables.compact(spark, path, SCHEMA, file_bytes=2000)
    merged = batch_tables.read_batches(spark, path, SCHEMA)
    assert files_read(merged) > 1
    spans = sorted(map(tuple, merged.groupBy(F.input_file_name()).agg(F.min("id").alias("a"), F.max("id").alias("b")).select("a", "b").collect()))
    assert all(one[1] < other[0] for one, other in zip(spans, spans[1:]))
    kept = set(merged.inputFiles())
    add(spark, path, [7, 8])
    batch_tables.compact(spark, path, SCHEMA, file_bytes=1000)
    assert kept < set(batch_tables.read_batches(spark, path, SCHEMA).inputFiles())


def test_several_tasks_merge_a_large_table(spark, path):
    for n in range(2):
        write_batch(spark.range(5_000_000).select(F.xxhash64("id", F.lit(n)).alias("id"), F.lit(1).alias("is_anomaly")), path, preds.batch_name(n))
    batch_tables.compact(spark, path, SCHEMA)
    merged = batch_tables.read_batches(spark, path, SCHEMA)
    assert files_read(merged) == 2 and merged.count() == 10_000_000


def test_a_run_that_stops_midway_changes_nothing(spark, path, monkeypatch):
    add(spark, path, range(3))
    before = rows(batch_tables.read_batches(spark, path, SCHEMA))

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(batch_tables, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            batch_tables.compact(spark, path, SCHEMA)
    assert rows(batch_tables.read_batches(spark, path, SCHEMA)) == before
    os.makedirs(f"{path}/_versions")
    with open(f"{path}/_versions/{10**19}", "w") as unfinished:
        unfinished.write('{"half')
    assert rows(batch_tables.read_batches(spark, path, SCHEMA)) == before
    assert batch_tables.compact(spark, path, SCHEMA) == 3
    assert rows(batch_tables.read_batches(spark, path, SCHEMA)) == before


def test_streams_take_no_merged_row_as_new(spark, path):
    out = path + "_seen"

    def copy_new_rows():
        stream = spark.readStream.schema(SCHEMA).parquet(path)
        run_until_caught_up(stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", out + "_checkpoint"))
        return rows(spark.read.schema(SCHEMA).parquet(out))

    add(spark, path, range(3))
    copy_new_rows()
    add(spark, path, [3])
    batch_tables.compact(spark, path, SCHEMA)
    add(spark, path, [4])
    assert copy_new_rows() == rows(batch_tables.read_batches(spark, path, SCHEMA))
    assert set(batch_tables.superseded(spark, path)) == {f"batch={preds.batch_name(n)}" for n in range(4)}


def test_jobs_go_on_with_merged_tables(spark, odd, path):
    messages = tables.read_messages(spark, odd)
    job = IngestJob(spark, IngestPaths(path))
    job.process_batch(messages.where("offset % 2 = 0"), 0)
    job.process_batch(messages.where("offset % 2 = 1"), 1)
    before = rows(job.events())
    assert batch_tables.compact(spark, job.paths.events, EVENT_TABLE_SCHEMA) == 2
    job.process_batch(messages, 2)      # everything comes again
    assert rows(job.events()) == before
    scores = path + "_scores"
    preds.append_once(spark, scores, spark.createDataFrame([(1, 0), (2, None)], "id long, is_anomaly int"))
    preds.merge(spark, scores, spark.createDataFrame([(1, 1), (3, 0)], "id long, is_anomaly int"))
    batch_tables.compact(spark, scores, SCHEMA)
    assert preds.append_once(spark, scores, spark.createDataFrame([(2, 1), (4, 1)], "id long, is_anomaly int")).count() == 1
    assert dict(map(tuple, preds.read_current(spark, scores).collect())) == {1: 1, 2: None, 3: 0, 4: 1}
