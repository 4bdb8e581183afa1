"""Readers and writers: CSV by column name, table creation, batch partitions."""
import tempfile

import pytest

from wardwatch import schemas
from wardwatch.sources import sinks, tables


def test_training_csv_is_matched_by_name(spark):
    # Made-up rows; columns stand in another order than the schema lists them.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/extract.csv", "w", newline="") as file:
        file.write('Is_Anomaly,Details,Timestamp,Location,Severity,EventType\n'
                   '1.0,"a, ""b""\nc",2025-01-01 00:00:00,, low ,""\n'
                   '0,x,,"",high,flu\nmany,,,,,\n')
    back = tables.read_training_csv(spark, folder)
    assert back.schema == schemas.TRAINING_SCHEMA
    assert [tuple(r) for r in back.collect()] == [
        ("", None, " low ", 'a, "b"\nc', "2025-01-01 00:00:00", 1), ("flu", "", "high", "x", None, 0), (None,) * 6]


def test_training_csv_without_a_needed_column(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/extract.csv", "w") as file:
        file.write("EventType,Location,Severity,Timestamp,Is_Anomaly\nflu,Paris,low,,1\n")
    with pytest.raises(ValueError, match="Details"):
        tables.read_training_csv(spark, folder)


def test_ensure_table_and_batch_overwrite(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/predictions"
    sinks.ensure_table(spark, path, schemas.PREDICTION_SCHEMA)
    assert spark.read.schema(schemas.PREDICTION_SCHEMA).parquet(path).count() == 0
    sinks.ensure_table(spark, path, schemas.PREDICTION_SCHEMA)
    rows = spark.createDataFrame([(1, 0), (2, 1)], schemas.PREDICTION_SCHEMA)
    other = f"{root}/batched"
    sinks.write_batch(rows, other, "00001")
    sinks.write_batch(rows, other, "00001")   # a retried batch replaces its own partition
    sinks.write_batch(rows.limit(1), other, "00002")
    assert spark.read.parquet(other).count() == 3
    assert sinks.list_batches(spark, other) == ["00001", "00002"]


def test_default_cities(spark):
    cities = schemas.default_cities(spark)
    assert cities.count() == 6 and cities.where("location = 'Paris'").first()["lat"] == 48.8566


def test_scaled_partition_settings():
    from wardwatch.session import scaled_conf
    big = scaled_conf(100 * 2**40, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 2**40 // 2**28
    small = scaled_conf(10**6, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(scaled_conf(64 * 2**30, 8)["spark.sql.shuffle.partitions"]) == 256
