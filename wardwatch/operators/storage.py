"""Storage of the event table by date, and of events and predictions by id."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.sources.sinks import write_partitions


def write_by_date(events: DataFrame, path: str) -> None:
    """Write events into one partition per calendar date of event_time (null in its own).

    Only the dates present in ``events`` are replaced, so rewriting a day
    replaces that day's partition and leaves the others alone. Rows are
    range-partitioned by time before the write: each task then covers a
    contiguous stretch of time and writes one or two dates, and a busy day is
    split over several tasks instead of landing in one.
    """
    dated = events.withColumn("event_date", F.to_date("event_time"))
    write_partitions(dated.repartitionByRange("event_time"), path, ["event_date"])


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned event table back, ``event_date`` typed as a date."""
    schema = T.StructType(schemas.EVENT_SCHEMA.fields + [T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(path)


def rows_per_date(stored: DataFrame) -> DataFrame:
    return stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("events"))


def save_by_id(df: DataFrame, name: str, buckets: int) -> DataFrame:
    """Save events or predictions as the new catalogue table ``name``, in ``buckets`` by id, and return it.

    Tables with the same number of buckets join by id without a shuffle.
    Take as many buckets as give each about 256 MB. Each is written by one task.
    """
    df.repartition(buckets, "id").write.bucketBy(buckets, "id").sortBy("id").saveAsTable(name)
    return df.sparkSession.table(name)
