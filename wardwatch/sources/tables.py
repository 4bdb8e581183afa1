"""Readers for the tables a deployment keeps in one data folder.

Every reader takes the folder (or file) as an argument and projects the
columns the jobs use, so parquet scans read only those columns and filters
written against them reach the scan.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.operators.joins import broadcast_if_small

# Redelivered copies whose places are broadcast: a path and a number each, under 100 MB.
BROADCAST_COPIES = 400_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records of the input topic: partition, offset, broker time, value."""
    return read_table(spark, data_dir, "event_messages").select(
        F.col("partition").cast("int"), F.col("offset").cast("bigint"),
        F.col("message_time").cast("timestamp_ntz"), F.col("value").cast("binary"))


def read_messages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records as ``read_messages`` gives them, without redelivered copies.

    Copies are told by partition and offset, so only these are shuffled. The few rows to leave out are then known by
    their place in the files, and message texts stay where they are read.
    """
    messages = read_messages(spark, data_dir)
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    turn = F.row_number().over(Window.partitionBy("partition", "offset").orderBy("_file", "_row"))
    copies = (messages.select("partition", "offset", *place).withColumn("_turn", turn).where(F.col("_turn") > 1)
              .select(F.col("_file").alias("_copy_file"), F.col("_row").alias("_copy_row")))
    copies = broadcast_if_small(copies, BROADCAST_COPIES)
    return (messages.select("*", *place)
            .join(copies, (F.col("_file") == F.col("_copy_file")) & (F.col("_row") == F.col("_copy_row")), "left_anti")
            .drop("_file", "_row"))


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored event table."""
    return read_table(spark, data_dir, "health_events").select(*schemas.EVENT_COLUMNS)


def read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predictions table of earlier scoring runs."""
    return read_table(spark, data_dir, "prior_predictions").select("id", "is_anomaly")


def read_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place dimension: location, lat, lon."""
    return read_table(spark, data_dir, "city_coordinates").select("location", "lat", "lon")


def read_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of periodic scoring runs: run_id, started_at, finished_at."""
    return read_table(spark, data_dir, "scoring_runs").select("run_id", "started_at", "finished_at")


def read_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training extract with all cells as landed."""
    return read_table(spark, data_dir, "training_events").select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.TRAINING_SCHEMA.fields])


def read_training_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled extract from a CSV file, or a folder of them, with a header.

    Columns are found by name, in any order; a missing one raises ``ValueError``. An
    empty field is a missing value, ``""`` an empty text. A quoted text may hold line
    breaks, so one task reads each file: keep a large extract in several files. Labels
    may be written as decimals, and one that is no number is missing.
    """
    # No field is read as null for its text, so that quoted empty texts stay apart from empty fields.
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("nullValue", "\0").csv(path))
    missing = [f.name for f in schemas.TRAINING_SCHEMA.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"the training extract {path} lacks the columns {', '.join(missing)}")
    return raw.select(*[F.col(f.name) if f.dataType == T.StringType() else
                        F.col(f.name).try_cast("double").try_cast(f.dataType).alias(f.name)
                        for f in schemas.TRAINING_SCHEMA.fields])


def read_events_jdbc(spark: SparkSession, url: str, table: str = "health_events",
                     properties: dict | None = None, num_partitions: int = 1,
                     lower_id: int | None = None, upper_id: int | None = None) -> DataFrame:
    """Read the event table over JDBC, split into id ranges when bounds are given.

    Time filters written on the result are pushed into the database query.
    """
    props = dict(properties or {})
    if num_partitions > 1 and lower_id is not None and upper_id is not None:
        df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    cols = {c.lower(): c for c in df.columns}
    time_col = cols.get("event_time") or cols.get("timestamp")
    return df.select(F.col(cols["id"]).cast("bigint").alias("id"),
                     *[F.col(cols[c]).alias(c) for c in ("event_type", "severity", "details", "location")],
                     F.col(time_col).cast("timestamp_ntz").alias("event_time"))


def read_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "health_events",
                      starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The input topic as a stream of (partition, offset, message_time, value).

    Needs the Kafka connector on the classpath. Progress is kept in the
    streaming query's checkpoint, so a restart resumes where it stopped.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        "partition", "offset", F.col("timestamp").cast("timestamp_ntz").alias("message_time"), "value")


def read_message_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed topic records as a stream of parquet files with the message schema."""
    reader = spark.readStream.schema(schemas.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_event_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored events arriving as parquet files, as a stream."""
    reader = spark.readStream.schema(schemas.EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Give a CPU-heavy stage at least ``min_partitions`` tasks (default: the cluster's cores).

    A large table already scans in many splits and is returned unchanged; a
    table stored as a few large row groups would otherwise be decoded or
    fitted by a handful of tasks, so it is spread round-robin first.
    """
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
