"""Writers: idempotent partition writes, table creation, topic sinks, JDBC.

Writes that a retry may repeat go to a partition named after the batch that
produced them and replace only that partition, so running the same batch
twice leaves one copy.
"""
from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a folder (a table written as many part files)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: list[str] | None = None) -> None:
    """Create an empty parquet table at ``path`` unless one is already there."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def write_batch(df: DataFrame, path: str, batch: str | int, column: str = "batch",
                extra_partitions: list[str] | None = None) -> None:
    """Write one batch's rows into partition ``column=batch`` (replacing it on retry)."""
    write_partitions(df.withColumn(column, F.lit(str(batch))), path, [column] + list(extra_partitions or []))


def new_number() -> int:
    """A batch number that no earlier writer has used: the time in microseconds."""
    return time.time_ns() // 1000


def first_number(spark: SparkSession, checkpoint: str) -> int:
    """The number of a stream's first batch, kept in its checkpoint folder.

    A stream counts its batches from 0 for each new checkpoint. Added to this number they never name
    a batch of another writer or an earlier checkpoint, and a batch that is run again keeps its name.
    """
    path = f"{checkpoint}/first_number"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        spark.createDataFrame([(new_number(),)], "number bigint").coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).first()["number"]


def write_topic_folders(routed: DataFrame, path: str, batch: str | int | None = None) -> None:
    """Write routed copies (topic, value, ...) into one folder per topic."""
    if batch is None:
        write_partitions(routed, path, ["topic"])
    else:
        write_partitions(routed.withColumn("batch", F.lit(str(batch))), path, ["topic", "batch"])


def write_topics_kafka(routed: DataFrame, bootstrap_servers: str) -> None:
    """Send routed copies to their topics; the ``topic`` column names each one.

    Needs the Kafka connector on the classpath. Messages carry no key.
    """
    (routed.select("topic", F.col("value").cast("string").alias("value"))
        .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append rows to a database table in batches of ``batch_size``."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath):
        fs.delete(hpath, True)


def list_batches(spark: SparkSession, path: str, column: str = "batch") -> list[str]:
    """Names of the batch partitions present under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    return sorted(st.getPath().getName()[len(prefix):] for st in fs.listStatus(hpath)
                  if st.isDirectory() and st.getPath().getName().startswith(prefix))

