"""The predictions table: append-once, merge by id, and reports joining it to events.

Table layout: parquet partitioned by ``batch`` (a zero-padded sequence
number). Every write adds one batch partition and replaces only that
partition, so a retried write leaves one copy. Appends skip ids the table
already holds. A merge writes its rows as a newer batch and readers keep, per
id, the row of the newest batch (merge on read), so a merge costs a write of
the new rows only, never a rewrite of the whole table.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.sources.batch_tables import read_batches
from wardwatch.sources.sinks import ensure_table, list_batches, new_number, write_batch

BATCH_DIGITS = 20


def batch_name(seq: int) -> str:
    return str(seq).zfill(BATCH_DIGITS)


TABLE_SCHEMA = T.StructType(schemas.PREDICTION_SCHEMA.fields + [T.StructField("batch", T.StringType())])


def ensure_predictions(spark: SparkSession, path: str) -> None:
    """Create the predictions table if it is absent."""
    ensure_table(spark, path, TABLE_SCHEMA, partition_by=["batch"])


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Every prediction with the batch that it came with."""
    return read_batches(spark, path, TABLE_SCHEMA)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """One row per id: the prediction of its newest batch (nulls kept)."""
    raw = read_raw(spark, path)
    # Batch names are zero-padded numbers; ordering by their value keeps the
    # aggregation buffers fixed-width, so it runs as a hash aggregate.
    return raw.groupBy("id").agg(F.max_by("is_anomaly", F.col("batch").cast("long")).alias("is_anomaly"))


def next_batch(spark: SparkSession, path: str) -> str:
    """A number above all batches of the table, and apart from those that running streams will use."""
    existing = list_batches(spark, path)
    return batch_name(max(new_number(), int(existing[-1]) + 1 if existing else 0))


def new_ids(candidates: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Candidates whose id the table does not hold, one row per id.

    The stored side is read for ids at or above the smallest candidate id
    only; that bound is a literal, so the scan skips older row groups.
    """
    low = candidates.agg(F.min("id").alias("m")).first()["m"]
    if low is None:
        return candidates.limit(0)
    stored = stored_ids.where(F.col("id") >= F.lit(low)).select("id")
    return candidates.dropDuplicates(["id"]).join(stored, "id", "left_anti")


def append_once(spark: SparkSession, path: str, candidates: DataFrame) -> DataFrame:
    """Append the candidates whose id is not in the table yet; return the rows appended."""
    ensure_predictions(spark, path)
    fresh = new_ids(candidates.select("id", F.col("is_anomaly").cast("int")), read_raw(spark, path))
    batch = next_batch(spark, path)
    write_batch(fresh, path, batch)
    return read_raw(spark, path).where(F.col("batch") == batch).select("id", "is_anomaly")


def merge(spark: SparkSession, path: str, candidates: DataFrame) -> None:
    """Upsert: the candidates replace stored predictions of the same id and add the others."""
    ensure_predictions(spark, path)
    write_batch(candidates.select("id", F.col("is_anomaly").cast("int")).dropDuplicates(["id"]),
                path, next_batch(spark, path))


def unscored(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Events whose id has no prediction row (a null prediction still counts as scored)."""
    return events.select("id", "event_time").join(predictions.select("id"), "id", "left_anti")


def _scored_pairs(events: DataFrame, predictions: DataFrame, *keys: str) -> DataFrame:
    flagged = predictions.where(F.col("is_anomaly").isNotNull()).select("id", "is_anomaly")
    return events.select("id", *keys).join(flagged, "id")


def anomaly_rate(events: DataFrame, predictions: DataFrame, *keys: str) -> DataFrame:
    """scored, anomalies and rate per group of ``keys`` over events joined to their predictions."""
    pairs = _scored_pairs(events, predictions, *keys)
    for k in keys:
        pairs = pairs.where(F.col(k).isNotNull())
    return (pairs.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("scored"),
                 F.sum((F.col("is_anomaly") == 1).cast("long")).alias("anomalies"))
            .withColumn("rate", (F.col("anomalies") / F.col("scored")).cast("double")))


def flagged(events: DataFrame, predictions: DataFrame) -> DataFrame:
    """Events whose prediction is anomalous (is_anomaly = 1)."""
    hits = predictions.where(F.col("is_anomaly") == 1).select("id")
    return events.join(hits, "id", "left_semi")
