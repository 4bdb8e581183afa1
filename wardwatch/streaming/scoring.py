"""Continuous scoring: each stored event is scored once, as it arrives.

The model is loaded once when the job starts. Each micro-batch is scored where
it is read, so that ids and predictions are moved but no texts. Ids repeated inside it
and ids that any other batch already scored are dropped (the lookup reads
the predictions table only for ids at or above the batch's smallest id), and
the rest is written as the batch's partition of the predictions
table. A batch re-run after a failure replaces its own partition; a portion
delivered again finds its ids already scored.
"""
from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import anomaly
from wardwatch.operators.predictions import ensure_predictions, read_raw
from wardwatch.sources.sinks import first_number, write_batch
from wardwatch.streaming.ingest import batch_label
from wardwatch.streaming.runner import run_until_caught_up


class ScoringStream:
    """Scores micro-batches into a predictions table, which may hold rows of other writers.

    ``first`` is the number of the stream's first batch in the table.
    """

    def __init__(self, spark: SparkSession, model: PipelineModel, predictions_path: str, first: int):
        self.spark = spark
        self.model = model
        self.path = predictions_path
        self.first = first

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = batch_label(self.first + batch_id)
        ensure_predictions(self.spark, self.path)
        low = batch.where(F.col("event_time").isNotNull()).agg(F.min("id").alias("m")).first()["m"]
        if low is None:
            return
        done = (read_raw(self.spark, self.path)
                .where((F.col("batch") != F.lit(label)) & (F.col("id") >= F.lit(low))).select("id"))
        scored = anomaly.score_events(self.model, batch).dropDuplicates(["id"])
        write_batch(scored.join(done, "id", "left_anti"), self.path, label)


def run_scoring(spark: SparkSession, events: DataFrame, model: PipelineModel, predictions_path: str,
                checkpoint: str) -> DataFrame:
    """Score every event available now in the stream, then stop; returns the predictions table."""
    job = ScoringStream(spark, model, predictions_path, first_number(spark, checkpoint))
    run_until_caught_up(events.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint))
    return read_raw(spark, predictions_path).select("id", "is_anomaly")


def start_periodic_scoring(spark: SparkSession, events: DataFrame, model: PipelineModel, predictions_path: str,
                           checkpoint: str, interval: str = "10 minutes"):
    """Score new events every ``interval`` until stopped."""
    job = ScoringStream(spark, model, predictions_path, first_number(spark, checkpoint))
    return (events.writeStream.foreachBatch(job.process_batch).option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())
