"""Rebuilding everything that is stored from the raw topic, as after losing the database."""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch import schemas
from wardwatch.operators import anomaly, ingest
from wardwatch.plans import jobs, model
from wardwatch.session import new_run_dir
from wardwatch.sources import tables
from wardwatch.sources.sinks import list_batches, new_number, path_exists


def finished(spark: SparkSession, step: str) -> str | None:
    """The folder of a step's finished attempt, if there is one."""
    done = [f"{step}/attempt={n}" for n in list_batches(spark, step, "attempt") if path_exists(spark, f"{step}/attempt={n}/_SUCCESS")]
    return done[0] if done else None


def step(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a step: built and written by the first run that gets this far, read by all later ones.

    Each attempt has its own folder under ``path``, so what an interrupted run left is neither read nor removed.
    """
    if not finished(spark, path):
        build().write.parquet(f"{path}/attempt={new_number():020d}")
    return spark.read.parquet(finished(spark, path))


def rebuild_from_topic(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the event table, quarantine, model, predictions and dashboard from the topic; return the overview by location.

    Steps write their tables under ``root`` and depend on one another. A run that was interrupted is continued by
    calling this again with the same ``root``: finished steps are read, not repeated. The topic is decoded once. An event's time
    is that of its record. Neither the order of the records nor repeated ones change the result.
    """
    root = root or new_run_dir(spark, "recovery")

    def decode() -> DataFrame:
        records = tables.spread(tables.read_messages(spark, data_dir))
        checked = ingest.check_constraints(ingest.fields_from_messages(records, keep=("message_time",)))
        # Only refused events are kept as text.
        event = F.when(F.col("reason").isNotNull(), F.to_json("event")).alias("event")
        return ingest.once(checked.select(*ingest.SOURCE_KEY, "event_type", "severity", "details", "location", "message_time",
                                          "reason", event))

    def train() -> DataFrame:
        return model.train_detector(spark, tables.read_training(spark, data_dir), f"{root}/anomaly_detector")[1]

    decoded = step(spark, f"{root}/decoded_events", decode)
    step(spark, f"{root}/rejected_events",
         lambda: decoded.where(F.col("reason").isNotNull()).select(*ingest.SOURCE_KEY, "reason", "event"))
    events = step(spark, f"{root}/health_events", lambda: ingest.assign_ids(ingest.accepted(decoded, ("message_time",)), 0).select(
        *schemas.EVENT_COLUMNS[:-1], F.col("message_time").alias("event_time")))
    step(spark, f"{root}/training_summary", train)
    predictions = step(spark, f"{root}/predictions",
                       lambda: anomaly.score_events(model.load_model(f"{root}/anomaly_detector"), events))
    dashboard = step(spark, f"{root}/dashboard_overview", lambda: jobs.write_dashboard(
        events, tables.read_cities(spark, data_dir), f"{root}/dashboard"))

    def overview() -> DataFrame:
        flagged = events.select("id", "location").join(predictions.where("is_anomaly = 1"), "id").groupBy("location").count()
        return dashboard.join(flagged, "location", "left").select(
            "location", "events", F.coalesce("count", F.lit(0)).cast("bigint").alias("anomalies"), "latest_severity",
            "latest_event_time", "lat", "lon", "color")

    return step(spark, f"{root}/location_overview", overview)
