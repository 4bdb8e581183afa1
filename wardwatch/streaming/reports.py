"""Live dashboard reports over a stream of stored events.

The aggregates are Spark streaming aggregations whose state holds one row per
group (location, type, ...) for all history; ``max_by`` over a recency struct
keeps the latest values, so a late row with an older time never replaces a
newer one. After each micro-batch only the groups that it changed are published, in
a partition named after the batch; readers take each group's newest row. Now and then a batch
publishes the whole report, so that readers need few partitions. A restart resumes from the checkpointed
state without recounting.
"""
from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.functions.latest import latest_row, latest_value
from wardwatch.operators import reports
from wardwatch.sources.sinks import first_number, list_batches, remove_own_folder
from wardwatch.streaming.ingest import batch_label
from wardwatch.streaming.runner import run_until_caught_up


def _most_recent(events: DataFrame) -> DataFrame:
    return events.agg(latest_row(schemas.EVENT_COLUMNS).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in schemas.EVENT_COLUMNS]).where(F.col("id").isNotNull())


def _latest_per_location(events: DataFrame) -> DataFrame:
    cols = [c for c in schemas.EVENT_COLUMNS if c != "location"]
    return (events.where(F.col("location").isNotNull()).groupBy("location")
            .agg(*[latest_value(c).alias(c) for c in cols]).select(*schemas.EVENT_COLUMNS))


def _latest_for_map(events: DataFrame) -> DataFrame:
    return (events.where(F.col("location").isNotNull()).groupBy("location")
            .agg(latest_value("severity").alias("severity"), F.max("event_time").alias("event_time")))


# Streaming aggregation of each live report.
AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "location_counts": reports.location_counts,
    "severity_by_location": reports.severity_by_location,
    "type_counts": reports.type_counts,
    "latest_per_location": _latest_per_location,
    "most_recent_event": _most_recent,
    "map_markers": _latest_for_map,
}


# Columns that name a group of each report; the most recent event is a single row.
KEYS = {"location_counts": ["location"], "severity_by_location": ["location", "severity"], "type_counts": ["event_type"],
        "latest_per_location": ["location"], "most_recent_event": [], "map_markers": ["location"]}


def report_writer(events: DataFrame, report: str, out_path: str, checkpoint: str, whole_every: int = 50):
    """Streaming writer that keeps ``report`` up to date and publishes the changed groups after each batch.

    Every ``whole_every`` batches it publishes all groups. Then it removes what it wrote itself before the last time
    it did so, so the folder does not grow without end and readers at work keep their files.
    """
    aggregate = AGGREGATES[report](events)
    published: list[str] = []
    first = first_number(events.sparkSession, checkpoint)

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark, label = changed.sparkSession, batch_label(first + batch_id)
        whole = (batch_id + 1) % whole_every == 0
        if whole:
            earlier = [b for b in list_batches(spark, out_path) if b < label]
            changed = _newest_groups(_published(spark, out_path, earlier, changed.schema)
                                     .unionByName(changed.withColumn("batch", F.lit(label))), KEYS[report])
        # Straight into its folder, so that a report without rows is published too.
        changed.write.mode("overwrite").parquet(f"{out_path}/batch={label}")
        if label not in published:
            published.append(label)
        if whole:
            for old in published[:-whole_every - 1]:
                remove_own_folder(spark, f"{out_path}/batch={old}")
            del published[:-whole_every - 1]

    return (aggregate.writeStream.outputMode("update").foreachBatch(publish)
            .option("checkpointLocation", checkpoint))


def _published(spark: SparkSession, out_path: str, batches: list[str], schema: T.StructType) -> DataFrame:
    """The groups published in ``batches``, each with its batch."""
    schema = T.StructType([*schema.fields, T.StructField("batch", T.StringType())])
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", out_path).parquet(*[f"{out_path}/batch={b}" for b in batches])


def _newest_groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each group as its newest batch has it."""
    cols = [c for c in rows.columns if c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_row")).where(F.col("_row").isNotNull())
    return newest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def finish_type_share(snapshot: DataFrame) -> DataFrame:
    return reports.with_share(snapshot)


def finish_markers(cities: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def finish(snapshot: DataFrame) -> DataFrame:
        return reports.markers_from_latest(snapshot, cities).drop("popup")
    return finish


FINISHERS = {"type_counts": finish_type_share}


def run_report(spark: SparkSession, events: DataFrame, report: str, root: str,
               finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Bring ``report`` up to date with all events available now; return it as it stands."""
    out_path = f"{root}/{report}"
    run_until_caught_up(report_writer(events, report, out_path, f"{root}/_checkpoints/{report}"))
    return read_report(spark, out_path, report, finish)


def read_report(spark: SparkSession, out_path: str, report: str,
                finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """A live report as it stands. ``finish`` adds what doesn't belong to a single group, such as shares or coordinates."""
    batches = list_batches(spark, out_path)
    if not batches:
        raise FileNotFoundError(f"no report published under {out_path}")
    schema = spark.read.parquet(f"{out_path}/batch={batches[-1]}").schema
    rows = _newest_groups(_published(spark, out_path, batches, schema), KEYS[report])
    finish = finish or FINISHERS.get(report)
    return finish(rows) if finish else rows
