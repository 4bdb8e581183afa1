"""Repairs of the stored tables: events lost in an outage, and values spelt in several ways."""
from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardwatch import schemas
from wardwatch.operators import anomaly, corrections, ingest
from wardwatch.operators import predictions as preds
from wardwatch.plans.jobs import write_dashboard
from wardwatch.session import new_run_dir
from wardwatch.sources import tables
from wardwatch.sources.batch_tables import read_batches
from wardwatch.sources.sinks import write_batch

# ``restored`` is missing in batches that other jobs wrote.
EVENT_TABLE = T.StructType([*[T.StructField(f.name, f.dataType) for f in schemas.EVENT_SCHEMA.fields],
                            T.StructField("restored", T.BooleanType()), T.StructField("batch", T.StringType())])


def stored_events(spark: SparkSession, path: str) -> DataFrame:
    """The event table, with ``restored`` true for the events that a repair added."""
    return read_batches(spark, path, EVENT_TABLE).select(*schemas.EVENT_COLUMNS, F.coalesce("restored", F.lit(False)).alias("restored"))


def sent_events(records: DataFrame) -> DataFrame:
    """The events of the topic that the event table accepts, once each, at the time of their record."""
    checked = ingest.check_constraints(ingest.fields_from_messages(tables.spread(records), keep=("message_time",)))
    return ingest.once(ingest.accepted(checked, ("message_time",))).withColumnRenamed("message_time", "event_time")


def restore_missed_events(spark: SparkSession, records: DataFrame, events_path: str, predictions_path: str,
                          model: PipelineModel) -> DataFrame:
    """Store the events of the topic that the event table lacks, and score them; returns the event table.

    Needs an event table whose times are those of the records. Stored rows stay as they are. A run that stopped
    midway is finished by the next one: events that it stored aren't missing any more, and those without a prediction
    get theirs. No other writer may add events meanwhile, as it could give out the same ids.
    """
    stored = stored_events(spark, events_path)
    largest = stored.agg(F.max("id")).first()[0] or 0
    missing = ingest.missing_events(sent_events(records), stored, largest)
    write_batch(missing.withColumn("restored", F.lit(True)), events_path, preds.next_batch(spark, events_path))
    repaired = stored_events(spark, events_path)
    preds.ensure_predictions(spark, predictions_path)
    unscored = preds.new_ids(repaired.where("restored"), preds.read_raw(spark, predictions_path))
    write_batch(anomaly.score_events(model, unscored), predictions_path, preds.next_batch(spark, predictions_path))
    return repaired


def correct_event_spelling(spark: SparkSession, events: DataFrame, cities: DataFrame, predictions_path: str,
                           model: PipelineModel, out_root: str | None = None) -> DataFrame:
    """Write the events with standard spellings, and bring predictions and dashboard in line; returns the corrected table.

    Under ``out_root``: ``corrected``, the new event table; ``original_values`` of the events that changed;
    and the tables of ``dashboard``. Changed events that were scored before are scored again.
    """
    root = out_root or new_run_dir(spark, "spelling")
    corrections.standard_spelling(events, cities).write.parquet(f"{root}/corrected")
    written = spark.read.parquet(f"{root}/corrected")
    changed = written.where("corrected")
    changed.select("id", "original.*").write.parquet(f"{root}/original_values")
    scored = changed.join(preds.read_current(spark, predictions_path).select("id"), "id", "left_semi")
    preds.merge(spark, predictions_path, anomaly.score_events(model, scored))
    table = written.drop("original")
    write_dashboard(table.drop("corrected"), cities, f"{root}/dashboard")
    return table


# SQL statement of the corrected event table over the views health_events and city_coordinates; tests compare the job's result with it.
_FOLDED_SQL = r"""translate(regexp_replace({}, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
CORRECT_EVENT_SPELLING_SQL = f"""
WITH standard AS (
  SELECT * FROM (VALUES ('type', 'hospital_admission'), ('type', 'emergency_incident'), ('type', 'vaccination'),
                        ('severity', 'low'), ('severity', 'medium'), ('severity', 'high')) v("column", value)
  UNION SELECT 'location', location FROM city_coordinates),
alike AS (
  SELECT "column", {_FOLDED_SQL.format("value")} AS folded, min(value) AS value
  FROM standard GROUP BY ALL HAVING count(*) = 1),
folded AS (
  SELECT id, event_type, severity, details, location, event_time,
         {_FOLDED_SQL.format("event_type")} AS t,
         {_FOLDED_SQL.format("severity")} AS s,
         {_FOLDED_SQL.format("location")} AS l
  FROM health_events)
SELECT f.id, coalesce(t.value, f.event_type) AS event_type, coalesce(s.value, f.severity) AS severity, f.details,
       coalesce(l.value, f.location) AS location, f.event_time,
       coalesce(t.value <> f.event_type, false) OR coalesce(s.value <> f.severity, false) OR coalesce(l.value <> f.location, false) AS corrected
FROM folded f
LEFT JOIN alike t ON t."column" = 'type' AND t.folded = f.t
LEFT JOIN alike s ON s."column" = 'severity' AND s.folded = f.s
LEFT JOIN alike l ON l."column" = 'location' AND l.folded = f.l
"""
