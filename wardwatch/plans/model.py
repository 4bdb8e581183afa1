"""Training and scoring jobs of the anomaly classifier."""
from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.operators import anomaly, explain
from wardwatch.operators import predictions as preds
from wardwatch.operators.reports import with_share
from wardwatch.operators.scoring import lookback
from wardwatch.session import new_run_dir
from wardwatch.sources import tables
from wardwatch.sources.sinks import write_batch

SUMMARY_SCHEMA = ("rows_read bigint, set_aside bigint, train_rows bigint, validation_rows bigint, "
                  "accuracy double, majority_rate double")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return anomaly.training_rows(tables.spread(tables.read_training(spark, data_dir)))


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return _rows(spark, data_dir).where(F.col("usable"))


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row with its parsed time, label and whether training can use it."""
    return _rows(spark, data_dir).select("event_type", "location", "severity", "details", "event_time",
                                         "label", "usable")


def training_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share per label value (null included) in the whole extract."""
    counts = (tables.read_training(spark, data_dir).groupBy(F.col("Is_Anomaly").alias("label"))
              .agg(F.count(F.lit(1)).alias("count")))
    return with_share(counts).select("label", F.col("count").alias("rows"), "share")


def vocabulary_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per categorical column of usable rows, and whether they fit the tree's bins."""
    return anomaly.vocabulary_sizes(anomaly.category_frequencies(_usable(spark, data_dir)))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index every category value gets, plus the shared index of null and unseen values."""
    return anomaly.category_index(anomaly.category_frequencies(_usable(spark, data_dir)))


def _checked_indexer(freq: DataFrame, keep_commonest: bool = False) -> PipelineModel:
    freq = freq.persist()
    try:
        if keep_commonest:
            return anomaly.indexer_from_frequencies(anomaly.commonest_values(freq))
        anomaly.check_vocabulary(anomaly.vocabulary_sizes(freq))
        return anomaly.indexer_from_frequencies(freq)
    finally:
        freq.unpersist()


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features of every usable row, one column each, with the label."""
    usable = _usable(spark, data_dir)
    feats = anomaly.feature_rows(usable, _checked_indexer(anomaly.category_frequencies(usable)))
    return feats.select("label", *[F.col(c).cast("double") for c in anomaly.FEATURES[:4]],
                        *anomaly.FEATURES[4:])


def train_val_split(spark: SparkSession, data_dir: str, seed: int = anomaly.SEED) -> DataFrame:
    """Rows in the training and validation sets of the random 80/20 split."""
    train, val = anomaly.split(_usable(spark, data_dir), seed=seed)
    return (train.select(F.lit("train").alias("split")).unionByName(val.select(F.lit("validation").alias("split")))
            .groupBy("split").agg(F.count(F.lit(1)).alias("rows")))


def train_detector(spark: SparkSession, raw: DataFrame, model_path: str,
                   seed: int = anomaly.SEED, keep_commonest: bool = False) -> tuple[PipelineModel, DataFrame]:
    """Whole training job over a training extract; saves the model, replacing an older one.

    A category with more values than the tree can bin stops the job. With ``keep_commonest``, its commonest values are
    kept instead, and the model treats all others like values it never saw.

    Returns the fitted pipeline and a one-row summary: rows read, rows set
    aside (bad time or no label), split sizes, hold-out accuracy and the
    majority-class rate of the hold-out rows.
    """
    rows = anomaly.training_rows(tables.spread(raw)).persist()
    try:
        usable = rows.where(F.col("usable"))
        indexer = _checked_indexer(anomaly.category_frequencies(usable), keep_commonest)
        train, val = anomaly.split(usable, seed=seed)
        train = train.persist()
        model = anomaly.fit(train, indexer, seed=seed)
        model.write().overwrite().save(model_path)
        totals = rows.agg(F.count(F.lit(1)).alias("n"), F.sum((~F.col("usable")).cast("long")).alias("bad")).first()
        train_rows = train.count()
        held = anomaly.accuracy(model, val).first()
        train.unpersist()
    finally:
        rows.unpersist()
    summary = spark.createDataFrame([(int(totals["n"]), int(totals["bad"] or 0), int(train_rows),
                                      int(held["validation_rows"]), held["accuracy"], held["majority_rate"])],
                                    SUMMARY_SCHEMA)
    return model, summary


def trained(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame, str]:
    """The model trained on ``data_dir``'s extract as it is now, its summary and saved path."""
    path = f"{new_run_dir(spark, 'model')}/anomaly_detector"
    return *train_detector(spark, tables.read_training(spark, data_dir), path), path


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the saved model trained on ``data_dir``'s extract."""
    return trained(spark, data_dir)[2]


def train_anomaly_detector(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on the labelled extract, save the model and report the hold-out accuracy."""
    path = model_path or f"{new_run_dir(spark, 'model')}/anomaly_detector"
    _, summary = train_detector(spark, tables.read_training(spark, data_dir), path)
    return summary


def train_from_csv(spark: SparkSession, path: str, model_path: str | None = None) -> DataFrame:
    """Train on a labelled extract in CSV, save the model and report its accuracy and vocabulary sizes."""
    raw = tables.read_training_csv(spark, path)
    _, summary = train_detector(spark, raw, model_path or f"{new_run_dir(spark, 'model')}/anomaly_detector")
    usable = anomaly.training_rows(raw).where(F.col("usable"))
    sizes = {r["column"]: r["values"] for r in anomaly.vocabulary_sizes(anomaly.category_frequencies(usable)).collect()}
    names = {"EventType": "event_types", "Location": "locations", "Severity": "severities", "Details": "details"}
    return summary.select("*", *[F.lit(sizes[c]).cast("bigint").alias(name) for c, name in names.items()])


def train_on_free_text(spark: SparkSession, raw: DataFrame, model_path: str) -> DataFrame:
    """Train on an extract whose Details are free text, save the model and report how much text it doesn't tell apart.

    ``details_values`` counts the different texts of usable rows, ``details_other_rows`` the rows whose text was too rare to keep.
    """
    fitted, summary = train_detector(spark, raw, model_path, keep_commonest=True)
    kept = next(s.labels for s in fitted.stages if hasattr(s, "labels") and s.getInputCol() == "details")
    texts = (anomaly.training_rows(raw).where(F.col("usable") & F.col("details").isNotNull())
             .groupBy("details").agg(F.count(F.lit(1)).alias("rows")))
    rare = F.when(~F.col("details").isin(kept), F.col("rows"))
    found = texts.agg(F.count(F.lit(1)).alias("values"), F.coalesce(F.sum(rare), F.lit(0)).alias("other")).first()
    return summary.select("*", F.lit(found["values"]).cast("bigint").alias("details_values"),
                          F.lit(found["other"]).cast("bigint").alias("details_other_rows"))


def explain_anomaly_model(spark: SparkSession, data_dir: str, model_path: str | None = None, out_root: str | None = None) -> DataFrame:
    """The saved model as readable rules, with the number of stored events that meet each.

    Without ``model_path`` a model is trained first. The id of each flagged event is written with its rule to
    ``flagged_events`` under ``out_root``.
    """
    fitted = load_model(model_path or trained_model_path(spark, data_dir))
    root = out_root or new_run_dir(spark, "explanation")
    matched = explain.matched_rules(fitted, tables.spread(tables.read_events(spark, data_dir)))
    matched.where(F.col("is_anomaly") == 1).select("id", "rule").write.parquet(f"{root}/flagged_events")
    met = matched.groupBy("rule").agg(F.count(F.lit(1)).alias("events"))
    return explain.rules(spark, fitted).join(met, "rule", "left").fillna(0, "events")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy of the tree beside the majority-class rate."""
    return trained(spark, data_dir)[1].select("validation_rows", "accuracy", "majority_rate")


def backtest_anomaly_detector(spark: SparkSession, data_dir: str, seed: int = anomaly.SEED) -> DataFrame:
    """Test the detector on later events than it learned from: each month is scored by a model of all months before it.

    One pass counts the category values of each month; the vocabulary of every training period follows from these
    counts. Returns a row for each month but the first. Like training, this fails if a category outgrows the tree's bins.
    """
    month = F.trunc(F.col("event_time").cast("date"), "month")
    usable = _usable(spark, data_dir).withColumn("month", month).persist()
    monthly = anomaly.category_frequencies(usable, "month").persist()
    try:
        sizes = sorted(map(tuple, usable.groupBy("month").count().collect()))
        results, train_rows = [], 0
        for (_, size), (tested, _) in zip(sizes, sizes[1:]):
            train_rows += size
            indexer = _checked_indexer(anomaly.frequencies_before(monthly, tested))
            model = anomaly.fit(usable.where(F.col("month") < F.lit(tested)), indexer, seed=seed)
            results.append((tested, train_rows, *anomaly.hits(model, usable.where(F.col("month") == F.lit(tested))).first()))
    finally:
        monthly.unpersist()
        usable.unpersist()
    return spark.createDataFrame(results, "month date, train_rows bigint, test_rows bigint, anomalies bigint, flagged bigint, hits bigint")


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids whose prediction changes after saving and reloading the model (expected: none)."""
    model = trained(spark, data_dir)[0]
    path = f"{new_run_dir(spark, 'model')}/roundtrip"
    model.write().overwrite().save(path)
    events = tables.read_events(spark, data_dir)
    before = anomaly.score_events(model, events).withColumnRenamed("is_anomaly", "before")
    after = anomaly.score_events(load_model(path), events).withColumnRenamed("is_anomaly", "after")
    return (before.join(after, "id", "full_outer")
            .where(~F.col("before").eqNullSafe(F.col("after"))).select("id", "before", "after"))


def score_all_events(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Backfill: score every stored event with a time and write the predictions keyed by id."""
    model = load_model(trained_model_path(spark, data_dir))
    path = out_path or f"{new_run_dir(spark, 'backfill')}/predictions"
    # Range-partitioned and sorted by id, so each file covers a narrow id
    # range and lookups by id skip most files and row groups. The events are
    # arranged, not their scores: finding the ranges would score them twice.
    events = tables.read_events(spark, data_dir).repartitionByRange("id").sortWithinPartitions("id")
    anomaly.score_events(model, events).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("id", "is_anomaly")


def score_recent(spark: SparkSession, model: PipelineModel, events: DataFrame, predictions_path: str,
                 as_of: str, minutes: int = 10) -> DataFrame:
    """Periodic scoring job: score the lookback window's events not yet in the predictions table.

    Creates the predictions table if absent, skips ids it already holds (with
    any value), writes nothing when nothing is left to score, and appends the
    new predictions. ``as_of`` is fixed once per run. Returns the rows appended.
    """
    preds.ensure_predictions(spark, predictions_path)
    window = lookback(events, as_of, minutes=minutes)
    todo = preds.new_ids(window, preds.read_raw(spark, predictions_path))
    if todo.isEmpty():
        return spark.createDataFrame([], "id bigint, is_anomaly int")
    batch = preds.next_batch(spark, predictions_path)
    write_batch(anomaly.score_events(model, todo), predictions_path, batch)
    return preds.read_raw(spark, predictions_path).where(F.col("batch") == batch).select("id", "is_anomaly")


def unseen_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored category values that the model never saw in training."""
    freq = anomaly.category_frequencies(_usable(spark, data_dir))
    return anomaly.unseen_values(tables.read_events(spark, data_dir), freq)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each day's stored events differ from the training data, per model feature, to see when to train again."""
    return anomaly.feature_drift(tables.read_events(spark, data_dir), _usable(spark, data_dir))


# SQL statements of the expected results over the view training_events (and health_events), written
# independently of the DataFrame code; tests compare the two.
_USABLE_ROWS_SQL = """
WITH parsed AS (
  SELECT EventType AS event_type, Location AS location, Severity AS severity, Details AS details,
         CASE WHEN regexp_full_match(Timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(Timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time,
         Is_Anomaly AS label
  FROM training_events),
rows AS (SELECT *, event_time IS NOT NULL AND label IS NOT NULL AS usable FROM parsed)
"""

LOAD_TRAINING_ROWS_SQL = _USABLE_ROWS_SQL + """
SELECT event_type, location, severity, details, event_time, label, usable FROM rows
"""

TRAINING_LABEL_BALANCE_SQL = """
SELECT Is_Anomaly AS label, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM training_events GROUP BY Is_Anomaly
"""

_FREQUENCIES_SQL = _USABLE_ROWS_SQL + """,
pairs AS (
  SELECT 'EventType' AS "column", event_type AS value FROM rows WHERE usable
  UNION ALL SELECT 'Location', location FROM rows WHERE usable
  UNION ALL SELECT 'Severity', severity FROM rows WHERE usable
  UNION ALL SELECT 'Details', details FROM rows WHERE usable),
freq AS (SELECT "column", value, count(*) AS n FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2),
idx AS (
  SELECT "column", value, CAST(row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1 AS INTEGER) AS index
  FROM freq
  UNION ALL SELECT "column", NULL, CAST(count(*) AS INTEGER) FROM freq GROUP BY "column")
"""

VOCABULARY_SIZES_SQL = _FREQUENCIES_SQL + """
SELECT c."column", CAST(coalesce(v.n, 0) AS BIGINT) AS values, coalesce(v.n, 0) <= 127 AS fits
FROM (VALUES ('EventType'), ('Location'), ('Severity'), ('Details')) c("column")
LEFT JOIN (SELECT "column", count(*) AS n FROM freq GROUP BY 1) v ON v."column" = c."column"
"""

CATEGORY_INDEX_SQL = _FREQUENCIES_SQL + """
SELECT "column", value, index FROM idx
"""

FEATURE_VECTORS_SQL = _FREQUENCIES_SQL + """,
unk AS (SELECT "column", index FROM idx WHERE value IS NULL)
SELECT r.label,
  CAST(coalesce(a.index, (SELECT index FROM unk WHERE "column" = 'EventType')) AS DOUBLE) AS type_index,
  CAST(coalesce(b.index, (SELECT index FROM unk WHERE "column" = 'Location')) AS DOUBLE) AS location_index,
  CAST(coalesce(c.index, (SELECT index FROM unk WHERE "column" = 'Severity')) AS DOUBLE) AS severity_index,
  CAST(coalesce(d.index, (SELECT index FROM unk WHERE "column" = 'Details')) AS DOUBLE) AS details_index,
  CAST(year(r.event_time) AS INTEGER) AS year, CAST(month(r.event_time) AS INTEGER) AS month,
  CAST(day(r.event_time) AS INTEGER) AS day, CAST(hour(r.event_time) AS INTEGER) AS hour
FROM rows r
LEFT JOIN idx a ON a."column" = 'EventType' AND a.value = r.event_type
LEFT JOIN idx b ON b."column" = 'Location' AND b.value = r.location
LEFT JOIN idx c ON c."column" = 'Severity' AND c.value = r.severity
LEFT JOIN idx d ON d."column" = 'Details' AND d.value = r.details
WHERE r.usable
"""

UNSEEN_CATEGORY_VALUES_SQL = _FREQUENCIES_SQL + """,
stored AS (
  SELECT 'event_type' AS "column", event_type AS value FROM health_events
  UNION ALL SELECT 'location', location FROM health_events
  UNION ALL SELECT 'severity', severity FROM health_events
  UNION ALL SELECT 'details', details FROM health_events)
SELECT s."column", s.value, count(*) AS events FROM stored s
WHERE s.value IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM freq f WHERE f.value = s.value AND f."column" = CASE s."column"
    WHEN 'event_type' THEN 'EventType' WHEN 'location' THEN 'Location'
    WHEN 'severity' THEN 'Severity' ELSE 'Details' END)
GROUP BY 1, 2
"""

FEATURE_DRIFT_SQL = _USABLE_ROWS_SQL + """,
trained AS (
  UNPIVOT (SELECT coalesce('=' || event_type, '') AS event_type, coalesce('=' || location, '') AS location,
                  coalesce('=' || severity, '') AS severity, coalesce('=' || details, '') AS details,
                  '=' || hour(event_time) AS hour FROM rows WHERE usable)
  ON event_type, location, severity, details, hour INTO NAME feature VALUE value),
stored AS (
  UNPIVOT (SELECT CAST(event_time AS DATE) AS day, coalesce('=' || event_type, '') AS event_type,
                  coalesce('=' || location, '') AS location, coalesce('=' || severity, '') AS severity,
                  coalesce('=' || details, '') AS details, '=' || hour(event_time) AS hour
           FROM health_events WHERE event_time IS NOT NULL)
  ON event_type, location, severity, details, hour INTO NAME feature VALUE value),
p AS (SELECT feature, value, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share FROM trained GROUP BY 1, 2),
q AS (
  SELECT day, s.feature, coalesce(p.value, '') AS value, count(*) AS n
  FROM stored s LEFT JOIN p ON p.feature = s.feature AND p.value = s.value GROUP BY 1, 2, 3),
totals AS (SELECT day, feature, sum(n) AS n FROM q GROUP BY 1, 2),
everything AS (
  SELECT t.day, t.feature, t.n, v.value
  FROM totals t JOIN (SELECT feature, value FROM p UNION SELECT feature, '' FROM p) v ON v.feature = t.feature)
SELECT e.day, e.feature, CAST(any_value(e.n) AS BIGINT) AS events,
       sum(abs(coalesce(q.n, 0) / e.n - coalesce(p.share, 0))) / 2 AS distance
FROM everything e
LEFT JOIN q ON q.day = e.day AND q.feature = e.feature AND q.value = e.value
LEFT JOIN p ON p.feature = e.feature AND p.value = e.value
GROUP BY 1, 2
"""
