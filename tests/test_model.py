"""Training extract, vocabularies, features, split, tree accuracy and scoring."""
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from wardwatch import schemas
from wardwatch.operators import anomaly
from wardwatch.plans import model

SQL_CASES = [
    (model.load_training_rows, model.LOAD_TRAINING_ROWS_SQL),
    (model.training_label_balance, model.TRAINING_LABEL_BALANCE_SQL),
    (model.vocabulary_sizes, model.VOCABULARY_SIZES_SQL),
    (model.category_index, model.CATEGORY_INDEX_SQL),
    (model.feature_vectors, model.FEATURE_VECTORS_SQL),
    (model.unseen_category_values, model.UNSEEN_CATEGORY_VALUES_SQL),
    (model.feature_drift, model.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", SQL_CASES, ids=[q.__name__ for q, _ in SQL_CASES])
def test_matches_sql(spark, odd, sf001, query, sql):
    for folder in (odd, sf001):
        assert_same(query(spark, folder), sql, folder)


def test_index_order_and_unknown_bucket(spark):
    raw = spark.createDataFrame(
        [("b", "x", "s", "d", "2025-01-01 00:00:00", 0), ("a", "x", "s", "d", "2025-01-01 00:00:00", 0),
         ("c", "x", "s", "d", "2025-01-01 00:00:00", 1), ("c", "x", "s", "d", "2025-01-01 00:00:00", 1),
         ("z", "x", "s", "d", "2025-13-01 00:00:00", 1)],
        "EventType string, Location string, Severity string, Details string, Timestamp string, Is_Anomaly int")
    rows = anomaly.training_rows(raw)
    usable = rows.where("usable")
    idx = {(r["column"], r["value"]): r["index"]
           for r in anomaly.category_index(anomaly.category_frequencies(usable)).collect()}
    assert idx[("EventType", "c")] == 0 and idx[("EventType", "a")] == 1 and idx[("EventType", "b")] == 2
    assert idx[("EventType", None)] == 3
    assert ("EventType", "z") not in idx  # its time is invalid, so the row is not usable
    indexer = anomaly.indexer_from_frequencies(anomaly.category_frequencies(usable))
    probe = spark.createDataFrame([("c",), ("q",), (None,)], "event_type string").withColumns(
        {"location": F.lit("x"), "severity": F.lit("s"), "details": F.lit("d")})
    got = [r["type_index"] for r in indexer.transform(probe).collect()]
    assert got == [0.0, 3.0, 3.0]


def test_vocabulary_limit(spark):
    def extract(n):
        return spark.createDataFrame(
            [(f"t{i}", "x", "s", "d", "2025-01-01 00:00:00", i % 2) for i in range(n)],
            "EventType string, Location string, Severity string, Details string, Timestamp string, Is_Anomaly int")

    usable = anomaly.training_rows(extract(127)).where("usable")
    anomaly.check_vocabulary(anomaly.vocabulary_sizes(anomaly.category_frequencies(usable)))
    usable = anomaly.training_rows(extract(128)).where("usable")
    with pytest.raises(anomaly.VocabularyTooLarge):
        anomaly.check_vocabulary(anomaly.vocabulary_sizes(anomaly.category_frequencies(usable)))


def test_split_is_repeatable_and_near_eighty_percent(spark, sf001):
    a = {r["split"]: r["rows"] for r in model.train_val_split(spark, sf001).collect()}
    b = {r["split"]: r["rows"] for r in model.train_val_split(spark, sf001).collect()}
    assert a == b
    usable = model.load_training_rows(spark, sf001).where("usable").count()
    assert a["train"] + a["validation"] == usable
    assert abs(a["train"] / usable - 0.8) <= 4 * (0.16 / usable) ** 0.5


def test_training_summary_laws(spark, sf001):
    s = model.train_anomaly_detector(spark, sf001).first()
    assert s["train_rows"] + s["validation_rows"] == s["rows_read"] - s["set_aside"]
    assert s["validation_rows"] >= 1000
    assert s["accuracy"] >= 0.95 and s["accuracy"] >= s["majority_rate"]


def test_roundtrip_and_equal_features_equal_predictions(spark, sf0001):
    assert model.model_roundtrip(spark, sf0001).count() == 0
    scored = model.score_all_events(spark, sf0001)
    from wardwatch.sources import tables
    from wardwatch.functions.calendar import with_calendar
    events = with_calendar(tables.read_events(spark, sf0001).where("event_time IS NOT NULL"))
    keys = ["event_type", "location", "severity", "details", "year", "month", "day", "hour"]
    per_key = (events.join(scored, "id").groupBy(*keys)
               .agg(F.countDistinct("is_anomaly").alias("n")))
    assert per_key.where("n > 1").count() == 0
    assert scored.count() == events.count()
    assert scored.where("is_anomaly NOT IN (0, 1)").count() == 0


def test_backtest_learns_from_earlier_months_only(spark, sf0001, tmp_path):
    tested = model.backtest_anomaly_detector(spark, sf0001).collect()
    usable = model.load_training_rows(spark, sf0001).where("usable")
    sizes = sorted(map(tuple, usable.groupBy(F.trunc(F.col("event_time").cast("date"), "month").alias("m")).agg(
        F.count("*"), F.count_if(F.col("label") == 1)).collect()))
    assert [(r.month, r.test_rows, r.anomalies) for r in tested] == sizes[1:]
    assert [r.train_rows for r in tested] == [sum(n for _, n, _ in sizes[:i]) for i in range(1, len(sizes))]
    assert all(r.hits <= min(r.flagged, r.anomalies) for r in tested)
    # Made-up rows: severity alone tells anomalies in the first months; "new" appears in the last month only.
    rows = [("a", "x", s, "d", f"2025-0{m}-03 04:00:00", int(s == "high")) for m in (1, 2) for s in ("high", "low") for _ in range(20)]
    rows += [("a", "x", s, "d", "2025-03-03 04:00:00", 1) for s in ("high", "new") for _ in range(5)]
    spark.createDataFrame(rows, schemas.TRAINING_SCHEMA).write.parquet(f"{tmp_path}/training_events.parquet")
    by_month = {r.month.month: tuple(r)[1:] for r in model.backtest_anomaly_detector(spark, str(tmp_path)).collect()}
    assert by_month[2] == (40, 40, 20, 20, 20)
    # A value that training had not seen can't have been learned from the month it first appears in.
    assert by_month[3][:3] == (80, 10, 10) and by_month[3][3] == by_month[3][4] and by_month[3][4] in (5, 10)


def test_drift_without_training_rows_is_unknown(spark, sf0001):
    usable = model.load_training_rows(spark, sf0001).where("usable")
    from wardwatch.sources import tables
    drift = anomaly.feature_drift(tables.read_events(spark, sf0001), usable.limit(0))
    assert drift.where("distance is not null").count() == 0 < drift.count()


def test_free_text_trains_with_its_commonest_values(spark, sf0001, tmp_path):
    from wardwatch.sources import tables
    raw = tables.read_training(spark, sf0001).withColumn("Details", F.when(F.col("Timestamp").rlike("[05]$"), F.concat("Details", "Timestamp"))
                                                         .otherwise(F.col("Details")))
    with pytest.raises(anomaly.VocabularyTooLarge):
        model.train_detector(spark, raw, f"{tmp_path}/model")
    got = model.train_on_free_text(spark, raw, f"{tmp_path}/model").first()
    assert got == model.train_on_free_text(spark, raw, f"{tmp_path}/model").first()     # replaces the first model
    usable = anomaly.training_rows(raw).where("usable")
    texts = [r["count"] for r in usable.where("details is not null").groupBy("details").count().collect()]
    assert got.details_values == len(texts) > 127
    assert got.details_other_rows == sum(sorted(texts, reverse=True)[127:])
    assert got.train_rows + got.validation_rows == got.rows_read - got.set_aside == usable.count()
    events = tables.read_events(spark, sf0001).withColumn("details", F.lit("a text of its own"))
    assert anomaly.score_events(model.load_model(f"{tmp_path}/model"), events).count() == events.where("event_time is not null").count()
