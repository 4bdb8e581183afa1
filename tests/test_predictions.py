"""The predictions table: create if absent, append once, merge by id, nulls kept."""
import tempfile

from wardwatch.operators import predictions as preds


def _table(spark, rows):
    return spark.createDataFrame(rows, "id bigint, is_anomaly int")


def test_append_once_and_merge(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/predictions"
    preds.ensure_predictions(spark, path)
    assert preds.read_current(spark, path).count() == 0
    first = preds.append_once(spark, path, _table(spark, [(1, 0), (2, None), (3, 1)]))
    assert sorted(map(tuple, first.collect()), key=str) == sorted([(1, 0), (2, None), (3, 1)], key=str)
    again = preds.append_once(spark, path, _table(spark, [(2, 1), (3, 0), (4, 1), (4, 1)]))
    assert sorted(map(tuple, again.collect())) == [(4, 1)]
    preds.merge(spark, path, _table(spark, [(1, 1), (5, 0)]))
    preds.merge(spark, path, _table(spark, [(1, 1), (5, 0)]))
    current = {r["id"]: r["is_anomaly"] for r in preds.read_current(spark, path).collect()}
    assert current == {1: 1, 2: None, 3: 1, 4: 1, 5: 0}


def test_rates_and_unscored(spark):
    events = spark.createDataFrame(
        [(1, "a", "low", "X"), (2, "a", "low", "X"), (3, "b", "high", None), (4, "b", "high", "Y")],
        "id bigint, event_type string, severity string, location string") \
        .selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS event_time")
    scored = _table(spark, [(1, 1), (2, 0), (3, 1), (9, 1), (4, None)])
    rates = {r["location"]: (r["scored"], r["anomalies"]) for r in preds.anomaly_rate(events, scored, "location").collect()}
    assert rates == {"X": (2, 1)}
    assert [r["id"] for r in preds.unscored(events, _table(spark, [(1, 0), (4, None)])).collect()] in ([2, 3], [3, 2])
