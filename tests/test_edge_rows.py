"""Results written out by hand for made-up rows at the edges of the rules."""
from datetime import datetime

from pyspark.sql import functions as F

from wardwatch.functions.timeparse import parse_exact_timestamp
from wardwatch.operators import anomaly, ingest, predictions, scoring
from wardwatch.plans import ingest as ingest_plans
from wardwatch.sources.sinks import new_number
from wardwatch.streaming import scoring as scoring_stream
from wardwatch.streaming.ingest import IngestJob, IngestPaths
from wardwatch.streaming.reports import run_report
from wardwatch.streaming.scoring import ScoringStream, run_scoring

MESSAGES = "partition int, offset bigint, message_time timestamp_ntz, value binary"


def messages(spark, *texts):
    return spark.createDataFrame([(0, i, datetime(2025, 3, 3), t.encode()) for i, t in enumerate(texts)], MESSAGES)


def test_numbers_keep_their_json_text(spark):
    sent = ["12345678.5", "0.0001", "100.0", "7", "0.12345678901234567", "true"]
    rows = messages(spark, *[f'{{"Details": {n}}}' for n in sent])
    got = ingest.fields_from_messages(rows).orderBy("source_offset").select("details").collect()
    assert [r.details for r in got] == sent


def test_last_value_of_a_repeated_key_counts(spark):
    got = ingest.fields_from_messages(messages(spark, '{"EventType": "a", "EventType": "b"}')).collect()
    assert [r.event_type for r in got] == ["b"]


def test_time_with_a_final_line_break_is_not_exact(spark):
    rows = spark.createDataFrame([("2025-03-03 10:00:00",), ("2025-03-03 10:00:00\n",)], "t string")
    assert [r[0] for r in rows.select(parse_exact_timestamp(F.col("t"))).collect()] == [datetime(2025, 3, 3, 10), None]


def test_run_before_is_the_largest_number_not_the_latest_start(spark):
    at = lambda m: datetime(2025, 3, 3, 10, m)
    runs = spark.createDataFrame([(5, at(0), at(1)), (3, at(10), at(11)), (9, at(20), None)],
                                 "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz")
    events = spark.createDataFrame([(1, at(30)), (2, at(5))], "id bigint, event_time timestamp_ntz")
    assert {r.id: r.prior_run_id for r in scoring.prior_runs(events, runs).collect()} == {1: 5, 2: 5}


def test_near_misses(spark):
    rows = messages(spark, '{"EventType": " Vaccination\\n", "Severity": "low", "SourceSystem": "x"}', '{"Severity": "LOW"}',
                    '{"Severity": 3, "EventType": "checkup"}', '{"Severity": "LOW"}')
    got = {tuple(r) for r in ingest.near_misses(ingest.events_from_messages(rows)).collect()}
    assert got == {("EventType", " Vaccination\n", "x", "vaccination", 1), ("Severity", "LOW", None, "low", 2)}


def test_null_has_a_row_in_every_vocabulary(spark):
    freq = spark.createDataFrame([("Location", "a", 2)], "column string, value string, count bigint")
    got = {(r["column"], r["index"]) for r in anomaly.category_index(freq).collect() if r.value is None}
    assert got == {(c, int(c == "Location")) for c, _ in anomaly.CATEGORIES}


def test_split_does_not_depend_on_partitions(spark):
    rows = spark.range(3000).select((F.col("id") % 900).alias("a"), F.when(F.col("id") % 7 > 0, "x").alias("b"))
    splits = [sorted(map(tuple, anomaly.split(rows.repartition(n))[0].collect()), key=str) for n in (1, 3, 8)]
    assert splits[0] == splits[1] == splits[2]
    assert 0.75 < len(splits[0]) / 3000 < 0.85


def test_nothing_routed_gives_no_rows(spark, tmp_path):
    messages(spark, "{}").write.parquet(str(tmp_path / "event_messages.parquet"))
    assert ingest_plans.route_event_topics(spark, str(tmp_path)).count() == 0


def test_a_new_checkpoint_keeps_stored_events(spark, tmp_path):
    event = '{"EventType": "vaccination", "Severity": "low"}'
    rows = messages(spark, event, event, event)
    IngestJob(spark, IngestPaths(str(tmp_path))).process_batch(rows.where("offset < 2"), 0)
    later = IngestJob(spark, IngestPaths(str(tmp_path)))
    later.first = new_number()
    later.process_batch(rows.where("offset = 2"), 0)
    assert sorted(r.id for r in later.events().collect()) == [1, 2, 3]


def test_stream_scoring_keeps_stored_predictions(spark, tmp_path, monkeypatch):
    path, source = str(tmp_path / "predictions"), str(tmp_path / "events")
    stored = spark.createDataFrame([(1, 1), (2, 0)], "id bigint, is_anomaly int")
    predictions.append_once(spark, path, stored)
    monkeypatch.setattr(anomaly, "score_events", lambda model, rows: rows.select("id", F.lit(0).alias("is_anomaly")))
    schema = "id bigint, event_time timestamp_ntz"
    spark.createDataFrame([(i, datetime(2025, 3, 3)) for i in (2, 3)], schema).write.parquet(source)
    events = spark.readStream.schema(schema).parquet(source)
    for checkpoint in ("a", "b"):
        run_scoring(spark, events, None, path, str(tmp_path / checkpoint))
        assert {(r.id, r.is_anomaly) for r in predictions.read_current(spark, path).collect()} == {(1, 1), (2, 0), (3, 0)}
    assert ScoringStream(spark, None, path, 5).first == 5


def test_live_report_without_rows(spark, tmp_path):
    schema = "id bigint, event_type string, severity string, details string, location string, event_time timestamp_ntz"
    spark.createDataFrame([(1, "a", "b", None, None, None)], schema).write.parquet(str(tmp_path / "events"))
    events = spark.readStream.schema(schema).parquet(str(tmp_path / "events"))
    assert run_report(spark, events, "location_counts", str(tmp_path / "reports")).count() == 0


def test_stream_scoring_moves_ids_and_predictions_only(spark, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(anomaly, "score_events", lambda model, rows: rows.select("id", F.length("details").alias("is_anomaly")))
    monkeypatch.setattr(scoring_stream, "write_batch",
                        lambda df, path, label: plans.append((df._jdf.queryExecution().executedPlan().toString(), df.collect())))
    rows = spark.createDataFrame([(1, "a", datetime(2025, 3, 3)), (1, "a", datetime(2025, 3, 3)), (2, "bc", datetime(2025, 3, 3))],
                                 "id bigint, details string, event_time timestamp_ntz")
    ScoringStream(spark, None, str(tmp_path / "predictions"), 5).process_batch(rows, 0)
    plan, scored = plans[0]
    assert sorted(map(tuple, scored)) == [(1, 1), (2, 2)]
    assert "InMemoryTableScan" not in plan and "SortAggregate" not in plan
