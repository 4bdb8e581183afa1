"""Restoring events lost in an outage, and correcting spellings."""
from collections import Counter

import pytest

from compare import assert_same
from wardwatch.operators import corrections, ingest
from wardwatch.operators import predictions as preds
from wardwatch.plans import jobs, model, repair
from wardwatch.schemas import CITY_SCHEMA, EVENT_COLUMNS, EVENT_SCHEMA
from wardwatch.sources import tables
from wardwatch.sources.sinks import write_batch


@pytest.fixture(scope="module")
def detector(spark, sf0001):
    return model.load_model(model.trained_model_path(spark, sf0001))


def rows(df, *columns):
    return Counter(map(tuple, df.select(*(columns or df.columns)).collect()))


def test_exactly_the_missing_events_are_restored_and_scored(spark, odd, detector, tmp_path, monkeypatch):
    events, predictions = f"{tmp_path}/events", f"{tmp_path}/predictions"
    messages = tables.read_messages(spark, odd)
    sent = repair.sent_events(messages).persist()
    table = ingest.assign_ids(sent, 0).select(*EVENT_COLUMNS).where("id % 3 > 0 OR id < 1000")
    write_batch(table, events, preds.batch_name(0))
    before = rows(table)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:                     # stopped after storing, before scoring
        patch.setattr(preds, "ensure_predictions", stop)
        with pytest.raises(KeyboardInterrupt):
            repair.restore_missed_events(spark, messages, events, predictions, detector)
    again = messages.unionByName(messages.where("offset % 3 = 0"))
    for _ in range(2):
        got = repair.restore_missed_events(spark, again, events, predictions, detector)
        assert rows(got, *EVENT_COLUMNS[1:]) == rows(sent, *EVENT_COLUMNS[1:])
        assert rows(got.where("not restored"), *EVENT_COLUMNS) == before
        ids = [r.id for r in got.where("restored").collect()]
        assert len(ids) == len(set(ids)) > 0 and min(ids) > max(r[0] for r in before)
        assert sorted(r.id for r in preds.read_raw(spark, predictions).collect()) == sorted(ids)
    sent.unpersist()


def test_equal_events_are_restored_as_often_as_they_lack(spark):
    fields = "event_type string, severity string, details string, location string, event_time timestamp_ntz"
    event, other = ("a", "low", None, ""), ("a", "low", "", None)
    sent = spark.createDataFrame([(*event, None)] * 5 + [(*other, None)] * 2, fields)
    stored = spark.createDataFrame([(*event, None)] * 2 + [(*other, None)] * 3, fields)
    got = ingest.missing_events(sent, stored, 7).collect()
    assert sorted(r.id for r in got) == [8, 9, 10] and {tuple(r)[1:] for r in got} == {(*event, None)}
    assert ingest.missing_events(sent.limit(0), stored, 7).count() == 0


def test_corrected_spelling_matches_sql(spark, odd, sf0001, detector, tmp_path):
    for name, folder in {"odd": odd, "small": sf0001}.items():
        path, out = f"{tmp_path}/{name}/predictions", f"{tmp_path}/{name}/out"
        prior = tables.read_predictions(spark, folder)
        write_batch(prior, path, preds.batch_name(0))
        cities = tables.read_cities(spark, folder)
        got = repair.correct_event_spelling(spark, tables.read_events(spark, folder), cities, path, detector, out)
        assert_same(got, repair.CORRECT_EVENT_SPELLING_SQL, folder)
        changed = got.where("corrected")
        originals = spark.read.parquet(f"{out}/original_values")
        assert originals.count() == changed.count() > 0
        assert rows(originals) <= rows(tables.read_events(spark, folder), *originals.columns)
        # Changed events have the prediction that their new values get; all others keep theirs.
        now, new = dict(rows(preds.read_current(spark, path))), dict(map(tuple, model.anomaly.score_events(detector, changed).collect()))
        assert set(now) == {(r.id, new.get(r.id, r.is_anomaly)) for r in prior.collect()}
        twice = corrections.standard_spelling(got, cities)
        assert twice.where("corrected").count() == 0
        overview = jobs.write_dashboard(got.drop("corrected"), cities, f"{out}/again")
        assert rows(spark.read.parquet(f"{out}/dashboard/location_overview"), *overview.columns) == rows(overview)


def test_only_plain_variants_are_corrected(spark):
    cities = spark.createDataFrame([("Ashby", 1.0, 1.0), ("Port É", 1.0, 1.0), ("Twin", 1.0, 1.0), ("TWIN", 1.0, 1.0)], CITY_SCHEMA)
    places = {" ashby\n": "Ashby", "PORT É": "Port É", "port é": "port é", "twin": "twin", "TWIN": "TWIN", "": "", None: None, "As hby": "As hby"}
    made_up = [(i, "VACCINATION\t", "Low ", None, place, None) for i, place in enumerate(places)]
    got = corrections.standard_spelling(spark.createDataFrame(made_up, EVENT_SCHEMA), cities).orderBy("id").collect()
    assert [r.location for r in got] == list(places.values())
    assert {(r.event_type, r.severity, r.corrected) for r in got} == {("vaccination", "low", True)}
