"""The detector's rules: each event meets just one, and it predicts what the model does."""
import pytest
from pyspark.sql import functions as F

from wardwatch.functions.calendar import with_calendar
from wardwatch.operators import anomaly
from wardwatch.plans import model
from wardwatch.sources import tables

LISTS = {"event_type": "event_types", "location": "locations", "severity": "severities", "details": "details"}


def meets(rule, event, known):
    for column, name in LISTS.items():
        value = event[column] if event[column] in known[column] else None
        if rule[name] is not None and value not in rule[name]:
            return False
    return all((rule[f"{part}_from"] is None or event[part] >= rule[f"{part}_from"])
               and (rule[f"{part}_to"] is None or event[part] <= rule[f"{part}_to"]) for part in ("year", "month", "day", "hour"))


@pytest.mark.parametrize("where", ["odd", "sf0001"])
def test_rules_say_what_the_model_does(spark, request, tmp_path, where):
    folder = request.getfixturevalue(where)
    path = model.trained_model_path(spark, folder)
    rules = model.explain_anomaly_model(spark, folder, path, str(tmp_path)).collect()
    usable = model.load_training_rows(spark, folder).where("usable")
    known = {c: {r[0] for r in usable.select(c).distinct().collect()} - {None} for c in LISTS}
    events = with_calendar(tables.read_events(spark, folder).where("event_time is not null"))
    scored = events.join(anomaly.score_events(model.load_model(path), events), "id")
    counted, flagged = dict.fromkeys((r.rule for r in rules), 0), set()
    keys = [*LISTS, "year", "month", "day", "hour", "is_anomaly"]
    for event in scored.groupBy(*keys).agg(F.collect_list("id").alias("ids")).collect():
        met = [r for r in rules if meets(r, event, known)]
        assert len(met) == 1 and met[0].is_anomaly == event.is_anomaly
        counted[met[0].rule] += len(event.ids)
        if event.is_anomaly:
            flagged |= {(i, met[0].rule) for i in event.ids}
    assert counted == {r.rule: r.events for r in rules}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/flagged_events").collect()} == flagged
