"""Ingest operators agree with a record-by-record statement of the rules."""
import json
from collections import Counter

import duckdb
import pytest

import brute_force as B
from wardwatch import schemas
from wardwatch.operators import ingest
from wardwatch.plans import ingest as plans


def _records(folder):
    rows = duckdb.sql(f"SELECT \"partition\", \"offset\", value FROM '{folder}/event_messages.parquet'").fetchall()
    return B.distinct_records(rows)


def _events(folder):
    out = {}
    for (p, o), v in _records(folder).items():
        for pos, e in enumerate(B.decode(v)[1]):
            out[(p, o, pos)] = e
    return out


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, odd, sf0001):
    return {"odd": odd, "sf0.001": sf0001}[request.param]


def test_decode_shapes(spark, folder):
    got = {(r["partition"], r["offset"]): (r["shape"], r["events"])
           for r in plans.decode_messages(spark, folder).collect()}
    want = {k: (lambda s_e: (s_e[0], len(s_e[1])))(B.decode(v)) for k, v in _records(folder).items()}
    assert got == want


def test_flattened_events_parse_to_the_same_objects(spark, folder):
    got = {(r[0], r[1], r[2]): json.loads(r[3]) for r in plans.flatten_message_events(spark, folder).collect()}
    assert got == _events(folder)


def test_fields_and_invalid_counts(spark, folder):
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in plans.extract_event_fields(spark, folder).collect()}
    want = {}
    for k, e in _events(folder).items():
        vals = [B.field_text(e, key) for key, _ in schemas.WIRE_FIELDS]
        want[k] = tuple(v for v, _ in vals) + (sum(bad for _, bad in vals),)
    assert got == want


def test_routing(spark, folder):
    by_type = {(r[0], r[1], r[2]): r[3] for r in plans.route_by_event_type(spark, folder).collect()}
    by_sev = {(r[0], r[1], r[2]): r[3] for r in plans.route_by_severity(spark, folder).collect()}
    copies = Counter((r["source_partition"], r["source_offset"], r["source_position"], r["copy"], r["topic"])
                     for r in plans.routed_copies(spark, folder).collect())
    want_type, want_sev, want_copies = {}, {}, Counter()
    for k, e in _events(folder).items():
        t, s = B.routes(e)
        if t:
            want_type[k] = t
            want_copies[k + (0, t)] += 1
        if s:
            want_sev[k] = s
            want_copies[k + (1, s)] += 1
    assert by_type == want_type and by_sev == want_sev and copies == want_copies
    counts = {r["topic"]: r["copies"] for r in plans.routed_topic_counts(spark, folder).collect()}
    assert counts == dict(Counter(k[4] for k in want_copies.elements()))


def test_copies_carry_the_original_event(spark, folder):
    events = _events(folder)
    for r in plans.routed_copies(spark, folder).collect():
        assert json.loads(r["value"]) == events[(r[0], r[1], r[2])]


def test_rejects_and_counts(spark, folder):
    got = {(r[0], r[1], r[2]): (r["reason"], json.loads(r["event"]))
           for r in plans.rejected_events(spark, folder).collect()}
    want = {}
    for k, e in _events(folder).items():
        reason, _ = B.check(e)
        if reason:
            want[k] = (reason, e)
    assert got == want
    counts = {r["reason"]: r["events"] for r in plans.reject_reason_counts(spark, folder).collect()}
    assert counts == dict(Counter(r for r, _ in want.values()))


def test_ids_are_dense_and_in_source_order(spark, folder):
    rows = plans.assign_event_ids(spark, folder, start_id=41).collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    assert [r["id"] for r in ordered] == list(range(42, 42 + len(rows)))
    accepted = [k for k, e in _events(folder).items() if B.check(e)[0] is None]
    assert sorted((r[0], r[1], r[2]) for r in rows) == sorted(accepted)


def test_ids_do_not_depend_on_partitioning(spark, folder):
    from wardwatch.sources import tables
    fields = ingest.fields_from_messages(tables.read_messages(spark, folder))
    ok = ingest.once(ingest.accepted(ingest.check_constraints(fields)).select(*ingest.SOURCE_KEY))
    a = {tuple(r[:3]): r["id"] for r in ingest.assign_ids(ok.repartition(7), 0, bucket_offsets=16).collect()}
    b = {tuple(r[:3]): r["id"] for r in ingest.assign_ids(ok.coalesce(1), 0).collect()}
    assert a == b


def test_payload_keys(spark, folder):
    got = {r["key"]: r["events"] for r in plans.payload_key_counts(spark, folder).collect()}
    want = Counter(k for e in _events(folder).values() for k in e)
    assert got == dict(want)


def test_payload_time_lag(spark, folder):
    import datetime
    import re
    times = dict(((p, o), t) for p, o, t in duckdb.sql(
        f"SELECT \"partition\", \"offset\", message_time FROM '{folder}/event_messages.parquet'").fetchall())
    want = {}
    for k, e in _events(folder).items():
        ts = e.get("Timestamp")
        if isinstance(ts, str) and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts, re.ASCII):
            try:
                t = datetime.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                continue
            want[k] = (t, (times[k[:2]] - t).total_seconds())
    got = {(r[0], r[1], r[2]): (r["payload_time"], r["lag_seconds"]) for r in plans.payload_time_lag(spark, folder).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6


def test_hand_made_messages(spark):
    # Made-up message values covering each decoding and storage rule.
    v = '{"EventType":"vaccination","Severity":"low"}'
    e = '{"EventType":"emergency_incident","Severity":"high"}'
    values = [
        '{"EventType":"vaccination","Severity":"low","Timestamp":"2020-01-01 00:00:00","Extra":1}',
        f"[{v},{e}]", "[]", "42", "{bad", None, f"[{v},7,{e}]", f"[{v},null,{e}]", f"[[{v}]]",
        '{"EventType":"checkup","Severity":"unknown"}', '{"EventType":"vaccination"}',
        '{"EventType":"high","Severity":"high"}', '{"EventType":"Vaccination","Severity":"LOW"}',
        '{"eventtype":"vaccination","Severity":"low"}',
        '{"EventType":"' + "x" * 51 + '","Severity":"low"}',
        '{"EventType":"' + "x" * 50 + '   ","Severity":"low"}',
        '{"EventType":"vaccination","Severity":3}',
        '{"EventType":"vaccination","Severity":"low","Details":{"a":1}}',
        '{"EventType":["x"],"Severity":"low"}', b'{"\xff"}', '{"a":1} trailing', "{'a':1}", "NaN",
        '  {"EventType":"vaccination","Severity":"low"}\n', '{"a":1}]', '{"EventType":"","Severity":""}',
    ]
    raw = [(0, i, None, (x.encode() if isinstance(x, str) else x)) for i, x in enumerate(values)]
    msgs = spark.createDataFrame(raw, schemas.MESSAGE_SCHEMA)
    decoded = {r["offset"]: (r["shape"], r["events"]) for r in ingest.decode_messages(msgs).collect()}
    want = {i: (lambda s_e: (s_e[0], len(s_e[1])))(B.decode(x)) for i, _, _, x in [(r[1], 0, 0, r[3]) for r in raw]}
    assert decoded == want
    assert decoded[1] == ("array", 2) and decoded[6] == ("array", 1) and decoded[8] == ("array", 0)
    assert decoded[20][0] == "malformed" and decoded[19][0] == "bad_utf8" and decoded[23][0] == "object"
    fields = ingest.fields_from_messages(msgs)
    checked = {(r["source_offset"], r["source_position"]): (r["reason"], r["event_type"])
               for r in ingest.check_constraints(fields).collect()}
    assert checked[(10, 0)][0] == "missing_severity"
    assert checked[(14, 0)][0] == "event_type_too_long"
    assert checked[(15, 0)] == (None, "x" * 50)
    assert checked[(16, 0)][0] is None
    assert checked[(17, 0)][0] == "invalid_field"
    assert checked[(25, 0)] == (None, "")
    topics = sorted((r["source_offset"], r["topic"]) for r in ingest.route_copies(fields).collect())
    assert (11, "high") in topics and topics.count((11, "high")) == 2
    assert not any(o in (12, 18) for o, _ in topics)
    assert (13, "low") in topics and (16, "vaccination") in topics


def test_written_topics_and_quarantine_hold_every_row(spark, odd):
    import os
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = plans.route_event_topics(spark, odd, f"{root}/routed")
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, plans.routed_copies(spark, odd).collect()))
    folders = {p.split("=")[1] for p in os.listdir(f"{root}/routed") if p.startswith("topic=")}
    assert folders <= set(B.TOPICS)
    quarantined = plans.constraint_rejects(spark, odd, f"{root}/rejected")
    cols = quarantined.columns
    assert Counter(map(tuple, quarantined.collect())) == \
        Counter(map(tuple, plans.rejected_events(spark, odd).select(*cols).collect()))


def test_sent_and_stored_counts_are_compared_by_field(spark):
    schema = "event_type string, severity string, details string, location string"
    a, b, c, d = ("flu", "low", None, "Paris"), ("flu", "low", "", "Paris"), ("flu", "Low", "", "Paris"), (None,) * 4
    sent, stored = spark.createDataFrame([a, a, b, d, d, d], schema), spark.createDataFrame([a, a, c, c, d], schema)
    found = {tuple(r) for r in ingest.unequal_counts(sent, stored).collect()}
    assert found == {(*b, 1, 0, 1), (*c, 0, 2, -2), (*d, 3, 1, 2)}
