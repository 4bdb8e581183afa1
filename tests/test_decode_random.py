"""Decoding agrees with the plain-Python rules on generated values, valid and damaged."""
import json
import random

import brute_force as B
from wardwatch import schemas
from wardwatch.operators import ingest


def _value(rng, depth=0):
    kind = rng.randrange(9 if depth < 3 else 6)
    if kind == 0:
        return None
    if kind == 1:
        return rng.choice([True, False])
    if kind == 2:
        return rng.choice([0, -1, 3, 42, 10**12, -7])
    if kind == 3:
        return rng.choice([1.5, -0.25, 100.0, 3.0e-3])
    if kind in (4, 5):
        return rng.choice(["low", "high", "vaccination", "", " padded ", "Ünïcode ✓", "tab\\there", 'q"uote'])
    if kind == 6:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    keys = ["EventType", "Severity", "Details", "Location", "Timestamp", "eventtype", "Meta"]
    return {k: _value(rng, depth + 1) for k in rng.sample(keys, rng.randrange(1, 5))}


def _damage(rng, text):
    choice = rng.randrange(8)
    if choice == 0:
        return text[: max(0, len(text) - rng.randrange(1, 4))]   # truncated
    if choice == 1:
        return text + rng.choice([" x", "]", "}", ",", " {}", "\\n\\t "])   # trailing text
    if choice == 2:
        return "  " + text + "\\n"                                  # outer white space
    if choice == 3:
        return text.replace('"', "'")                              # single quotes
    return text


def test_generated_values(spark):
    # Made-up message values: random JSON documents, some deliberately damaged.
    rng = random.Random(11)
    values = []
    for _ in range(400):
        doc = _value(rng) if rng.random() < 0.4 else {"EventType": _value(rng), "Severity": _value(rng)}
        if rng.random() < 0.3:
            doc = [doc, _value(rng), {"EventType": "low"}]
        text = json.dumps(doc, ensure_ascii=rng.random() < 0.5)
        values.append(_damage(rng, text).encode("utf-8"))
    rows = [(0, i, None, v) for i, v in enumerate(values)]
    msgs = spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
    got = {r["offset"]: (r["shape"], r["events"]) for r in ingest.decode_messages(msgs).collect()}
    want = {i: (lambda s_e: (s_e[0], len(s_e[1])))(B.decode(v)) for i, v in enumerate(values)}
    assert got == want
    fields = {(r["source_offset"], r["source_position"]): (r["event_type"], r["severity"], r["invalid_fields"])
              for r in ingest.fields_from_messages(msgs).collect()}
    expected = {}
    for i, v in enumerate(values):
        for pos, event in enumerate(B.decode(v)[1]):
            et, bad_t = B.field_text(event, "EventType")
            sv, bad_s = B.field_text(event, "Severity")
            others = sum(B.field_text(event, k)[1] for k in ("Details", "Location"))
            expected[(i, pos)] = (et, sv, bad_t + bad_s + others)
    assert fields == expected


def test_repeated_keys_decode_in_any_session(spark):
    plain = spark.newSession()
    plain.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    rows = plain.createDataFrame([(0, 0, None, bytearray(b'{"EventType": "low", "EventType": "high"}'))], schemas.MESSAGE_SCHEMA)
    assert ingest.fields_from_messages(rows).first()["event_type"] == "high"
