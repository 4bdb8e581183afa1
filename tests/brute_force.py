"""Plain-Python statements of the ingest rules, used to check the Spark jobs.

These run on the driver over small test inputs only; they restate the rules
record by record so the distributed versions can be compared with them.
"""
from __future__ import annotations

import json

TOPICS = ("hospital_admission", "emergency_incident", "vaccination", "low", "medium", "high")
FIELDS = (("EventType", "event_type"), ("Severity", "severity"), ("Details", "details"), ("Location", "location"))


def _no_constant(text):
    raise ValueError(f"not standard JSON: {text}")


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def decode(value: bytes | None):
    """(shape, events) of one record value."""
    if value is None:
        return "null_value", []
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", []
    try:
        doc = json.loads(text, parse_constant=_no_constant, object_pairs_hook=_no_duplicates)
    except ValueError:
        return "malformed", []
    if isinstance(doc, dict):
        return "object", [doc]
    if isinstance(doc, list):
        if not doc:
            return "empty_array", []
        events = []
        for item in doc:
            if not isinstance(item, dict):
                break
            events.append(item)
        return "array", events
    return "scalar", []


def field_text(event: dict, key: str):
    """(text, invalid) of one field."""
    if key not in event or event[key] is None:
        return None, False
    value = event[key]
    if isinstance(value, (dict, list)):
        return None, True
    if isinstance(value, str):
        return value, False
    return json.dumps(value), False


def check(event: dict):
    """(reason or None, stored fields)."""
    texts, invalid = {}, 0
    for key, name in FIELDS:
        texts[name], bad = field_text(event, key)
        invalid += bad
    limits = {"event_type": 50, "severity": 20, "location": 100}
    if invalid:
        return "invalid_field", texts
    if texts["event_type"] is None:
        return "missing_event_type", texts
    if texts["severity"] is None:
        return "missing_severity", texts
    for name, reason in (("event_type", "event_type_too_long"), ("severity", "severity_too_long"),
                         ("location", "location_too_long")):
        if texts[name] is not None and len(texts[name].rstrip(" ")) > limits[name]:
            return reason, texts
    for name, limit in limits.items():
        if texts[name] is not None and len(texts[name]) > limit:
            texts[name] = texts[name][:limit]
    return None, texts


def routes(event: dict):
    """Topics of the type copy and the severity copy (None when not routed)."""
    et, sv = event.get("EventType"), event.get("Severity")
    if isinstance(et, (dict, list)) or isinstance(sv, (dict, list)):
        return None, None
    return (et if isinstance(et, str) and et in TOPICS else None,
            sv if isinstance(sv, str) and sv in TOPICS else None)


def distinct_records(rows):
    """rows of (partition, offset, value): one per (partition, offset)."""
    seen = {}
    for p, o, v in rows:
        seen.setdefault((p, o), v)
    return seen
