"""Duplicate detection: the window path and the sweep for bursts agree with a direct search."""
import datetime
import random

import pytest

from wardwatch import schemas
from wardwatch.operators import quality


def _direct(rows):
    out = {}
    for r in rows:
        if r[5] is None:
            continue
        best = None
        for o in rows:
            if (o[0] < r[0] and o[5] is not None and o[1:5] == r[1:5]
                    and r[5] - datetime.timedelta(seconds=1) <= o[5] <= r[5]):
                best = o[0] if best is None else max(best, o[0])
        if best is not None:
            out[r[0]] = best
    return out


@pytest.mark.parametrize("small_group", [64, 3])
def test_bursts_and_late_rows(spark, small_group):
    # Made-up events: a burst of identical events within a few seconds, ids
    # shuffled against time (late rows), equal times, a null key and null times.
    rng = random.Random(7)
    base = datetime.datetime(2025, 3, 3, 12, 0, 0)
    rows = []
    ids = list(range(1, 401))
    rng.shuffle(ids)
    for i, id_ in enumerate(ids):
        key = ("checkup", "low", None if i % 5 == 0 else "same note", "Harbour") if i % 7 else \
              ("vaccination", "high", "other", None)
        t = base + datetime.timedelta(microseconds=rng.randrange(0, 3_000_000))
        if i % 50 == 0:
            t = None
        if i % 11 == 0 and i:
            t = rows[-1][5]
        rows.append((id_, *key, t))
    df = spark.createDataFrame(rows, schemas.EVENT_SCHEMA.simpleString().replace("struct<", "").rstrip(">")
                               .replace(":", " "))
    got = {r["id"]: r["original_id"] for r in quality.duplicate_events(df, small_group=small_group).collect()}
    assert got == _direct(rows)


def test_late_rows_with_small_id_blocks(spark, odd):
    from compare import assert_same
    from wardwatch.plans.quality import LATE_STORED_EVENTS_SQL
    from wardwatch.sources import tables
    assert_same(quality.late_events(tables.read_events(spark, odd), block=7), LATE_STORED_EVENTS_SQL, odd)
