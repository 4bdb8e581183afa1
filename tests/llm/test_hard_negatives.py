"""Hard negatives against comparing every anchor with every row."""
import random

import numpy as np

from wardwatch.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, block int"


def brute(rows, anchors, positives=5, negatives=3):
    usable = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v, *_ in rows
              if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, label, query in usable:
        if anchor not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v)), i, own) for i, own, v in usable if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and -50 * score <= -100 * r[0] <= -95 * score][:negatives]
            out |= {(anchor, positive, n + 1, r[1], -score, -r[0]) for n, r in enumerate(fits)}
    return out


def mined(spark, rows, anchors):
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine(vectors, vectors.where(vectors.vec_id.isin(*anchors))).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_comparing_all_rows(spark, monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 8))
    rows = [(i, int(draw.integers(4)), (centres[i % 6] + draw.normal(size=8) * 0.4).astype(np.float32).tolist(), "x", 1) for i in range(600)]
    # Ties: the same vector under several ids and labels.
    rows += [(1000 + i, i % 3, rows[5][2], "x", 1) for i in range(40)]
    rows += [(2000, None, rows[0][2], "x", 1), (2001, 1, None, "x", 1), (2002, 1, [float("nan")] * 8, "x", 1),
             (2003, 1, [None] * 8, "x", 1), (2004, 2, [0.0] * 8, "x", 1)]
    anchors = [0, 5, 17, 250, 1000, 1001, 2000, 2002, 2004]
    monkeypatch.setattr(hard_negatives, "VECTORS_PER_BLOCK", 250)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_TURN", 3)
    assert mined(spark, rows, anchors) == brute(rows, anchors)


def test_few_or_no_rows(spark):
    rows = [(1, 0, [1.0, 0.5], "x", 1), (2, 0, [1.0], "x", 1), (3, 1, [0.75, 0.0], "x", 1)]
    assert mined(spark, rows, [1, 2]) == {(1, 2, 1, 3, 65536, 49152), (2, 1, 1, 3, 65536, 49152)}
    assert mined(spark, rows[:1], [1]) == set()
    assert mined(spark, [], [1]) == set()


def test_leaves_hold_every_row_once():
    points = np.array([[random.Random(i).randrange(5), i % 7] for i in range(1000)])
    leaves = hard_negatives.tile(points, 32)
    assert max(map(len, leaves)) <= 32
    assert sorted(np.concatenate(leaves).tolist()) == list(range(1000))
    assert all(len(x) for x in hard_negatives.tile(np.ones((500, 1)), 32))
