"""As-of lookup of the run before an event, and run windows, on small hand-built runs."""
import datetime as dt

from wardwatch.operators import scoring


def test_prior_run_edges(spark):
    # Made-up run log: a crash (no finish), two runs starting together, a long gap.
    t0 = dt.datetime(2025, 3, 3, 0, 0, 0)
    runs = spark.createDataFrame([
        (1, t0, t0 + dt.timedelta(minutes=2)),
        (2, t0 + dt.timedelta(minutes=12), None),
        (3, t0 + dt.timedelta(minutes=15), t0 + dt.timedelta(minutes=16)),
        (4, t0 + dt.timedelta(minutes=15), t0 + dt.timedelta(minutes=17)),
        (5, t0 + dt.timedelta(hours=5), t0 + dt.timedelta(hours=5, minutes=1)),
    ], "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz")
    times = [t0 - dt.timedelta(seconds=1), t0, t0 + dt.timedelta(microseconds=1),
             t0 + dt.timedelta(minutes=13), t0 + dt.timedelta(minutes=15),
             t0 + dt.timedelta(minutes=15, seconds=1), t0 + dt.timedelta(hours=3),
             t0 + dt.timedelta(hours=5), t0 + dt.timedelta(days=2)]
    events = spark.createDataFrame(list(enumerate(times)), "id bigint, event_time timestamp_ntz")
    got = {r["id"]: r["prior_run_id"] for r in scoring.prior_runs(events, runs).collect()}
    completed = [(1, t0), (3, t0 + dt.timedelta(minutes=15)), (4, t0 + dt.timedelta(minutes=15)),
                 (5, t0 + dt.timedelta(hours=5))]
    want = {i: max([r for r, s in completed if s < t], default=None) for i, t in enumerate(times)}
    assert got == want


def test_window_counts_include_both_ends(spark):
    t0 = dt.datetime(2025, 3, 3, 1, 0, 0)
    runs = spark.createDataFrame([(1, t0, t0)], "run_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz")
    events = spark.createDataFrame(
        [(1, t0 - dt.timedelta(minutes=10)), (2, t0), (3, t0 + dt.timedelta(microseconds=1)),
         (4, t0 - dt.timedelta(minutes=10, microseconds=1)), (5, None)],
        "id bigint, event_time timestamp_ntz")
    row = scoring.scoring_window_counts(events, runs).first()
    assert row["events"] == 2 and not row["empty"] and row["completed"]
    assert {r["id"] for r in scoring.first_scoring_run(events, runs).collect()} == {1, 2}
