"""Physical plans: pushed filters, pruned columns, broadcast joins, top-k without a sort, no Python."""
from wardwatch.operators import predictions, storage
from wardwatch.operators import reports as report_operators
from wardwatch.plans import ingest, model, reports, scoring
from wardwatch.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_filter_reaches_the_scan(spark, sf001):
    plan = _plan(reports.lookback_events(spark, sf001))
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time," in plan


def test_counts_read_only_their_columns(spark, sf001):
    plan = _plan(reports.location_counts(spark, sf001))
    assert "ReadSchema: struct<location:string>" in plan


def test_city_joins_broadcast_the_small_side(spark, sf001):
    for df in (reports.heat_points(spark, sf001), reports.map_markers(spark, sf001),
               scoring.scoring_window_counts(spark, sf001)):
        assert "BroadcastHashJoin" in _plan(df)


def test_most_recent_is_a_top_one_not_a_sort(spark, sf001):
    plan = _plan(reports.most_recent_event(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "Sort [" not in plan


def test_no_python_in_the_row_path(spark, sf001):
    for df in (ingest.routed_copies(spark, sf001), ingest.rejected_events(spark, sf001),
               reports.latest_per_location(spark, sf001), model.feature_vectors(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_decoding_runs_in_generated_code(spark, sf001):
    df = ingest.decode_messages(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WholeStageCodegen" in df._sc._jvm.org.apache.spark.sql.execution.debug.package \
        .codegenString(df._jdf.queryExecution().executedPlan()) or "*(" in text


def test_no_nested_loop_or_cartesian_joins(spark, sf001):
    from wardwatch.plans import quality
    for df in (scoring.scoring_window_counts(spark, sf001), scoring.scoring_gaps(spark, sf001),
               scoring.replay_scoring_runs(spark, sf001), quality.duplicate_stored_events(spark, sf001),
               quality.late_stored_events(spark, sf001), reports.unmapped_locations(spark, sf001),
               scoring.unscored_events(spark, sf001), model.unseen_category_values(spark, sf001)):
        plan = _plan(df)
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_latest_values_sort_contenders_only(spark, sf001):
    events = tables.read_events(spark, sf001)
    times = report_operators.newest_times(events, "severity", "details")
    for df in (times, report_operators.report_cube(events)):
        assert "HashAggregate" in _plan(df) and "Sort" not in _plan(df)
    rows = report_operators.contenders(events, times, "severity", "details")
    plan = _plan(rows)
    assert "BroadcastHashJoin" in plan and "Sort" not in plan
    assert rows.count() < events.count() / 10


def test_message_text_is_not_shuffled_to_drop_copies(spark, sf001):
    records = tables.read_messages_once(spark, sf001)
    plan = _plan(records)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert records.count() == records.select("partition", "offset").distinct().count()
    assert "Exchange hashpartitioning" not in _plan(ingest.flatten_message_events(spark, sf001))


def test_tables_bucketed_by_id_join_without_a_shuffle(spark, sf001):
    events, scored = tables.read_events(spark, sf001), tables.read_predictions(spark, sf001)
    stored = [storage.save_by_id(df, name, 4) for df, name in ((events, "events_by_id"), (scored, "predictions_by_id"))]
    # Small tables would be broadcast; the hint asks for the join that large ones get.
    found = predictions.unscored(stored[0], stored[1].hint("merge"))
    assert "SortMergeJoin" in _plan(found) and "Exchange" not in _plan(found)
    assert found.count() == scoring.unscored_events(spark, sf001).count()


def test_key_counts_move_no_row_for_each_event(spark, sf001):
    assert "source_offset" not in _plan(ingest.payload_key_counts(spark, sf001)).replace("AS source_offset", "")
