"""Report, scoring-window and prediction queries agree with SQL statements of their results."""
import pytest

from compare import assert_same
from wardwatch.plans import quality, reports, scoring

CASES = [
    (reports.location_counts, reports.LOCATION_COUNTS_SQL),
    (reports.severity_by_location, reports.SEVERITY_BY_LOCATION_SQL),
    (reports.type_counts, reports.TYPE_COUNTS_SQL),
    (reports.type_share, reports.TYPE_SHARE_SQL),
    (reports.type_severity_counts, reports.TYPE_SEVERITY_COUNTS_SQL),
    (reports.event_total, reports.EVENT_TOTAL_SQL),
    (reports.most_recent_event, reports.MOST_RECENT_EVENT_SQL),
    (reports.newest_events, reports.NEWEST_EVENTS_SQL),
    (reports.latest_per_location, reports.LATEST_PER_LOCATION_SQL),
    (reports.latest_row_per_location, reports.LATEST_ROW_PER_LOCATION_SQL),
    (reports.heat_points, reports.HEAT_POINTS_SQL),
    (reports.map_markers, reports.MAP_MARKERS_SQL),
    (reports.unmapped_locations, reports.UNMAPPED_LOCATIONS_SQL),
    (reports.located_severity_counts, reports.LOCATED_SEVERITY_COUNTS_SQL),
    (reports.calendar_features, reports.CALENDAR_FEATURES_SQL),
    (reports.lookback_events, reports.LOOKBACK_EVENTS_SQL),
    (reports.daily_severity_counts, reports.DAILY_SEVERITY_COUNTS_SQL),
    (reports.location_surges, reports.LOCATION_SURGES_SQL),
    (scoring.scoring_window_counts, scoring.SCORING_WINDOW_COUNTS_SQL),
    (scoring.scoring_gaps, scoring.SCORING_GAPS_SQL),
    (scoring.replay_scoring_runs, scoring.REPLAY_SCORING_RUNS_SQL),
    (scoring.newest_predictions, scoring.NEWEST_PREDICTIONS_SQL),
    (scoring.unscored_events, scoring.UNSCORED_EVENTS_SQL),
    (scoring.anomaly_rate_by_location, scoring.ANOMALY_RATE_BY_LOCATION_SQL),
    (scoring.anomaly_rate_by_type, scoring.ANOMALY_RATE_BY_TYPE_SQL),
    (scoring.recent_flagged_events, scoring.RECENT_FLAGGED_EVENTS_SQL),
    (quality.duplicate_stored_events, quality.DUPLICATE_STORED_EVENTS_SQL),
    (quality.write_events_by_date, quality.EVENTS_BY_DATE_SQL),
    (quality.late_stored_events, quality.LATE_STORED_EVENTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same(query(spark, odd), sql, odd)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql_at_small_scale(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sql, sf001)
