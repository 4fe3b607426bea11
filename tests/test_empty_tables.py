"""Tests for empty input: fixed-size reports keep their rows and all other queries return no rows."""

import pytest

from roadpulse.plans import cases, detection, emergency, live, motion, tracks, unit_logs
from tests.builders import write_tables

EMPTY_INPUT_ROW_COUNTS = {
    detection.detector_threshold_sweep: 12,
    detection.detector_roc_auc: 3,
    cases.confusion_matrix: 3,
    cases.severity_roc_auc: 4,
    cases.class_report: 0,
    cases.classification_metrics: 0,
    cases.severity_missing_ranking: 0,
    motion.motion_windows: 0,
    tracks.frozen_crash_track: 0,
    emergency.response_daily_report: 0,
    live.session_reset_stream: 0,
    live.live_traffic_alert_stream: 0,
    live.corridor_release_stream: 0,
    unit_logs.unit_log_readback: 0,
    unit_logs.unit_log_audit_job: 0,
}


@pytest.mark.parametrize(
    "query", EMPTY_INPUT_ROW_COUNTS, ids=lambda query: query.__name__
)
def test_query_returns_expected_row_count_on_empty_tables(spark, tmp_path, query):
    assert (
        query(spark, write_tables(tmp_path)).toArrow().num_rows
        == EMPTY_INPUT_ROW_COUNTS[query]
    )
