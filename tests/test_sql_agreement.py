"""Every query expressible in plain SQL matches its reference SQL implementation."""

import pytest

from roadpulse.plans import (
    cases,
    cases_sql,
    detection,
    detection_sql,
    emergency,
    emergency_sql,
    impacts,
    impacts_sql,
    live,
    live_sql,
    motion,
    motion_sql,
    tracks,
    tracks_sql,
    unit_logs,
    unit_logs_sql,
)
from tests.compare import assert_same_rows, physical_plan, run_sql

pytestmark = pytest.mark.slow

SQL_BY_QUERY = {
    detection.crash_detection: detection_sql.CRASH_DETECTION,
    detection.crash_trigger_reasons: detection_sql.CRASH_TRIGGER_REASONS,
    detection.abnormal_readings: detection_sql.ABNORMAL_READINGS,
    detection.detector_window_features: detection_sql.DETECTOR_WINDOW_FEATURES,
    detection.first_crashes: detection_sql.FIRST_CRASHES,
    detection.crash_window_summary: detection_sql.CRASH_WINDOW_SUMMARY,
    detection.impact_duration_sensitivity: detection_sql.IMPACT_DURATION_SENSITIVITY,
    detection.live_archive_agreement: detection_sql.LIVE_ARCHIVE_AGREEMENT,
    detection.abnormal_episodes: detection_sql.ABNORMAL_EPISODES,
    detection.trip_summary: detection_sql.TRIP_SUMMARY,
    detection.status_snapshots: detection_sql.STATUS_SNAPSHOTS,
    detection.gap_reset_sessions: detection_sql.GAP_RESET_SESSIONS,
    detection.telemetry_quality_audit: detection_sql.TELEMETRY_QUALITY_AUDIT,
    detection.detector_threshold_sweep: detection_sql.DETECTOR_THRESHOLD_SWEEP,
    detection.detection_latency: detection_sql.DETECTION_LATENCY,
    detection.detector_roc_auc: detection_sql.DETECTOR_ROC_AUC,
    motion.motion_windows: motion_sql.MOTION_WINDOWS,
    motion.motion_clean_rows: motion_sql.MOTION_CLEAN_ROWS,
    motion.motion_cleaning_audit: motion_sql.MOTION_CLEANING_AUDIT,
    motion.behaviour_class_distribution: motion_sql.BEHAVIOUR_CLASS_DISTRIBUTION,
    motion.driving_style_profiles: motion_sql.DRIVING_STYLE_PROFILES,
    motion.live_window_features: motion_sql.LIVE_WINDOW_FEATURES,
    motion.jerk_definition_skew: motion_sql.JERK_DEFINITION_SKEW,
    cases.severity_table_job: cases_sql.SEVERITY_ROWS,
    cases.case_table_catalogue: cases_sql.CASE_TABLE_CATALOGUE,
    cases.case_value_profile: cases_sql.CASE_VALUE_PROFILE,
    cases.case_first_records: cases_sql.CASE_FIRST_RECORDS,
    cases.case_join_audit: cases_sql.CASE_JOIN_AUDIT,
    cases.severity_distribution: cases_sql.SEVERITY_DISTRIBUTION,
    cases.severity_missing_ranking: cases_sql.SEVERITY_MISSING_RANKING,
    cases.severity_feature_pruning: cases_sql.SEVERITY_FEATURE_PRUNING,
    cases.numeric_imputation: cases_sql.NUMERIC_IMPUTATION,
    cases.categorical_encoding: cases_sql.CATEGORICAL_ENCODING,
    cases.confusion_matrix: cases_sql.CONFUSION_MATRIX,
    cases.class_report: cases_sql.CLASS_REPORT,
    cases.classification_metrics: cases_sql.CLASSIFICATION_METRICS,
    cases.severity_roc_auc: cases_sql.SEVERITY_ROC_AUC,
    impacts.impact_delta_v: impacts_sql.IMPACT_DELTA_V,
    tracks.reading_positions: tracks_sql.READING_POSITIONS,
    tracks.frozen_crash_track: tracks_sql.FROZEN_CRASH_TRACK,
    tracks.dead_reckoning_track: tracks_sql.DEAD_RECKONING_TRACK,
    tracks.track_legs: tracks_sql.TRACK_LEGS,
    tracks.vehicle_position_forecast: tracks_sql.VEHICLE_POSITION_FORECAST,
    emergency.triage_decisions: emergency_sql.TRIAGE_DECISIONS,
    emergency.nearest_ambulance: emergency_sql.NEAREST_AMBULANCE,
    emergency.ambulance_dispatch: emergency_sql.AMBULANCE_DISPATCH,
    emergency.dispatch_with_release: emergency_sql.DISPATCH_WITH_RELEASE,
    emergency.ambulance_workload: emergency_sql.AMBULANCE_WORKLOAD,
    emergency.ambulance_progress: emergency_sql.AMBULANCE_PROGRESS,
    emergency.response_daily_report: emergency_sql.RESPONSE_DAILY_REPORT,
    emergency.approaching_alerts: emergency_sql.APPROACHING_ALERTS,
    emergency.accident_ahead_alerts: emergency_sql.ACCIDENT_AHEAD_ALERTS,
    emergency.alert_message_log: emergency_sql.ALERT_MESSAGE_LOG,
    emergency.alert_totals: emergency_sql.ALERT_TOTALS,
    emergency.vehicle_alert_state: emergency_sql.VEHICLE_ALERT_STATE,
    emergency.warning_zone_status: emergency_sql.WARNING_ZONE_STATUS,
    emergency.fleet_record_export: emergency_sql.FLEET_RECORDS,
    emergency.signal_route_distance: emergency_sql.SIGNAL_ROUTE_DISTANCE,
    emergency.corridor_emergency_periods: emergency_sql.CORRIDOR_EMERGENCY_PERIODS,
    emergency.signal_states: emergency_sql.SIGNAL_STATES,
    live.crash_detection_stream: live_sql.LIVE_CRASH_DETECTION,
    live.session_reset_stream: live_sql.LIVE_SESSIONS,
    live.telemetry_archive_merge: live_sql.ARCHIVE_SUMMARY,
    live.device_message_ingest: live_sql.MESSAGE_OUTCOMES,
    live.device_crash_stream: live_sql.DEVICE_CRASH_ALERTS,
    live.vehicle_location_upsert: live_sql.UPDATED_REGISTER,
    live.fleet_dispatch_stream: live_sql.DISPATCHED_FLEET,
    live.repeat_broadcast_stream: live_sql.REPEAT_BROADCASTS,
    live.live_traffic_alert_stream: live_sql.TRAFFIC_ALERTS,
    live.corridor_release_stream: live_sql.SIGNAL_SWITCHES,
    unit_logs.unit_log_readback: unit_logs_sql.LOGGED_READINGS,
    unit_logs.unit_log_audit_job: unit_logs_sql.RUN_AUDIT,
}
parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, data_dir, query):
    assert_same_rows(
        query(spark, data_dir), run_sql(data_dir, SQL_BY_QUERY[query]), tolerance=1e-6
    )


@parametrize_queries
def test_matches_sql_on_dirty_data_with_chunked_hot_keys(
    spark, rough_dir, small_pieces, configure, query
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    result_df = query(spark, rough_dir)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        physical_plan(result_df).split()
    )
    assert_same_rows(result_df, run_sql(rough_dir, SQL_BY_QUERY[query]), tolerance=1e-6)
