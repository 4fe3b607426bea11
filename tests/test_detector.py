"""Tests for the batch crash detector."""

import pytest

from roadpulse.functions.crash_rules import DetectorSettings
from roadpulse.operators import detector, trips
from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from roadpulse.plans import detection, detection_sql
from roadpulse.sources.schemas import TELEMETRY_SCHEMA
from tests import brute_force
from tests.builders import (
    NAN,
    at,
    calm_motion,
    make_noisy_telemetry,
    frame,
    impact_motion,
    make_trip,
)
from tests.compare import (
    assert_has_rank,
    assert_same_rows,
    column_values,
    physical_plan,
    collect_records,
    run_sql,
)

SHORT_WINDOW = DetectorSettings(
    window=4, acc_limit=6, min_run=7, min_impact=2, max_impact=3, min_confidence=0.5
)
LONG_WINDOW = DetectorSettings(window=70, max_impact=40)


def detect(spark, motion):
    return collect_records(
        detector.detect_crashes(frame(spark, make_trip(motion), TELEMETRY_SCHEMA)), "ts"
    )


@pytest.mark.parametrize("chunk_rows", [11, 100_000])
@pytest.mark.parametrize(
    "settings",
    [DetectorSettings(), SHORT_WINDOW, LONG_WINDOW],
    ids=["default", "short", "long"],
)
def test_detect_crashes_matches_sequential_reference(
    spark, configure, settings, chunk_rows
):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    readings = make_noisy_telemetry(seed=1)
    trip_series = brute_force.group_series(
        brute_force.filter_usable_readings(readings),
        detector.TRIP_KEYS,
        detector.TIME_ORDER,
    )
    expected = [
        row for series in trip_series for row in brute_force.detect(series, settings)
    ]
    assert len({row["crash_status"] for row in expected}) == 3
    detections = detector.detect_crashes(
        frame(spark, readings, TELEMETRY_SCHEMA), settings
    )
    assert_same_rows(detections.select(*detector.DETECTION_COLUMNS), expected)


def test_thresholds_are_exclusive_and_ignore_nan(spark):
    motion = [
        (3, 3.0),
        (8.0, 0),
        (NAN, 0),
        (8.000001, 0),
        (3.1, 0),
        (3.1, 3.000001),
        (8.1 + 1e-6, 0),
    ]
    flagged = collect_records(
        detector.abnormal_readings(frame(spark, make_trip(motion), TELEMETRY_SCHEMA)),
        "ts",
    )
    flags = [(row["high_acc"], row["high_change"], row["high_gyro"]) for row in flagged]
    assert flags == [(True, False, False), (False, False, True), (True, True, False)]


def test_crash_is_not_confirmed_until_window_is_full(spark):
    detections = detect(spark, calm_motion(12) + impact_motion(8))
    assert [row["crash_status"] for row in detections[12:]] == [
        "NO_CRASH",
        *["POSSIBLE_CRASH"] * 6,
        "CRASH_DETECTED",
    ]
    assert (
        detections[18]["confidence"],
        detections[18]["impact_duration"],
        detections[18]["max_acc_mag"],
    ) == (0, 0, None)


def test_max_acc_change_excludes_delta_across_window_start(spark):
    detections = detect(spark, impact_motion(1) + calm_motion(20))
    assert [row["max_acc_change"] for row in detections[19:]] == [34, 0]


def test_trigger_reason_covers_all_four_cases(spark):
    reasons = [
        row["trigger_reason"]
        for row in detect(spark, calm_motion(20) + impact_motion(16))
    ]
    assert reasons[20:22] == ["Normal driving", "Consecutive abnormal readings: 2"]
    assert (
        reasons[24]
        == "High acc (35.0g), acc change (34.0g), gyro (12.0rad/s), duration (5 samples)"
    )
    assert reasons[35] == "Abnormal readings but duration 16 outside expected range"


def test_detector_resets_only_when_session_gap_is_exceeded(spark):
    def count_detections_per_session(gap_s):
        readings = make_trip(calm_motion(21)) + make_trip(
            impact_motion(6), trip_id=2, start_s=1 + gap_s
        )
        return column_values(
            trips.sessionize_by_gap(frame(spark, readings, TELEMETRY_SCHEMA)),
            "n_detected",
            "session_no",
        )

    assert count_detections_per_session(5.0) == [2]
    assert count_detections_per_session(5.000001) == [0, 0]


def test_candidate_filter_keeps_only_trips_with_enough_spikes(spark):
    readings = make_trip(calm_motion(20) + impact_motion(2), trip_id=1) + make_trip(
        calm_motion(20) + [(1, 12)] * 2 + impact_motion(3), trip_id=2
    )
    telemetry = frame(spark, readings, TELEMETRY_SCHEMA)
    assert set(
        column_values(detector.filter_candidate_trips(telemetry), "trip_id")
    ) == {2}
    assert column_values(detector.crash_readings(telemetry), "reading_id") == [
        readings[-1]["reading_id"]
    ]


def test_late_readings_can_cause_missed_spurious_or_shifted_detections(spark):
    def make_trip_with_late_readings(motion, trip_id, late):
        readings = make_trip(motion, trip_id=trip_id)
        return [
            {**row, "received_at": at(60)} if i in late else row
            for i, row in enumerate(readings)
        ]

    readings = [
        *make_trip_with_late_readings(calm_motion(25) + impact_motion(5), 1, late=[3]),
        *make_trip_with_late_readings(calm_motion(25) + impact_motion(5), 2, late=[26]),
        *make_trip_with_late_readings(
            calm_motion(25) + impact_motion(3) + calm_motion(2) + impact_motion(2),
            3,
            late=[28, 29],
        ),
        *make_trip_with_late_readings(calm_motion(25) + impact_motion(6), 4, late=[26]),
    ]
    agreement_df = trips.live_archive_agreement(
        frame(spark, readings, TELEMETRY_SCHEMA)
    )
    assert column_values(agreement_df, "agreement", "trip_id") == [
        "SAME",
        "MISSED_LIVE",
        "ONLY_LIVE",
        "SHIFTED",
    ]


@pytest.mark.parametrize(
    "query", [detection.trip_summary, detection.detector_window_features]
)
def test_detection_plan_has_one_shuffle_one_sort_and_column_pruning(
    spark, data_dir, query
):
    plan = physical_plan(query(spark, data_dir))
    assert plan.count(") Exchange") == 1 and plan.count(") Sort\n") == 1
    assert (
        "IsNotNull(ts)" in plan and "received_at" not in plan and "stddev" not in plan
    )


def test_approximate_quantiles_are_within_rank_tolerance(spark, data_dir):
    mode_expr = "CASE WHEN drive_mode IN ('SLOW', 'NORMAL', 'AGGRESSIVE', 'CRASH') THEN drive_mode ELSE 'OTHER' END"
    signals_sql = f"SELECT {mode_expr} AS mode, acc_mag, gyro_mag, abs(acc_change) AS acc_change FROM ({detection_sql.CLASSIFIED_READINGS})"
    signals_by_mode = dict(
        iter(run_sql(data_dir, signals_sql).to_pandas().groupby("mode"))
    )
    estimates = collect_records(detection.sensor_quantiles_approx(spark, data_dir))
    assert len(estimates) == len(signals_by_mode) * 3 * 4
    for row in estimates:
        values = signals_by_mode[row["drive_mode"]][row["channel"]]
        assert row["n_readings"] == len(values)
        assert_has_rank(row["estimate"], values, row["permille"] / 1000, 0.0005)
