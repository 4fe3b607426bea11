"""Tests for window statistics over motion recordings and telemetry, and the job that builds the feature table."""

import random
from collections import Counter

import pytest

from roadpulse.functions.motion import AXES
from roadpulse.jobs.motion_features import build_motion_features, read_motion_features
from roadpulse.operators import motion_features
from roadpulse.operators.detector import TIME_ORDER, TRIP_KEYS
from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from roadpulse.sources.schemas import MOTION_SAMPLES_SCHEMA, TELEMETRY_SCHEMA
from roadpulse.sources.tables import MissingColumnsError
from tests import brute_force
from tests.builders import make_noisy_telemetry, frame
from tests.compare import assert_same_rows, column_values, collect_records


def make_recording(labels: list[str], recording_id: int = 1) -> list[dict]:
    rng = random.Random(recording_id)
    return [
        {
            "row_id": recording_id * 1000 + i,
            "recording_id": recording_id,
            **{axis: f"{rng.gauss(0, 2):.3f}" for axis in AXES},
            "drive_class": label,
            "tick": i // 2,
        }
        for i, label in enumerate(labels)
    ]


def expected_windows(
    samples: list[dict], size: int = 20, step: int = 10, live_jerk: bool = False
) -> list[dict]:
    windows = []
    for series in brute_force.group_series(
        samples, ("recording_id",), ("tick", "row_id")
    ):
        for window_no, start in enumerate(range(0, len(series) - size + 1, step)):
            window = series[start : start + size]
            label_counts = Counter(row["drive_class"] for row in window)
            statistics = brute_force.window_statistics(
                window, series[start if live_jerk else max(start - 1, 0)]
            )
            majority_label = min(
                label_counts, key=lambda label: (-label_counts[label], label)
            )
            key = {"recording_id": window[0]["recording_id"], "window_no": window_no}
            windows.append({**key, **statistics, "drive_class": majority_label})
    return windows


@pytest.mark.parametrize(
    ("size", "step", "live_jerk", "chunk_rows"),
    [(20, 10, False, 100_000), (20, 10, False, 13), (6, 7, True, 40)],
)
def test_hopping_windows_match_brute_force(
    spark, configure, size, step, live_jerk, chunk_rows
):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    samples = [
        row
        for n in (19, 20, 29, 30, 215)
        for row in make_recording(rng.choices(["SLOW", "slow", "É"], k=n), n)
    ]
    windows = motion_features.window_features(
        frame(spark, samples, MOTION_SAMPLES_SCHEMA), size, step, live_jerk
    )
    assert_same_rows(windows, expected_windows(samples, size, step, live_jerk))


def test_live_features_use_only_rows_within_window(spark):
    readings = make_noisy_telemetry(seed=2)
    expected = [
        {"reading_id": row["reading_id"]}
        | brute_force.window_statistics(series[start : start + 20], series[start])
        for series in brute_force.group_series(
            brute_force.filter_usable_readings(readings), TRIP_KEYS, TIME_ORDER
        )
        for start, row in enumerate(series[19:])
    ]
    windows = motion_features.live_features(
        frame(spark, readings, TELEMETRY_SCHEMA)
    ).rows
    assert_same_rows(windows.select("reading_id", *motion_features.FEATURES), expected)


def test_drops_invalid_samples_and_only_windows_with_infinite_values(spark):
    samples = make_recording(["SLOW"] * 76)
    # Synthetic values, deliberately corrupted for this test.
    invalid_values = [
        {"acc_x": "1;2"},
        {"gyro_z": "0,5"},
        {"acc_y": None},
        {"acc_z": "NaN"},
        {"drive_class": ""},
    ]
    for index, overrides in [*enumerate(invalid_values), (34, {"acc_x": " -inf"})]:
        samples[index] |= overrides
    df = frame(spark, samples, MOTION_SAMPLES_SCHEMA)
    assert column_values(
        motion_features.window_features(df), "window_no", "window_no"
    ) == [0, 4, 5]
    counts = {
        "n_rows": 76,
        "n_bad_axis": 4,
        "n_no_class": 1,
        "n_kept": 71,
        "n_windows": 6,
        "n_windows_kept": 3,
    }
    assert collect_records(motion_features.cleaning_audit(df)) == [
        {"recording_id": 1, **counts}
    ]


def test_job_reads_app_export_with_one_file_per_recording(spark, tmp_path):
    csv_dir = tmp_path / "export.csv"
    recordings = [make_recording(["SLOW"] * 45, 1), make_recording(["NORMAL"] * 20, 2)]
    csv_dir.mkdir()
    for index, samples in enumerate(recordings):
        lines = [
            ",".join(str(row[name]) for name in (*AXES, "drive_class", "tick"))
            for row in samples
        ]
        header = "AccX,AccY,AccZ,GyroX,GyroY,GyroZ,Class,Timestamp"
        (csv_dir / f"drive-{index}.csv").write_text(
            "\n".join([header, *lines, "ERR,0,0,0,0,0,SLOW,99"])
        )

    for _ in range(2):
        report = build_motion_features(spark, str(csv_dir), str(tmp_path / "features"))
    assert (report.rows_dropped, report.rows_kept, report.windows_per_class) == (
        2,
        65,
        {"NORMAL": 1, "SLOW": 3},
    )
    expected = [
        window for samples in recordings for window in expected_windows(samples)
    ]
    features_df = read_motion_features(spark, str(tmp_path / "features")).drop(
        "recording_id"
    )
    assert_same_rows(
        features_df,
        [{name: window[name] for name in features_df.columns} for window in expected],
    )


def test_job_reports_all_missing_columns(spark, tmp_path):
    (tmp_path / "samples.csv").write_text("acc_x,acc_y,acc_z,gyro_x,tick\n")
    with pytest.raises(MissingColumnsError, match="gyro_y, gyro_z, drive_class"):
        build_motion_features(
            spark, str(tmp_path / "samples.csv"), str(tmp_path / "features")
        )
