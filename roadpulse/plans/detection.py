"""Queries on the telemetry archive: crash detection, trip summaries, and detector evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import calibration, detector, trips
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.operators.impacts import (
    IMPACT_METRICS,
    detected_impacts,
    with_impact_duration,
)
from roadpulse.operators.series import Series
from roadpulse.operators.thinning import downsample
from roadpulse.operators.tracks import with_position
from roadpulse.sources.tables import load
from roadpulse.workspace import materialize

SNAPSHOT_INTERVAL_S = 2


def _load_classified_readings(spark: SparkSession, data_dir: str) -> Series:
    return detector.classify_trip_readings(load(spark, data_dir, "telemetry"))


def _load_first_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.first_crashes(
        detector.crash_readings(load(spark, data_dir, "telemetry"))
    )


def crash_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid reading's crash status and confidence, using a trailing one-second window per trip."""
    return detector.detect_crashes(load(spark, data_dir, "telemetry")).select(
        *detector.DETECTION_COLUMNS
    )


def crash_trigger_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable reason for each reading's crash status."""
    detections = detector.detect_crashes(load(spark, data_dir, "telemetry"))
    return detections.select("reading_id", *TRIP_KEYS, "crash_status", "trigger_reason")


def abnormal_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that individually exceed the acceleration, jerk or rotation threshold."""
    return detector.abnormal_readings(load(spark, data_dir, "telemetry"))


def detector_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing-window features used to classify each reading."""
    return detector.window_features(_load_classified_readings(spark, data_dir))


def first_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first crash detection per trip, with an accident reference and the last known position."""
    crashes = _load_first_crashes(spark, data_dir).select(
        *TRIP_KEYS,
        "reading_id",
        "ts",
        trips.accident_ref().alias("accident_ref"),
        "confidence",
        "impact_duration"
    )
    return with_position(materialize(crashes), load(spark, data_dir, "gps_fixes"))


def crash_window_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact metrics used to predict the severity of each trip's first crash."""
    impacts = detected_impacts(_load_first_crashes(spark, data_dir))
    return impacts.select(*TRIP_KEYS, "reading_id", *IMPACT_METRICS, "impact_duration")


def impact_duration_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each first crash's delta-v and energy over the full window and over the measured impact duration.

    Over a full window every detected crash reaches the delta-v cap, so that value cannot be used to rank crashes.
    """
    window_renames = {"delta_v": "window_delta_v", "energy": "window_energy"}
    impact_renames = {"delta_v": "impact_delta_v", "energy": "impact_energy"}
    impacts = detected_impacts(_load_first_crashes(spark, data_dir)).withColumnsRenamed(
        window_renames
    )
    comparison = with_impact_duration(
        impacts, F.col("impact_duration")
    ).withColumnsRenamed(impact_renames)
    return comparison.select(
        *TRIP_KEYS,
        "reading_id",
        "peak_acc",
        "impact_duration",
        *window_renames.values(),
        *impact_renames.values()
    )


def live_archive_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether dropping late readings, as the live detector must, removes, adds or shifts a trip's detection."""
    return trips.live_archive_agreement(load(spark, data_dir, "telemetry"))


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive abnormal readings, with its peak values and most severe status."""
    return trips.abnormal_episodes(_load_classified_readings(spark, data_dir))


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's reading counts by status, crash flag and first crash timestamp."""
    return trips.summarise_trips(_load_classified_readings(spark, data_dir).rows)


def status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each trip to status snapshots at least two seconds apart, for monitoring."""
    key_columns = ["reading_id", *TRIP_KEYS]
    status_columns = [
        "ts",
        "drive_mode",
        "acc_mag",
        "gyro_mag",
        "crash_status",
        "confidence",
    ]
    snapshots = downsample(
        _load_classified_readings(spark, data_dir),
        SNAPSHOT_INTERVAL_S,
        key_columns + status_columns,
        "snapshot_no",
    )
    return snapshots.select(*key_columns, "snapshot_no", *status_columns)


def gap_reset_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings by time gap and detect crashes per session, for feeds with unreliable trip IDs."""
    return trips.sessionize_by_gap(load(spark, data_dir, "telemetry")).select(
        "vehicle_id",
        "session_no",
        "start_ts",
        "end_ts",
        "n_readings",
        "n_possible",
        "n_detected",
        "first_crash_ts",
    )


def telemetry_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's duplicate, invalid and out-of-order reading counts, and its maximum gap and delay."""
    return trips.audit_telemetry_quality(load(spark, data_dir, "telemetry"))


def detector_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the detector's trip-level precision and recall for twelve threshold combinations."""
    return calibration.threshold_sweep(load(spark, data_dir, "telemetry"))


def detection_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection flag and latency for each crash labelled in the source telemetry."""
    return calibration.detection_latency(_load_classified_readings(spark, data_dir))


def detector_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ROC AUC of detector confidence and raw sensor magnitudes for identifying crash readings."""
    return calibration.score_separation(_load_classified_readings(spark, data_dir).rows)


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of the three detector signals per driving mode, for threshold tuning."""
    return calibration.sensor_quantiles(load(spark, data_dir, "telemetry"))
