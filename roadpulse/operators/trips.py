"""Trip-level aggregations of detector output: crashes, episodes, sessions and telemetry quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import compact_stamp, seconds_between
from roadpulse.functions.crash_rules import (
    CRASH_DETECTED,
    DEFAULT_DETECTOR,
    NO_CRASH,
    POSSIBLE_CRASH,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import is_usable
from roadpulse.functions.numbers import holds
from roadpulse.operators import detector
from roadpulse.operators.cleaning import first_per_key
from roadpulse.operators.detector import ARRIVAL_ORDER, TIME_ORDER, TRIP_KEYS
from roadpulse.operators.series import Series, running_count, running_max, running_min
from roadpulse.workspace import materialize

SESSION_GAP_S = 5


def accident_ref() -> Column:
    """Build the operator-facing reference for a detected crash, such as ``ACC-7-20260302-140509``."""
    return F.concat_ws(
        "-", F.lit("ACC"), F.col("vehicle_id").cast("string"), compact_stamp("ts")
    )


def first_crashes(
    detections: DataFrame,
    keys: Sequence[str] = TRIP_KEYS,
    order_by: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return each trip's first ``CRASH_DETECTED`` reading, so repeated detections trigger only one response."""
    return first_per_key(detections.where(has_status(CRASH_DETECTED)), keys, order_by)


def summarise_trips(
    detections: DataFrame, keys: Sequence[str] = TRIP_KEYS
) -> DataFrame:
    """Aggregate each trip's time range, reading counts by status, crash flag and first crash time."""
    return detections.groupBy(*keys).agg(
        F.count("*").alias("n_steps"),
        F.count_if(has_status(NO_CRASH)).alias("n_no_crash"),
        F.count_if(has_status(POSSIBLE_CRASH)).alias("n_possible"),
        F.count_if(has_status(CRASH_DETECTED)).alias("n_detected"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max("confidence").alias("max_confidence"),
        F.bool_or(has_status(CRASH_DETECTED)).alias("crashed"),
        F.min(F.when(has_status(CRASH_DETECTED), F.col("ts"))).alias("first_crash_ts"),
    )


def abnormal_episodes(classified: Series) -> DataFrame:
    """Aggregate each run of consecutive abnormal readings into one numbered episode."""
    numbered = classified.where(F.col("abnormal")).accumulate(
        episode_no=running_count(F.col("recent_run") == 1)
    )
    status_rank = (
        F.when(has_status(CRASH_DETECTED), 2)
        .when(has_status(POSSIBLE_CRASH), 1)
        .otherwise(0)
    )
    statuses = F.array(F.lit(NO_CRASH), F.lit(POSSIBLE_CRASH), F.lit(CRASH_DETECTED))
    return numbered.rows.groupBy(*classified.keys, "episode_no").agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("n_readings"),
        F.max("acc_mag").alias("peak_acc"),
        F.max("gyro_mag").alias("peak_gyro"),
        F.get(statuses, F.max(status_rank)).alias("worst_status"),
    )


def is_session_start(gap_s: float) -> Column:
    """Return true for the first row of a series and wherever ``elapsed_s`` exceeds ``gap_s``."""
    return ~holds(F.col("elapsed_s") <= gap_s)


def sessionize_by_gap(
    telemetry: DataFrame,
    gap_s: float = SESSION_GAP_S,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Sessionize each vehicle's readings by inactivity gap, ignoring trip ids and resetting the detector per session."""
    series = detector.build_reading_series(
        telemetry, settings.lookback, keys=["vehicle_id"]
    )
    is_start = is_session_start(gap_s)
    sessionized = detector.classify_readings(
        detector.reset_detector_at(series, is_start), settings
    ).accumulate(session_no=running_count(is_start))
    return summarise_trips(
        sessionized.rows, ["vehicle_id", "session_no"]
    ).withColumnRenamed("n_steps", "n_readings")


def mark_late(
    telemetry: DataFrame,
    keys: Sequence[str] = TRIP_KEYS,
    arrival_order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate usable readings and set ``is_late`` on those that arrived after one with a later device time."""
    by_arrival = Series.of(
        telemetry.where(is_usable()), keys, arrival_order, like=telemetry
    )
    flagged = by_arrival.accumulate(newest=running_max(F.col("ts"))).distinct(
        is_late=F.col("ts") < F.col("newest")
    )
    return flagged.rows.drop("newest")


def live_archive_agreement(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compare each crashed trip's first crash in the full archive and in the live view, which drops late readings."""
    candidates = detector.filter_candidate_trips(telemetry, settings)

    def detect_first_crash(readings: DataFrame, prefix: str) -> DataFrame:
        classified = detector.classify_readings(
            detector.build_reading_series(readings, settings.lookback), settings
        )
        crash_columns = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("reading_id", "ts")
        ]
        return first_crashes(classified.rows).select(*TRIP_KEYS, *crash_columns)

    archive_id = F.col("archive_reading_id")
    live_id = F.col("live_reading_id")
    agreement = (
        F.when(archive_id == live_id, "SAME")
        .when(live_id.isNull(), "MISSED_LIVE")
        .when(archive_id.isNull(), "ONLY_LIVE")
        .otherwise("SHIFTED")
    )
    live_crashes = detect_first_crash(
        materialize(mark_late(candidates).where(~F.col("is_late"))), "live"
    )
    return (
        detect_first_crash(candidates, "archive")
        .join(live_crashes, list(TRIP_KEYS), "full")
        .withColumn("agreement", agreement)
    )


def audit_telemetry_quality(telemetry: DataFrame) -> DataFrame:
    """Count each trip's duplicate, unusable and late readings, and report its maximum gap and delay.

    Ordering by descending device time yields both gaps and lateness from a single sort: a reading is
    late if any preceding row in that order arrived before it.
    """
    # From here on a null device time marks an unusable reading.
    readings = telemetry.select(
        *TRIP_KEYS, *ARRIVAL_ORDER, F.when(is_usable(), F.col("ts")).alias("ts")
    )
    reverse_order = {
        "_before_ts": -F.unix_micros("ts"),
        "_before_arrival": -F.unix_micros("received_at"),
        "_before_id": F.bitwise_not("reading_id"),
    }
    series = Series.of(
        readings.withColumns(reverse_order), TRIP_KEYS, list(reverse_order), lookback=1
    )
    arrival_key = F.when(F.col("ts").isNotNull(), F.struct(*ARRIVAL_ORDER))
    quality_metrics = (
        series.distinct(gap_s=seconds_between("ts", F.lag("ts").over(series.window)))
        .accumulate(first_arrival=running_min(arrival_key))
        .rows.groupBy(*TRIP_KEYS)
        .agg(
            F.count("ts").alias("n_usable"),
            F.count_if(F.col("ts").isNull()).alias("n_unusable"),
            F.count_if(F.col("first_arrival") < arrival_key).alias("n_late"),
            F.max("gap_s").alias("max_gap_s"),
            F.max(seconds_between("ts", "received_at")).alias("max_delay_s"),
        )
    )
    row_counts = telemetry.groupBy(*TRIP_KEYS).agg(F.count("*").alias("n_rows"))
    n_duplicates = (F.col("n_rows") - F.col("n_usable") - F.col("n_unusable")).alias(
        "n_repeats"
    )
    return row_counts.join(quality_metrics, list(TRIP_KEYS)).select(
        *TRIP_KEYS,
        "n_rows",
        n_duplicates,
        "n_usable",
        "n_unusable",
        "n_late",
        "max_gap_s",
        "max_delay_s",
    )
