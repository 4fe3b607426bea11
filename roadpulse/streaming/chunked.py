"""Streaming computations for hot keys, built from the batch operators.

Each takes the readings carried over from the previous micro-batch, followed by the current one's new readings.
It returns the results and the trailing readings of each series, which become the next micro-batch's state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import SECOND_US
from roadpulse.functions.crash_rules import LATE, DetectorSettings
from roadpulse.operators import detector, trips
from roadpulse.operators.cleaning import top_n_per_key
from roadpulse.operators.motion_features import LIVE_STATISTICS, WINDOW_SIZE
from roadpulse.operators.series import last_non_null, running_count
from roadpulse.operators.skew import broadcast_left_join
from roadpulse.operators.sliding import with_window_statistics
from roadpulse.sources.schemas import LONG, TIME, make_schema
from roadpulse.streaming.routing import IS_NEW, IS_REVISED
from roadpulse.workspace import materialize

DETECTION_STATE_SCHEMA = make_schema(reading_no=LONG, abnormal_run=LONG)
# A finalized reading's session start time and its sequence number within that session.
SESSION_STATE_SCHEMA = make_schema(settled_in=TIME, settled_as=LONG)


def _last(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str], n_rows: int
) -> DataFrame:
    return top_n_per_key(
        readings, keys, [F.desc(name) for name in order_by], n_rows, "_rank"
    ).drop("_rank")


def verdicts(
    readings: DataFrame,
    keys: Sequence[str],
    id_column: str,
    settings: DetectorSettings,
    skip_late: bool,
) -> tuple[DataFrame, DataFrame]:
    """Run crash detection in arrival order or, with ``skip_late``, in event-time order excluding late readings.

    Reading numbers and abnormal run lengths resume from the values stored in state. With ``skip_late``, readings at
    the latest event time are carried over with null state columns and reclassified, because a reading with the same
    timestamp and a lower id may still arrive.
    """
    late_readings = readings.limit(0)
    order_by = ["received_at", id_column]
    if skip_late:
        flagged = materialize(trips.mark_late(readings, keys, order_by))
        readings = flagged.where(~F.col("is_late"))
        late_readings = flagged.where("is_late")
        order_by = ["ts", id_column]

    with_counts = (
        detector.classify_readings(
            detector.build_reading_series(readings, settings.lookback, keys, order_by),
            settings,
        )
        .complete_runs("recent_run", F.col("abnormal"))
        .accumulate(
            n_new=running_count(F.col(IS_NEW)),
            n_unnoted=running_count(F.isnull("reading_no")),
            n_before=last_non_null(F.col("reading_no")),
            run_before=last_non_null(F.col("abnormal_run")),
        )
        .rows.fillna(0, ["n_before", "run_before"])
    )
    n_unnumbered = F.col("n_unnoted")
    run_length = F.col("recent_run")
    total_run_length = F.when(
        run_length >= n_unnumbered, F.col("run_before") + n_unnumbered
    ).otherwise(run_length)
    classified = materialize(
        with_counts.withColumns(
            {
                "reading_no": F.col("n_before") + n_unnumbered,
                "abnormal_run": total_run_length,
            }
        )
    )
    updates = classified.where("n_new > 0").withColumn(IS_REVISED, ~F.col(IS_NEW))
    results = updates.unionByName(
        late_readings.withColumn("crash_status", F.lit(LATE)), allowMissingColumns=True
    )

    with_latest_ts = broadcast_left_join(
        classified, classified.groupBy(*keys).agg(F.max("ts").alias("newest_ts")), keys
    )
    is_provisional = (F.col("ts") == F.col("newest_ts")) & F.lit(skip_late)
    provisional = with_latest_ts.where(is_provisional).withColumns(
        dict.fromkeys(DETECTION_STATE_SCHEMA.names, F.lit(None))
    )
    return results, _last(
        with_latest_ts.where(~is_provisional), keys, order_by, settings.lookback
    ).unionByName(provisional)


def behaviour_inputs(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Compute behaviour model features over a sliding window of the most recently received readings."""
    series = detector.build_reading_series(readings, WINDOW_SIZE - 1, keys, order_by)
    completes_window = F.col(IS_NEW) & (F.col("depth") >= WINDOW_SIZE)
    windows = with_window_statistics(
        series, WINDOW_SIZE, LIVE_STATISTICS, completes_window, keep=["ts"]
    )
    return windows.rows, _last(series.rows, keys, order_by, WINDOW_SIZE - 1)


def sessions(
    readings: DataFrame,
    now: int,
    gap_s: float,
    tolerance_s: float,
    settings: DetectorSettings,
) -> tuple[DataFrame, DataFrame]:
    """Run crash detection per session in event-time order. Readings not yet finalized stay in state and are reclassified.

    ``now`` is the feed's latest arrival time, in epoch microseconds. No state is retained for closed sessions.
    """
    series = detector.build_reading_series(readings, settings.lookback, ["vehicle_id"])
    starts_session = trips.is_session_start(gap_s)
    was_finalized = F.col("settled_in").isNotNull()
    with_counts = (
        detector.classify_readings(
            detector.reset_detector_at(series, starts_session), settings
        )
        .accumulate(
            session_start=last_non_null(
                F.coalesce("settled_in", F.when(starts_session, F.col("ts")))
            )
        )
        .accumulate(
            within="session_start",
            n_new=running_count(~was_finalized),
            n_before=last_non_null(F.col("settled_as")),
        )
        .rows.fillna(0, "n_before")
    )
    # No future reading can have an event time earlier than the watermark.
    watermark_us = now - round(tolerance_s * SECOND_US)
    is_finalized = was_finalized | (F.unix_micros("ts") < watermark_us)
    classified = materialize(
        with_counts.withColumns(
            {
                "reading_no": F.col("n_before") + F.col("n_new"),
                "is_settled": is_finalized,
            }
        )
    )
    lookback_rows = _last(
        classified.where("is_settled"), series.keys, series.order, settings.lookback
    )
    finalized_state = lookback_rows.withColumns(
        {"settled_in": F.col("session_start"), "settled_as": F.col("reading_no")}
    )
    is_recent = F.unix_micros("ts") + round(gap_s * SECOND_US) >= watermark_us
    active_vehicles = classified.where(is_recent).select("vehicle_id").distinct()
    next_state = finalized_state.join(
        active_vehicles, "vehicle_id", "left_semi"
    ).unionByName(classified.where(~F.col("is_settled")))
    return classified.where(~was_finalized), next_state
