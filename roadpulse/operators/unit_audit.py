"""Validate an on-board unit's crash detections by replaying its logged motion data through the detector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.crash_rules import (
    CRASH_DETECTED,
    DEFAULT_DETECTOR,
    NO_CRASH,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import AXES
from roadpulse.operators.detector import classify_readings, build_reading_series
from roadpulse.operators.triage import triage_columns
from roadpulse.sources.unit_logs import RUN_KEYS

CONFIRMED = "CONFIRMED"
UNCONFIRMED = "UNCONFIRMED"
MISSED = "MISSED"


def audit_runs(
    readings: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Compare the first logged and first replayed crash of each stored run, and report the result as ``finding``.

    The replay uses only the six sensor axes, in log line order, and skips lines with a missing axis.
    """
    crash_no = F.when(has_status(CRASH_DETECTED), F.col("reading_no"))
    logged_runs = readings.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("n_steps"),
        F.min("log_ts").alias("start_ts"),
        F.max("log_ts").alias("end_ts"),
        F.min(crash_no).alias("logged_crash_no"),
        F.min_by("severity", crash_no).alias("severity"),
    )
    motion = readings.selectExpr(
        *RUN_KEYS, "reading_no", *AXES, "log_ts AS ts", "crash_status AS said"
    )
    replayed_runs = (
        classify_readings(
            build_reading_series(motion, settings.lookback, RUN_KEYS, ["reading_no"]),
            settings,
        )
        .rows.groupBy(F.struct(*RUN_KEYS).alias("run"))
        .agg(
            F.count("*").alias("n_replayed"),
            F.count_if(~F.col("said").eqNullSafe(F.col("crash_status"))).alias(
                "n_status_differs"
            ),
            F.min(crash_no).alias("replayed_crash_no"),
        )
    )
    in_log = F.isnotnull("logged_crash_no")
    in_replay = F.isnotnull("replayed_crash_no")
    finding = (
        F.when(in_log & in_replay, CONFIRMED)
        .when(in_log, UNCONFIRMED)
        .when(in_replay, MISSED)
        .otherwise(NO_CRASH)
    )
    return (
        logged_runs.withColumn("action", F.when(in_log, triage_columns()["action"]))
        .join(replayed_runs, F.struct(*RUN_KEYS) == F.col("run"), "left")
        .drop("run")
        .fillna(0, ["n_replayed", "n_status_differs"])
        .withColumn("finding", finding)
    )
