"""Score reported impacts with the severity model, and run the full response pipeline on archived telemetry."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import utc_date
from roadpulse.functions.crash_rules import (
    CRASH_DETECTED,
    DEFAULT_DETECTOR,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import AXES, magnitudes
from roadpulse.jobs.accident_logs import log_new_broadcasts
from roadpulse.models.classifier import Classifier
from roadpulse.models.severity import score_impacts
from roadpulse.operators import corridors, response, trips
from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.operators.detector import (
    TIME_ORDER,
    TRIP_KEYS,
    crash_readings,
    classify_trip_readings,
)
from roadpulse.operators.impacts import reported_impacts
from roadpulse.operators.tracks import (
    attach_positions,
    freeze_at_crashes,
    with_position,
)
from roadpulse.sources.logs import append_once, append_and_read_log, read_log
from roadpulse.sources.run_logs import write_audit_log
from roadpulse.sources.tables import load, read_table, write_and_reload, write_table
from roadpulse.workspace import int64_parquet_timestamps, materialize, stage_to_parquet

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResponseReport:
    """Crash, dispatch and alert counts from a replay."""

    crashes: int
    dispatches: int
    alerts: int


def score_accidents(
    spark: SparkSession, data_dir: str, model_path: str, output_path: str
) -> dict[str, int]:
    """Predict the severity of every reported impact, and write the predictions with their input features."""
    model = Classifier.load(spark, model_path)
    scored_df = score_impacts(
        reported_impacts(load(spark, data_dir, "accidents")), "accident_id", model
    )
    predictions_df = scored_df.select(
        "accident_id",
        F.col("severity").alias("reported_severity"),
        "predicted",
        "confidence",
        *model.probability_columns,
        F.struct(*model.inputs.numeric_values(scored_df)).alias("inputs"),
    )
    return dict(
        write_and_reload(predictions_df, output_path)
        .groupBy("predicted")
        .count()
        .collect()
    )


def _append_new_decisions(
    classified_df: DataFrame,
    fixes: DataFrame,
    model: Classifier,
    output_dir: str,
    settings: DetectorSettings,
) -> DataFrame:
    """Append a decision for each trip with a crash but no logged decision, and return all decisions."""
    spark = classified_df.sparkSession
    path = f"{output_dir}/decisions"
    pending_df = trips.first_crashes(classified_df).join(
        read_log(spark, path, response.DECISIONS_SCHEMA), list(TRIP_KEYS), "left_anti"
    )
    located_df = with_position(
        materialize(pending_df.select(*response.CRASH_COLUMNS)), fixes
    )
    decisions_df = response.triage_crashes(located_df, model, settings).withColumn(
        "decision_date", utc_date("ts")
    )
    append_once(decisions_df, path, ["reading_id"], "decision_date")
    return read_log(spark, path, response.DECISIONS_SCHEMA)


def log_crash_decisions(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Triage crashes in archived telemetry without dispatching or alerting, and return the ``decisions`` log.

    Each decision is stored with its trigger reason, class probabilities and input features.
    """
    model = Classifier.load(spark, model_path)
    detections_df = crash_readings(load(spark, data_dir, "telemetry"), settings)
    return _append_new_decisions(
        detections_df, load(spark, data_dir, "gps_fixes"), model, output_dir, settings
    )


def respond_to_crashes(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> ResponseReport:
    """Replay archived telemetry: detect, locate, predict severity, triage, dispatch, alert and log.

    ``decisions``, ``dispatches`` and ``alerts`` are append-only: a rerun preserves existing records,
    triages only new crashes, and dispatches only unassigned ambulances.
    ``crashes``, ``trips``, ``fleet``, ``signals`` and ``readings.csv`` are overwritten.
    """
    model = Classifier.load(spark, model_path)
    telemetry_df, fixes, ambulances_df, vehicles_df, signals_df = (
        load(spark, data_dir, name)
        for name in (
            "telemetry",
            "gps_fixes",
            "ambulances",
            "vehicles",
            "traffic_signals",
        )
    )

    # Scan the telemetry only once and stage it as Parquet, so later steps benefit from column pruning.
    audit_cols = (
        *TRIP_KEYS,
        *TIME_ORDER,
        *AXES,
        "drive_mode",
        "crash_status",
        "confidence",
    )
    is_crash = has_status(CRASH_DETECTED)
    crash_cols = [
        F.when(is_crash, F.col(name)).alias(name)
        for name in response.CRASH_COLUMNS
        if name not in audit_cols
    ]
    with int64_parquet_timestamps(spark):
        classified_df = stage_to_parquet(
            classify_trip_readings(telemetry_df, settings).rows.select(
                *audit_cols, *crash_cols
            ),
            "judged",
        )

    decisions_df = _append_new_decisions(
        classified_df, fixes, model, output_dir, settings
    )
    existing_df = read_log(
        spark, f"{output_dir}/dispatches", response.DISPATCHES_SCHEMA
    )
    pending_df = decisions_df.join(
        existing_df.select(F.col("accident_id").alias("reading_id")),
        "reading_id",
        "left_anti",
    )
    unassigned_df = ambulances_df.join(existing_df, "ambulance_id", "left_anti")
    new_dispatches_df = response.dispatch_ambulances(
        pending_df,
        unassigned_df,
        corridors.build_corridor_index(signals_df),
        called_at="ts",
    )
    dispatches_df = append_and_read_log(
        new_dispatches_df, f"{output_dir}/dispatches", ["accident_id"]
    )
    alerts_df = log_new_broadcasts(
        response.with_dispatch_positions(dispatches_df, decisions_df, ambulances_df),
        vehicles_df,
        f"{output_dir}/alerts",
    )

    unchanged_fleet_df = conform_to_schema(
        ambulances_df.join(dispatches_df, "ambulance_id", "left_anti"),
        response.FLEET_SCHEMA,
    )
    write_table(
        unchanged_fleet_df.unionByName(
            response.build_fleet_updates(ambulances_df, dispatches_df)
        ),
        f"{output_dir}/fleet",
    )
    write_table(
        corridors.activate_corridors(signals_df, dispatches_df), f"{output_dir}/signals"
    )

    trip_decisions_df = decisions_df.select(*TRIP_KEYS, "severity", "action")
    write_table(
        trips.summarise_trips(classified_df).join(
            trip_decisions_df, list(TRIP_KEYS), "left"
        ),
        f"{output_dir}/trips",
    )
    readings_df = freeze_at_crashes(
        attach_positions(classified_df.select(*audit_cols), fixes),
        decisions_df,
        "severity",
        like=classified_df,
    )
    # Magnitudes compress poorly, so recompute them instead of storing and shuffling them.
    write_audit_log(readings_df.withColumns(magnitudes()), f"{output_dir}/readings.csv")

    crashes_df = write_and_reload(
        response.summarise_outcomes(decisions_df, dispatches_df, alerts_df),
        f"{output_dir}/crashes",
    )
    totals_df = crashes_df.agg(
        F.count("*"), F.count("ambulance_id"), F.coalesce(F.sum("n_alerts"), F.lit(0))
    )
    report = ResponseReport(*totals_df.first())
    logger.info("%s", report)
    return report


def read_crashes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the outcomes written by :func:`respond_to_crashes`, one row per crash."""
    return read_table(spark, f"{output_dir}/crashes", response.OUTCOMES_SCHEMA)
