"""Streaming jobs for crash response and the telemetry audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.functions.clock import add_seconds, time_of_day_text
from roadpulse.functions.crash_rules import (
    DEFAULT_DETECTOR,
    LATE,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import AXES, magnitudes
from roadpulse.models.classifier import Classifier
from roadpulse.operators import response
from roadpulse.operators.alerts import MESSAGES_SCHEMA, alert_messages
from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.operators.corridors import EMERGENCY, NORMAL, build_corridor_index
from roadpulse.operators.detector import TIME_ORDER, TRIP_KEYS
from roadpulse.operators.tracks import freeze_at_crashes, build_fix_index, with_position
from roadpulse.operators.triage import DEFAULT_SCENE_S
from roadpulse.operators.trips import first_crashes
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.logs import BatchLog
from roadpulse.sources.run_logs import AUDIT_LOG_SCHEMA, write_audit_log
from roadpulse.sources.schemas import LONG, TELEMETRY_SCHEMA, TEXT, TIME, make_schema
from roadpulse.sources.tables import load
from roadpulse.streaming.feed import Feed, run_streams
from roadpulse.streaming.routing import filter_current_results, build_stateful_writer
from roadpulse.streaming.trailing import StatefulSeriesProcessor
from roadpulse.workspace import materialize

CORRIDOR_MODES_SCHEMA = make_schema(
    corridor_id=LONG, corridor_mode=TEXT, activated_at=TIME
)
LOGGED_READINGS_SCHEMA = StructType(
    [
        *make_schema(reading_id=LONG, vehicle_id=LONG, trip_id=LONG, ts=TIME),
        *AUDIT_LOG_SCHEMA,
    ]
)


def fleet_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the ambulance state table maintained by a dispatch stream."""
    return KeyedTable(
        spark, f"{output_dir}/fleet", ["ambulance_id"], response.FLEET_SCHEMA
    )


def corridor_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of corridors activated by the crash response stream, with their current mode."""
    return KeyedTable(
        spark, f"{output_dir}/corridors", ["corridor_id"], CORRIDOR_MODES_SCHEMA
    )


def _build_corridor_updates(
    corridors: DataFrame, dispatches: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Activate corridors for new dispatches and release those whose clearance time elapsed before the latest crash."""
    activated = dispatches.dropna(subset="corridor_id").select(
        "corridor_id", F.col("dispatched_at").alias("activated_at")
    )
    active = activated.unionByName(
        corridors.where(F.col("corridor_mode") == EMERGENCY).drop("corridor_mode")
    )
    max_arrival_us = decisions.agg(F.max(F.unix_micros("received_at"))).first()[0]
    is_expired = (
        F.unix_micros(add_seconds("activated_at", DEFAULT_SCENE_S)) < max_arrival_us
    )
    latest = active.groupBy("corridor_id").agg(
        F.max("activated_at").alias("activated_at")
    )
    return latest.withColumn(
        "corridor_mode", F.when(is_expired, NORMAL).otherwise(EMERGENCY)
    )


def run_crash_response(
    spark: SparkSession,
    telemetry: Feed,
    data_dir: str,
    model_path: str,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    forget_after_s: int | None = None,
) -> DataFrame:
    """Produce exactly one prediction, decision and dispatch per crashed trip, and return the crashes.

    Micro-batches are idempotent: each reads only the state of earlier batches and overwrites only its own
    output, so a retry after a failure never dispatches an ambulance twice.
    """
    model = Classifier.load(spark, model_path)
    fixes = build_fix_index(load(spark, data_dir, "gps_fixes"))
    vehicles = load(spark, data_dir, "vehicles")
    signals = build_corridor_index(load(spark, data_dir, "traffic_signals"))
    decision_log = BatchLog(spark, f"{output_dir}/decisions", response.DECISIONS_SCHEMA)
    dispatch_log = BatchLog(
        spark, f"{output_dir}/dispatches", response.DISPATCHES_SCHEMA
    )
    alert_log = BatchLog(spark, f"{output_dir}/alerts", MESSAGES_SCHEMA)
    outcomes = KeyedTable(
        spark, f"{output_dir}/crashes", TRIP_KEYS, response.OUTCOMES_SCHEMA
    )
    fleet = fleet_table(spark, output_dir)
    corridors = corridor_table(spark, output_dir)
    fleet.seed(
        conform_to_schema(load(spark, data_dir, "ambulances"), response.FLEET_SCHEMA)
    )

    def process_batch(detections: DataFrame, batch_id: int) -> None:
        new_crashes = materialize(outcomes.unknown(first_crashes(detections), batch_id))
        if new_crashes.isEmpty():
            return
        decisions = decision_log.write(
            response.triage_crashes(with_position(new_crashes, fixes), model, settings),
            batch_id,
        )
        ambulances = fleet.read(before=batch_id)
        dispatches = dispatch_log.write(
            response.dispatch_ambulances(decisions, ambulances, signals, "received_at"),
            batch_id,
        )
        messages = alert_messages(
            response.with_dispatch_positions(dispatches, decisions, ambulances),
            vehicles,
        )
        outcomes.upsert(
            response.summarise_outcomes(
                decisions, dispatches, alert_log.write(messages, batch_id)
            ),
            batch_id,
        )
        fleet.upsert(response.build_fleet_updates(ambulances, dispatches), batch_id)
        corridors.upsert(
            _build_corridor_updates(
                corridors.read(before=batch_id), dispatches, decisions
            ),
            batch_id,
        )

    readings = telemetry.read(spark, TELEMETRY_SCHEMA)
    detector_step = StatefulSeriesProcessor(forget_after_s=forget_after_s).crashes(
        settings, response.IMPACT_AXES, keep=["received_at"]
    )
    run_streams(
        spark,
        [telemetry],
        build_stateful_writer(
            telemetry, readings, detector_step, output_dir, "response", process_batch
        ),
    )
    return outcomes.read()


def run_telemetry_log(
    spark: SparkSession,
    telemetry: Feed,
    data_dir: str,
    model_path: str,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    forget_after_s: int | None = None,
) -> DataFrame:
    """Log every accepted reading with its status, severity and position, and return the log.

    ``readings`` stores ids and full-precision values; ``readings.csv`` has the 15 audit columns as text.
    """
    model = Classifier.load(spark, model_path)
    fixes = build_fix_index(load(spark, data_dir, "gps_fixes"))
    decisions = KeyedTable(
        spark, f"{output_dir}/decisions", TRIP_KEYS, response.DECISIONS_SCHEMA
    )
    reading_log = BatchLog(spark, f"{output_dir}/readings", LOGGED_READINGS_SCHEMA)

    def process_batch(classified: DataFrame, batch_id: int) -> None:
        new_crashes = materialize(
            decisions.unknown(materialize(first_crashes(classified)), batch_id)
        )
        if not new_crashes.isEmpty():
            decisions.upsert(
                response.triage_crashes(
                    with_position(new_crashes, fixes), model, settings
                ),
                batch_id,
            )
        # Prune the window maxima and magnitudes, which would nearly double the shuffle size of the position lookup.
        accepted = classified.where(~has_status(LATE)).select(
            *TRIP_KEYS, *TIME_ORDER, *AXES, "drive_mode", "crash_status", "confidence"
        )
        trips = materialize(accepted.select(*TRIP_KEYS).distinct())
        trip_decisions = materialize(decisions.known(trips, before=batch_id + 1))
        log_rows = freeze_at_crashes(
            with_position(accepted, fixes), trip_decisions, "severity", like=accepted
        )
        logged = reading_log.write(
            log_rows.withColumns({"log_time": time_of_day_text("ts"), **magnitudes()}),
            batch_id,
        )
        write_audit_log(logged, f"{output_dir}/readings.csv/batch={batch_id}")

    readings = telemetry.read(spark, TELEMETRY_SCHEMA)
    passthrough_columns = ["received_at", *AXES, "drive_mode"]
    detector_step = StatefulSeriesProcessor(forget_after_s=forget_after_s).verdicts(
        settings, response.IMPACT_AXES, keep=passthrough_columns
    )
    run_streams(
        spark,
        [telemetry],
        build_stateful_writer(
            telemetry, readings, detector_step, output_dir, "log", process_batch
        ),
    )
    return filter_current_results(reading_log, output_dir, "log").drop("ts")
