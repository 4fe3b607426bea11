"""Queries that replay an archived feed through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.plans import learning
from roadpulse.sources.tables import load
from roadpulse.streaming import (
    archive,
    detection,
    devices,
    fleet,
    response,
    sessions,
    signals,
    traffic,
)
from roadpulse.streaming.replay import Replay
from roadpulse.workspace import unique_folder_path


def _build_replay(
    spark: SparkSession, data_dir: str, name: str, min_deliveries: int = 2
) -> Replay:
    return Replay.in_arrival_order(load(spark, data_dir, name), min_deliveries)


def crash_detection_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's crash status from the streaming detector, or ``LATE`` if it arrived too late."""
    telemetry = _build_replay(spark, data_dir, "telemetry", min_deliveries=3)
    return detection.run_crash_detection(
        spark, telemetry, unique_folder_path(spark, "detections")
    )


def session_reset_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's telemetry stream, reordering readings delayed by up to ten seconds."""
    return sessions.run_session_detection(
        spark,
        _build_replay(spark, data_dir, "telemetry"),
        unique_folder_path(spark, "sessions"),
    )


def behaviour_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the driving style and alert level for each streamed reading that completes a window."""
    model_path = learning.saved_behaviour_model(spark, data_dir)
    telemetry = _build_replay(spark, data_dir, "telemetry")
    return detection.run_behaviour_scoring(
        spark, telemetry, model_path, unique_folder_path(spark, "behaviour")
    )


def crash_response_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one response per crashed trip: severity, action, ambulance, corridor and alerts."""
    model_path = learning.saved_severity_model(spark, data_dir)
    telemetry = _build_replay(spark, data_dir, "telemetry")
    return response.run_crash_response(
        spark,
        telemetry,
        data_dir,
        model_path,
        unique_folder_path(spark, "live-response"),
    )


def telemetry_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming audit log of accepted readings, with status, severity and position."""
    model_path = learning.saved_severity_model(spark, data_dir)
    telemetry = _build_replay(spark, data_dir, "telemetry")
    return response.run_telemetry_log(
        spark, telemetry, data_dir, model_path, unique_folder_path(spark, "audit-log")
    )


def telemetry_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge daily deliveries into an archive and summarize it by date and vehicle."""
    daily_replay = Replay.by_day(load(spark, data_dir, "telemetry"))
    return archive.summarize_archive(
        archive.run_archive_merge(
            spark, daily_replay, unique_folder_path(spark, "archive")
        )
    )


def device_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw device message into a typed reading, or report why it was quarantined."""
    return devices.run_message_ingest(
        spark,
        _build_replay(spark, data_dir, "device_messages"),
        unique_folder_path(spark, "ingest"),
    )


def device_crash_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vehicle's first crash from the stream of raw device messages."""
    messages = _build_replay(spark, data_dir, "device_messages")
    return devices.run_device_crash_alerts(
        spark, messages, unique_folder_path(spark, "device-alerts")
    )


def vehicle_location_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full GPS feed into the vehicle register and return the updated register."""
    fixes = _build_replay(spark, data_dir, "gps_fixes")
    return fleet.run_location_upsert(
        spark, fixes, data_dir, unique_folder_path(spark, "register")
    )


def fleet_dispatch_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet state after processing all critical accident reports in arrival order."""
    accidents = _build_replay(spark, data_dir, "accidents")
    return fleet.run_fleet_dispatch(
        spark, accidents, data_dir, unique_folder_path(spark, "fleet")
    ).drop("loc", "speed_kmh")


def corridor_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal's transitions: to green when a corridor emergency starts and to red when it ends."""
    accidents = _build_replay(spark, data_dir, "accidents", min_deliveries=3)
    return signals.run_signal_switching(
        spark, accidents, data_dir, unique_folder_path(spark, "signals")
    )


def repeat_broadcast_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles alerted by each response every two seconds until its ambulance is on scene."""
    accidents = _build_replay(spark, data_dir, "accidents")
    return traffic.run_repeat_broadcasts(
        spark, accidents, data_dir, unique_folder_path(spark, "broadcasts")
    )


def live_traffic_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles with a streamed GPS fix near a critical accident in the 30 minutes after it."""
    accidents, fixes = Replay.together(
        [load(spark, data_dir, name) for name in ("accidents", "gps_fixes")]
    )
    return traffic.run_traffic_alerts(
        spark, accidents, fixes, data_dir, unique_folder_path(spark, "traffic-alerts")
    )
