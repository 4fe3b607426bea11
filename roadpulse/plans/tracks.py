"""Queries on vehicle positions and movement."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.motion import is_usable
from roadpulse.operators import tracks
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.plans.detection import first_crashes
from roadpulse.sources.tables import load


def _reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        load(spark, data_dir, "telemetry")
        .where(is_usable())
        .select("reading_id", *TRIP_KEYS, "ts")
    )


def reading_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each usable reading to its vehicle's latest GPS fix, including the age of the fix."""
    readings = _reading_times(spark, data_dir)
    fixes = load(spark, data_dir, "gps_fixes")
    return tracks.attach_positions(readings, fixes).drop("speed_kmh")


def frozen_crash_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's track, with the position frozen at the crash site once a crash is detected."""
    readings = _reading_times(spark, data_dir)
    fixes = load(spark, data_dir, "gps_fixes")
    track = tracks.frozen_track(readings, fixes, first_crashes(spark, data_dir))
    return track.select(
        "reading_id", *TRIP_KEYS, "ts", "crashed", "lat", "lon", "speed_kmh"
    )


def dead_reckoning_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each track from speed and heading alone, and measure its drift from GPS."""
    return tracks.dead_reckoning(load(spark, data_dir, "gps_fixes"))


def track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance, bearing and implied speed between each vehicle's consecutive GPS fixes."""
    return tracks.track_legs(load(spark, data_dir, "gps_fixes"))


def vehicle_position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each registered vehicle's position over the next minute at constant speed and course."""
    return tracks.forecast_positions(load(spark, data_dir, "vehicles"))
