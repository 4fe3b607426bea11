"""Queries on the response to reported accidents: triage, ambulances, alerts and traffic signals."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.jobs import accident_logs
from roadpulse.jobs.fleet_export import export_fleet, read_fleet_export
from roadpulse.operators import alerts, corridors, dispatch, triage
from roadpulse.sources.tables import load
from roadpulse.workspace import materialize, unique_folder_path

logger = logging.getLogger(__name__)


def _load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, name) for name in names]


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return dispatch.get_active_responses(
        *_load_tables(spark, data_dir, "ambulances", "accidents")
    )


def triage_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each accident's triage decision by date and return it; the reported severity determines the action."""
    return accident_logs.log_decisions(
        spark, data_dir, unique_folder_path(spark, "decisions")
    ).drop("decision_date")


def nearest_ambulance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest available ambulance and its ETA for each accident with a valid location."""
    accidents, ambulances = _load_tables(spark, data_dir, "accidents", "ambulances")
    reports = triage.deduplicate_reports(
        triage.filter_valid_locations(accidents), "lat", "lon"
    )
    return dispatch.with_nearest_available_ambulance(reports, ambulances).drop(
        "lat", "lon"
    )


def ambulance_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ambulances to critical accidents in chronological order and return the dispatch log."""
    return accident_logs.log_dispatches(
        spark, data_dir, unique_folder_path(spark, "dispatches")
    )


def dispatch_with_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate dispatch with ambulances that cover a 10 km radius and return to service, to find coverage gaps."""
    return dispatch.dispatch_with_release(
        *_load_tables(spark, data_dir, "accidents", "ambulances")
    )


def ambulance_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each available ambulance's workload in ``dispatch_with_release``, to find overloaded and idle units."""
    return dispatch.summarise_workload(
        *_load_tables(spark, data_dir, "accidents", "ambulances")
    )


def ambulance_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each responding ambulance's position and arrival status over its first ten minutes."""
    return dispatch.compute_response_progress(_responses(spark, data_dir))


def response_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily accident counts by action, with dispatch metrics for critical accidents."""
    return dispatch.daily_report(
        *_load_tables(spark, data_dir, "accidents", "ambulances")
    )


def eta_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the nearest available ambulance's ETA, per severity."""
    return dispatch.eta_quantiles(
        *_load_tables(spark, data_dir, "accidents", "ambulances")
    )


def approaching_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that responding ambulances send to nearby vehicles."""
    return alerts.approaching_alerts(
        *_load_tables(spark, data_dir, "ambulances", "vehicles")
    )


def accident_ahead_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts sent to non-ambulance vehicles near critical accidents."""
    accidents, vehicles = _load_tables(spark, data_dir, "accidents", "vehicles")
    critical_sites = triage.deduplicate_reports(
        triage.filter_valid_locations(accidents).where(triage.is_critical()),
        "lat",
        "lon",
    )
    return alerts.accident_ahead_alerts(critical_sites, vehicles)


def alert_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return messages of all three alert types, numbered sequentially per response."""
    return accident_logs.log_alerts(
        spark, data_dir, unique_folder_path(spark, "alerts")
    ).select(
        "ambulance_id",
        "message_no",
        "accident_id",
        "message_ref",
        "kind",
        "vehicle_id",
        "distance_m",
    )


def alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and recipient vehicles per response, and log the total message count."""
    totals = materialize(
        alerts.alert_totals(
            _responses(spark, data_dir), load(spark, data_dir, "vehicles")
        )
    )
    logger.info(
        "all responses together send %d messages",
        totals.agg(F.sum("n_messages")).first()[0] or 0,
    )
    return totals


def vehicle_alert_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's received message count and final alert state."""
    return alerts.vehicle_alert_state(
        _responses(spark, data_dir), load(spark, data_dir, "vehicles")
    )


def warning_zone_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-ambulance vehicle's nearest responding ambulance and whether it is close enough to yield to."""
    return alerts.warning_zone_status(
        *_load_tables(spark, data_dir, "ambulances", "vehicles")
    )


def fleet_record_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write vehicles, ambulances and signals as nested JSON records, and read them back."""
    output_dir = unique_folder_path(spark, "fleet-export")
    export_fleet(spark, data_dir, output_dir)
    return read_fleet_export(spark, output_dir)


def signal_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance from each traffic signal to its corridor's ambulance route."""
    return corridors.signal_route_distance(
        *_load_tables(spark, data_dir, "traffic_signals", "corridors")
    )


def corridor_emergency_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged intervals during which each corridor's signals are held green for critical accidents."""
    accidents, signals = _load_tables(spark, data_dir, "accidents", "traffic_signals")
    return corridors.with_signal_counts(
        corridors.emergency_periods(accidents).drop("period_no"), signals
    )


def signal_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of each signal in an accident's corridor at the time of the accident."""
    return corridors.signal_states(
        *_load_tables(spark, data_dir, "accidents", "traffic_signals")
    )
