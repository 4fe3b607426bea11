"""Assign ambulances to accidents and track their progress to the scene."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import geo
from roadpulse.functions.clock import seconds_between, utc_date
from roadpulse.functions.geo import Point, point
from roadpulse.functions.numbers import is_positive
from roadpulse.functions.severity import SEVERITIES
from roadpulse.operators import triage
from roadpulse.operators.matching import match_calls_in_order
from roadpulse.operators.nearest import SiteIndex
from roadpulse.operators.series import Series
from roadpulse.operators.skew import lookup_join
from roadpulse.operators.triage import (
    deduplicate_reports,
    is_critical,
    filter_valid_locations,
)
from roadpulse.workspace import materialize

AVAILABLE = "AVAILABLE"
DISPATCHED = "DISPATCHED"
EN_ROUTE = "EN_ROUTE"
ON_SCENE = "ON_SCENE"
NO_UNIT, NO_LOCATION = "NO_UNIT", "NO_LOCATION"

# An ambulance doesn't move if it starts within ARRIVAL_TOLERANCE_M, and counts as on scene within ON_SCENE_M.
ARRIVAL_TOLERANCE_M = 10.0
ON_SCENE_M = 50.0
SERVICE_RADIUS_M = 10_000.0
_ETA_ACCURACY = 10_000


def filter_units_by_status(ambulances: DataFrame, *statuses: str) -> DataFrame:
    """Return ambulances with a valid location and one of the given statuses, flattening ``lat`` and ``lon``."""
    units = filter_valid_locations(ambulances).where(
        F.col("unit_status").isin(*statuses)
    )
    return units.select(
        "ambulance_id", "loc.lat", "loc.lon", "speed_kmh", "assigned_accident"
    )


def with_nearest_available_ambulance(
    reports: DataFrame, ambulances: DataFrame
) -> DataFrame:
    """Add the nearest available ambulance to each report with a location, ignoring competing accidents."""
    index = SiteIndex.of(
        filter_units_by_status(ambulances, AVAILABLE).drop("assigned_accident"),
        "ambulance_id",
    )
    matches = index.nearest(reports, "accident_id")
    return matches.withColumn(
        "eta_minutes", geo.eta_minutes("distance_m", "speed_kmh")
    ).drop("speed_kmh")


def dispatch(
    calls: DataFrame,
    ambulances: DataFrame,
    key: str,
    called_at: str,
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Assign each call the nearest ambulance still available, in order of ``called_at`` and ``key``.

    Adds ``outcome``, ``ambulance_id``, ``distance_m`` and ``eta_minutes``. A call with a null ``lat``
    can't be served. If the calls have ``released_at``, an ambulance returns to service at that time.
    """
    units = filter_units_by_status(ambulances, AVAILABLE).withColumnRenamed(
        "ambulance_id", "unit_id"
    )
    queue = calls.where(F.col("lat").isNotNull()).withColumns(
        {"call_id": F.col(key), "called_at": F.col(called_at)}
    )
    assignments = (
        match_calls_in_order(
            queue, units.select("unit_id", "lat", "lon"), max_distance_m
        )
        .join(units, "unit_id")
        .select(
            F.col("call_id").alias(key),
            F.col("unit_id").alias("ambulance_id"),
            "distance_m",
            geo.eta_minutes("distance_m", "speed_kmh").alias("eta_minutes"),
        )
    )
    outcome = (
        F.when(F.col("lat").isNull(), NO_LOCATION)
        .when(F.col("ambulance_id").isNull(), NO_UNIT)
        .otherwise(DISPATCHED)
    )
    return calls.join(assignments, key, "left").select(
        *calls.columns,
        outcome.alias("outcome"),
        "ambulance_id",
        "distance_m",
        "eta_minutes",
    )


def dispatch_critical(
    accidents: DataFrame, ambulances: DataFrame, called_at: str = "ts"
) -> DataFrame:
    """Dispatch an ambulance to each critical accident until none are available, using each at most once."""
    calls = deduplicate_reports(accidents.where(is_critical()), called_at, "lat", "lon")
    return dispatch(calls, ambulances, "accident_id", called_at).drop("lat", "lon")


def _replay_dispatch_with_release(
    accidents: DataFrame, ambulances: DataFrame, radius_m: float
) -> DataFrame:
    calls = deduplicate_reports(
        filter_valid_locations(accidents).where(is_critical()),
        "ts",
        "lat",
        "lon",
        "released_at",
    )
    return dispatch(calls, ambulances, "accident_id", "ts", radius_m)


def dispatch_with_release(
    accidents: DataFrame, ambulances: DataFrame, radius_m: float = SERVICE_RADIUS_M
) -> DataFrame:
    """Replay dispatch within a service radius, releasing each ambulance once its scene is cleared."""
    outcomes = materialize(
        _replay_dispatch_with_release(accidents, ambulances, radius_m)
    )
    is_dispatched = F.col("outcome") == DISPATCHED
    return (
        Series.of(outcomes, ["ambulance_id"], ["ts", "accident_id"])
        .numbered("job_no")
        .rows.select(
            "accident_id",
            "outcome",
            "ambulance_id",
            F.when(is_dispatched, F.col("job_no")).alias("job_no"),
            "distance_m",
            "eta_minutes",
            F.when(is_dispatched, F.col("released_at")).alias("released_at"),
        )
    )


def summarise_workload(
    accidents: DataFrame, ambulances: DataFrame, radius_m: float = SERVICE_RADIUS_M
) -> DataFrame:
    """Aggregate job count, busy time and distances per available ambulance under :func:`dispatch_with_release`."""
    jobs_by_ambulance = _replay_dispatch_with_release(
        accidents, ambulances, radius_m
    ).groupBy("ambulance_id")
    workload = jobs_by_ambulance.agg(
        F.count("*").alias("n_jobs"),
        F.sum(seconds_between("ts", "released_at")).alias("busy_s"),
        F.avg("distance_m").alias("mean_distance_m"),
        F.max("distance_m").alias("max_distance_m"),
    )
    fleet = filter_units_by_status(ambulances, AVAILABLE).select("ambulance_id")
    return fleet.join(workload, "ambulance_id", "left").fillna(0, ["n_jobs", "busy_s"])


def get_active_responses(ambulances: DataFrame, accidents: DataFrame) -> DataFrame:
    """Return ambulances responding to an accident with a valid location, with ``unit_`` and ``site_`` coordinates."""
    units = filter_units_by_status(ambulances, DISPATCHED, EN_ROUTE).select(
        "ambulance_id",
        F.col("assigned_accident").alias("accident_id"),
        *point().named("unit_"),
        "speed_kmh",
    )
    sites = deduplicate_reports(
        filter_valid_locations(accidents), "ts", "lat", "lon"
    ).toDF("accident_id", "ts", "site_lat", "site_lon")
    return lookup_join(units, [sites], ["accident_id"], "ambulance_id").where(
        F.col("site_lat").isNotNull()
    )


def with_approach(responses: DataFrame) -> DataFrame:
    """Add the distance ``approach_m`` and initial bearing ``approach_deg`` from the unit to the site."""
    unit, site = point("unit_"), point("site_")
    return responses.withColumns(
        {
            "approach_m": geo.haversine_m(unit, site),
            "approach_deg": geo.bearing_deg(unit, site),
        }
    )


def distance_travelled_m(elapsed_s: Column) -> Column:
    """Return the distance an ambulance has travelled towards its site after ``elapsed_s`` seconds."""
    should_move = (F.col("approach_m") >= ARRIVAL_TOLERANCE_M) & is_positive(
        "speed_kmh"
    )
    return F.when(
        should_move, F.least(geo.travelled_m("speed_kmh", elapsed_s), "approach_m")
    ).otherwise(0.0)


def remaining_m(elapsed_s: Column) -> Column:
    """Return an ambulance's remaining distance to its site after ``elapsed_s`` seconds."""
    return F.col("approach_m") - distance_travelled_m(elapsed_s)


def unit_position(elapsed_s: Column) -> Point:
    """Return an ambulance's position on the great-circle path to its site after ``elapsed_s`` seconds."""
    travelled_m = distance_travelled_m(elapsed_s)
    return geo.destination(point("unit_"), F.col("approach_deg"), travelled_m).only_if(
        travelled_m > 0, point("unit_")
    )


def compute_response_progress(
    responses: DataFrame, elapsed_s: Sequence[int] = (0, 30, 60, 120, 300, 600)
) -> DataFrame:
    """Compute each responding ambulance's position, remaining distance and status at the given elapsed times."""
    elapsed = F.col("elapsed_s")
    return (
        with_approach(responses)
        .withColumn("elapsed_s", F.explode(F.lit(list(elapsed_s))))
        .select(
            "ambulance_id",
            "elapsed_s",
            "accident_id",
            *unit_position(elapsed).named(),
            remaining_m(elapsed).alias("remaining_m"),
        )
        .withColumn(
            "progress_status",
            F.when(F.col("remaining_m") < ON_SCENE_M, ON_SCENE).otherwise(EN_ROUTE),
        )
    )


def daily_report(accidents: DataFrame, ambulances: DataFrame) -> DataFrame:
    """Aggregate triage counts and critical-accident dispatch metrics per UTC day."""
    critical = deduplicate_reports(
        filter_valid_locations(accidents).where(is_critical()), "lat", "lon"
    )
    nearest_units = with_nearest_available_ambulance(critical, ambulances).select(
        "accident_id", F.col("ambulance_id").alias("nearest_id")
    )
    action = triage.triage_columns()["action"]
    outcome = F.col("outcome")
    return (
        deduplicate_reports(accidents, "ts", "severity")
        .join(
            dispatch_critical(accidents, ambulances).drop("ts"), "accident_id", "left"
        )
        .join(nearest_units, "accident_id", "left")
        .groupBy(utc_date("ts").alias("accident_date"))
        .agg(
            F.count("*").alias("n_accidents"),
            F.count_if(action == triage.LOG_ONLY).alias("n_log_only"),
            F.count_if(action == triage.ALERT_AUTHORITIES).alias("n_alert_authorities"),
            F.count_if(action == triage.FULL_EMERGENCY_RESPONSE).alias(
                "n_full_response"
            ),
            F.count_if(outcome == DISPATCHED).alias("n_dispatched"),
            F.count_if(outcome != DISPATCHED).alias("n_unserved"),
            F.count_if(F.col("ambulance_id") != F.col("nearest_id")).alias(
                "n_not_nearest"
            ),
            F.avg("eta_minutes").alias("mean_eta_minutes"),
            F.max("eta_minutes").alias("max_eta_minutes"),
        )
    )


def eta_quantiles(
    accidents: DataFrame,
    ambulances: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Measure fleet coverage per severity as approximate quantiles of the nearest available ambulance's ETA."""
    reports = deduplicate_reports(
        filter_valid_locations(accidents), "severity", "lat", "lon"
    )
    severity = F.when(F.col("severity").isin(*SEVERITIES), F.col("severity")).otherwise(
        "UNKNOWN"
    )
    quantiles = F.percentile_approx(
        "eta_minutes", [percentile / 100 for percentile in percentiles], _ETA_ACCURACY
    )
    return (
        with_nearest_available_ambulance(reports, ambulances)
        .where(F.col("eta_minutes").isNotNull())
        .groupBy(severity.alias("severity"))
        .agg(
            F.count("*").alias("n_accidents"),
            *[
                quantiles[i].alias(f"eta_p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
            F.max("eta_minutes").alias("max_eta"),
        )
    )
