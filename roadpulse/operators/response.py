"""Crash response pipeline, shared by the batch and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.crash_rules import (
    DEFAULT_DETECTOR,
    DetectorSettings,
    crash_reason,
)
from roadpulse.functions.geo import point
from roadpulse.functions.severity import SEVERITIES
from roadpulse.models.classifier import Classifier, probability_column
from roadpulse.models.severity import score_impacts
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.operators.dispatch import DISPATCHED, dispatch
from roadpulse.operators.impacts import detected_impacts
from roadpulse.operators.nearest import SiteIndex
from roadpulse.operators.triage import triage_columns
from roadpulse.operators.trips import accident_ref
from roadpulse.sources.schemas import (
    AMBULANCES_SCHEMA,
    BOOLEAN,
    DOUBLE,
    LONG,
    TEXT,
    TIME,
    double_fields,
    extended,
    make_schema,
)
from roadpulse.workspace import materialize

# Columns the pipeline requires from a crash reading. Its ``reading_id`` is used as the accident id.
IMPACT_AXES = ("acc_x", "acc_y")
_PEAKS = [
    f"max_{channel}" for channel in ("acc_mag", "acc_change", "gyro_mag", *IMPACT_AXES)
]
CRASH_COLUMNS = (
    *TRIP_KEYS,
    "reading_id",
    "ts",
    "received_at",
    "confidence",
    "impact_duration",
    *_PEAKS,
)

_CRASH_SCHEMA = make_schema(
    vehicle_id=LONG,
    trip_id=LONG,
    reading_id=LONG,
    ts=TIME,
    **double_fields("confidence", "lat", "lon"),
    severity=TEXT,
    severity_confidence=DOUBLE,
    action=TEXT,
)
PROBABILITY_COLUMNS = tuple(map(probability_column, SEVERITIES))
OUTCOMES_SCHEMA = extended(
    _CRASH_SCHEMA,
    ambulance_id=LONG,
    **double_fields("distance_m", "eta_minutes"),
    corridor_id=LONG,
    n_alerts=LONG,
)
DECISIONS_SCHEMA = extended(
    _CRASH_SCHEMA,
    message=TEXT,
    **dict.fromkeys(
        ("requires_ambulance", "requires_v2v", "requires_green_corridor"), BOOLEAN
    ),
    accident_ref=TEXT,
    received_at=TIME,
    trigger_reason=TEXT,
    **double_fields(*PROBABILITY_COLUMNS, *LIVE_FEATURES),
)
DISPATCHES_SCHEMA = make_schema(
    accident_id=LONG,
    ambulance_id=LONG,
    dispatched_at=TIME,
    **double_fields("distance_m", "eta_minutes"),
    corridor_id=LONG,
)
FLEET_SCHEMA = extended(
    AMBULANCES_SCHEMA, dispatched_at=TIME, **double_fields("distance_m", "eta_minutes")
)


def triage_crashes(
    crashes: DataFrame, model: Classifier, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Return each geolocated crash's severity and triage decision, with its trigger, class probabilities and model inputs."""
    impacts = detected_impacts(
        crashes.withColumn("trigger_reason", crash_reason()), settings
    )
    scored = score_impacts(impacts, "reading_id", model, "severity_confidence")
    model_inputs = dict(zip(model.inputs.fills, model.inputs.numeric_values(scored)))
    decisions = scored.withColumn("severity", F.col("predicted")).withColumns(
        {**triage_columns(), "accident_ref": accident_ref(), **model_inputs}
    )
    return decisions.select(*DECISIONS_SCHEMA.names)


def dispatch_ambulances(
    decisions: DataFrame, ambulances: DataFrame, corridors: SiteIndex, called_at: str
) -> DataFrame:
    """Dispatch the required ambulances in ``called_at`` order and return ``DISPATCHES_SCHEMA`` rows with the nearest corridor."""
    calls = decisions.where("requires_ambulance").select(
        F.col("reading_id").alias("accident_id"),
        F.col(called_at).alias("dispatched_at"),
        "lat",
        "lon",
    )
    dispatched = dispatch(calls, ambulances, "accident_id", "dispatched_at").where(
        F.col("outcome") == DISPATCHED
    )
    return corridors.nearest(
        materialize(dispatched), "accident_id", distance="signal_distance_m"
    ).select(*DISPATCHES_SCHEMA.names)


def with_dispatch_positions(
    dispatches: DataFrame, decisions: DataFrame, ambulances: DataFrame
) -> DataFrame:
    """Join each dispatch to its ambulance and crash site coordinates, where traffic alerts originate."""
    stations = ambulances.select("ambulance_id", *point("loc.").named("unit_"))
    sites = decisions.select(
        F.col("reading_id").alias("accident_id"), *point().named("site_")
    )
    dispatched = dispatches.select(
        "ambulance_id", "accident_id", F.col("dispatched_at").alias("ts")
    )
    return dispatched.join(sites, "accident_id").join(stations, "ambulance_id")


def summarise_outcomes(
    decisions: DataFrame, dispatches: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Return one row per crash with its dispatch details and alert count."""
    alert_counts = alerts.groupBy("accident_id").agg(F.count("*").alias("n_alerts"))
    responses = dispatches.join(alert_counts, "accident_id", "left").withColumnRenamed(
        "accident_id", "reading_id"
    )
    return (
        decisions.join(responses, "reading_id", "left")
        .fillna(0, "n_alerts")
        .select(*OUTCOMES_SCHEMA.names)
    )


def build_fleet_updates(fleet: DataFrame, dispatches: DataFrame) -> DataFrame:
    """Return the updated ``FLEET_SCHEMA`` row for each dispatched ambulance."""
    dispatched = fleet.select("ambulance_id", "loc", "speed_kmh").join(
        dispatches, "ambulance_id"
    )
    updates = dispatched.withColumns(
        {"unit_status": F.lit(DISPATCHED), "assigned_accident": F.col("accident_id")}
    )
    return updates.select(*FLEET_SCHEMA.names)
