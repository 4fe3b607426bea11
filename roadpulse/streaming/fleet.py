"""Streaming upserts for the ambulance fleet and the vehicle register."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.numbers import holds, nan_to_null
from roadpulse.operators import response
from roadpulse.operators.cleaning import conform_to_schema, first_per_key
from roadpulse.operators.dispatch import dispatch_critical
from roadpulse.operators.tracks import filter_valid_fixes
from roadpulse.operators.triage import is_critical
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    GPS_FIXES_SCHEMA,
    LONG,
    TEXT,
    TIME,
    double_fields,
    make_schema,
)
from roadpulse.sources.tables import load
from roadpulse.streaming.feed import Feed, run_streams, build_foreach_batch_writer
from roadpulse.streaming.response import fleet_table
from roadpulse.workspace import materialize

INSERTED = "INSERTED"
UPDATED = "UPDATED"
UNCHANGED = "UNCHANGED"
_MOTION_COLUMNS = ("lat", "lon", "speed_kmh", "heading_deg")

CALL_LOG_SCHEMA = make_schema(
    accident_id=LONG,
    received_at=TIME,
    outcome=TEXT,
    ambulance_id=LONG,
    **double_fields("distance_m", "eta_minutes"),
)
REGISTER_SCHEMA = make_schema(
    vehicle_id=LONG,
    vehicle_type=TEXT,
    **double_fields(*_MOTION_COLUMNS),
    seen_at=TIME,
    origin=TEXT,
    fix_id=LONG,
)


def run_fleet_dispatch(
    spark: SparkSession, accidents: Feed, data_dir: str, output_dir: str
) -> DataFrame:
    """Dispatch ambulances from the accident stream, assigning each at most once, and return the fleet.

    The ``calls`` log records every critical accident, whether or not an ambulance was dispatched.
    """
    calls = KeyedTable(spark, f"{output_dir}/calls", ["accident_id"], CALL_LOG_SCHEMA)
    fleet = fleet_table(spark, output_dir)
    fleet.seed(
        conform_to_schema(load(spark, data_dir, "ambulances"), response.FLEET_SCHEMA)
    )

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        ambulances = fleet.read(before=batch_id)
        new_reports = materialize(calls.unknown(batch_df, batch_id))
        if new_reports.isEmpty():
            return
        logged_calls = calls.upsert(
            dispatch_critical(new_reports, ambulances, called_at="received_at"),
            batch_id,
        )
        dispatches = logged_calls.withColumnRenamed("received_at", "dispatched_at")
        fleet.upsert(response.build_fleet_updates(ambulances, dispatches), batch_id)

    reports = (
        accidents.read(spark, ACCIDENTS_SCHEMA)
        .where(is_critical())
        .drop("impact", "road_context", "remarks")
    )
    run_streams(
        spark,
        [accidents],
        build_foreach_batch_writer(reports, output_dir, "dispatch", dispatch_batch),
    )
    return fleet.read()


def run_location_upsert(
    spark: SparkSession, fixes: Feed, data_dir: str, output_dir: str
) -> DataFrame:
    """Upsert GPS fixes into a copy of the vehicle register and return it. Stale fixes are ignored."""
    register = KeyedTable(
        spark, f"{output_dir}/register", ["vehicle_id"], REGISTER_SCHEMA
    )
    nan_to_null_columns = {name: nan_to_null(name) for name in _MOTION_COLUMNS}
    registered_vehicles = load(spark, data_dir, "vehicles").select(
        "*", "loc.*", F.lit(UNCHANGED).alias("origin")
    )
    register.seed(
        conform_to_schema(
            registered_vehicles.withColumns(nan_to_null_columns), REGISTER_SCHEMA
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_fixes = materialize(
            first_per_key(batch_df, ["vehicle_id"], [F.desc("ts"), F.desc("fix_id")])
        )
        existing_vehicles = register.known(latest_fixes, before=batch_id).select(
            "vehicle_id",
            "vehicle_type",
            "seen_at",
            "origin",
            F.col("fix_id").alias("known_fix_id"),
        )
        ts = F.col("ts")
        seen_at = F.col("seen_at")
        origin = F.col("origin")
        is_newer = ~holds(ts <= seen_at) | (
            (ts == seen_at) & (F.col("fix_id") > F.col("known_fix_id"))
        )
        changes = latest_fixes.join(existing_vehicles, "vehicle_id", "left").where(
            is_newer
        )
        new_origin = F.when(origin.isin(UNCHANGED, UPDATED), UPDATED).otherwise(
            INSERTED
        )
        register.upsert(
            changes.withColumns(
                {**nan_to_null_columns, "seen_at": ts, "origin": new_origin}
            ),
            batch_id,
        )

    positions = filter_valid_fixes(fixes.read(spark, GPS_FIXES_SCHEMA)).select(
        "vehicle_id", "fix_id", "ts", *_MOTION_COLUMNS
    )
    run_streams(
        spark,
        [fixes],
        build_foreach_batch_writer(positions, output_dir, "register", upsert_batch),
    )
    return register.read().drop("fix_id")
