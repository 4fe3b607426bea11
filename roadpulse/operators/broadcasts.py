"""Periodic alert broadcasts to moving vehicles while an ambulance is en route to an accident.

This is a spatiotemporal radius join, keyed by one-minute time slot and grid cell. Each sender row holds its
broadcasts for that slot, and each vehicle row holds its trajectory. Only candidate pairs are exploded into
individual broadcasts, which are counted map-side, so per-vehicle, per-broadcast rows are never stored or shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import geo
from roadpulse.functions.clock import add_seconds
from roadpulse.functions.geo import Vector, point
from roadpulse.functions.numbers import is_positive
from roadpulse.operators import dispatch
from roadpulse.operators.alerts import (
    RADIO_RANGE_M,
    WARNING_ZONE_M,
    is_recipient,
    select_receivers,
    transmitters,
)
from roadpulse.operators.cleaning import computed_once
from roadpulse.operators.proximity import CELL, POINTS_PER_SALT, Grid
from roadpulse.operators.skew import (
    broadcast_if_small,
    salt_both_sides,
    force_repartition,
)
from roadpulse.operators.tracks import is_moving
from roadpulse.workspace import materialize

INTERVAL_S = 2
LONGEST_RESPONSE_S = 1800

_SLOT_S = 60
# Maximum distance from a vehicle's mid-slot position. Faster vehicles get a separate position per broadcast.
_MAX_DRIFT_M = 1000.0
_SEARCH_RADIUS_M = RADIO_RANGE_M + _MAX_DRIFT_M
# A sender's search area overlaps about four cells of this size.
_GRID = Grid(2 * _SEARCH_RADIUS_M)
_DISTANCE_MARGIN_M = 1.0
# Ranges are inclusive and constant speeds can put a vehicle exactly on the boundary, so allow for floating-point error.
TIE_TOLERANCE_M = 2e-8


def broadcast_schedule(responses: DataFrame) -> DataFrame:
    """Return one row per response and ``elapsed_s``, up to and including the first broadcast made on scene."""
    elapsed = F.col("elapsed_s")
    travel_time_s = F.when(
        is_positive("speed_kmh"),
        F.col("approach_m") * geo.KMH_PER_MPS / F.col("speed_kmh"),
    )
    max_elapsed_s = F.least(travel_time_s + INTERVAL_S, F.lit(LONGEST_RESPONSE_S)).cast(
        "int"
    )
    return (
        dispatch.with_approach(responses)
        .withColumn(
            "elapsed_s",
            F.explode(F.sequence(F.lit(0), max_elapsed_s, F.lit(INTERVAL_S))),
        )
        .where(
            (elapsed == 0)
            | (dispatch.remaining_m(elapsed - INTERVAL_S) >= dispatch.ON_SCENE_M)
        )
    )


def repeat_broadcasts(responses: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count the messages delivered, by kind, for each broadcast of each response."""
    schedule = materialize(
        broadcast_schedule(force_repartition(responses, "ambulance_id")).select(
            "ambulance_id",
            "elapsed_s",
            "accident_id",
            add_seconds("ts", F.col("elapsed_s")).alias("broadcast_at"),
            *dispatch.unit_position(F.col("elapsed_s")).named("unit_"),
            "site_lat",
            "site_lon",
        )
    )
    senders = transmitters(force_repartition(schedule, "ambulance_id"), point("unit_"))
    sender_slots = materialize(_broadcasts_by_slot(senders))
    receiver_legs = materialize(
        _candidate_legs(transmitters(schedule, point("unit_")), sender_slots, vehicles)
    )
    sender_slots, receiver_legs, join_keys = salt_both_sides(
        sender_slots, receiver_legs, ["slot", CELL], POINTS_PER_SALT
    )
    # Compute the vectors after the shuffle because they are larger than the columns they are derived from.
    leg_midpoints = _with_extrapolated_position(
        _with_course(force_repartition(receiver_legs, *join_keys)),
        F.col("middle_s"),
        "middle_",
    )
    # Force a sort-merge join: Spark's size estimates ignore rows added by explode, so it might broadcast a large side.
    candidate_pairs = sender_slots.join(leg_midpoints.hint("merge"), join_keys).where(
        _may_be_in_range() & is_recipient()
    )
    exploded = candidate_pairs.select("*", F.inline("broadcasts")).drop("broadcasts")
    elapsed = F.col("elapsed_s")
    from_unit = F.col("from_unit")
    counts = (
        _with_extrapolated_position(
            exploded.where(F.abs(elapsed - F.col("middle_s")) <= _half_leg_s()), elapsed
        )
        .withColumn("gap", _squared_distance(_vector(), _vector("sender_")))
        .transform(computed_once, "gap")
        .where(_is_within(RADIO_RANGE_M))
        .groupBy("ambulance_id", "elapsed_s")
        .agg(
            F.count_if(from_unit).alias("n_approaching"),
            F.count_if(~from_unit).alias("n_accident_ahead"),
            F.count_if(from_unit).alias("n_corridor"),
            F.count_if(from_unit & _is_within(WARNING_ZONE_M)).alias("n_in_zone"),
        )
    )
    broadcasts = schedule.select(
        "ambulance_id", "elapsed_s", "accident_id", "broadcast_at"
    )
    return broadcasts.join(counts, ["ambulance_id", "elapsed_s"], "left").fillna(0)


def _vector(prefix: str = "") -> Vector:
    return F.col(f"{prefix}x"), F.col(f"{prefix}y"), F.col(f"{prefix}z")


def _alias_vector(vector: Vector, prefix: str = "") -> list[Column]:
    return [component.alias(prefix + axis) for component, axis in zip(vector, "xyz")]


def _squared_distance(a: Vector, b: Vector) -> Column:
    return sum((a_i - b_i) * (a_i - b_i) for a_i, b_i in zip(a, b))


def _is_within(radius_m: float) -> Column:
    """True if the great-circle distance is within ``radius_m``, based on the squared chord length ``gap``."""
    return (
        F.col("gap")
        <= (2 * math.sin((radius_m + TIE_TOLERANCE_M) / (2 * geo.EARTH_RADIUS_M))) ** 2
    )


def _travelled_radians(seconds: Column) -> Column:
    return F.when(
        is_moving(), geo.travelled_m("speed_kmh", seconds) / geo.EARTH_RADIUS_M
    ).otherwise(0.0)


def _exceeds_max_drift() -> Column:
    return is_moving() & (
        geo.travelled_m("speed_kmh", F.lit(_SLOT_S / 2)) > _MAX_DRIFT_M
    )


def _half_leg_s() -> Column:
    """Return the number of seconds a vehicle's leg extends on either side of ``middle_s``."""
    return F.when(_exceeds_max_drift(), 0).otherwise(_SLOT_S // 2)


def _may_be_in_range() -> Column:
    """Prefilter pairs: false only if a vehicle is out of range of all of a sender's broadcasts for its entire leg."""
    max_distance = (
        (RADIO_RANGE_M + _DISTANCE_MARGIN_M) / geo.EARTH_RADIUS_M
        + F.col("extent")
        + _travelled_radians(_half_leg_s())
    )
    return (
        F.sqrt(_squared_distance(_vector("middle_"), _vector("centre_")))
        <= max_distance
    )


def _with_course(vehicles: DataFrame) -> DataFrame:
    """Add each vehicle's initial position vector (``start_``) and heading vector (``way_``)."""
    heading = geo.heading_vector(
        point(), F.when(is_moving(), F.col("heading_deg")).otherwise(0.0)
    )
    return vehicles.select(
        "*",
        *_alias_vector(geo.unit_vector(point()), "start_"),
        *_alias_vector(heading, "way_"),
    )


def _with_extrapolated_position(
    vehicles: DataFrame, seconds: Column, prefix: str = ""
) -> DataFrame:
    """Add each vehicle's position vector after ``seconds``, assuming it maintains its speed and course."""
    with_trig = vehicles.withColumns(
        {
            "cos": F.cos(_travelled_radians(seconds)),
            "sin": F.sin(_travelled_radians(seconds)),
        }
    )
    position = [
        start * F.col("cos") + heading * F.col("sin")
        for start, heading in zip(_vector("start_"), _vector("way_"))
    ]
    return with_trig.select(*vehicles.columns, *_alias_vector(position, prefix))


def _slot_of(seconds_col: str) -> Column:
    return F.floor(F.col(seconds_col) / _SLOT_S).cast("int")


def _broadcasts_by_slot(senders: DataFrame) -> DataFrame:
    """Group ``broadcasts`` by sender, slot and nearby cell, with a bounding sphere (``centre_``, radius ``extent``)."""
    sender = point("sender_")
    components = _vector("sender_")
    positions = senders.select(
        "*",
        _slot_of("elapsed_s").alias("slot"),
        *_alias_vector(geo.unit_vector(sender), "sender_"),
    )
    bbox_min = tuple(map(F.min, components))
    bbox_max = tuple(map(F.max, components))
    return (
        _GRID.with_cells_near(positions, sender, _SEARCH_RADIUS_M)
        .groupBy("ambulance_id", "from_unit", "slot", CELL)
        .agg(
            F.collect_list(F.struct("elapsed_s", *components)).alias("broadcasts"),
            *_alias_vector(
                [(low + high) / 2 for low, high in zip(bbox_min, bbox_max)], "centre_"
            ),
            (F.sqrt(_squared_distance(bbox_min, bbox_max)) / 2).alias("extent"),
        )
    )


def _filter_by_start_position(
    vehicles: DataFrame, senders: DataFrame, radius_m: float
) -> DataFrame:
    """Keep vehicles that start within ``radius_m`` of any sender position. May include false positives."""
    grid = Grid(radius_m)
    cells = materialize(
        grid.with_cells_near(senders, point("sender_"), radius_m)
        .select(CELL)
        .distinct()
    )
    return (
        vehicles.withColumn(CELL, grid.cell_of(point()))
        .join(broadcast_if_small(cells), CELL, "left_semi")
        .drop(CELL)
    )


def _candidate_legs(
    senders: DataFrame, sender_slots: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return the vehicle legs that may be in range of a sender, with the slot and cell at ``middle_s``.

    A leg is a trajectory segment covering a whole slot or, for a fast vehicle, a single broadcast time.
    """
    slot_bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("slot"))
    slot_bitmasks = materialize(
        sender_slots.groupBy(CELL).agg(F.bit_or(slot_bit).alias("slots"))
    )
    n_slots = (slot_bitmasks.agg(F.max("slots")).first()[0] or 1).bit_length()

    receivers = select_receivers(vehicles, "speed_kmh", "heading_deg")
    nearby = _filter_by_start_position(
        receivers.where(~_exceeds_max_drift()),
        senders,
        RADIO_RANGE_M + 2 * _MAX_DRIFT_M * n_slots,
    )
    trajectories = _with_course(
        force_repartition(
            nearby.unionByName(receivers.where(_exceeds_max_drift())), "vehicle_id"
        )
    )
    midpoint_times = F.sequence(
        _half_leg_s(),
        F.lit(n_slots * _SLOT_S - 1),
        F.when(_exceeds_max_drift(), INTERVAL_S).otherwise(_SLOT_S),
    )
    return (
        _with_extrapolated_position(
            trajectories.withColumn("middle_s", F.explode(midpoint_times)),
            F.col("middle_s"),
        )
        .withColumns(
            {
                "slot": _slot_of("middle_s"),
                CELL: _GRID.cell_of(geo.position_of(_vector())),
            }
        )
        .join(broadcast_if_small(slot_bitmasks), CELL)
        .where(F.col("slots").bitwiseAND(slot_bit) != 0)
        .select(*receivers.columns, "middle_s", "slot", CELL)
    )
