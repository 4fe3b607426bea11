"""Vehicle-to-vehicle alerts sent during an emergency response.

Operators that return messages join senders to individual vehicles. Operators that only return counts first
group vehicles guaranteed to receive the same messages, so co-located vehicles collapse into one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import Point, is_valid, point
from roadpulse.functions.numbers import fixed_text, holds
from roadpulse.operators.dispatch import DISPATCHED, EN_ROUTE, filter_units_by_status
from roadpulse.operators.nearest import SiteIndex
from roadpulse.operators.proximity import is_within, radius_join
from roadpulse.operators.series import Series
from roadpulse.operators.skew import lookup_join
from roadpulse.operators.triage import filter_valid_locations
from roadpulse.sources.schemas import DOUBLE, LONG, TEXT, TIME, make_schema
from roadpulse.workspace import materialize

RADIO_RANGE_M = 1000.0
WARNING_ZONE_M = 500.0

APPROACHING = "EMERGENCY_APPROACHING"
ACCIDENT_AHEAD = "ACCIDENT_AHEAD"
CORRIDOR_ACTIVE = "GREEN_CORRIDOR_ACTIVE"
# Message templates by kind, in send order; %s is the distance in whole metres.
MESSAGE_TEXTS = {
    APPROACHING: "Emergency ambulance approaching. Distance: %sm. Please clear route.",
    ACCIDENT_AHEAD: "Accident ahead at %sm. Proceed with caution.",
    CORRIDOR_ACTIVE: "Green corridor active. Traffic signals coordinated for emergency vehicle.",
}
MESSAGES_SCHEMA = make_schema(
    ambulance_id=LONG,
    message_no=LONG,
    accident_id=LONG,
    message_ref=TEXT,
    kind=TEXT,
    vehicle_id=LONG,
    distance_m=DOUBLE,
    sent_at=TIME,
    sender=TEXT,
    sender_lat=DOUBLE,
    sender_lon=DOUBLE,
    content=TEXT,
)
_RECEIVER_GROUP_KEYS = ("lat", "lon", "is_ordinary", "is_sender", "own_id")


def message_text(kind: str) -> Column:
    """Format the message template for ``kind`` with the row's ``distance_m``."""
    return F.format_string(MESSAGE_TEXTS[kind], fixed_text("distance_m", 0))


def is_ordinary() -> Column:
    """True for any vehicle that isn't registered as an ambulance; never null."""
    return ~F.col("vehicle_type").eqNullSafe("AMBULANCE")


def is_recipient() -> Column:
    """True for eligible recipients: ambulances send to all other vehicles, accident sites to non-ambulances."""
    is_other_vehicle = ~F.col("vehicle_id").eqNullSafe(F.col("ambulance_id"))
    return F.when(F.col("from_unit"), is_other_vehicle).otherwise(F.col("is_ordinary"))


def select_receivers(vehicles: DataFrame, *columns: str) -> DataFrame:
    """Select the vehicles that have a valid location, with ``lat``, ``lon`` and ``is_ordinary``."""
    return filter_valid_locations(vehicles).select(
        "vehicle_id", "loc.lat", "loc.lon", is_ordinary().alias("is_ordinary"), *columns
    )


def transmitters(responses: DataFrame, unit_position: Point) -> DataFrame:
    """Explode each response into two rows with a ``sender_`` position: the ambulance (``from_unit``) and the site."""
    sender = unit_position.only_if(F.col("from_unit"), otherwise=point("site_"))
    return responses.withColumn("from_unit", F.explode(F.lit([True, False]))).select(
        "*", *sender.named("sender_")
    )


def _join_within_range(
    senders: DataFrame, receivers: DataFrame, radius_m: float = RADIO_RANGE_M
) -> DataFrame:
    return radius_join(senders, point("sender_"), receivers, point(), radius_m)


def _receptions(responses: DataFrame, receivers: DataFrame) -> DataFrame:
    return _join_within_range(transmitters(responses, point("unit_")), receivers).where(
        is_recipient()
    )


def approaching_alerts(ambulances: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build alerts for all other vehicles within radio range of each responding ambulance."""
    senders = filter_units_by_status(ambulances, DISPATCHED, EN_ROUTE).select(
        "ambulance_id", *point().named("sender_")
    )
    return (
        _join_within_range(senders, select_receivers(vehicles))
        .where(F.col("vehicle_id") != F.col("ambulance_id"))
        .select(
            "ambulance_id",
            "vehicle_id",
            "distance_m",
            (F.col("distance_m") <= WARNING_ZONE_M).alias("alert_active"),
            message_text(APPROACHING).alias("content"),
        )
    )


def accident_ahead_alerts(sites: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build alerts for all non-ambulance vehicles within radio range of each geolocated accident site."""
    senders = sites.select("accident_id", *point().named("sender_"))
    in_range = _join_within_range(
        senders, select_receivers(vehicles).where("is_ordinary")
    )
    return in_range.select(
        "accident_id",
        "vehicle_id",
        "distance_m",
        message_text(ACCIDENT_AHEAD).alias("content"),
    )


def alert_messages(responses: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Build the messages for each response's broadcast, numbered by kind and then vehicle.

    One radius join covers all three kinds, since corridor and approaching messages have the same recipients.
    """
    kinds = list(MESSAGE_TEXTS)
    unit_kind_indices = F.lit([kinds.index(APPROACHING), kinds.index(CORRIDOR_ACTIVE)])
    receptions = materialize(
        _receptions(responses, select_receivers(vehicles)).select(
            "ambulance_id",
            "accident_id",
            "ts",
            "from_unit",
            "sender_lat",
            "sender_lon",
            "vehicle_id",
            "distance_m",
        )
    )
    messages = receptions.withColumn(
        "kind_no",
        F.explode(
            F.when(F.col("from_unit"), unit_kind_indices).otherwise(
                F.lit([kinds.index(ACCIDENT_AHEAD)])
            )
        ),
    )
    message_no = F.col("message_no").cast("string")
    kind = F.get(F.lit(kinds), F.col("kind_no"))
    sender = F.when(
        F.col("from_unit"),
        F.concat(F.lit("AMB-"), F.col("ambulance_id").cast("string")),
    )
    return (
        Series.of(messages, ["ambulance_id"], ["kind_no", "vehicle_id"])
        .numbered("message_no")
        .rows.select(
            "ambulance_id",
            "message_no",
            "accident_id",
            F.concat(
                F.lit("V2V-"),
                F.repeat(F.lit("0"), 4 - F.length(message_no)),
                message_no,
            ).alias("message_ref"),
            kind.alias("kind"),
            "vehicle_id",
            "distance_m",
            F.col("ts").alias("sent_at"),
            sender.otherwise("ACCIDENT-SITE").alias("sender"),
            "sender_lat",
            "sender_lon",
            F.coalesce(
                *[F.when(kind == name, message_text(name)) for name in kinds]
            ).alias("content"),
        )
    )


def _with_receiver_group(vehicles: DataFrame, responses: DataFrame) -> DataFrame:
    """Derive each vehicle's ``_RECEIVER_GROUP_KEYS``, which fully determine the messages it receives.

    A vehicle's id only affects its group if the vehicle is also a sender.
    """
    senders = responses.select(
        F.col("ambulance_id").alias("vehicle_id"), F.col("ambulance_id").alias("own_id")
    )
    return vehicles.join(senders, "vehicle_id", "left").select(
        "vehicle_id",
        "loc.lat",
        "loc.lon",
        is_ordinary().alias("is_ordinary"),
        F.col("own_id").isNotNull().alias("is_sender"),
        F.coalesce("own_id", F.lit(0)).alias("own_id"),
    )


def _group_receptions(responses: DataFrame, receivers: DataFrame) -> DataFrame:
    groups = materialize(
        receivers.where(is_valid(point()))
        .groupBy(*_RECEIVER_GROUP_KEYS)
        .agg(F.count("*").alias("size"))
    )
    return _receptions(
        responses,
        groups.withColumn("vehicle_id", F.when(F.col("is_sender"), F.col("own_id"))),
    )


def alert_totals(responses: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Count messages by kind and distinct recipient vehicles for each response."""
    responses = materialize(responses)
    from_unit = F.col("from_unit")
    is_self_match = holds(F.col("vehicle_id") == F.col("ambulance_id"))
    receives_from_unit = (
        is_within(point("unit_"), point(), RADIO_RANGE_M) & ~is_self_match
    )

    def count_vehicles_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("size")))

    counts = (
        _group_receptions(responses, _with_receiver_group(vehicles, responses))
        .groupBy("ambulance_id")
        .agg(
            count_vehicles_if(from_unit).alias("n_approaching"),
            count_vehicles_if(~from_unit).alias("n_accident_ahead"),
            count_vehicles_if(from_unit | ~receives_from_unit).alias("n_vehicles"),
        )
    )
    totals = (
        responses.select("ambulance_id", "accident_id")
        .join(counts, "ambulance_id", "left")
        .fillna(0)
    )
    return totals.select(
        "ambulance_id",
        "accident_id",
        "n_approaching",
        "n_accident_ahead",
        F.col("n_approaching").alias("n_corridor"),
        (2 * F.col("n_approaching") + F.col("n_accident_ahead")).alias("n_messages"),
        "n_vehicles",
    )


def vehicle_alert_state(responses: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return each vehicle's message count and the alert flag from the latest message that updates it."""
    responses = materialize(responses)
    from_unit = F.col("from_unit")
    receivers = _with_receiver_group(vehicles, responses)
    # Broadcasts are ordered by accident time, then ambulance id. Within each, the site's message sorts last.
    message = F.struct(
        "ts",
        "ambulance_id",
        (~from_unit).alias("from_site"),
        (~from_unit | (F.col("distance_m") <= WARNING_ZONE_M)).alias("alerts"),
    )
    group_state = (
        _group_receptions(responses, receivers)
        .groupBy(*_RECEIVER_GROUP_KEYS)
        .agg(
            F.sum(F.when(from_unit, 2).otherwise(1)).alias("n_messages"),
            F.max(message).alias("last"),
        )
    )
    from_site = F.col("last.from_site")
    return lookup_join(
        receivers, [group_state], _RECEIVER_GROUP_KEYS, "vehicle_id"
    ).select(
        "vehicle_id",
        F.coalesce("n_messages", F.lit(0)).alias("n_messages"),
        holds(F.col("last.alerts")).alias("alert_active"),
        F.col("last.ambulance_id").alias("set_by_ambulance"),
        F.when(from_site, ACCIDENT_AHEAD)
        .when(~from_site, APPROACHING)
        .alias("set_by_kind"),
    )


def warning_zone_status(ambulances: DataFrame, vehicles: DataFrame) -> DataFrame:
    """For each non-ambulance vehicle, find the nearest responding ambulance and count those in warning range."""
    units = filter_units_by_status(ambulances, DISPATCHED, EN_ROUTE).select(
        "ambulance_id", "lat", "lon"
    )
    receivers = select_receivers(vehicles).where("is_ordinary").drop("is_ordinary")

    unit_locations = units.groupBy(*point().named("sender_")).agg(
        F.count("*").alias("n_units")
    )
    in_zone = _join_within_range(unit_locations, receivers, WARNING_ZONE_M).select(
        "vehicle_id", "n_units"
    )
    self_matches = (
        receivers.join(
            units.select(
                F.col("ambulance_id").alias("vehicle_id"), *point().named("sender_")
            ),
            "vehicle_id",
        )
        .where(is_within(point("sender_"), point(), WARNING_ZONE_M))
        .select("vehicle_id", F.lit(-1).alias("n_units"))
    )
    counts = (
        in_zone.unionByName(self_matches)
        .groupBy("vehicle_id")
        .agg(F.sum("n_units").alias("n_within_zone"))
    )

    nearest = SiteIndex.of(units, "ambulance_id").nearest(
        receivers, "vehicle_id", exclude_own=True
    )
    return (
        nearest.select("vehicle_id", "ambulance_id", "distance_m")
        .join(counts, "vehicle_id", "left")
        .fillna(0, "n_within_zone")
        .withColumn("in_warning_zone", F.col("n_within_zone") > 0)
    )
