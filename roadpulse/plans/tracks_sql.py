"""SQL equivalents of the position queries."""

from roadpulse.plans.detection_sql import FIRST_CRASHES, LAST_FIX_PER_INSTANT, READINGS


def is_valid_position(prefix: str) -> str:
    """Build a SQL predicate checking that ``<prefix>lat`` and ``<prefix>lon`` are valid coordinates."""
    return f"(abs({prefix}lat) <= 90 AND abs({prefix}lon) <= 180)"


def distance(a: str, b: str) -> str:
    """Build SQL for the haversine distance in metres between valid positions with column prefixes ``a`` and ``b``."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2)
        + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lon - {a}lon) / 2), 2)))))"""


def bearing(a: str, b: str) -> str:
    """Build SQL for the initial bearing in degrees from position ``a`` to ``b``, given as column prefixes."""
    return f"""((degrees(atan2(sin(radians({b}lon - {a}lon)) * cos(radians({b}lat)),
        cos(radians({a}lat)) * sin(radians({b}lat))
        - sin(radians({a}lat)) * cos(radians({b}lat)) * cos(radians({b}lon - {a}lon)))) + 360) % 360)"""


def destination_point(prefix: str, heading: str, distance_m: str) -> str:
    """Build SQL for the great-circle destination point, as a struct of ``lat`` and ``lon``."""
    lat = f"radians({prefix}lat)"
    arc = f"({distance_m} / 6371000)"
    heading_rad = f"radians({heading})"
    end_lat = (
        f"asin(sin({lat}) * cos({arc}) + cos({lat}) * sin({arc}) * cos({heading_rad}))"
    )
    delta_lon = f"atan2(sin({heading_rad}) * sin({arc}) * cos({lat}), cos({arc}) - sin({lat}) * sin({end_lat}))"
    return f"""CASE WHEN {distance_m} > 0
        THEN {{'lat': degrees({end_lat}), 'lon': ({prefix}lon + degrees({delta_lon}) + 540) % 360 - 180}}
        ELSE {{'lat': {prefix}lat, 'lon': {prefix}lon}} END"""


_POSITIONED_READINGS = f"""
SELECT reading_id, r.vehicle_id, trip_id, r.ts, fix_id, lat, lon, (epoch_us(r.ts) - epoch_us(f.ts)) / 1e6 AS fix_age_s,
    speed_kmh
FROM ({READINGS}) r ASOF LEFT JOIN ({LAST_FIX_PER_INSTANT}) f ON r.vehicle_id = f.vehicle_id AND r.ts >= f.ts"""

READING_POSITIONS = f"SELECT * EXCLUDE (speed_kmh) FROM ({_POSITIONED_READINGS})"

FROZEN_CRASH_TRACK = f"""
SELECT r.reading_id, vehicle_id, trip_id, r.ts,
    coalesce(r.ts > c.ts OR r.ts = c.ts AND r.reading_id >= c.reading_id, false) AS crashed,
    CASE WHEN crashed THEN c.lat ELSE r.lat END AS lat, CASE WHEN crashed THEN c.lon ELSE r.lon END AS lon,
    CASE WHEN crashed THEN 0 WHEN isfinite(speed_kmh) AND speed_kmh >= 0 THEN speed_kmh END AS speed_kmh
FROM ({_POSITIONED_READINGS}) r LEFT JOIN ({FIRST_CRASHES}) c USING (vehicle_id, trip_id)"""

USABLE_FIXES = (
    f"SELECT DISTINCT * FROM gps_fixes WHERE ts IS NOT NULL AND {is_valid_position('')}"
)
_VEHICLE_WINDOW = "PARTITION BY vehicle_id ORDER BY ts, fix_id"

TRACK_LEGS = f"""
SELECT fix_id, vehicle_id, from_fix_id, elapsed_s, {distance("from_", "")} AS distance_m,
    CASE WHEN lat <> from_lat OR lon <> from_lon THEN {bearing("from_", "")} END AS bearing_deg,
    3.6 * distance_m / nullif(elapsed_s, 0) AS implied_kmh
FROM (SELECT *, lag(fix_id) OVER along AS from_fix_id, lag(lat) OVER along AS from_lat, lag(lon) OVER along AS from_lon,
        (epoch_us(ts) - epoch_us(lag(ts) OVER along)) / 1e6 AS elapsed_s
      FROM ({USABLE_FIXES}) WINDOW along AS ({_VEHICLE_WINDOW}))
WHERE from_fix_id IS NOT NULL"""

DEAD_RECKONING_TRACK = f"""
WITH RECURSIVE stepped AS (
    SELECT *, row_number() OVER along AS place, (epoch_us(ts) - epoch_us(lag(ts) OVER along)) / 1e6 AS gap_s,
        lag(speed_kmh) OVER along / 3.6 AS last_mps, radians(lag(heading_deg) OVER along) AS course
    FROM ({USABLE_FIXES}) WHERE isfinite(heading_deg) AND isfinite(speed_kmh) AND speed_kmh >= 0
    WINDOW along AS ({_VEHICLE_WINDOW})
), fixes AS MATERIALIZED (
    SELECT *, count(*) FILTER (coalesce(gap_s > 60, true)) OVER ({_VEHICLE_WINDOW}) AS track_no FROM stepped
), estimates AS (
    SELECT vehicle_id, place, lat AS est_lat, lon AS est_lon FROM fixes WHERE coalesce(gap_s > 60, true)
    UNION ALL
    SELECT f.vehicle_id, f.place, est_lat + last_mps * gap_s * cos(course) / 111320,
        est_lon + last_mps * gap_s * sin(course) / (111320 * cos(radians(est_lat)))
    FROM estimates e JOIN fixes f ON f.vehicle_id = e.vehicle_id AND f.place = e.place + 1 AND gap_s <= 60
)
SELECT fix_id, vehicle_id, track_no, est_lat, est_lon, {distance("est_", "")} AS drift_m
FROM fixes JOIN estimates USING (vehicle_id, place)"""

IS_MOVING = (
    "coalesce(isfinite(heading_deg) AND isfinite(speed_kmh) AND speed_kmh > 0, false)"
)

VEHICLE_POSITION_FORECAST = f"""
SELECT vehicle_id, horizon_s, moving, ahead.lat, CASE WHEN ahead.lon = 180 THEN -180 ELSE ahead.lon END AS lon
FROM (SELECT *, {destination_point("loc.", "heading_deg", "(CASE WHEN moving THEN speed_kmh / 3.6 * horizon_s END)")} AS ahead
      FROM (SELECT *, {IS_MOVING} AS moving, unnest([2, 10, 30, 60]) AS horizon_s
            FROM vehicles WHERE {is_valid_position("loc.")}))"""
