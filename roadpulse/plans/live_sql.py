"""Expected results of the streaming jobs, expressed as batch SQL over the full feeds."""

from roadpulse.operators.broadcasts import TIE_TOLERANCE_M
from roadpulse.plans.detection_sql import (
    ACCEPTED_READINGS,
    MAGNITUDES,
    READINGS,
    READINGS_WITH_LATE_FLAG,
    sessionize_sql,
    classify_readings_sql,
)
from roadpulse.plans.emergency_sql import (
    CRITICAL_SITES,
    LOCATED_VEHICLES,
    RESPONSES,
    UNIT_POSITION,
    sequential_dispatch_sql,
)
from roadpulse.plans.tracks_sql import (
    IS_MOVING,
    USABLE_FIXES,
    distance,
    destination_point,
)

LIVE_CRASH_DETECTION = f"""
SELECT reading_id, vehicle_id, trip_id, ts, abnormal_run, impact_duration, confidence, crash_status
FROM ({ACCEPTED_READINGS})
UNION ALL SELECT reading_id, vehicle_id, trip_id, ts, NULL, NULL, NULL, 'LATE'
FROM ({READINGS_WITH_LATE_FLAG}) WHERE is_late"""


def _within_clock_tolerance(seconds: int) -> str:
    return f"abs(epoch_us(received_at) - epoch_us(ts)) <= {seconds * 1_000_000}"


LIVE_SESSIONS = f"""
SELECT vehicle_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings, max(confidence) AS max_confidence,
    min(ts) FILTER (crash_status = 'CRASH_DETECTED') AS first_crash_ts
FROM ({classify_readings_sql(sessionize_sql(f"{READINGS} AND {_within_clock_tolerance(10)}"), "vehicle_id, session_no")})
GROUP BY vehicle_id, session_no"""

ARCHIVE_SUMMARY = f"""
SELECT event_date, vehicle_id, count(*) AS n_readings, count(DISTINCT trip_id) AS n_trips,
    count(*) FILTER (make_timestamp(epoch_us(received_at))::DATE > event_date) AS n_from_later_delivery,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, make_timestamp(epoch_us(ts))::DATE AS event_date FROM ({READINGS})) GROUP BY event_date, vehicle_id"""

_AXIS_KEYS = {
    f"{sensor}_{axis}": sensor + axis.upper()
    for sensor in ("acc", "gyro")
    for axis in "xyz"
}


def _json_number(*keys: str) -> str:
    value = (
        f"coalesce({', '.join(f'''json_extract(body, '$.{key}')''' for key in keys)})"
    )
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value}::DOUBLE END"


# DuckDB keeps the first of any duplicate keys and accepts NaN and trailing commas, so this query
# matches the streaming job only for payloads without those.
MESSAGE_OUTCOMES = f"""
WITH bodies AS (
    SELECT DISTINCT *,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS body
    FROM device_messages
), numbers AS (
    SELECT *, {_json_number("timestamp")} AS epoch_s,
        {", ".join(f"{_json_number(key, key[0].upper() + key[1:])} AS {axis}" for axis, key in _AXIS_KEYS.items())}
    FROM bodies
)
SELECT message_id, vehicle_id, CASE
    WHEN body IS NULL THEN 'MALFORMED'
    WHEN NOT coalesce(isfinite(epoch_s + {" + ".join(_AXIS_KEYS)}), false) THEN 'BAD_FIELD'
    WHEN epoch_s < 0 OR epoch_s >= 4102444800 THEN 'BAD_TIME' ELSE 'OK' END AS outcome,
    CASE WHEN outcome = 'OK' THEN epoch_ms(round(epoch_s * 1000)::BIGINT) AT TIME ZONE 'UTC' END AS ts,
    {", ".join(f"CASE WHEN outcome = 'OK' THEN {axis} END AS {axis}" for axis in _AXIS_KEYS)}
FROM numbers"""

_DEVICE_READINGS = f"""
SELECT *, {MAGNITUDES} FROM ({MESSAGE_OUTCOMES})
JOIN (SELECT DISTINCT message_id, received_at FROM device_messages) USING (message_id) WHERE outcome = 'OK'"""

DEVICE_CRASH_ALERTS = f"""
SELECT vehicle_id, message_id, place AS reading_no, ts, confidence, impact_duration, peak_acc
FROM ({classify_readings_sql(_DEVICE_READINGS, "vehicle_id", "received_at, message_id")}) WHERE crash_status = 'CRASH_DETECTED'
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY place) = 1"""

UPDATED_REGISTER = f"""
WITH best AS (
    SELECT * FROM ({USABLE_FIXES}) QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, fix_id DESC) = 1
), merged AS (
    SELECT coalesce(v.vehicle_id, f.vehicle_id) AS vehicle_id, vehicle_type,
        CASE WHEN v.vehicle_id IS NULL THEN 'INSERTED'
            WHEN ts IS NOT NULL AND (seen_at IS NULL OR seen_at < ts) THEN 'UPDATED' ELSE 'UNCHANGED' END AS origin,
        CASE WHEN origin = 'UNCHANGED' THEN [loc.lat, loc.lon, v.speed_kmh, v.heading_deg]
            ELSE [f.lat, f.lon, f.speed_kmh, f.heading_deg] END AS motion,
        CASE WHEN origin = 'UNCHANGED' THEN seen_at ELSE ts END AS last_seen
    FROM vehicles v FULL JOIN best f ON v.vehicle_id = f.vehicle_id
)
SELECT vehicle_id, vehicle_type, known[1] AS lat, known[2] AS lon, known[3] AS speed_kmh, known[4] AS heading_deg,
    last_seen AS seen_at, origin
FROM (SELECT *, [CASE WHEN NOT isnan(value) THEN value END FOR value IN motion] AS known FROM merged)"""

DISPATCHED_FLEET = f"""
SELECT ambulance_id, CASE WHEN accident_id IS NULL THEN unit_status ELSE 'DISPATCHED' END AS unit_status,
    coalesce(accident_id, assigned_accident) AS assigned_accident, received_at AS dispatched_at, distance_m, eta_minutes
FROM ambulances LEFT JOIN ({sequential_dispatch_sql("received_at")}) USING (ambulance_id)
LEFT JOIN ({CRITICAL_SITES}) USING (accident_id)"""

REPEAT_BROADCASTS = f"""
WITH schedule AS MATERIALIZED (
    SELECT *, {UNIT_POSITION} AS unit FROM (SELECT *, unnest(range(0, 1801, 2))::INT AS elapsed_s FROM ({RESPONSES}))
    QUALIFY elapsed_s
        <= coalesce(min(elapsed_s) FILTER (way_m - mps * elapsed_s < 50) OVER (PARTITION BY ambulance_id), 1800)
), traffic AS MATERIALIZED (
    SELECT vehicle_id, vehicle_type, elapsed_s,
        {destination_point("", "heading_deg", f"(CASE WHEN {IS_MOVING} THEN speed_kmh / 3.6 * elapsed_s END)")} AS car
    FROM (SELECT *, unnest(range(0, 1801, 2))::INT AS elapsed_s FROM ({LOCATED_VEHICLES}))
), pairs AS (
    SELECT ambulance_id, elapsed_s, accident_id, ts + to_seconds(elapsed_s) AS broadcast_at,
        CASE WHEN vehicle_id <> ambulance_id THEN {distance("unit.", "car.")} - {TIE_TOLERANCE_M} END AS from_unit,
        CASE WHEN vehicle_type IS DISTINCT FROM 'AMBULANCE' THEN {distance("site_", "car.")} - {TIE_TOLERANCE_M} END AS from_site
    FROM schedule LEFT JOIN traffic USING (elapsed_s)
)
SELECT ambulance_id, elapsed_s, accident_id, broadcast_at, count(*) FILTER (from_unit <= 1000) AS n_approaching,
    count(*) FILTER (from_site <= 1000) AS n_accident_ahead, count(*) FILTER (from_unit <= 1000) AS n_corridor,
    count(*) FILTER (from_unit <= 500) AS n_in_zone
FROM pairs GROUP BY ALL"""

TRAFFIC_ALERTS = f"""
SELECT accident_id, vehicle_id, fix_id, f.ts AS alert_ts, {distance("a.", "f.")} AS distance_m,
    count(*) OVER (PARTITION BY accident_id, vehicle_id) AS n_fixes
FROM ({CRITICAL_SITES} AND {_within_clock_tolerance(600)}) a
JOIN ({USABLE_FIXES} AND {_within_clock_tolerance(600)}) f ON f.ts BETWEEN a.ts AND a.ts + INTERVAL 30 MINUTE
WHERE distance_m <= 1000 AND vehicle_id NOT IN (SELECT vehicle_id FROM vehicles WHERE vehicle_type = 'AMBULANCE')
QUALIFY row_number() OVER (PARTITION BY accident_id, vehicle_id ORDER BY f.ts, fix_id) = 1"""

SIGNAL_SWITCHES = """
WITH held AS (
    SELECT DISTINCT accident_id, corridor_id, received_at,
        CASE WHEN cleared_at > ts THEN cleared_at ELSE ts + INTERVAL 30 MINUTES END AS ends
    FROM accidents WHERE severity = 'CRITICAL' AND corridor_id IS NOT NULL
), marked AS (
    SELECT *, coalesce(received_at > max(ends) OVER (PARTITION BY corridor_id ORDER BY received_at, accident_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM held WHERE received_at < ends
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY corridor_id ORDER BY received_at, accident_id)::BIGINT AS number
    FROM marked
), emergencies AS (
    SELECT corridor_id, number, min(accident_id) FILTER (opens) AS accident_id,
        min(received_at) AS starts, max(ends) AS ends
    FROM numbered GROUP BY corridor_id, number
), switches AS (
    SELECT 2 * number - 1 AS switch_no, corridor_id, accident_id, starts AS switched_at,
        'EMERGENCY' AS corridor_mode, 'GREEN' AS signal_state, NULL::INT AS new_cycle_index
    FROM emergencies
    UNION ALL
    SELECT 2 * number, corridor_id, accident_id, ends, 'NORMAL', 'RED', 0
    FROM emergencies WHERE ends < (SELECT max(received_at) FROM accidents)
)
SELECT signal_id, switches.* FROM switches JOIN traffic_signals USING (corridor_id)"""
