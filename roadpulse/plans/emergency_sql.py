"""Brute-force SQL versions of the emergency response queries, suitable only for small test tables."""

from roadpulse.plans.tracks_sql import (
    bearing,
    distance,
    destination_point,
    is_valid_position,
)

ACCIDENT_REPORTS = f"""
SELECT DISTINCT accident_id, ts, received_at, severity, corridor_id,
    CASE WHEN {is_valid_position("loc.")} THEN loc.lat END AS lat, CASE WHEN {is_valid_position("loc.")} THEN loc.lon END AS lon,
    CASE WHEN cleared_at > ts THEN cleared_at ELSE ts + INTERVAL 30 MINUTE END AS released_at
FROM accidents"""

_LOCATED_ACCIDENTS = f"SELECT * FROM ({ACCIDENT_REPORTS}) WHERE lat IS NOT NULL"
CRITICAL_SITES = f"{_LOCATED_ACCIDENTS} AND severity = 'CRITICAL'"


def _valid_locations_sql(table: str, condition: str = "true") -> str:
    return f"SELECT *, loc.lat, loc.lon FROM {table} WHERE {is_valid_position('loc.')} AND {condition}"


_AVAILABLE_AMBULANCES = _valid_locations_sql("ambulances", "unit_status = 'AVAILABLE'")
_RESPONDING_AMBULANCES = _valid_locations_sql(
    "ambulances", "unit_status IN ('DISPATCHED', 'EN_ROUTE')"
)
LOCATED_VEHICLES = _valid_locations_sql("vehicles")
_NON_AMBULANCE_VEHICLES = _valid_locations_sql(
    "vehicles", "vehicle_type IS DISTINCT FROM 'AMBULANCE'"
)
_ETA = "CASE WHEN isfinite(speed_kmh) AND speed_kmh > 0 THEN distance_m / 1000 / speed_kmh * 60 END"

TRIAGE_DECISIONS = f"""
SELECT accident_id, ts, severity,
    CASE severity WHEN 'CRITICAL' THEN 'FULL_EMERGENCY_RESPONSE' WHEN 'SERIOUS' THEN 'ALERT_AUTHORITIES'
        ELSE 'LOG_ONLY' END AS action,
    CASE severity WHEN 'MINOR' THEN 'Minor accident detected. Logging event only.'
        WHEN 'SERIOUS' THEN 'Serious accident detected. Alerting authorities.'
        WHEN 'CRITICAL' THEN 'CRITICAL: Life-threatening accident. Initiating full emergency response.'
        ELSE 'Unknown severity. Logging event.' END AS message,
    severity IS NOT DISTINCT FROM 'CRITICAL' AS requires_ambulance, requires_ambulance AS requires_v2v,
    requires_ambulance AS requires_green_corridor, lat, lon
FROM ({ACCIDENT_REPORTS})"""

NEAREST_AMBULANCE = f"""
SELECT accident_id, ambulance_id, {distance("a.", "u.")} AS distance_m, {_ETA} AS eta_minutes
FROM ({_LOCATED_ACCIDENTS}) a LEFT JOIN ({_AVAILABLE_AMBULANCES}) u ON true
QUALIFY row_number() OVER (PARTITION BY accident_id ORDER BY distance_m, ambulance_id) = 1"""


def sequential_dispatch_sql(
    order_by: str, radius_m: float = 1e9, busy_until: str = "'infinity'::TIMESTAMPTZ"
) -> str:
    """Build a recursive query that assigns ambulances to critical accidents in order, tracking busy units."""
    return f"""
    WITH RECURSIVE options AS MATERIALIZED (
        SELECT accident_id, ambulance_id, {distance("a.", "u.")} AS distance_m, {_ETA} AS eta_minutes
        FROM ({CRITICAL_SITES}) a JOIN ({_AVAILABLE_AMBULANCES}) u ON {distance("a.", "u.")} <= {radius_m}
    ), calls AS MATERIALIZED (
        SELECT accident_id, row_number() OVER (ORDER BY {order_by}, accident_id) AS turn, ts,
            {busy_until} AS until, choices
        FROM ({CRITICAL_SITES})
        JOIN (SELECT accident_id, list(ambulance_id ORDER BY distance_m, ambulance_id) AS choices
              FROM options GROUP BY 1)
        USING (accident_id)
    ), turns AS (
        SELECT 0::BIGINT AS turn, NULL::BIGINT AS accident_id, NULL::BIGINT AS ambulance_id,
            []::STRUCT(id BIGINT, until TIMESTAMPTZ)[] AS busy
        UNION ALL
        SELECT turn, accident_id, chosen, list_append(still_busy, {{'id': chosen, 'until': until}})
        FROM (SELECT *, [id FOR id IN choices IF NOT list_contains(busy_ids, id)][1] AS chosen
              FROM (SELECT c.*, [b FOR b IN t.busy IF b.until > c.ts] AS still_busy,
                        [b.id FOR b IN t.busy IF b.until > c.ts] AS busy_ids
                    FROM turns t JOIN calls c ON c.turn = t.turn + 1))
    )
    SELECT options.*, turn FROM turns JOIN options USING (accident_id, ambulance_id)"""


AMBULANCE_DISPATCH = f"""
SELECT accident_id, ts,
    CASE WHEN lat IS NULL THEN 'NO_LOCATION' WHEN ambulance_id IS NULL THEN 'NO_UNIT' ELSE 'DISPATCHED' END AS outcome,
    ambulance_id, distance_m, eta_minutes
FROM ({ACCIDENT_REPORTS}) LEFT JOIN ({sequential_dispatch_sql("ts")}) USING (accident_id) WHERE severity = 'CRITICAL'"""

DISPATCH_WITH_RELEASE = f"""
SELECT accident_id, CASE WHEN ambulance_id IS NULL THEN 'NO_UNIT' ELSE 'DISPATCHED' END AS outcome, ambulance_id,
    nullif(count(turn) OVER (PARTITION BY ambulance_id ORDER BY turn), 0) AS job_no, distance_m, eta_minutes,
    CASE WHEN ambulance_id IS NOT NULL THEN released_at END AS released_at
FROM ({CRITICAL_SITES}) LEFT JOIN ({sequential_dispatch_sql("ts", 10000, "released_at")}) USING (accident_id)"""

AMBULANCE_WORKLOAD = f"""
SELECT ambulance_id, count(job_no) AS n_jobs, coalesce(sum(epoch_us(j.released_at) - epoch_us(ts)), 0) / 1e6 AS busy_s,
    avg(distance_m) AS mean_distance_m, max(distance_m) AS max_distance_m
FROM ({_AVAILABLE_AMBULANCES}) LEFT JOIN ({DISPATCH_WITH_RELEASE}) j USING (ambulance_id)
LEFT JOIN ({CRITICAL_SITES}) USING (accident_id) GROUP BY ambulance_id"""

RESPONSE_DAILY_REPORT = f"""
WITH t AS ({TRIAGE_DECISIONS}), d AS ({AMBULANCE_DISPATCH}), n AS ({NEAREST_AMBULANCE})
SELECT make_timestamp(epoch_us(t.ts))::DATE AS accident_date, count(*) AS n_accidents,
    count(*) FILTER (action = 'LOG_ONLY') AS n_log_only,
    count(*) FILTER (action = 'ALERT_AUTHORITIES') AS n_alert_authorities,
    count(*) FILTER (action = 'FULL_EMERGENCY_RESPONSE') AS n_full_response,
    count(*) FILTER (outcome = 'DISPATCHED') AS n_dispatched, count(*) FILTER (outcome <> 'DISPATCHED') AS n_unserved,
    count(*) FILTER (d.ambulance_id <> n.ambulance_id) AS n_not_nearest,
    avg(d.eta_minutes) AS mean_eta_minutes, max(d.eta_minutes) AS max_eta_minutes
FROM t LEFT JOIN d USING (accident_id) LEFT JOIN n USING (accident_id) GROUP BY accident_date"""

RESPONSES = f"""
SELECT ambulance_id, accident_id, a.ts, u.lat AS unit_lat, u.lon AS unit_lon, a.lat AS site_lat, a.lon AS site_lon,
    {distance("u.", "a.")} AS way_m,
    CASE WHEN way_m >= 10 AND isfinite(speed_kmh) AND speed_kmh > 0 THEN speed_kmh / 3.6 ELSE 0 END AS mps
FROM ({_RESPONDING_AMBULANCES}) u JOIN ({_LOCATED_ACCIDENTS}) a ON accident_id = assigned_accident"""

UNIT_POSITION = destination_point(
    "unit_", bearing("unit_", "site_"), "least(mps * elapsed_s, way_m)"
)

AMBULANCE_PROGRESS = f"""
SELECT ambulance_id, elapsed_s, accident_id, reached.lat, reached.lon,
    greatest(way_m - mps * elapsed_s, 0) AS remaining_m,
    CASE WHEN remaining_m < 50 THEN 'ON_SCENE' ELSE 'EN_ROUTE' END AS progress_status
FROM (SELECT *, {UNIT_POSITION} AS reached
      FROM (SELECT *, unnest([0, 30, 60, 120, 300, 600]) AS elapsed_s FROM ({RESPONSES})))"""

APPROACHING_ALERTS = f"""
SELECT ambulance_id, vehicle_id, {distance("u.", "v.")} AS distance_m, distance_m <= 500 AS alert_active,
    printf('Emergency ambulance approaching. Distance: %.0fm. Please clear route.', distance_m) AS content
FROM ({_RESPONDING_AMBULANCES}) u JOIN ({LOCATED_VEHICLES}) v ON vehicle_id <> ambulance_id WHERE distance_m <= 1000"""

ACCIDENT_AHEAD_ALERTS = f"""
SELECT accident_id, vehicle_id, {distance("a.", "v.")} AS distance_m,
    printf('Accident ahead at %.0fm. Proceed with caution.', distance_m) AS content
FROM ({CRITICAL_SITES}) a JOIN ({_NON_AMBULANCE_VEHICLES}) v ON {distance("a.", "v.")} <= 1000"""

ALERT_MESSAGE_LOG = f"""
WITH heard AS (
    SELECT ambulance_id, accident_id, unnest([1, 3]) AS kind_no, vehicle_id, {distance("unit_", "")} AS distance_m
    FROM ({RESPONSES}) JOIN ({LOCATED_VEHICLES}) ON vehicle_id <> ambulance_id AND {distance("unit_", "")} <= 1000
    UNION ALL
    SELECT ambulance_id, accident_id, 2, vehicle_id, {distance("site_", "")}
    FROM ({RESPONSES}) JOIN ({_NON_AMBULANCE_VEHICLES}) ON {distance("site_", "")} <= 1000
)
SELECT ambulance_id, row_number() OVER (PARTITION BY ambulance_id ORDER BY kind_no, vehicle_id) AS message_no,
    accident_id, printf('V2V-%04d', message_no) AS message_ref,
    ['EMERGENCY_APPROACHING', 'ACCIDENT_AHEAD', 'GREEN_CORRIDOR_ACTIVE'][kind_no] AS kind, vehicle_id, distance_m
FROM heard"""

ALERT_TOTALS = f"""
SELECT ambulance_id, accident_id, count(*) FILTER (kind = 'EMERGENCY_APPROACHING') AS n_approaching,
    count(*) FILTER (kind = 'ACCIDENT_AHEAD') AS n_accident_ahead,
    count(*) FILTER (kind = 'GREEN_CORRIDOR_ACTIVE') AS n_corridor,
    count(kind) AS n_messages, count(DISTINCT vehicle_id) AS n_vehicles
FROM ({RESPONSES}) LEFT JOIN ({ALERT_MESSAGE_LOG}) USING (ambulance_id, accident_id) GROUP BY ALL"""

VEHICLE_ALERT_STATE = f"""
WITH messages AS (
    SELECT m.*, ts, count(*) OVER (PARTITION BY vehicle_id) AS n
    FROM ({ALERT_MESSAGE_LOG}) m JOIN ({ACCIDENT_REPORTS}) USING (accident_id)
), deciding AS (
    SELECT * FROM messages WHERE kind <> 'GREEN_CORRIDOR_ACTIVE'
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY ts DESC, ambulance_id DESC, message_no DESC) = 1
)
SELECT vehicle_id, coalesce(n, 0) AS n_messages,
    coalesce(kind = 'ACCIDENT_AHEAD' OR distance_m <= 500, false) AS alert_active,
    ambulance_id AS set_by_ambulance, kind AS set_by_kind
FROM vehicles LEFT JOIN deciding USING (vehicle_id)"""

WARNING_ZONE_STATUS = f"""
SELECT vehicle_id, first(ambulance_id ORDER BY metres, ambulance_id) AS ambulance_id, min(metres) AS distance_m,
    count(*) FILTER (metres <= 500) AS n_within_zone, n_within_zone > 0 AS in_warning_zone
FROM (SELECT vehicle_id, ambulance_id, CASE WHEN ambulance_id IS NOT NULL THEN {distance("v.", "u.")} END AS metres
      FROM ({_NON_AMBULANCE_VEHICLES}) v LEFT JOIN ({_RESPONDING_AMBULANCES}) u ON vehicle_id <> ambulance_id)
GROUP BY vehicle_id"""

FLEET_RECORDS = f"""
SELECT entity_kind, entity_id, {{
    'category': category, 'loc': CASE WHEN {is_valid_position("loc.")} THEN loc END,
    'speed_kmh': CASE WHEN isfinite(speed_kmh) THEN speed_kmh END,
    'heading_deg': CASE WHEN isfinite(heading_deg) THEN heading_deg END,
    'assigned_accident': assigned_accident, 'messages_received': n_messages}} AS entity
FROM (SELECT 'vehicle' AS entity_kind, vehicle_id AS entity_id, vehicle_type AS category, *
          FROM vehicles JOIN ({VEHICLE_ALERT_STATE}) USING (vehicle_id)
      UNION ALL BY NAME SELECT 'ambulance' AS entity_kind, ambulance_id AS entity_id, unit_status AS category, *
          FROM ambulances
      UNION ALL BY NAME SELECT 'signal' AS entity_kind, signal_id AS entity_id, signal_state AS category, *
          FROM traffic_signals)"""

SIGNAL_ROUTE_DISTANCE = f"""
WITH stops AS (SELECT corridor_id, unnest(route) AS stop, generate_subscripts(route, 1)::INT AS point_no FROM corridors)
SELECT signal_id, s.corridor_id, point_no,
    111320 * sqrt(pow(loc.lat - stop.lat, 2) + pow(loc.lon - stop.lon, 2)) AS distance_m
FROM traffic_signals s LEFT JOIN stops ON s.corridor_id = stops.corridor_id AND {is_valid_position("loc.")} AND {is_valid_position("stop.")}
QUALIFY row_number() OVER (PARTITION BY signal_id ORDER BY distance_m, point_no) = 1"""

CORRIDOR_EMERGENCY_PERIODS = f"""
WITH holds AS (
    SELECT *, coalesce(ts > max(released_at) OVER (PARTITION BY corridor_id ORDER BY ts, accident_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens
    FROM ({ACCIDENT_REPORTS}) WHERE severity = 'CRITICAL' AND corridor_id IS NOT NULL
)
SELECT corridor_id, min(ts) AS started_at, max(released_at) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s, count(*) AS n_accidents,
    (SELECT count(*) FROM traffic_signals s WHERE s.corridor_id = h.corridor_id) AS n_signals
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY corridor_id ORDER BY ts, accident_id) AS period FROM holds) h
GROUP BY corridor_id, period"""

SIGNAL_STATES = f"""
WITH periods AS ({CORRIDOR_EMERGENCY_PERIODS}),
moments AS (
    SELECT accident_id, corridor_id, ts, coalesce(bool_or(started_at < ts AND ts < ended_at), false) AS held,
        max(ended_at) FILTER (ended_at <= ts) AS freed_at
    FROM ({ACCIDENT_REPORTS}) LEFT JOIN periods USING (corridor_id) GROUP BY ALL
), anchored AS (
    SELECT *, coalesce(floor((epoch_us(ts) - epoch_us(coalesce(freed_at, last_change))) / 30e6)::BIGINT, 1) AS steps,
        CASE WHEN freed_at IS NULL THEN coalesce(signal_state, 'RED') ELSE 'RED' END AS anchor_state,
        CASE WHEN freed_at IS NULL THEN coalesce(cycle_index, 0) ELSE 0 END AS anchor_index,
        CASE WHEN len(normal_cycle) > 0 THEN normal_cycle ELSE ['GREEN', 'YELLOW', 'RED', 'RED'] END AS phases
    FROM moments JOIN traffic_signals USING (corridor_id)
)
SELECT accident_id, signal_id, corridor_id, CASE WHEN held THEN 'EMERGENCY' ELSE 'NORMAL' END AS corridor_mode,
    CASE WHEN held THEN 'GREEN' WHEN steps < 1 THEN anchor_state
        ELSE phases[((anchor_index + steps) % len(phases) + len(phases)) % len(phases) + 1] END AS shown_state
FROM anchored"""
