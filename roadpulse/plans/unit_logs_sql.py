"""SQL equivalents of the unit log queries."""

from roadpulse.functions.motion import AXES
from roadpulse.plans.detection_sql import (
    MAGNITUDES,
    VALID_READING_PREDICATE,
    classify_readings_sql,
)


def _parse_double_cell(index: int, alias: str) -> str:
    value = f"try_cast(trim(cells[{index}], ' ') AS DOUBLE)"
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match(cells[{index}], '{pattern}') AND isfinite({value}) THEN {value} END AS {alias}"


LOGGED_READINGS = rf"""
WITH split AS (
    SELECT *, string_split(line_text, ',') AS cells,
        epoch_ms(try_strptime(file_name, 'live_sensor_data_%Y%m%d_%H%M%S.csv')) AS start_ms
    FROM unit_logs WHERE regexp_full_match(file_name, 'live_sensor_data_\d{{8}}_\d{{6}}\.csv')
), timed AS (
    SELECT *, epoch_ms(try_cast('1970-01-01 ' || cells[1] AS TIMESTAMP)) AS millis FROM split
    WHERE start_ms IS NOT NULL AND len(cells) = 15
        AND regexp_full_match(cells[1], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d\d\d')
), stepped AS (
    SELECT *, millis - coalesce(lag(millis) OVER run, start_ms % 86400000) AS step
    FROM timed WINDOW run AS (PARTITION BY vehicle_id, file_name ORDER BY row_id)
), dated AS (
    SELECT *, row_number() OVER run AS reading_no,
        sum(CASE WHEN step <= -43200000 THEN 1 WHEN step > 43200000 THEN -1 ELSE 0 END) OVER run AS days
    FROM stepped WINDOW run AS (PARTITION BY vehicle_id, file_name ORDER BY row_id)
)
SELECT vehicle_id, file_name, reading_no,
    make_timestamp((((start_ms // 86400000 + days) * 86400000 + millis) * 1000)::BIGINT)::TIMESTAMPTZ AS log_ts,
    {", ".join(_parse_double_cell(index, name) for index, name in enumerate((*AXES, "acc_mag", "gyro_mag"), start=2))},
    nullif(cells[10], '') AS drive_mode, nullif(cells[11], '') AS crash_status, {_parse_double_cell(12, "confidence")},
    nullif(cells[13], '') AS severity, {_parse_double_cell(14, "lat")}, {_parse_double_cell(15, "lon")}
FROM dated"""

_MOTION = f"""
SELECT vehicle_id, file_name, reading_no, said, {MAGNITUDES}
FROM (SELECT *, log_ts AS ts, crash_status AS said FROM readings) WHERE {VALID_READING_PREDICATE}"""

RUN_AUDIT = f"""
WITH readings AS ({LOGGED_READINGS}), claims AS (
    SELECT vehicle_id, file_name, count(*) AS n_steps, min(log_ts) AS start_ts, max(log_ts) AS end_ts,
        min(reading_no) FILTER (crash_status = 'CRASH_DETECTED') AS logged_crash_no
    FROM readings GROUP BY vehicle_id, file_name
), replays AS (
    SELECT vehicle_id, file_name, count(*) AS n_replayed,
        count(*) FILTER (said IS DISTINCT FROM crash_status) AS n_status_differs,
        min(reading_no) FILTER (crash_status = 'CRASH_DETECTED') AS replayed_crash_no
    FROM ({classify_readings_sql(_MOTION, "vehicle_id, file_name", "reading_no")}) GROUP BY vehicle_id, file_name
), grades AS (
    SELECT vehicle_id, file_name, reading_no AS logged_crash_no, severity,
        CASE severity WHEN 'CRITICAL' THEN 'FULL_EMERGENCY_RESPONSE' WHEN 'SERIOUS' THEN 'ALERT_AUTHORITIES'
            ELSE 'LOG_ONLY' END AS action
    FROM readings
)
SELECT claims.*, severity, action, coalesce(n_replayed, 0) AS n_replayed,
    coalesce(n_status_differs, 0) AS n_status_differs, replayed_crash_no,
    CASE WHEN action IS NULL THEN if(replayed_crash_no IS NULL, 'NO_CRASH', 'MISSED')
        ELSE if(replayed_crash_no IS NULL, 'UNCONFIRMED', 'CONFIRMED') END AS finding
FROM claims LEFT JOIN grades USING (vehicle_id, file_name, logged_crash_no)
LEFT JOIN replays USING (vehicle_id, file_name)"""
