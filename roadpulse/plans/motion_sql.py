"""SQL equivalents of the motion queries."""

from roadpulse.plans.detection_sql import CLASSIFIED_READINGS, MAGNITUDES

_AXES = ("acc_x", "acc_y", "acc_z", "gyro_x", "gyro_y", "gyro_z")


def parse_double(column: str, extra_pattern: str = "") -> str:
    """Build SQL that parses decimal or scientific notation as a double, yielding null for invalid text."""
    pattern = rf" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{extra_pattern}) *"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN TRY_CAST({column} AS DOUBLE) END"


def _summary_stats_sql(*channels: str) -> str:
    return ", ".join(
        f"avg({c}) AS {c}_mean, stddev_samp({c}) AS {c}_std, min({c}) AS {c}_min, max({c}) AS {c}_max"
        for c in channels
    )


_STATISTICS = f"""{_summary_stats_sql("acc_x", "acc_y", "acc_z", "acc_mag")},
    avg(abs(jerk)) AS jerk_mean, stddev_samp(jerk) AS jerk_std, max(abs(jerk)) AS jerk_max,
    {_summary_stats_sql("gyro_x", "gyro_y", "gyro_z", "gyro_mag")},
    avg(abs(gyro_change)) AS gyro_change_mean, max(abs(gyro_change)) AS gyro_change_max"""

PARSED_SAMPLES = f"""
SELECT *, {MAGNITUDES}, coalesce(drive_class <> '', false) AS has_class, acc_mag + gyro_mag IS NOT NULL AS has_axes
FROM (SELECT * REPLACE ({", ".join(f"{parse_double(axis, '|-?inf')} AS {axis}" for axis in _AXES)}) FROM motion_samples)"""

MOTION_CLEAN_ROWS = f"""
SELECT row_id, recording_id, sample_no, drive_class,
    CASE WHEN isfinite(COLUMNS('^(acc_|gyro_|jerk).*')) THEN COLUMNS('^(acc_|gyro_|jerk).*') END
FROM (
    SELECT *, row_number() OVER along AS sample_no, coalesce(acc_mag - lag(acc_mag) OVER along, 0) AS jerk,
        coalesce(gyro_mag - lag(gyro_mag) OVER along, 0) AS gyro_change
    FROM ({PARSED_SAMPLES}) WHERE has_class AND has_axes
    WINDOW along AS (PARTITION BY recording_id ORDER BY tick NULLS LAST, row_id))"""

_WINDOW_MEMBERS = f"""
SELECT * FROM (
    SELECT *, unnest([(sample_no - 1) // 10, (sample_no - 1) // 10 - 1]) AS window_no FROM ({MOTION_CLEAN_ROWS})
    WHERE acc_mag + gyro_mag + jerk + gyro_change IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY recording_id, window_no) = 20"""

MOTION_WINDOWS = f"""
WITH members AS ({_WINDOW_MEMBERS}),
labels AS (
    SELECT recording_id, window_no, drive_class FROM members GROUP BY recording_id, window_no, drive_class
    QUALIFY row_number() OVER (PARTITION BY recording_id, window_no ORDER BY count(*) DESC, drive_class) = 1
)
SELECT * FROM (SELECT recording_id, window_no, {_STATISTICS} FROM members GROUP BY ALL)
JOIN labels USING (recording_id, window_no)"""

MOTION_CLEANING_AUDIT = f"""
SELECT recording_id, count(*) AS n_rows, count(*) FILTER (NOT has_axes) AS n_bad_axis,
    count(*) FILTER (has_axes AND NOT has_class) AS n_no_class, count(*) FILTER (has_axes AND has_class) AS n_kept,
    CASE WHEN n_kept < 20 THEN 0 ELSE (n_kept - 20) // 10 + 1 END AS n_windows, coalesce(max(n), 0) AS n_windows_kept
FROM ({PARSED_SAMPLES})
LEFT JOIN (SELECT recording_id, count(*) AS n FROM ({MOTION_WINDOWS}) GROUP BY ALL) USING (recording_id)
GROUP BY recording_id"""


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half-to-even to two decimal places."""
    return f"round_even(10000 * {numerator} / ({denominator}), 0) / 100"


BEHAVIOUR_CLASS_DISTRIBUTION = f"""
SELECT grain, drive_class, n_rows, {percent("n_rows", "sum(n_rows) OVER (PARTITION BY grain)")} AS share_percent,
    row_number() OVER (PARTITION BY grain ORDER BY n_rows DESC, drive_class)::INT AS class_rank
FROM (SELECT 'sample' AS grain, drive_class, count(*) AS n_rows FROM ({MOTION_CLEAN_ROWS}) GROUP BY drive_class
      UNION ALL SELECT 'window', drive_class, count(*) FROM ({MOTION_WINDOWS}) GROUP BY drive_class)"""

DRIVING_STYLE_PROFILES = f"""
SELECT drive_class, channel, count(*) AS n_samples, avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT * FROM ({PARSED_SAMPLES}) WHERE has_class AND isfinite(acc_mag + gyro_mag))
UNPIVOT (value FOR channel IN ({", ".join(_AXES)}, acc_mag, gyro_mag)) GROUP BY ALL"""

LIVE_WINDOW_FEATURES = f"""
WITH series AS MATERIALIZED ({CLASSIFIED_READINGS}),
members AS (
    SELECT vehicle_id, trip_id, place + back AS place, {", ".join(_AXES)}, acc_mag, gyro_mag,
        CASE WHEN back < 19 THEN acc_change ELSE 0 END AS jerk,
        CASE WHEN back < 19 THEN gyro_change ELSE 0 END AS gyro_change
    FROM (SELECT *, unnest(range(20)) AS back FROM series)
)
SELECT reading_id, vehicle_id, trip_id, {_STATISTICS}
FROM members JOIN (SELECT reading_id, vehicle_id, trip_id, place FROM series) USING (vehicle_id, trip_id, place)
WHERE place >= 20 GROUP BY ALL"""

_CHANGE_FEATURES = "jerk_mean, jerk_std, jerk_max, gyro_change_mean, gyro_change_max"

JERK_DEFINITION_SKEW = f"""
WITH self_contained AS (
    SELECT * REPLACE (
        CASE WHEN sample_no = window_no * 10 + 1 THEN 0 ELSE jerk END AS jerk,
        CASE WHEN sample_no = window_no * 10 + 1 THEN 0 ELSE gyro_change END AS gyro_change)
    FROM ({_WINDOW_MEMBERS})
), as_live AS (
    SELECT recording_id, window_no, feature, live
    FROM (SELECT recording_id, window_no, {_STATISTICS} FROM self_contained GROUP BY ALL)
    UNPIVOT (live FOR feature IN ({_CHANGE_FEATURES}))
), as_trained AS (
    SELECT * FROM ({MOTION_WINDOWS}) UNPIVOT (training FOR feature IN ({_CHANGE_FEATURES}))
)
SELECT drive_class, feature, count(*) AS n_windows, avg(training) AS mean_training, avg(live) AS mean_live,
    avg(abs(training - live)) AS mean_abs_diff, max(abs(training - live)) AS max_abs_diff
FROM as_trained JOIN as_live USING (recording_id, window_no, feature) GROUP BY ALL"""
