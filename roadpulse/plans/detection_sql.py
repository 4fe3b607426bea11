"""Plain SQL versions of the detection queries, using a single window partition per trip."""

VALID_READING_PREDICATE = """ts IS NOT NULL AND isfinite(acc_x) AND isfinite(acc_y) AND isfinite(acc_z)
    AND isfinite(gyro_x) AND isfinite(gyro_y) AND isfinite(gyro_z)"""

MAGNITUDES = """sqrt(acc_x * acc_x + acc_y * acc_y + acc_z * acc_z) AS acc_mag,
    sqrt(gyro_x * gyro_x + gyro_y * gyro_y + gyro_z * gyro_z) AS gyro_mag"""

READINGS = (
    f"SELECT DISTINCT *, {MAGNITUDES} FROM telemetry WHERE {VALID_READING_PREDICATE}"
)

TRIP_WINDOW_SPEC = "PARTITION BY vehicle_id, trip_id ORDER BY ts, reading_id"


def classify_readings_sql(
    readings_sql: str = READINGS,
    partition_by: str = "vehicle_id, trip_id",
    order_by: str = "ts, reading_id",
    acc_limit: float = 8,
    min_confidence: float = 0.7,
) -> str:
    """Build SQL that applies the crash detector to the given readings query."""
    window_spec = f"PARTITION BY {partition_by} ORDER BY {order_by}"
    return f"""
    WITH stepped AS (
        SELECT *, row_number() OVER along AS place,
            coalesce(acc_mag - lag(acc_mag) OVER along, 0) AS acc_change,
            coalesce(gyro_mag - lag(gyro_mag) OVER along, 0) AS gyro_change
        FROM ({readings_sql}) WINDOW along AS ({window_spec})
    ), framed AS (
        SELECT *,
            place - max(CASE WHEN acc_mag > {acc_limit} OR abs(acc_change) > 5 OR gyro_mag > 3 THEN 0 ELSE place END)
                OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS abnormal_run,
            max(acc_mag) OVER last_20 AS peak_acc,
            max(gyro_mag) OVER last_20 AS peak_gyro,
            max(abs(acc_change)) OVER ({window_spec} ROWS 18 PRECEDING) AS peak_change,
            array_to_string(list(CASE WHEN acc_mag > {acc_limit} THEN '#' ELSE '.' END) OVER last_20, '') AS spikes
        FROM stepped WINDOW last_20 AS ({window_spec} ROWS 19 PRECEDING)
    ), scored AS (
        SELECT *,
            CASE WHEN place < 20 THEN 0 ELSE length(list_max(string_split(spikes, '.'))) END::INT AS impact_duration,
            CASE WHEN place < 20 THEN 0 ELSE least(
                CASE WHEN peak_acc > {acc_limit} THEN 0.3 * least(peak_acc / 30, 1) ELSE 0 END
                + CASE WHEN peak_change > 5 THEN 0.25 * least(peak_change / 15, 1) ELSE 0 END
                + CASE WHEN peak_gyro > 3 THEN 0.2 * least(peak_gyro / 10, 1) ELSE 0 END
                + CASE WHEN peak_acc > 15 THEN 0.15 ELSE 0 END
                + CASE WHEN abnormal_run >= 5 THEN 0.1 ELSE 0 END, 1) END AS confidence
        FROM framed
    )
    SELECT *, CASE
        WHEN confidence >= {min_confidence}::DOUBLE AND abnormal_run >= 5 AND impact_duration BETWEEN 3 AND 15
            THEN 'CRASH_DETECTED'
        WHEN abnormal_run >= 2 THEN 'POSSIBLE_CRASH' ELSE 'NO_CRASH' END AS crash_status
    FROM scored"""


def sessionize_sql(readings_sql: str) -> str:
    """Build SQL that numbers each vehicle's sessions, starting a new one after a gap of over five seconds."""
    window_spec = "PARTITION BY vehicle_id ORDER BY ts, reading_id"
    return f"""
    SELECT *, sum(opens::INT) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)::BIGINT AS session_no
    FROM (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER ({window_spec})) > 5000000, true) AS opens
          FROM ({readings_sql}))"""


CLASSIFIED_READINGS = classify_readings_sql()

LAST_FIX_PER_INSTANT = """
SELECT * FROM gps_fixes WHERE ts IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
QUALIFY row_number() OVER (PARTITION BY vehicle_id, ts ORDER BY fix_id DESC) = 1"""

CRASH_DETECTION = f"""
SELECT reading_id, vehicle_id, trip_id, ts, abnormal_run, impact_duration, confidence, crash_status FROM ({CLASSIFIED_READINGS})"""

CRASH_TRIGGER_REASONS = f"""
SELECT reading_id, vehicle_id, trip_id, crash_status, CASE
    WHEN crash_status = 'CRASH_DETECTED' THEN printf(
        'High acc (%.1fg), acc change (%.1fg), gyro (%.1frad/s), duration (%d samples)',
        peak_acc, peak_change, peak_gyro, impact_duration)
    WHEN confidence >= 0.7 AND abnormal_run >= 5
        THEN 'Abnormal readings but duration ' || impact_duration || ' outside expected range'
    WHEN crash_status = 'POSSIBLE_CRASH' THEN 'Consecutive abnormal readings: ' || abnormal_run
    ELSE 'Normal driving' END AS trigger_reason
FROM ({CLASSIFIED_READINGS})"""

ABNORMAL_READINGS = f"""
SELECT reading_id, vehicle_id, trip_id, ts, acc_mag, gyro_mag, acc_change,
    acc_mag > 8 AS high_acc, abs(acc_change) > 5 AS high_change, gyro_mag > 3 AS high_gyro
FROM ({CLASSIFIED_READINGS}) WHERE abnormal_run > 0"""

DETECTOR_WINDOW_FEATURES = f"""
SELECT reading_id, vehicle_id, trip_id,
    CASE WHEN place >= 20 THEN COLUMNS('^(max|mean|std|min)_.*') END, impact_duration
FROM (
    SELECT reading_id, vehicle_id, trip_id, place, impact_duration,
        max(acc_mag) OVER w AS max_acc_mag, avg(acc_mag) OVER w AS mean_acc_mag,
        stddev_pop(acc_mag) OVER w AS std_acc_mag, min(acc_mag) OVER w AS min_acc_mag,
        max(gyro_mag) OVER w AS max_gyro_mag, avg(gyro_mag) OVER w AS mean_gyro_mag,
        stddev_pop(gyro_mag) OVER w AS std_gyro_mag,
        max(abs(acc_change)) OVER steps AS max_acc_change, avg(abs(acc_change)) OVER steps AS mean_acc_change,
        max(abs(gyro_change)) OVER steps AS max_gyro_change,
        max(abs(acc_x)) OVER w AS max_acc_x, max(abs(acc_y)) OVER w AS max_acc_y, max(abs(acc_z)) OVER w AS max_acc_z
    FROM ({CLASSIFIED_READINGS}) WINDOW w AS ({TRIP_WINDOW_SPEC} ROWS 19 PRECEDING), steps AS ({TRIP_WINDOW_SPEC} ROWS 18 PRECEDING))"""

FIRST_DETECTIONS = f"""
SELECT * FROM ({CLASSIFIED_READINGS}) WHERE crash_status = 'CRASH_DETECTED' QUALIFY row_number() OVER ({TRIP_WINDOW_SPEC}) = 1"""

FIRST_CRASHES = f"""
SELECT c.vehicle_id, trip_id, reading_id, c.ts,
    'ACC-' || c.vehicle_id || '-' || strftime(make_timestamp(epoch_us(c.ts)), '%Y%m%d-%H%M%S') AS accident_ref,
    confidence, impact_duration, lat, lon
FROM ({FIRST_DETECTIONS}) c ASOF LEFT JOIN ({LAST_FIX_PER_INSTANT}) f ON c.vehicle_id = f.vehicle_id AND c.ts >= f.ts"""

CRASH_WINDOW_SUMMARY = f"""
SELECT c.vehicle_id, c.trip_id, reading_id, peak_acc, peak_gyro, 20 AS duration_samples, max_acc_change,
    mean_acc_mag AS mean_acc, max_acc_x, max_acc_y, max_acc_z, least(peak_acc * 9.81 * 3.6, 100) AS delta_v,
    0.75 * pow(delta_v / 3.6, 2) AS energy, c.impact_duration
FROM ({FIRST_DETECTIONS}) c JOIN ({DETECTOR_WINDOW_FEATURES}) USING (reading_id)"""

IMPACT_DURATION_SENSITIVITY = f"""
SELECT vehicle_id, trip_id, reading_id, peak_acc, impact_duration,
    least(peak_acc * 9.81 * 3.6, 100) AS window_delta_v, 0.75 * pow(window_delta_v / 3.6, 2) AS window_energy,
    least(peak_acc * 9.81 * impact_duration / 20 * 3.6, 100) AS impact_delta_v,
    0.75 * pow(impact_delta_v / 3.6, 2) AS impact_energy
FROM ({FIRST_DETECTIONS})"""

ABNORMAL_EPISODES = f"""
SELECT vehicle_id, trip_id, row_number() OVER (PARTITION BY vehicle_id, trip_id ORDER BY min(place)) AS episode_no,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    max(acc_mag) AS peak_acc, max(gyro_mag) AS peak_gyro,
    CASE WHEN bool_or(crash_status = 'CRASH_DETECTED') THEN 'CRASH_DETECTED'
         WHEN bool_or(crash_status = 'POSSIBLE_CRASH') THEN 'POSSIBLE_CRASH' ELSE 'NO_CRASH' END AS worst_status
FROM ({CLASSIFIED_READINGS}) WHERE abnormal_run > 0 GROUP BY vehicle_id, trip_id, place - abnormal_run"""

TRIP_SUMMARY = f"""
SELECT vehicle_id, trip_id, count(*) AS n_steps,
    count(*) FILTER (crash_status = 'NO_CRASH') AS n_no_crash,
    count(*) FILTER (crash_status = 'POSSIBLE_CRASH') AS n_possible,
    count(*) FILTER (crash_status = 'CRASH_DETECTED') AS n_detected,
    min(ts) AS start_ts, max(ts) AS end_ts, max(confidence) AS max_confidence, n_detected > 0 AS crashed,
    min(ts) FILTER (crash_status = 'CRASH_DETECTED') AS first_crash_ts
FROM ({CLASSIFIED_READINGS}) GROUP BY vehicle_id, trip_id"""

STATUS_SNAPSHOTS = f"""
WITH RECURSIVE verdicts AS MATERIALIZED ({CLASSIFIED_READINGS}),
instants AS (
    SELECT vehicle_id, trip_id, epoch_us(ts) AS micros, min(reading_id) AS reading_id FROM verdicts GROUP BY ALL
), hops AS MATERIALIZED (
    SELECT a.reading_id, b.reading_id AS next_id FROM instants a
    ASOF JOIN instants b ON a.vehicle_id = b.vehicle_id AND a.trip_id = b.trip_id AND a.micros + 2000000 <= b.micros
), kept AS (
    SELECT reading_id, 1::BIGINT AS snapshot_no FROM verdicts WHERE place = 1
    UNION ALL SELECT next_id, snapshot_no + 1 FROM kept JOIN hops USING (reading_id)
)
SELECT reading_id, vehicle_id, trip_id, snapshot_no, ts, drive_mode, acc_mag, gyro_mag, crash_status, confidence
FROM kept JOIN verdicts USING (reading_id)"""

GAP_RESET_SESSIONS = f"""
SELECT vehicle_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    count(*) FILTER (crash_status = 'POSSIBLE_CRASH') AS n_possible,
    count(*) FILTER (crash_status = 'CRASH_DETECTED') AS n_detected,
    min(ts) FILTER (crash_status = 'CRASH_DETECTED') AS first_crash_ts
FROM ({classify_readings_sql(sessionize_sql(READINGS), "vehicle_id, session_no")}) GROUP BY ALL"""

READINGS_WITH_LATE_FLAG = f"""
SELECT *, ts < max(ts) OVER (PARTITION BY vehicle_id, trip_id ORDER BY received_at, reading_id) AS is_late
FROM ({READINGS})"""

ACCEPTED_READINGS = classify_readings_sql(
    f"SELECT * FROM ({READINGS_WITH_LATE_FLAG}) WHERE NOT is_late"
)

FIRST_LIVE_DETECTIONS = f"""
SELECT * FROM ({ACCEPTED_READINGS}) WHERE crash_status = 'CRASH_DETECTED'
QUALIFY row_number() OVER ({TRIP_WINDOW_SPEC}) = 1"""

LIVE_ARCHIVE_AGREEMENT = f"""
SELECT vehicle_id, trip_id, a.reading_id AS archive_reading_id, a.ts AS archive_ts,
    l.reading_id AS live_reading_id, l.ts AS live_ts,
    CASE WHEN l.ts IS NULL THEN 'MISSED_LIVE' WHEN a.ts IS NULL THEN 'ONLY_LIVE'
         WHEN a.reading_id <> l.reading_id THEN 'SHIFTED' ELSE 'SAME' END AS agreement
FROM ({FIRST_DETECTIONS}) a FULL JOIN ({FIRST_LIVE_DETECTIONS}) l USING (vehicle_id, trip_id)"""

TELEMETRY_QUALITY_AUDIT = f"""
WITH usable AS (
    SELECT vehicle_id, trip_id, count(*) AS n, count(*) FILTER (is_late) AS late, max(gap) / 1e6 AS max_gap_s,
        max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay_s
    FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER ({TRIP_WINDOW_SPEC})) AS gap FROM ({READINGS_WITH_LATE_FLAG}))
    GROUP BY ALL
), stored AS (
    SELECT vehicle_id, trip_id, count(*) AS n_rows, count(DISTINCT reading_id) AS n_ids FROM telemetry GROUP BY ALL
)
SELECT vehicle_id, trip_id, n_rows, n_rows - n_ids AS n_repeats, coalesce(n, 0) AS n_usable,
    n_ids - n_usable AS n_unusable, coalesce(late, 0) AS n_late, max_gap_s, max_delay_s
FROM stored LEFT JOIN usable USING (vehicle_id, trip_id)"""

_SWEPT_TRIPS = " UNION ALL ".join(
    f"""SELECT {acc_limit} AS acc_limit, {confidence_percent} AS confidence_percent, bool_or(crash_status = 'CRASH_DETECTED') AS flagged,
        bool_or(drive_mode IS NOT DISTINCT FROM 'CRASH') AS labelled
    FROM ({classify_readings_sql(acc_limit=acc_limit, min_confidence=confidence_percent / 100 - 1e-9)}) GROUP BY vehicle_id, trip_id"""
    for acc_limit in (6, 8, 10, 12)
    for confidence_percent in (60, 70, 80)
)

DETECTOR_THRESHOLD_SWEEP = f"""
SELECT acc_limit, confidence_percent,
    count(*) FILTER (flagged AND labelled) AS n_hit, count(*) FILTER (flagged AND NOT labelled) AS n_false_alarm,
    count(*) FILTER (labelled AND NOT flagged) AS n_missed, count(*) FILTER (NOT (flagged OR labelled)) AS n_quiet,
    n_hit / greatest(n_hit + n_false_alarm, 1) AS trip_precision, n_hit / greatest(n_hit + n_missed, 1) AS trip_recall
FROM ({_SWEPT_TRIPS}) GROUP BY acc_limit, confidence_percent"""

DETECTION_LATENCY = f"""
WITH labelled AS (
    SELECT *, last_value(CASE WHEN drive_mode IN ('SLOW', 'NORMAL', 'AGGRESSIVE', 'CRASH') THEN drive_mode END
        IGNORE NULLS) OVER ({TRIP_WINDOW_SPEC}) AS label
    FROM ({CLASSIFIED_READINGS})
), stretches AS (
    SELECT *, place - row_number() OVER ({TRIP_WINDOW_SPEC}) AS stretch, crash_status = 'CRASH_DETECTED' AS fired
    FROM labelled WHERE label = 'CRASH'
)
SELECT arg_min(reading_id, place) AS start_reading_id, vehicle_id, trip_id, min(ts) AS start_ts, count(*) AS n_readings,
    max(confidence) AS max_confidence, bool_or(fired) AS detected,
    min(place) FILTER (fired) - min(place) AS latency_readings,
    (epoch_us(min(ts) FILTER (fired)) - epoch_us(min(ts))) / 1e6 AS latency_s
FROM stretches GROUP BY vehicle_id, trip_id, stretch"""


def rank_sum_auc_sql(scores_sql: str) -> str:
    """Build SQL for ROC AUC using the Mann-Whitney rank sum, from rows of ``label``, ``score`` and ``positive``."""
    return f"""
    SELECT label, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
        (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY label ORDER BY score)
            + (count(*) OVER (PARTITION BY label, score) - 1) / 2 AS mid_rank FROM ({scores_sql}))
    GROUP BY label"""


_DETECTOR_SCORES = f"""
SELECT label, round(value, 6) AS score, drive_mode = 'CRASH' AS positive
FROM (SELECT drive_mode, confidence, acc_mag, gyro_mag FROM ({CLASSIFIED_READINGS})
      WHERE drive_mode IN ('SLOW', 'NORMAL', 'AGGRESSIVE', 'CRASH'))
UNPIVOT (value FOR label IN (confidence, acc_mag, gyro_mag))"""

DETECTOR_ROC_AUC = f"SELECT label AS score_name, n_positive, n_negative, auc FROM ({rank_sum_auc_sql(_DETECTOR_SCORES)})"
