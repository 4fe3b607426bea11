"""DuckDB reference SQL for the crash investigation queries."""

from roadpulse.operators.cases import (
    DAMAGE_FEATURES,
    FEATURES,
    LIVE_FEATURES,
    SEVERITY_TABLE_SCHEMA,
    VEHICLE_FEATURES,
)
from roadpulse.plans.cases import PROFILED_COLUMNS
from roadpulse.plans.detection_sql import rank_sum_auc_sql
from roadpulse.plans.motion_sql import parse_double, percent

_TEXT_COLUMNS = ("mais", "travelsp", "extent1", "extent2", "dvbasis", "dvconfid")
_MEASURES = "dvest dvtotal dvlat dvlong energy impactsp curbwgt rolldist travelsp splimit".split()


def _nan_to_null_sql(column: str) -> str:
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def _clean_column_sql(column: str) -> str:
    value = (
        parse_double(column) if column in _TEXT_COLUMNS else _nan_to_null_sql(column)
    )
    sentinels = (
        "777, 888, 998, 999"
        if column in _MEASURES
        else "998, 999" if column.startswith("pdof") else None
    )
    return (
        f"CASE WHEN {value} NOT IN ({sentinels}) THEN {value} END AS {column}"
        if sentinels
        else f"{value} AS {column}"
    )


def _first_records_sql(table: str, features: tuple[str, ...]) -> str:
    return f"""
    SELECT caseno, {parse_double("vehno")} AS vehno, true AS found, {", ".join(map(_clean_column_sql, features))} FROM {table}
    WHERE row_id IN (SELECT min(row_id) FROM {table} GROUP BY caseno, {parse_double("vehno")})"""


_JOINED_CASES = f"""
SELECT c.*, v.* EXCLUDE (caseno, vehno, found), d.* EXCLUDE (caseno, vehno, found),
    v.found AS has_vehicle, d.found AS has_damage, coalesce(mais IN (1, 2, 3, 4, 5, 6), false) AS is_kept
FROM (SELECT row_id, caseno, {parse_double("vehno")} AS vehno, occupant_id, caseyear, {parse_double("mais")} AS mais,
        {_clean_column_sql("iss")}, {_clean_column_sql("fatal")} FROM crash_cases) c
LEFT JOIN ({_first_records_sql("case_vehicles", VEHICLE_FEATURES)}) v
    ON c.caseno IS NOT DISTINCT FROM v.caseno AND c.vehno IS NOT DISTINCT FROM v.vehno
LEFT JOIN ({_first_records_sql("case_damage", DAMAGE_FEATURES)}) d
    ON c.caseno IS NOT DISTINCT FROM d.caseno AND c.vehno IS NOT DISTINCT FROM d.vehno"""

SEVERITY_ROWS = f"""
SELECT row_id, caseno, vehno, occupant_id, {", ".join(VEHICLE_FEATURES + DAMAGE_FEATURES)},
    abs(dvlat) AS abs_dvlat, abs(dvlong) AS abs_dvlong, sqrt(dvlat * dvlat + dvlong * dvlong) AS dv_component_mag,
    mais, iss, fatal, CASE WHEN mais <= 2 THEN 'MINOR' WHEN mais <= 4 THEN 'SERIOUS' ELSE 'CRITICAL' END AS severity,
    (mais::INT - 1) // 2 AS severity_code
FROM ({_JOINED_CASES}) WHERE is_kept"""

CASE_TABLE_CATALOGUE = " UNION ALL ".join(
    [
        f"""SELECT '{table}' AS table_name, 'OK' AS table_status, (SELECT count(*) FROM {table}) AS n_rows,
            count(*)::INT AS n_columns, list(column_name) AS column_names FROM (DESCRIBE {table})"""
        for table in ("crash_cases", "case_vehicles", "case_damage")
    ]
    + ["SELECT 'case_injuries', 'NOT_FOUND', NULL, NULL, NULL"]
)

_PROFILED_CELLS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        {"NULL::DOUBLE" if column in _TEXT_COLUMNS else _nan_to_null_sql(column)} AS value_num,
        {column if column in _TEXT_COLUMNS else "NULL::VARCHAR"} AS value_text FROM {table}"""
    for table, columns in PROFILED_COLUMNS.items()
    for column in columns
)

CASE_VALUE_PROFILE = f"""
SELECT table_name, column_name,
    row_number() OVER (PARTITION BY table_name, column_name
        ORDER BY n_rows DESC, value_num NULLS FIRST, value_text NULLS FIRST)::INT AS value_rank,
    value_num, value_text, n_rows, sum(n_rows * filled) OVER whole::BIGINT AS n_filled,
    sum(n_rows * (1 - filled)) OVER whole::BIGINT AS n_missing, sum(filled) OVER whole::BIGINT AS n_distinct
FROM (SELECT *, (value_num IS NOT NULL OR value_text IS NOT NULL)::INT AS filled, count(*) AS n_rows
      FROM ({_PROFILED_CELLS}) GROUP BY ALL)
WINDOW whole AS (PARTITION BY table_name, column_name) QUALIFY value_rank <= 15"""

CASE_FIRST_RECORDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min(row_id) AS row_id, caseno, {parse_double("vehno")} AS vehno,
        count(*) AS n_records,
        count(DISTINCT row({", ".join(c if c in _TEXT_COLUMNS else _nan_to_null_sql(c) for c in columns)})) AS n_versions
    FROM {table} GROUP BY 3, 4"""
    for table, columns in (
        ("case_vehicles", (*VEHICLE_FEATURES, "dvbasis", "dvconfid")),
        ("case_damage", DAMAGE_FEATURES),
    )
)

CASE_JOIN_AUDIT = f"""
SELECT caseyear, count(*) AS n_cases, count(*) FILTER (NOT is_kept) AS n_bad_mais, count(*) FILTER (is_kept) AS n_kept,
    count(*) FILTER (is_kept AND has_vehicle) AS n_with_vehicle,
    count(*) FILTER (is_kept AND has_damage) AS n_with_damage,
    count(*) FILTER (is_kept AND has_vehicle IS NULL AND has_damage IS NULL) AS n_with_neither,
    count(*) FILTER (is_kept AND (caseno IS NULL OR vehno IS NULL)) AS n_null_key
FROM ({_JOINED_CASES}) GROUP BY caseyear"""

SEVERITY_DISTRIBUTION = f"""
SELECT grain, label, n_rows, {percent("n_rows", "total")} AS share_percent, total / (n_labels * n_rows) AS class_weight
FROM (
    SELECT grain, label, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY grain) AS total,
        count(*) OVER (PARTITION BY grain) AS n_labels
    FROM (SELECT mais::INT::VARCHAR AS mais, severity FROM ({SEVERITY_ROWS}))
    UNPIVOT (label FOR grain IN (mais, severity))
    GROUP BY grain, label)"""

_COLUMN_COUNTS = f"WITH severity_rows AS MATERIALIZED ({SEVERITY_ROWS}) " + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_missing,
        count(DISTINCT {column}) AS n_distinct FROM severity_rows"""
    for column in SEVERITY_TABLE_SCHEMA.names[1:]
)

SEVERITY_MISSING_RANKING = f"""
SELECT column_name, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS missing_rank, n_missing,
    {percent("n_missing", "n_rows")} AS missing_percent
FROM ({_COLUMN_COUNTS}) WHERE n_rows > 0 AND (n_distinct > 0 OR column_name NOT IN {FEATURES})
QUALIFY missing_rank <= 20"""

SEVERITY_FEATURE_PRUNING = f"""
SELECT column_name, CASE WHEN column_name IN ('caseno', 'severity') THEN 'TEXT' ELSE 'NUMERIC' END AS column_kind,
    n_missing, CASE
    WHEN column_name IN ('caseno', 'vehno', 'occupant_id') THEN 'IDENTIFIER'
    WHEN column_name IN ('mais', 'iss', 'fatal', 'severity', 'severity_code') THEN 'OUTCOME'
    WHEN n_distinct = 0 THEN 'EMPTY' WHEN n_missing * 5 > n_rows * 4 THEN 'SPARSE'
    WHEN n_distinct = 1 THEN 'CONSTANT' ELSE 'KEPT' END AS decision
FROM ({_COLUMN_COUNTS})"""

NUMERIC_IMPUTATION = f"""
WITH marked AS (
    SELECT s.*, coalesce(caseyear <> (SELECT max(caseyear) FROM crash_cases), true) AS is_train
    FROM ({SEVERITY_ROWS}) s JOIN crash_cases USING (row_id)
), with_medians AS (
    SELECT *,
        {", ".join(f"median({c}) FILTER (is_train AND isfinite({c})) OVER () AS median_{c}" for c in LIVE_FEATURES)}
    FROM marked
)
SELECT row_id, is_train,
    {" + ".join(f"({c} IS NULL AND median_{c} IS NOT NULL)::INT" for c in LIVE_FEATURES)} AS n_imputed,
    {", ".join(f"coalesce({c}, median_{c}) AS {c}" for c in LIVE_FEATURES)}
FROM with_medians"""

CATEGORICAL_ENCODING = """
WITH cells AS (
    SELECT row_id, column_name, value, coalesce(caseyear <> (SELECT max(caseyear) FROM case_vehicles), true) AS is_train
    FROM case_vehicles UNPIVOT INCLUDE NULLS (value FOR column_name IN (dvbasis, dvconfid))
), vocabularies AS (
    SELECT column_name, list(value ORDER BY value) AS words, first(value ORDER BY n DESC, value) AS commonest
    FROM (SELECT column_name, value, count(*) AS n FROM cells WHERE is_train AND value IS NOT NULL GROUP BY ALL)
    GROUP BY column_name
), filled AS (
    SELECT row_id, column_name, coalesce(value, commonest) AS filled_value, coalesce(words, []) AS words
    FROM cells LEFT JOIN vocabularies USING (column_name)
)
SELECT row_id, column_name, filled_value, list_position(words, filled_value) - 1 AS category_index,
    [(word = filled_value)::INT FOR word IN words] AS one_hot
FROM filled"""

_RULE_PREDICTIONS = f"""
SELECT 'delta_v_rule' AS model_name, severity AS actual,
    CASE WHEN dvtotal < 30 THEN 'MINOR' WHEN dvtotal >= 70 THEN 'CRITICAL' ELSE 'SERIOUS' END AS predicted
FROM ({SEVERITY_ROWS})"""

CONFUSION_MATRIX = f"""
SELECT actual, count(*) FILTER (predicted = 'MINOR') AS predicted_minor,
    count(*) FILTER (predicted = 'SERIOUS') AS predicted_serious,
    count(*) FILTER (predicted = 'CRITICAL') AS predicted_critical
FROM (SELECT unnest(['MINOR', 'SERIOUS', 'CRITICAL']) AS actual) LEFT JOIN ({_RULE_PREDICTIONS}) USING (actual)
GROUP BY actual"""

_CLASS_SCORES = f"""
WITH by_rule AS ({_RULE_PREDICTIONS}),
predictions AS (
    SELECT * FROM by_rule UNION ALL
    SELECT 'majority', actual, (SELECT actual FROM by_rule GROUP BY actual ORDER BY count(*) DESC, actual LIMIT 1)
    FROM by_rule
)
SELECT model_name, label, count(*) FILTER (actual = label) AS support, count(*) FILTER (actual = predicted) AS correct,
    correct / greatest(count(*) FILTER (predicted = label), 1) AS class_precision,
    correct / greatest(support, 1) AS class_recall,
    CASE WHEN correct = 0 THEN 0 ELSE 2 / (1 / class_precision + 1 / class_recall) END AS f1
FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS label FROM predictions) GROUP BY model_name, label"""

CLASS_REPORT = f"""
WITH scores AS (SELECT * FROM ({_CLASS_SCORES}) WHERE model_name = 'delta_v_rule')
SELECT label, class_precision, class_recall, f1, support FROM scores
UNION ALL SELECT 'macro_avg', avg(class_precision), avg(class_recall), avg(f1), sum(support)::BIGINT
    FROM scores GROUP BY model_name
UNION ALL SELECT 'weighted_avg', weighted_avg(class_precision, support), weighted_avg(class_recall, support),
    weighted_avg(f1, support), sum(support)::BIGINT FROM scores GROUP BY model_name"""

CLASSIFICATION_METRICS = f"""
SELECT model_name, sum(support)::BIGINT AS n_rows, 100 * sum(correct) / n_rows AS accuracy,
    100 * avg(class_recall) FILTER (support > 0) AS balanced_accuracy, 100 * avg(class_precision) AS macro_precision,
    100 * avg(class_recall) AS macro_recall, 100 * avg(f1) AS macro_f1, 100 * sum(f1 * support) / n_rows AS weighted_f1
FROM ({_CLASS_SCORES}) GROUP BY model_name"""

_BASELINE_SCORES = f"""
SELECT label, score, severity = label AS positive
FROM (SELECT severity, -v AS "MINOR", -abs(v - 50) AS "SERIOUS", v AS "CRITICAL"
      FROM (SELECT severity, coalesce(dvtotal, 50) AS v FROM ({SEVERITY_ROWS})))
UNPIVOT (score FOR label IN ("MINOR", "SERIOUS", "CRITICAL"))"""

SEVERITY_ROC_AUC = f"""
WITH areas AS ({rank_sum_auc_sql(_BASELINE_SCORES)})
SELECT * FROM areas UNION ALL SELECT 'macro_avg', NULL, NULL, CASE WHEN count(auc) = 3 THEN avg(auc) END FROM areas"""
