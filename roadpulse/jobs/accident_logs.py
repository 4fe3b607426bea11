"""Triage, dispatch and alert jobs for reported accidents. Reruns append only new records to the logs."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.functions.clock import utc_date
from roadpulse.operators import alerts, dispatch, triage
from roadpulse.sources.logs import append_once, append_and_read_log, read_log
from roadpulse.sources.schemas import LONG, TEXT, TIME, double_fields, make_schema
from roadpulse.sources.tables import load
from roadpulse.workspace import materialize

DISPATCH_LOG_SCHEMA = make_schema(
    accident_id=LONG,
    ts=TIME,
    outcome=TEXT,
    ambulance_id=LONG,
    **double_fields("distance_m", "eta_minutes"),
)
_RESPONSE_KEY_SCHEMA = make_schema(accident_id=LONG, ambulance_id=LONG)


def log_decisions(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Append each accident's triage decision to a log partitioned by UTC date, and return the log."""
    decisions_df = triage.triage_decisions(load(spark, data_dir, "accidents"))
    return append_and_read_log(
        decisions_df.withColumn("decision_date", utc_date("ts")),
        log_path,
        ["accident_id"],
        "decision_date",
    )


def log_dispatches(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Dispatch unassigned ambulances to critical accidents that are not yet logged, and return the log."""
    existing_df = read_log(spark, log_path, DISPATCH_LOG_SCHEMA)
    pending_df = load(spark, data_dir, "accidents").join(
        existing_df, "accident_id", "left_anti"
    )
    unassigned_df = load(spark, data_dir, "ambulances").join(
        existing_df, "ambulance_id", "left_anti"
    )
    return append_and_read_log(
        dispatch.dispatch_critical(pending_df, unassigned_df), log_path, ["accident_id"]
    )


def log_alerts(spark: SparkSession, data_dir: str, log_path: str) -> DataFrame:
    """Append the alerts for each active response, with sender, position and text, and return the log."""
    responses_df = dispatch.get_active_responses(
        load(spark, data_dir, "ambulances"), load(spark, data_dir, "accidents")
    )
    return log_new_broadcasts(responses_df, load(spark, data_dir, "vehicles"), log_path)


def log_new_broadcasts(
    responses_df: DataFrame, vehicles_df: DataFrame, log_path: str
) -> DataFrame:
    """Append alerts for responses that have not been broadcast yet, and return the full log.

    A response is marked complete in a sidecar log once all its alerts are written, even if it had no recipients.
    A rerun therefore resumes interrupted broadcasts and skips completed ones, even if the traffic has changed.
    """
    spark = responses_df.sparkSession
    completed_path = f"{log_path.rstrip('/')}-responses"
    pending_df = materialize(
        responses_df.join(
            read_log(spark, completed_path, _RESPONSE_KEY_SCHEMA),
            _RESPONSE_KEY_SCHEMA.names,
            "left_anti",
        )
    )
    log_df = append_and_read_log(
        alerts.alert_messages(pending_df, vehicles_df),
        log_path,
        [*_RESPONSE_KEY_SCHEMA.names, "message_no"],
    )
    append_once(
        pending_df.select(*_RESPONSE_KEY_SCHEMA.names),
        completed_path,
        _RESPONSE_KEY_SCHEMA.names,
    )
    return log_df
