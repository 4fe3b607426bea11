"""Streaming ingestion and crash alerts for raw JSON messages from directly attached sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.clock import utc_date
from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.functions.motion import AXES
from roadpulse.functions.payloads import OK
from roadpulse.operators.messages import parse_messages
from roadpulse.operators.trips import first_crashes
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.logs import append_once, read_log
from roadpulse.sources.schemas import (
    DATE,
    DEVICE_MESSAGES_SCHEMA,
    DOUBLE,
    INT,
    LONG,
    TEXT,
    TIME,
    double_fields,
    extended,
    make_schema,
)
from roadpulse.streaming.feed import Feed, run_streams, build_foreach_batch_writer
from roadpulse.streaming.routing import build_stateful_writer
from roadpulse.streaming.trailing import StatefulSeriesProcessor
from roadpulse.workspace import materialize

READINGS_SCHEMA = make_schema(
    message_id=LONG,
    vehicle_id=LONG,
    ts=TIME,
    **double_fields(*AXES),
    received_at=TIME,
    received_date=DATE,
)
QUARANTINE_SCHEMA = extended(DEVICE_MESSAGES_SCHEMA, outcome=TEXT, received_date=DATE)
CRASH_ALERTS_SCHEMA = make_schema(
    vehicle_id=LONG,
    message_id=LONG,
    reading_no=LONG,
    ts=TIME,
    confidence=DOUBLE,
    impact_duration=INT,
    peak_acc=DOUBLE,
)


def _parse_with_received_date(messages: DataFrame) -> DataFrame:
    return parse_messages(messages).withColumn("received_date", utc_date("received_at"))


def _write_quarantine(parsed: DataFrame, output_dir: str) -> None:
    rejected = (
        parsed.where(F.col("outcome") != OK).select(*QUARANTINE_SCHEMA.names).distinct()
    )
    append_once(rejected, f"{output_dir}/quarantine", ["message_id"], "received_date")


def run_message_ingest(
    spark: SparkSession, messages: Feed, output_dir: str
) -> DataFrame:
    """Validate each message, route it to the ``readings`` or ``quarantine`` table, and return all outcomes."""

    def ingest_batch(batch_df: DataFrame, _: int) -> None:
        parsed = materialize(_parse_with_received_date(batch_df.distinct()))
        accepted = parsed.where(F.col("outcome") == OK).select(*READINGS_SCHEMA.names)
        append_once(accepted, f"{output_dir}/readings", ["message_id"], "received_date")
        _write_quarantine(parsed, output_dir)

    run_streams(
        spark,
        [messages],
        build_foreach_batch_writer(
            messages.read(spark, DEVICE_MESSAGES_SCHEMA),
            output_dir,
            "ingest",
            ingest_batch,
        ),
    )
    return (
        read_log(spark, f"{output_dir}/readings", READINGS_SCHEMA)
        .withColumn("outcome", F.lit(OK))
        .unionByName(
            read_log(spark, f"{output_dir}/quarantine", QUARANTINE_SCHEMA),
            allowMissingColumns=True,
        )
        .select("message_id", "vehicle_id", "outcome", "ts", *AXES)
    )


def run_device_crash_alerts(
    spark: SparkSession,
    messages: Feed,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Emit at most one crash alert per vehicle, processing raw messages in arrival order."""
    alerts = KeyedTable(
        spark, f"{output_dir}/alerts", ["vehicle_id"], CRASH_ALERTS_SCHEMA
    )

    def write_alerts(detections: DataFrame, batch_id: int) -> None:
        earliest_crashes = materialize(
            first_crashes(detections, ["vehicle_id"], ["reading_no"])
        )
        if not earliest_crashes.isEmpty():
            alerts.upsert(
                alerts.unknown(earliest_crashes, batch_id).withColumnRenamed(
                    "max_acc_mag", "peak_acc"
                ),
                batch_id,
            )

    def quarantine_invalid_messages(batch_df: DataFrame, _: int) -> None:
        _write_quarantine(batch_df, output_dir)

    parsed = _parse_with_received_date(messages.read(spark, DEVICE_MESSAGES_SCHEMA))
    crash_operator = StatefulSeriesProcessor(["vehicle_id"], "message_id").crashes(
        settings, skip_late=False
    )
    run_streams(
        spark,
        [messages],
        build_stateful_writer(
            messages,
            parsed.where(F.col("outcome") == OK),
            crash_operator,
            output_dir,
            "alerts",
            write_alerts,
        ),
        build_foreach_batch_writer(
            parsed.select(*QUARANTINE_SCHEMA.names),
            output_dir,
            "quarantine",
            quarantine_invalid_messages,
        ),
    )
    return alerts.read()
