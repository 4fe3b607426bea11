"""Parse raw device messages into typed readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.motion import AXES
from roadpulse.functions.payloads import (
    OK,
    payload_fields,
    payload_numbers,
    payload_outcome,
)
from roadpulse.operators.cleaning import computed_once


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add each message's parse ``outcome`` and, if it is ``OK``, its ``ts`` and axes. Supports streaming DataFrames."""
    fields = F.col("fields")
    is_ok = F.col("outcome") == OK
    ts = F.timestamp_millis(F.round(F.col("epoch_s") * 1000).cast("long"))
    parsed = computed_once(
        messages.withColumn("fields", payload_fields(F.col("payload"))), "fields"
    )
    value_columns = {"is_object": fields.isNotNull(), **payload_numbers(fields)}
    typed = computed_once(
        parsed.withColumns(value_columns).drop("fields"), *value_columns
    )
    validated = computed_once(
        typed.withColumn("outcome", payload_outcome(F.col("is_object"))), "outcome"
    )
    axes = [F.when(is_ok, F.col(axis)).alias(axis) for axis in AXES]
    return validated.select(
        *messages.columns, "outcome", F.when(is_ok, ts).alias("ts"), *axes
    )
