"""Export the fleet as JSON records for downstream systems."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators.alerts import vehicle_alert_state
from roadpulse.operators.dispatch import get_active_responses
from roadpulse.operators.records import ENTITY_RECORDS_SCHEMA, build_entity_records
from roadpulse.sources.tables import load


def export_fleet(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write vehicles, ambulances and signals as JSON Lines, partitioned by ``entity_kind``."""
    vehicles_df, ambulances_df, signals_df, accidents_df = (
        load(spark, data_dir, name)
        for name in ("vehicles", "ambulances", "traffic_signals", "accidents")
    )
    alert_state_df = vehicle_alert_state(
        get_active_responses(ambulances_df, accidents_df), vehicles_df
    )
    records_df = build_entity_records(
        vehicles_df, ambulances_df, signals_df, alert_state_df
    )
    records_df.write.mode("overwrite").partitionBy("entity_kind").json(output_dir)


def read_fleet_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records written by :func:`export_fleet`."""
    return (
        spark.read.schema(ENTITY_RECORDS_SCHEMA)
        .json(output_dir)
        .select(*ENTITY_RECORDS_SCHEMA.names)
    )
