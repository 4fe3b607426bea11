"""Queries on the run logs of on-board units."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs.unit_logs import audit_unit_logs, import_unit_logs
from roadpulse.sources.tables import find_table
from roadpulse.workspace import unique_folder_path


def unit_log_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse log lines into typed readings, deriving the missing date from the file name."""
    return import_unit_logs(
        spark,
        find_table(spark, data_dir, "unit_logs"),
        unique_folder_path(spark, "unit-readings"),
    )


def unit_log_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each unit's logged decisions per run against a replay of its logged motion data."""
    return audit_unit_logs(
        spark,
        find_table(spark, data_dir, "unit_logs"),
        unique_folder_path(spark, "unit-audit"),
    )
