"""Import and audit the run logs of on-board units."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.operators.unit_audit import audit_runs
from roadpulse.sources.tables import write_and_reload
from roadpulse.sources.unit_logs import (
    build_file_report,
    parse_log_readings,
    read_log_lines,
)
from roadpulse.workspace import scratch

logger = logging.getLogger(__name__)


def import_unit_logs(spark: SparkSession, logs_path: str, output_dir: str) -> DataFrame:
    """Parse unit logs into the typed ``readings`` table and return it.

    The input is either directories of CSV files or a Parquet table of log lines. Misnamed files and rejected
    lines don't fail the job; they are reported per file in the ``files`` table.
    """
    lines_df = read_log_lines(spark, logs_path)
    report_df = write_and_reload(build_file_report(lines_df), f"{output_dir}/files")
    n_misnamed, n_rejected = report_df.agg(
        F.count_if("is_misnamed"), F.sum("n_rejected")
    ).first()
    logger.info(
        "%d misnamed files and %d rejected lines; see %s/files",
        n_misnamed,
        n_rejected or 0,
        output_dir,
    )
    return write_and_reload(parse_log_readings(lines_df), f"{output_dir}/readings")


def audit_unit_logs(
    spark: SparkSession,
    logs_path: str,
    output_dir: str,
    settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Replay each run, compare it with the unit's logged detection results and overwrite the ``audit`` table."""
    with scratch(spark, "unit-logs") as stage:
        readings_df = stage(parse_log_readings(read_log_lines(spark, logs_path)))
        return write_and_reload(
            audit_runs(readings_df, settings), f"{output_dir}/audit"
        )
