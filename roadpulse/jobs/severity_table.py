"""Import the crash investigation tables and join them into the training table for the severity models."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.cases import (
    FEATURES,
    HOSPITAL_OUTCOMES,
    SEVERITY_TABLE_SCHEMA,
    severity_table,
)
from roadpulse.sources.sas import COLUMN_ALIASES, read_releases
from roadpulse.sources.schemas import CASE_TABLES, TABLE_SCHEMAS
from roadpulse.sources.tables import (
    find_table,
    read_validated_table,
    write_and_reload,
    write_table,
)
from roadpulse.workspace import materialize

logger = logging.getLogger(__name__)

# The file name under which each table is published.
EXPORT_NAMES = {"crash_cases": "case", "case_vehicles": "gv", "case_damage": "ve"}
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class SeverityTableReport:
    """Row counts before and after the join, the dropped all-null features and a preview of the output."""

    input_rows: dict[str, int]
    rows_written: int
    empty_features: list[str]
    preview: list[dict]


def import_case_releases(
    spark: SparkSession, releases_dir: str, output_dir: str, encoding: str = "utf-8"
) -> dict[str, int]:
    """Decode yearly releases of SAS files into the three typed investigation tables."""
    row_counts = {}
    for name, stem in EXPORT_NAMES.items():
        df = read_releases(spark, releases_dir, stem, TABLE_SCHEMAS[name], encoding)
        row_counts[name] = write_and_reload(df, f"{output_dir}/{name}.parquet").count()
    logger.info("imported rows: %s", row_counts)
    return row_counts


def read_case_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the case, vehicle and damage tables. Key and outcome columns are required; features are optional.

    If a table has no ``row_id``, one is generated in file order.
    """

    def read_case_table(name: str) -> DataFrame:
        required_cols = (
            "caseno",
            "vehno",
            *(HOSPITAL_OUTCOMES if name == "crash_cases" else ()),
        )
        df = read_validated_table(
            spark,
            find_table(spark, data_dir, name),
            TABLE_SCHEMAS[name],
            required_cols,
            aliases=COLUMN_ALIASES,
        )
        if "row_id" in df.columns:
            return df
        return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))

    return [read_case_table(name) for name in CASE_TABLES]


def build_severity_table(
    spark: SparkSession, data_dir: str, table_path: str
) -> SeverityTableReport:
    """Join the three investigation tables into one labelled CSV table, dropping all-null features."""
    case_tables = read_case_tables(spark, data_dir)
    severity_df = materialize(severity_table(*case_tables))
    non_null_counts = severity_df.agg(
        *[F.count(name).alias(name) for name in ("row_id", *FEATURES)]
    ).first()
    empty_features = [name for name in FEATURES if not non_null_counts[name]]
    output_df = severity_df.drop(*empty_features)
    write_table(output_df, table_path, "csv")
    report = SeverityTableReport(
        input_rows={name: df.count() for name, df in zip(CASE_TABLES, case_tables)},
        rows_written=non_null_counts.row_id,
        empty_features=empty_features,
        preview=[
            row.asDict() for row in output_df.orderBy("row_id").take(PREVIEW_ROWS)
        ],
    )
    logger.info("%s", report)
    return report


def read_severity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`build_severity_table`. Columns added later are read as strings."""
    return read_validated_table(
        spark, table_path, SEVERITY_TABLE_SCHEMA, ["row_id", "severity"], "csv"
    )
