"""Build the behaviour model's feature table from raw labelled motion files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.motion_features import (
    FEATURE_TABLE_SCHEMA,
    row_audit,
    window_features,
)
from roadpulse.sources.recordings import read_recordings
from roadpulse.sources.tables import read_validated_table, write_and_reload

logger = logging.getLogger(__name__)

# Labels are free text, so the report lists only the most frequent classes. The table keeps all of them.
REPORTED_CLASSES = 100


@dataclass(frozen=True)
class MotionFeatureReport:
    """Counts of dropped samples, retained samples and windows per class."""

    rows_dropped: int
    rows_kept: int
    windows_per_class: dict[str, int]


def build_motion_features(
    spark: SparkSession, samples_path: str, features_path: str, multi_line: bool = False
) -> MotionFeatureReport:
    """Build the window feature table from labelled motion samples, usually CSV files with a header."""
    samples_df = read_recordings(spark, samples_path, multi_line)
    features_df = write_and_reload(window_features(samples_df), features_path)
    row_counts = row_audit(samples_df).first()
    top_classes = (
        features_df.groupBy("drive_class")
        .count()
        .orderBy(F.desc("count"), "drive_class")
        .take(REPORTED_CLASSES)
    )
    report = MotionFeatureReport(
        rows_dropped=row_counts.n_rows - row_counts.n_kept,
        rows_kept=row_counts.n_kept,
        windows_per_class=dict(sorted(top_classes)),
    )
    logger.info("%s", report)
    return report


def read_motion_features(spark: SparkSession, features_path: str) -> DataFrame:
    """Read the feature table written by :func:`build_motion_features`."""
    return read_validated_table(
        spark, features_path, FEATURE_TABLE_SCHEMA, FEATURE_TABLE_SCHEMA.names
    ).to(FEATURE_TABLE_SCHEMA)
