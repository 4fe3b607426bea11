"""Queries on the labelled motion recordings and the behaviour model's input features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators import motion_features
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.operators.profiling import label_distribution
from roadpulse.sources.tables import load


def motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 features and the label for each sliding window of the recordings."""
    return motion_features.window_features(load(spark, data_dir, "motion_samples"))


def motion_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned samples in sequence, with magnitudes, jerk and gyroscope change."""
    return motion_features.clean_samples(load(spark, data_dir, "motion_samples"))


def motion_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each recording is dropped when building the feature table, and why."""
    return motion_features.cleaning_audit(load(spark, data_dir, "motion_samples"))


def behaviour_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driving class distribution for cleaned samples and for feature windows."""
    samples = motion_features.valid_samples(load(spark, data_dir, "motion_samples"))
    labels = samples.select(F.lit("sample").alias("grain"), "drive_class").unionByName(
        motion_windows(spark, data_dir).select(
            F.lit("window").alias("grain"), "drive_class"
        )
    )
    return label_distribution(labels, "drive_class").drop("class_weight")


def driving_style_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each axis and magnitude by driving style."""
    return motion_features.style_profiles(load(spark, data_dir, "motion_samples"))


def live_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 37 features as defined in live scoring, for each telemetry reading with a full window."""
    windows = motion_features.live_features(load(spark, data_dir, "telemetry")).rows
    return windows.select("reading_id", *TRIP_KEYS, *motion_features.FEATURES)


def jerk_definition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training-serving skew in the jerk and gyroscope change features."""
    return motion_features.jerk_definition_skew(load(spark, data_dir, "motion_samples"))
