"""Queries on reported impacts: delta-v and damage estimates."""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.operators import impacts
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.operators.profiling import range_drift
from roadpulse.plans.cases import severity_rows
from roadpulse.sources.tables import load


def _load_reported_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return impacts.reported_impacts(load(spark, data_dir, "accidents"))


def impact_delta_v(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported impact's delta-v, energy and direction of force."""
    return impacts.with_delta_v(_load_reported_impacts(spark, data_dir)).select(
        "accident_id", *impacts.DELTA_V_COLUMNS
    )


def impact_damage_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each reported impact's accident type, rollover and crush; random draws are reproducible across runs."""
    return impacts.with_damage(
        _load_reported_impacts(spark, data_dir), "accident_id"
    ).select("accident_id", *impacts.DAMAGE_COLUMNS)


def severity_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 severity model features for each reported impact."""
    return impacts.with_severity_inputs(
        _load_reported_impacts(spark, data_dir), "accident_id"
    ).select("accident_id", *LIVE_FEATURES)


def severity_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-feature drift between the severity model's training data and its inference-time estimates."""
    return range_drift(
        severity_rows(spark, data_dir),
        severity_feature_rows(spark, data_dir),
        LIVE_FEATURES,
    )
