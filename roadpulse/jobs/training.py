"""Train, evaluate and save the models."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.jobs.motion_features import read_motion_features
from roadpulse.jobs.severity_table import read_severity_table
from roadpulse.models import behaviour, severity
from roadpulse.models.classifier import Classifier, Target
from roadpulse.models.forest import ForestSettings
from roadpulse.models.pruning import CONSTANT, EMPTY, KEPT, SPARSE, decisions_by_column
from roadpulse.operators import metrics
from roadpulse.sources.tables import write_and_reload
from roadpulse.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingReport:
    """A model's input features and holdout metrics. Scores range from 0 to 1."""

    features: list[str]
    accuracy: float
    balanced_accuracy: float
    class_report: list[dict]
    confusion_matrix: list[dict]
    removed_columns: dict[str, str] = field(default_factory=dict)


def train_severity_model(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    forest: ForestSettings = severity.LIVE_FOREST,
) -> TrainingReport:
    """Train the severity model for live inference, excluding features that leak the target."""
    severity_df = materialize(read_severity_table(spark, table_path))
    return _train_severity(
        severity_df, severity.judge_columns(severity_df), [KEPT], forest, model_path
    )


def train_outcome_model(
    spark: SparkSession,
    table_path: str,
    model_path: str,
    forest: ForestSettings = severity.RETROSPECTIVE_FOREST,
) -> TrainingReport:
    """Train the retrospective severity model, which also sees hospital outcomes and is unfit for live use."""
    severity_df = materialize(read_severity_table(spark, table_path))
    profile_df = severity.judge_columns(severity_df, with_hospital_outcomes=True)
    return _train_severity(
        severity_df, profile_df, [KEPT, CONSTANT], forest, model_path
    )


def train_behaviour_model(
    spark: SparkSession,
    features_path: str,
    model_path: str,
    forest: ForestSettings = behaviour.BEHAVIOUR_FOREST,
) -> TrainingReport:
    """Train the driving-behaviour model on the motion feature table."""
    split_df = behaviour.split_windows(read_motion_features(spark, features_path))
    return _build_report(
        behaviour.train(split_df, forest, model_path),
        split_df,
        behaviour.DRIVING_STYLE,
        model_path,
        {},
    )


def read_training_predictions(spark: SparkSession, model_path: str) -> DataFrame:
    """Read a model's saved predictions for its training and holdout rows."""
    return spark.read.parquet(f"{model_path}/predictions")


def _train_severity(
    severity_df: DataFrame,
    profile_df: DataFrame,
    allowed_decisions: list[str],
    forest: ForestSettings,
    model_path: str,
) -> TrainingReport:
    decisions = decisions_by_column(profile_df, severity_df)
    feature_cols = severity.columns_with_decision(decisions, *allowed_decisions)
    removed_columns = {
        name: reason
        for name, reason in decisions.items()
        if reason in (EMPTY, SPARSE, CONSTANT) and reason not in allowed_decisions
    }
    split_df = severity.split_train_test(severity_df)
    return _build_report(
        severity.train(split_df, feature_cols, forest, model_path),
        split_df,
        severity.SEVERITY,
        model_path,
        removed_columns,
    )


def _build_report(
    model: Classifier,
    split_df: DataFrame,
    target: Target,
    model_path: str,
    removed_columns: dict,
) -> TrainingReport:
    scored_df = model.score(split_df)
    columns = [
        *target.key,
        target.label,
        "is_test",
        "predicted",
        *model.probability_columns,
    ]
    holdout_df = write_and_reload(
        scored_df.select(*columns), f"{model_path}/predictions"
    ).where("is_test")
    counts_df = materialize(
        metrics.confusion_counts(holdout_df, F.col(target.label), F.col("predicted"))
    ).coalesce(1)
    summary = metrics.summary_scores(counts_df).first()
    report = TrainingReport(
        features=model.inputs.names,
        accuracy=summary.accuracy,
        balanced_accuracy=summary.balanced_accuracy,
        class_report=[
            row.asDict() for row in metrics.class_report(counts_df).collect()
        ],
        confusion_matrix=[
            row.asDict()
            for row in metrics.confusion_matrix(counts_df, model.labels).collect()
        ],
        removed_columns=removed_columns,
    )
    logger.info("%s", report)
    return report
