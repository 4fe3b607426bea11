"""Evaluate saved models."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.jobs.motion_features import read_motion_features
from roadpulse.jobs.severity_table import read_severity_table
from roadpulse.models import behaviour, severity
from roadpulse.models.classifier import Classifier, probability_column
from roadpulse.models.split import SEED
from roadpulse.operators import metrics
from roadpulse.operators.motion_features import WINDOW_KEY
from roadpulse.sources.schemas import LONG, TEXT, double_fields, make_schema
from roadpulse.sources.tables import (
    read_table,
    create_small_df,
    write_and_reload,
    write_table,
)
from roadpulse.workspace import materialize

logger = logging.getLogger(__name__)

SCORE_TABLE_SCHEMA = make_schema(
    model_name=TEXT, n_test=LONG, **double_fields(*metrics.SUMMARY_SCORES, "roc_auc")
)


@dataclass(frozen=True)
class EvaluationReport:
    """Score table rows, as percentages, and the error message for each model that failed evaluation."""

    scores: list[dict]
    failures: dict[str, str]


def evaluate_models(
    spark: SparkSession,
    behaviour_model_path: str,
    features_path: str,
    severity_model_path: str,
    table_path: str,
    output_dir: str,
) -> EvaluationReport:
    """Evaluate both saved models on their holdout sets. A failure in one doesn't stop the other.

    Writes ``scores.csv`` and each model's predictions, per-class report and confusion matrix.
    """
    scores, failures = [], {}

    def try_evaluate(
        name: str,
        model_path: str,
        load_split: Callable[[], DataFrame],
        key_cols: Sequence[str],
        label_col: str,
    ) -> None:
        try:
            model = Classifier.load(spark, model_path)
            scores.append(
                {
                    "model_name": name,
                    **_evaluate(
                        model, load_split(), key_cols, label_col, f"{output_dir}/{name}"
                    ),
                }
            )
        except (OSError, ValueError, PySparkException, Py4JJavaError) as error:
            failures[name] = str(error).partition("\n\tat ")[0]
            logger.error("the %s model can't be evaluated: %s", name, failures[name])

    def load_behaviour_split() -> DataFrame:
        return behaviour.split_windows(read_motion_features(spark, features_path))

    def load_severity_split() -> DataFrame:
        return severity.split_train_test(read_severity_table(spark, table_path))

    try_evaluate(
        "behaviour",
        behaviour_model_path,
        load_behaviour_split,
        WINDOW_KEY,
        "drive_class",
    )
    try_evaluate(
        "severity", severity_model_path, load_severity_split, ["row_id"], "severity"
    )

    scores_df = create_small_df(
        spark,
        [[row[name] for name in SCORE_TABLE_SCHEMA.names] for row in scores],
        SCORE_TABLE_SCHEMA,
    )
    write_table(scores_df.coalesce(1), f"{output_dir}/scores.csv")
    return EvaluationReport(scores, failures)


def read_scores(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the score table written by :func:`evaluate_models`."""
    return read_table(spark, f"{output_dir}/scores.csv", SCORE_TABLE_SCHEMA)


def _evaluate(
    model: Classifier,
    split_df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    output_dir: str,
) -> dict:
    scored_df = model.score(split_df.where("is_test")).select(
        *key_cols, label_col, "predicted", *model.probability_columns
    )
    predictions_df = write_and_reload(scored_df, f"{output_dir}/predictions")
    counts_df = materialize(
        metrics.confusion_counts(predictions_df, F.col(label_col), F.col("predicted"))
    )
    scores = metrics.summary_scores(counts_df).first().asDict()
    n_test = scores.pop("n_rows")
    if not n_test:
        raise ValueError("its table has no labelled rows")
    write_table(metrics.class_report(counts_df), f"{output_dir}/class_report.csv")
    write_table(
        metrics.confusion_matrix(counts_df, model.labels).coalesce(1),
        f"{output_dir}/confusion_matrix.csv",
    )

    probabilities = {name: F.col(probability_column(name)) for name in model.labels}
    auc_df = metrics.one_vs_rest_auc(predictions_df, F.col(label_col), probabilities)
    scores["roc_auc"] = auc_df.where(F.col("label") == "macro_avg").first().auc
    return {
        "n_test": n_test,
        **{name: score and round(100 * score, 2) for name, score in scores.items()},
    }


def check_behaviour_model(
    spark: SparkSession,
    model_path: str,
    features_path: str,
    output_path: str,
    seed: int = SEED,
) -> dict | None:
    """Write a saved behaviour model's prediction for every window and return a random one as a spot check."""
    model = Classifier.load(spark, model_path)
    predictions_df = behaviour.check_predictions(
        read_motion_features(spark, features_path), model, seed
    )
    columns = [
        *WINDOW_KEY,
        "drive_class",
        "predicted",
        "confidence",
        "verdict",
        "spot_check",
    ]
    sampled_row = (
        write_and_reload(
            predictions_df.select(*columns, *model.probability_columns), output_path
        )
        .where("spot_check")
        .first()
    )
    logger.info("spot check: %s", sampled_row)
    return sampled_row and sampled_row.asDict()
