"""Queries that train, save, load and apply the models.

Each query is self-contained: it trains any model it needs and saves it to a new directory. Production
runs call the jobs directly and share one saved model.
"""

from pyspark.sql import DataFrame, SparkSession

from roadpulse.jobs import crash_response, evaluation, training
from roadpulse.jobs.motion_features import read_motion_features
from roadpulse.jobs.severity_table import read_severity_table
from roadpulse.models import behaviour, learned_detector, severity
from roadpulse.models.classifier import Classifier
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.operators.motion_features import WINDOW_KEY
from roadpulse.operators.response import PROBABILITY_COLUMNS
from roadpulse.plans.cases import severity_rows
from roadpulse.plans.motion import motion_windows
from roadpulse.sources.tables import load, write_table
from roadpulse.workspace import materialize, unique_folder_path


def _write_severity_table(spark: SparkSession, data_dir: str) -> str:
    path = f"{unique_folder_path(spark, 'severity-table')}.csv"
    write_table(severity_rows(spark, data_dir), path)
    return path


def _write_motion_features(spark: SparkSession, data_dir: str) -> str:
    path = unique_folder_path(spark, "motion-features")
    write_table(motion_windows(spark, data_dir), path)
    return path


def saved_severity_model(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> str:
    """Train and save the same model as the severity training job, skipping the report, and return its path."""
    severity_table = materialize(
        read_severity_table(spark, table_path)
        if table_path
        else severity_rows(spark, data_dir)
    )
    model_path = unique_folder_path(spark, "severity-model")
    severity.train(
        severity.split_train_test(severity_table),
        severity.leakage_free_features(severity_table),
        severity.LIVE_FOREST,
        model_path,
    )
    return model_path


def saved_behaviour_model(
    spark: SparkSession, data_dir: str, features_path: str | None = None
) -> str:
    """Train and save the same model as the behaviour training job, skipping the report, and return its path."""
    windows = read_motion_features(
        spark, features_path or _write_motion_features(spark, data_dir)
    )
    model_path = unique_folder_path(spark, "behaviour-model")
    behaviour.train(behaviour.split_windows(windows), path=model_path)
    return model_path


def severity_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the leakage-free severity model, and return its predictions for training and test rows."""
    model_path = unique_folder_path(spark, "severity-model")
    training.train_severity_model(
        spark, _write_severity_table(spark, data_dir), model_path
    )
    return training.read_training_predictions(spark, model_path)


def severity_outcome_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the retrospective model that also sees hospital outcomes; returns its predictions."""
    model_path = unique_folder_path(spark, "outcome-model")
    training.train_outcome_model(
        spark, _write_severity_table(spark, data_dir), model_path
    )
    return training.read_training_predictions(spark, model_path)


def leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better the severity model looks when hospital outcomes leak into its inputs."""
    return severity.leakage_comparison(materialize(severity_rows(spark, data_dir)))


def accident_severity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved severity model's class probabilities for every reported impact."""
    output_path = unique_folder_path(spark, "accident-severity")
    crash_response.score_accidents(
        spark, data_dir, saved_severity_model(spark, data_dir), output_path
    )
    return spark.read.parquet(output_path).drop("inputs")


def crash_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the telemetry archive through detection, dispatch and alerting, and return one row per crash."""
    output_dir = unique_folder_path(spark, "crash-response")
    crash_response.respond_to_crashes(
        spark, data_dir, saved_severity_model(spark, data_dir), output_dir
    )
    return crash_response.read_crashes(spark, output_dir)


def crash_decision_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crash's logged decision with its trigger reason, class probabilities and model features."""
    model_path = saved_severity_model(spark, data_dir)
    output_dir = unique_folder_path(spark, "crash-decisions")
    crash_columns = (
        "vehicle_id",
        "trip_id",
        "reading_id",
        "ts",
        "accident_ref",
        "confidence",
        "lat",
        "lon",
        "trigger_reason",
    )
    decision_columns = (
        "severity",
        "severity_confidence",
        *PROBABILITY_COLUMNS,
        "action",
        "message",
    )
    decision_log = crash_response.log_crash_decisions(
        spark, data_dir, model_path, output_dir
    )
    return decision_log.select(*crash_columns, *decision_columns, *LIVE_FEATURES)


def behaviour_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the driving-behaviour model, and return its predictions for training and test windows."""
    model_path = unique_folder_path(spark, "behaviour-model")
    training.train_behaviour_model(
        spark, _write_motion_features(spark, data_dir), model_path
    )
    return training.read_training_predictions(spark, model_path)


def behaviour_prediction_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the saved behaviour model's predictions with the labels, flagging one window for a spot check."""
    features_path = _write_motion_features(spark, data_dir)
    output_path = unique_folder_path(spark, "behaviour-check")
    evaluation.check_behaviour_model(
        spark,
        saved_behaviour_model(spark, data_dir, features_path),
        features_path,
        output_path,
    )
    predictions = spark.read.parquet(output_path)
    return predictions.select(
        *WINDOW_KEY, "drive_class", "predicted", "confidence", "verdict", "spot_check"
    )


def behaviour_holdout_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return behaviour predictions for windows from recordings held out entirely from training."""
    split_windows = behaviour.split_by_recording(
        motion_windows(spark, data_dir), load(spark, data_dir, "motion_samples")
    )
    model = behaviour.train(split_windows)
    predictions = model.score(split_windows.where("is_test"))
    return predictions.select(
        *WINDOW_KEY, "drive_class", "predicted", *model.probability_columns
    )


def vehicle_behaviour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each vehicle's driving style distribution and aggressive driving episodes over the full archive."""
    model = Classifier.load(spark, saved_behaviour_model(spark, data_dir))
    return behaviour.vehicle_summary(load(spark, data_dir, "telemetry"), model)


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seven holdout metrics of the saved behaviour and severity models to CSV, and return them."""
    features_path = _write_motion_features(spark, data_dir)
    table_path = _write_severity_table(spark, data_dir)
    behaviour_model_path = saved_behaviour_model(spark, data_dir, features_path)
    severity_model_path = saved_severity_model(spark, data_dir, table_path)
    output_dir = unique_folder_path(spark, "evaluation")
    evaluation.evaluate_models(
        spark,
        behaviour_model_path,
        features_path,
        severity_model_path,
        table_path,
        output_dir,
    )
    return evaluation.read_scores(spark, output_dir)


def learned_crash_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a crash classifier and return its crash probability and the rule-based status for each full window."""
    return learned_detector.fit_and_score(
        learned_detector.labelled_windows(load(spark, data_dir, "telemetry"))
    )
