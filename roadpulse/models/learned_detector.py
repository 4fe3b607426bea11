"""A crash detector trained on the same window features as the rule-based detector."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.functions.motion import is_labelled_crash
from roadpulse.functions.numbers import holds
from roadpulse.models.classifier import Classifier, Target
from roadpulse.models.forest import ForestSettings
from roadpulse.models.imputation import means
from roadpulse.models.split import group_split
from roadpulse.operators.detector import (
    WINDOW_FEATURES,
    classify_trip_readings,
    window_features,
)
from roadpulse.operators.series import cumulative_frame
from roadpulse.workspace import materialize

CRASH_TARGET = Target(["reading_id"], "label", ["CALM", "CRASH"])
DETECTOR_FOREST = ForestSettings(trees=20, max_depth=7, min_leaf_rows=5)


def labelled_windows(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Return each full window's features, rule-based status, and whether it contains a crash-labelled reading."""
    classified = classify_trip_readings(telemetry, settings)
    depth = F.col("depth")
    last_crash_depth = F.max(F.when(is_labelled_crash(), depth)).over(
        cumulative_frame(classified.window)
    )
    labelled = classified.with_columns(
        is_crash=holds(depth - last_crash_depth < settings.window),
        is_full=depth >= settings.window,
        rule_status=F.col("crash_status"),
    )
    windows = window_features(
        labelled, settings, keep=["is_crash", "rule_status", "is_full"]
    )
    return windows.where("is_full").drop("is_full")


def fit_and_score(
    windows: DataFrame, settings: ForestSettings = DETECTOR_FOREST
) -> DataFrame:
    """Fit on the training vehicles and score all windows; ``is_test`` marks the holdout vehicles."""
    split_df = group_split(materialize(windows), "vehicle_id")
    train_df = split_df.where(~F.col("is_test")).withColumn(
        "label", F.when(F.col("is_crash"), "CRASH").otherwise("CALM")
    )
    scored = Classifier.train(
        train_df, CRASH_TARGET, WINDOW_FEATURES, settings, learn_fills=means
    ).score(split_df)
    predicted = (F.col("p_crash") >= 0.5).alias("predicted_crash")
    return scored.select(
        "reading_id",
        "vehicle_id",
        "is_crash",
        "rule_status",
        "is_test",
        "p_crash",
        predicted,
    )
