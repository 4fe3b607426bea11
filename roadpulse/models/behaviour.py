"""Classify driving behaviour as slow, normal or aggressive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.motion import DRIVING_STYLES
from roadpulse.functions.numbers import holds
from roadpulse.models.classifier import Classifier, Target
from roadpulse.models.forest import ForestSettings
from roadpulse.models.imputation import means
from roadpulse.models.split import SEED, stratified_split
from roadpulse.operators.detector import TRIP_KEYS
from roadpulse.operators.motion_features import FEATURES, WINDOW_KEY, live_features
from roadpulse.workspace import materialize

DRIVING_STYLE = Target(WINDOW_KEY, "drive_class", DRIVING_STYLES)
BEHAVIOUR_FOREST = ForestSettings(trees=60, max_depth=8, min_leaf_rows=2)


def labelled_windows(windows: DataFrame) -> DataFrame:
    """Keep the feature windows whose label exactly matches one of the three driving styles."""
    return windows.where(F.col("drive_class").isin(*DRIVING_STYLES))


def split_windows(windows: DataFrame) -> DataFrame:
    """Assign the labelled windows to the stratified random split shared by training and evaluation."""
    return stratified_split(labelled_windows(windows), "drive_class", WINDOW_KEY).drop(
        "class_test_rows"
    )


def split_by_recording(windows: DataFrame, samples: DataFrame) -> DataFrame:
    """Split the labelled windows, holding out every recording that has a sample from the test files.

    Adjacent windows share half their samples, so only unseen recordings give a score free of data leakage.
    """
    flags_df = samples.groupBy("recording_id").agg(
        F.bool_or(holds(F.col("data_split") == "test")).alias("is_test")
    )
    return materialize(labelled_windows(windows).join(flags_df, "recording_id"))


def train(
    split_df: DataFrame,
    settings: ForestSettings = BEHAVIOUR_FOREST,
    path: str | None = None,
) -> Classifier:
    """Train the behaviour model on the windows in the training split."""
    return Classifier.train(
        split_df.where(~F.col("is_test")),
        DRIVING_STYLE,
        FEATURES,
        settings,
        path,
        means,
    )


def check_predictions(
    windows: DataFrame, model: Classifier, seed: int = SEED
) -> DataFrame:
    """Compare each window's prediction with its label, and flag one random window as the ``spot_check``."""
    sampling_key = F.struct(
        F.xxhash64(F.lit(seed), F.lit("spot check"), *WINDOW_KEY), *WINDOW_KEY
    )
    _, recording_id, window_no = windows.agg(F.min(sampling_key)).first()[0] or (
        None,
        None,
        None,
    )
    return model.score(windows).withColumns(
        {
            "verdict": F.when(
                F.col("predicted") == F.col("drive_class"), "CORRECT"
            ).otherwise("INCORRECT"),
            "spot_check": (F.col("recording_id") == recording_id)
            & (F.col("window_no") == window_no),
        }
    )


def vehicle_summary(telemetry: DataFrame, model: Classifier) -> DataFrame:
    """Score every full trailing window, and aggregate driving styles and warnings per vehicle."""
    scored = live_features(telemetry, extra_lookback=1).transform(model.score)
    is_aggressive = F.col("predicted") == "AGGRESSIVE"
    flagged = scored.with_columns(
        warns=is_aggressive & ~holds(F.lag(is_aggressive).over(scored.window))
    )
    style_cols = {style: f"n_{style.lower()}" for style in DRIVING_STYLES}
    trips_df = flagged.rows.groupBy(*TRIP_KEYS).agg(
        F.count("*").alias("n_windows"),
        *[
            F.count_if(F.col("predicted") == style).alias(name)
            for style, name in style_cols.items()
        ],
        F.count_if("warns").alias("n_warnings"),
    )
    count_cols = ["n_windows", *style_cols.values()]
    ranks = [
        F.struct((-F.col(name)).alias("rank"), F.lit(style).alias("style"))
        for style, name in style_cols.items()
    ]
    return (
        trips_df.groupBy("vehicle_id")
        .agg(
            F.count("*").alias("n_trips"),
            *[F.sum(name).alias(name) for name in (*count_cols, "n_warnings")],
        )
        .select(
            "vehicle_id",
            "n_trips",
            *count_cols,
            (F.col("n_aggressive") / F.col("n_windows")).alias("aggressive_share"),
            F.least(*ranks)["style"].alias("dominant_style"),
            "n_warnings",
        )
    )
