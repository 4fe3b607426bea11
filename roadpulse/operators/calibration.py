"""Evaluate the crash detector against the labels reported in the telemetry to tune its thresholds."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import crash_rules as rules
from roadpulse.functions.clock import seconds_between
from roadpulse.functions.crash_rules import (
    CRASH_DETECTED,
    DEFAULT_DETECTOR,
    DetectorSettings,
    has_status,
)
from roadpulse.functions.motion import DRIVE_MODES, DRIVING_STYLES, is_labelled_crash
from roadpulse.functions.numbers import ratio
from roadpulse.operators import detector
from roadpulse.operators.metrics import values_to_df, roc_auc
from roadpulse.operators.series import Series, last_non_null, running_count, running_sum

# Sums of the confidence weights can equal the swept thresholds exactly, so allow for floating-point error.
CONFIDENCE_TOLERANCE = 1e-9
QUANTILE_ACCURACY = 10_000


def threshold_sweep(
    telemetry: DataFrame,
    acc_limits: Sequence[float] = (6, 8, 10, 12),
    confidence_percents: Sequence[int] = (60, 70, 80),
    base_settings: DetectorSettings = DEFAULT_DETECTOR,
) -> DataFrame:
    """Compute trip-level confusion counts, precision and recall for each combination of the two thresholds.

    All combinations share a single scan, shuffle and sort; they differ only in a few columns.
    """
    series = detector.build_reading_series(telemetry, base_settings.lookback)
    variants = [replace(base_settings, acc_limit=limit) for limit in acc_limits]
    features = detector.window_peaks(series, base_settings.window)
    scores = {}
    for i, variant in enumerate(variants):
        features[f"run_{i}"] = detector.recent_abnormal_run_length(series, variant)
        features[f"spikes_{i}"] = detector.spike_bitmask(series, variant)
        scores[f"score_{i}"] = rules.crash_confidence(F.col(f"run_{i}"), variant)
        scores[f"duration_{i}"] = detector.impact_duration(
            F.col(f"spikes_{i}"), variant
        )
    series = series.with_columns(**features).with_columns(**scores)

    def build_prediction(i: int, confidence_percent: int) -> Column:
        settings = replace(
            variants[i], min_confidence=confidence_percent / 100 - CONFIDENCE_TOLERANCE
        )
        detected = rules.is_crash(
            F.col(f"score_{i}"), F.col(f"run_{i}"), F.col(f"duration_{i}"), settings
        )
        return F.struct(
            F.lit(acc_limits[i]).alias("acc_limit"),
            F.lit(confidence_percent).alias("confidence_percent"),
            F.bool_or(detected).alias("flagged"),
        )

    predictions = [
        build_prediction(i, percent)
        for i, percent in product(range(len(variants)), confidence_percents)
    ]
    trips = series.rows.groupBy(*detector.TRIP_KEYS).agg(
        F.bool_or(is_labelled_crash()).alias("labelled"),
        F.array(*predictions).alias("verdicts"),
    )
    threshold_grid = values_to_df(
        telemetry.sparkSession, acc_limits, "acc_limit"
    ).withColumn("confidence_percent", F.explode(F.lit(list(confidence_percents))))
    flagged = F.col("flagged")
    labelled = F.col("labelled")
    true_positives = F.col("n_hit")
    return (
        trips.select("labelled", F.inline("verdicts"))
        .unionByName(threshold_grid, allowMissingColumns=True)
        .groupBy("acc_limit", "confidence_percent")
        .agg(
            F.count_if(flagged & labelled).alias("n_hit"),
            F.count_if(flagged & ~labelled).alias("n_false_alarm"),
            F.count_if(~flagged & labelled).alias("n_missed"),
            F.count_if(~flagged & ~labelled).alias("n_quiet"),
        )
        .withColumn(
            "trip_precision",
            ratio(true_positives, true_positives + F.col("n_false_alarm")),
        )
        .withColumn(
            "trip_recall", ratio(true_positives, true_positives + F.col("n_missed"))
        )
    )


def detection_latency(classified: Series) -> DataFrame:
    """Return the detection outcome and latency for each run of consecutive readings labelled ``CRASH``.

    Missing or invalid labels are forward-filled from the last valid one, so they don't split a crash.
    """
    mode = F.col("drive_mode")
    detected = has_status(CRASH_DETECTED)
    labelled = classified.accumulate(
        place=running_sum(F.lit(1)),
        in_crash=last_non_null(F.when(mode.isin(*DRIVE_MODES), is_labelled_crash())),
        calm_readings=running_count(mode.isin(*DRIVING_STYLES)),
    )
    crashes = labelled.rows.where("in_crash").groupBy(*classified.keys, "calm_readings")
    return crashes.agg(
        F.min_by("reading_id", "place").alias("start_reading_id"),
        F.min("ts").alias("start_ts"),
        F.count("*").alias("n_readings"),
        F.max("confidence").alias("max_confidence"),
        F.bool_or(detected).alias("detected"),
        (F.min(F.when(detected, F.col("place"))) - F.min("place")).alias(
            "latency_readings"
        ),
        seconds_between(F.min("ts"), F.min(F.when(detected, F.col("ts")))).alias(
            "latency_s"
        ),
    ).select(
        "start_reading_id",
        *classified.keys,
        "start_ts",
        "n_readings",
        "max_confidence",
        "detected",
        "latency_readings",
        "latency_s",
    )


def score_separation(
    detections: DataFrame,
    score_cols: Sequence[str] = ("confidence", "acc_mag", "gyro_mag"),
) -> DataFrame:
    """Compute each score's ROC AUC for distinguishing crash readings from normal driving."""
    labelled = detections.where(F.col("drive_mode").isin(*DRIVE_MODES))
    score_label_pairs = {
        name: (F.round(name, 6), is_labelled_crash()) for name in score_cols
    }
    return roc_auc(labelled, score_label_pairs).withColumnRenamed("label", "score_name")


def sensor_quantiles(
    telemetry: DataFrame, permilles: Sequence[int] = (500, 900, 990, 999)
) -> DataFrame:
    """Estimate quantiles of acceleration, jerk and rotation per driving mode using mergeable sketches."""
    channels = {
        "acc_mag": F.col("acc_mag"),
        "gyro_mag": F.col("gyro_mag"),
        "acc_change": F.abs("acc_change"),
    }
    quantiles = [permille / 1000 for permille in permilles]
    mode = F.when(
        F.col("drive_mode").isin(*DRIVE_MODES), F.col("drive_mode")
    ).otherwise("OTHER")
    sketches = [
        F.percentile_approx(expr, quantiles, QUANTILE_ACCURACY).alias(name)
        for name, expr in channels.items()
    ]
    return (
        detector.build_reading_series(telemetry, lookback=1)
        .rows.groupBy(mode.alias("drive_mode"))
        .agg(F.count("*").alias("n_readings"), *sketches)
        .unpivot(["drive_mode", "n_readings"], list(channels), "channel", "estimate")
        .withColumn("permille", F.lit(list(permilles)))
        .select(
            "drive_mode",
            "channel",
            "n_readings",
            F.inline(F.arrays_zip("permille", "estimate")),
        )
        .select("drive_mode", "channel", "permille", "n_readings", "estimate")
    )
