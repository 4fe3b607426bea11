"""The 37 sliding-window features used to train and score driving behaviour models.

Training uses overlapping windows of labelled recordings, where the first jerk is computed from the sample
preceding the window. Live scoring only has the current window, so its first jerk is 0.
"""

from collections.abc import Callable
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.motion import ACC_AXES, AXES, CHANNELS, GYRO_AXES, magnitudes
from roadpulse.functions.numbers import are_numbers, finite_or_null, floor_div, holds
from roadpulse.operators.cleaning import computed_once, drop_non_finite
from roadpulse.operators.detector import build_reading_series, diff_from_previous
from roadpulse.operators.series import Series
from roadpulse.operators.sliding import (
    ColumnArrays,
    WindowStatistics,
    with_window_statistics,
)
from roadpulse.sources.schemas import LONG, TEXT, double_fields, extended, make_schema

WINDOW_SIZE = 20
WINDOW_STEP = 10

_AGG_FUNCTIONS: dict[str, Callable[[str], Column]] = {
    "mean": F.avg,
    "std": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}
JERK_FEATURES = ("jerk_mean", "jerk_std", "jerk_max")
GYRO_CHANGE_FEATURES = ("gyro_change_mean", "gyro_change_max")
CHANGE_FEATURES = JERK_FEATURES + GYRO_CHANGE_FEATURES
FEATURES = (
    *[
        f"{channel}_{stat}"
        for channel in (*ACC_AXES, "acc_mag")
        for stat in _AGG_FUNCTIONS
    ],
    *JERK_FEATURES,
    *[
        f"{channel}_{stat}"
        for channel in (*GYRO_AXES, "gyro_mag")
        for stat in _AGG_FUNCTIONS
    ],
    *GYRO_CHANGE_FEATURES,
)
WINDOW_KEY = ("recording_id", "window_no")
FEATURE_TABLE_SCHEMA = make_schema(
    recording_id=LONG, window_no=LONG, **double_fields(*FEATURES), drive_class=TEXT
)


def _channel_statistics(windows: ColumnArrays) -> ColumnArrays:
    statistics = {}
    for channel in CHANNELS:
        values = windows[channel]
        statistics |= {
            f"{channel}_mean": values.mean(axis=0),
            f"{channel}_std": values.std(axis=0, ddof=1),
            f"{channel}_min": values.min(axis=0),
            f"{channel}_max": values.max(axis=0),
        }
    return statistics


def _change_statistics(jerk: np.ndarray, gyro_change: np.ndarray) -> ColumnArrays:
    abs_jerk = np.abs(jerk)
    abs_gyro_change = np.abs(gyro_change)
    return {
        "jerk_mean": abs_jerk.mean(axis=0),
        "jerk_std": jerk.std(axis=0, ddof=1),
        "jerk_max": abs_jerk.max(axis=0),
        "gyro_change_mean": abs_gyro_change.mean(axis=0),
        "gyro_change_max": abs_gyro_change.max(axis=0),
    }


def _within_window_change_statistics(windows: ColumnArrays) -> ColumnArrays:
    acc = windows["acc_mag"]
    gyro = windows["gyro_mag"]
    return _change_statistics(
        np.diff(acc, axis=0, prepend=acc[:1]), np.diff(gyro, axis=0, prepend=gyro[:1])
    )


def _most_frequent_label(labels: np.ndarray) -> np.ndarray:
    """Return each window's most frequent label, breaking ties by lowest code point order."""
    counts = (labels[:, None] == labels).sum(axis=0)
    return np.where(counts == counts.max(axis=0), labels, labels.max(axis=0)).min(
        axis=0
    )


def _compute_training_features(windows: ColumnArrays) -> ColumnArrays:
    change_stats = _change_statistics(windows["jerk"], windows["gyro_change"])
    return (
        _channel_statistics(windows)
        | change_stats
        | {"drive_class": _most_frequent_label(windows["drive_class"])}
    )


def _compute_live_features(windows: ColumnArrays) -> ColumnArrays:
    return _channel_statistics(windows) | _within_window_change_statistics(windows)


def _compute_labelled_live_features(windows: ColumnArrays) -> ColumnArrays:
    return _compute_training_features(windows) | _within_window_change_statistics(
        windows
    )


def _compute_training_and_live_features(windows: ColumnArrays) -> ColumnArrays:
    live_stats = _within_window_change_statistics(windows)
    return _compute_training_features(windows) | {
        f"live_{name}": values for name, values in live_stats.items()
    }


LIVE_STATISTICS = WindowStatistics(
    CHANNELS, make_schema(**double_fields(*FEATURES)), _compute_live_features
)
TRAINING_STATISTICS = WindowStatistics(
    (*CHANNELS, "jerk", "gyro_change", "drive_class"),
    make_schema(**double_fields(*FEATURES), drive_class=TEXT),
    _compute_training_features,
)
_COMPARED_STATISTICS = WindowStatistics(
    TRAINING_STATISTICS.channels,
    extended(
        TRAINING_STATISTICS.schema,
        **double_fields(*[f"live_{name}" for name in CHANGE_FEATURES]),
    ),
    _compute_training_and_live_features,
)


def _has_numeric_axes() -> Column:
    return holds(
        are_numbers(*[F.col(axis).cast("string") for axis in AXES], allow_infinite=True)
    )


def _has_class() -> Column:
    return F.col("drive_class").isNotNull() & (F.col("drive_class") != "")


def valid_samples(samples: DataFrame) -> DataFrame:
    """Return the labelled samples whose six axes are numeric.

    Samples with infinite values are kept, which preserves row positions and invalidates only the windows containing them.
    """
    numeric_axes = {axis: F.col(axis).try_cast("double") for axis in AXES}
    return samples.where(_has_class() & _has_numeric_axes()).withColumns(numeric_axes)


def build_sample_series(samples: DataFrame, lookback: int = 1) -> Series:
    """Build a series of valid samples, numbered per recording, with magnitudes and their first differences."""
    raw = samples.withColumn("no_tick", F.col("tick").isNull())
    valid = valid_samples(raw).withColumns(magnitudes())
    series = Series.of(
        valid, ["recording_id"], ["no_tick", "tick", "row_id"], lookback, like=raw
    )
    with_diffs = series.with_columns(
        jerk=diff_from_previous(series, "acc_mag"),
        gyro_change=diff_from_previous(series, "gyro_mag"),
    )
    return with_diffs.numbered("sample_no")


def clean_samples(samples: DataFrame) -> DataFrame:
    """Return the numbered samples for inspection, with infinite and NaN values replaced by null."""
    value_columns = [
        finite_or_null(name).alias(name)
        for name in (*AXES, "acc_mag", "gyro_mag", "jerk", "gyro_change")
    ]
    return build_sample_series(samples).rows.select(
        "row_id", "recording_id", "sample_no", "drive_class", *value_columns
    )


def _finite_windows(
    samples: DataFrame, size: int, step: int, statistics: WindowStatistics
) -> DataFrame:
    """Compute statistics for every ``step``-th full window, dropping windows with a non-finite feature."""
    start = F.col("sample_no") - size
    is_window_end = (start >= 0) & (start % step == 0)
    with_stats = with_window_statistics(
        build_sample_series(samples, size),
        size,
        statistics,
        is_window_end,
        ["sample_no"],
    )
    windows = with_stats.rows.select(
        "recording_id",
        floor_div(start, step).alias("window_no"),
        *statistics.schema.names,
    )
    return drop_non_finite(windows, FEATURES)


def window_features(
    samples: DataFrame,
    size: int = WINDOW_SIZE,
    step: int = WINDOW_STEP,
    live_jerk: bool = False,
) -> DataFrame:
    """Return the features and most frequent label of every full window whose features are all finite.

    With ``live_jerk``, each window's first change is 0, as in live scoring, which avoids training-serving skew.
    """
    feature_fn = (
        _compute_labelled_live_features if live_jerk else _compute_training_features
    )
    return _finite_windows(
        samples, size, step, replace(TRAINING_STATISTICS, measure=feature_fn)
    )


def live_features(
    telemetry: DataFrame, size: int = WINDOW_SIZE, extra_lookback: int = 0
) -> Series:
    """Compute features for each reading that has a full trailing window."""
    series = build_reading_series(telemetry, lookback=size - 1 + extra_lookback)
    return with_window_statistics(series, size, LIVE_STATISTICS, F.col("depth") >= size)


def jerk_definition_skew(
    samples: DataFrame, size: int = WINDOW_SIZE, step: int = WINDOW_STEP
) -> DataFrame:
    """Measure the training-serving skew of the ``CHANGE_FEATURES``, per class and feature."""
    windows = _finite_windows(samples, size, step, _COMPARED_STATISTICS)
    pairs = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(name).alias("training"),
            F.col(f"live_{name}").alias("live"),
        )
        for name in CHANGE_FEATURES
    ]
    abs_diff = F.abs(F.col("training") - F.col("live"))
    return (
        windows.select("drive_class", F.inline(F.array(*pairs)))
        .groupBy("drive_class", "feature")
        .agg(
            F.count("*").alias("n_windows"),
            F.avg("training").alias("mean_training"),
            F.avg("live").alias("mean_live"),
            F.avg(abs_diff).alias("mean_abs_diff"),
            F.max(abs_diff).alias("max_abs_diff"),
        )
    )


def row_audit(samples: DataFrame, *by: str) -> DataFrame:
    """Count the rows that cleaning drops for an invalid axis or a missing label, and the rows it keeps."""
    return (
        samples.select(
            *by, _has_numeric_axes().alias("has_axes"), _has_class().alias("has_class")
        )
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("has_axes")).alias("n_bad_axis"),
            F.count_if(F.col("has_axes") & ~F.col("has_class")).alias("n_no_class"),
            F.count_if(F.col("has_axes") & F.col("has_class")).alias("n_kept"),
        )
    )


def cleaning_audit(
    samples: DataFrame, size: int = WINDOW_SIZE, step: int = WINDOW_STEP
) -> DataFrame:
    """Report each recording's row and window counts before and after filtering for the feature table."""
    valid_window_counts = (
        window_features(samples, size, step)
        .groupBy("recording_id")
        .agg(F.count("*").alias("n_windows_kept"))
    )
    return (
        row_audit(samples, "recording_id")
        .withColumn(
            "n_windows",
            F.greatest(floor_div(F.col("n_kept") - size, step) + 1, F.lit(0)),
        )
        .join(valid_window_counts, "recording_id", "left")
        .fillna(0, "n_windows_kept")
    )


def style_profiles(samples: DataFrame) -> DataFrame:
    """Compute each channel's mean, standard deviation, min and max per driving style, using only finite samples."""
    finite_samples = drop_non_finite(
        computed_once(valid_samples(samples), *AXES), AXES
    ).withColumns(magnitudes())
    aggregates = [
        agg_fn("value").alias(f"{name}_value")
        for name, agg_fn in _AGG_FUNCTIONS.items()
    ]
    return (
        finite_samples.unpivot("drive_class", list(CHANNELS), "channel", "value")
        .groupBy("drive_class", "channel")
        .agg(F.count("*").alias("n_samples"), *aggregates)
    )
