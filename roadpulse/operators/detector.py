"""The batch crash detector: trailing-window features, confidence and status for every reading."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import crash_rules as rules
from roadpulse.functions.clock import seconds_between
from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.functions.motion import ACC_AXES, is_usable, magnitude, magnitudes
from roadpulse.operators.series import Series, cumulative_frame
from roadpulse.operators.skew import materialize_if_small
from roadpulse.operators.sliding import (
    ColumnArrays,
    WindowStatistics,
    with_window_statistics,
)
from roadpulse.sources.schemas import double_fields, make_schema
from roadpulse.workspace import materialize

TRIP_KEYS = ("vehicle_id", "trip_id")
TIME_ORDER = ("ts", "reading_id")
ARRIVAL_ORDER = ("received_at", "reading_id")

DETECTOR_CHANNELS = ("acc_mag", "gyro_mag", *ACC_AXES)
DETECTION_COLUMNS = (
    "reading_id",
    *TRIP_KEYS,
    "ts",
    "abnormal_run",
    "impact_duration",
    "confidence",
    "crash_status",
)
MOTION_FEATURES = (
    "max_acc_mag",
    "mean_acc_mag",
    "std_acc_mag",
    "min_acc_mag",
    "max_gyro_mag",
    "mean_gyro_mag",
    "std_gyro_mag",
    "max_acc_change",
    "mean_acc_change",
    "max_gyro_change",
    "max_acc_x",
    "max_acc_y",
    "max_acc_z",
)
WINDOW_FEATURES = (*MOTION_FEATURES, "impact_duration")

_WORD_BITS = 64


def diff_from_previous(series: Series, name: str) -> Column:
    """A never-null column minus its value in the previous row; 0 in the first row."""
    return F.coalesce(F.col(name) - F.lag(name).over(series.window), F.lit(0.0))


def seconds_since_previous(series: Series) -> Column:
    """The seconds since the previous row's ``ts``; null in the first row."""
    return seconds_between(F.lag("ts").over(series.window), "ts")


def build_reading_series(
    telemetry: DataFrame,
    lookback: int,
    keys: Sequence[str] = TRIP_KEYS,
    order: Sequence[str] = TIME_ORDER,
    like: DataFrame | None = None,
) -> Series:
    """The distinct usable readings in order, with magnitudes, signed ``acc_change`` and ``elapsed_s``.

    ``depth`` counts the readings in view up to each row. It is exact up to ``lookback + 1``, which
    is enough to tell whether a trailing window is full.
    """
    usable = telemetry.where(is_usable()).withColumns(magnitudes())
    series = Series.of(usable, keys, order, lookback, like or telemetry)
    return series.distinct(
        depth=F.dense_rank().over(series.window),
        acc_change=diff_from_previous(series, "acc_mag"),
        elapsed_s=seconds_since_previous(series),
    )


def window_peaks(series: Series, size: int) -> dict[str, Column]:
    """What the verdict and the severity model need of the last ``size`` readings; null until there are that many."""
    # The oldest reading's change reaches outside the window, so changes use a frame one shorter.
    readings = series.trailing(size)
    steps = series.trailing(size - 1)
    peaks = {
        **{
            f"max_{channel}": F.max(F.abs(channel)).over(readings)
            for channel in DETECTOR_CHANNELS
        },
        "mean_acc_mag": F.avg("acc_mag").over(readings),
        "max_acc_change": F.max(F.abs("acc_change")).over(steps),
    }
    is_full = F.col("depth") >= size
    return {name: F.when(is_full, value) for name, value in peaks.items()}


def _bitmask_word_count(settings: DetectorSettings) -> int:
    return settings.window // _WORD_BITS + 1


def spike_bitmask(series: Series, settings: DetectorSettings) -> Column:
    """Which readings of the window exceed the acceleration limit, as bits in a ring that is longer than the window."""
    depth = F.col("depth")
    is_spike = F.col("acc_mag") > settings.acc_limit
    n_words = _bitmask_word_count(settings)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), depth % _WORD_BITS)
    word_no = F.floor(depth / _WORD_BITS) % n_words
    words = [
        F.bit_or(F.when(is_spike & (word_no == number), bit))
        for number in reversed(range(n_words))
    ]
    return F.array(*[word.over(series.trailing(settings.window)) for word in words])


def impact_duration(ring: Column, settings: DetectorSettings) -> Column:
    """The longest stretch of spikes in a full window's :func:`spike_ring`, else 0."""
    words = [ring[i] for i in range(_bitmask_word_count(settings))]
    digits = F.concat(
        *[F.lpad(F.bin(F.coalesce(word, F.lit(0))), _WORD_BITS, "0") for word in words]
    )
    # Written out twice, a stretch that wraps around the ring's end is an unbroken string of ones too.
    longest = F.length(F.array_max(F.split(F.repeat(digits, 2), "0+")))
    return F.when(
        (F.col("depth") >= settings.window) & F.coalesce(*words).isNotNull(), longest
    ).otherwise(0)


def recent_abnormal_run_length(series: Series, settings: DetectorSettings) -> Column:
    """The current run of abnormal readings as far as it is in view, which is as far as the rules need."""
    depth = F.col("depth")
    boundary = F.when(~rules.is_abnormal(settings), depth).when(depth == 1, 0)
    return (
        depth - F.last(boundary, ignorenulls=True).over(cumulative_frame(series.window))
    ).cast("long")


def reset_detector_at(series: Series, is_start: Column) -> Series:
    """Make the detector treat each marked reading as the first of a fresh series."""
    depth = F.col("depth")
    start = F.max(F.when(is_start, depth).otherwise(1)).over(
        cumulative_frame(series.window)
    )
    return series.with_columns(
        depth=depth - start + 1,
        acc_change=F.when(is_start, 0.0).otherwise(F.col("acc_change")),
    )


def classify_readings(
    series: Series, settings: DetectorSettings = DEFAULT_DETECTOR
) -> Series:
    """Add window peaks, ``abnormal``, ``confidence`` and ``crash_status`` to a reading series."""
    run = F.col("recent_run")
    duration = F.col("impact_duration")
    return (
        series.with_columns(
            **window_peaks(series, settings.window),
            abnormal=rules.is_abnormal(settings),
            recent_run=recent_abnormal_run_length(series, settings),
            spikes=spike_bitmask(series, settings),
        )
        .with_columns(
            impact_duration=impact_duration(F.col("spikes"), settings),
            confidence=rules.crash_confidence(run, settings),
        )
        .with_columns(
            crash_status=rules.crash_status(
                F.col("confidence"), run, duration, settings
            )
        )
    )


def classify_trip_readings(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> Series:
    """Run the detector over each trip. Peaks that go unused afterwards are never computed."""
    return classify_readings(
        build_reading_series(telemetry, settings.lookback), settings
    )


def filter_candidate_trips(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Telemetry that includes every trip on which a crash could be detected.

    A crash needs a few readings above the acceleration limit, which most trips never have. One scan
    finds the trips that do, and if they are few enough to broadcast, a second one sets their readings aside.
    """
    if settings.min_impact < 1:
        return telemetry
    spikes = (
        telemetry.where(magnitude(*ACC_AXES) > settings.acc_limit)
        .groupBy(*TRIP_KEYS)
        .count()
    )
    shaken = materialize_if_small(
        spikes.where(F.col("count") >= settings.min_impact).select(*TRIP_KEYS)
    )
    return (
        materialize(telemetry.join(F.broadcast(shaken), list(TRIP_KEYS), "left_semi"))
        if shaken
        else telemetry
    )


def crash_readings(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Just the ``CRASH_DETECTED`` readings."""
    series = build_reading_series(
        filter_candidate_trips(telemetry, settings), settings.lookback
    )
    return classify_readings(series, settings).rows.where(
        rules.has_status(rules.CRASH_DETECTED)
    )


def detect_crashes(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Every usable reading with its window peaks, status, full ``abnormal_run`` and ``trigger_reason``."""
    judged = classify_trip_readings(telemetry, settings).complete_runs(
        "recent_run", F.col("abnormal")
    )
    verdicts = judged.rows.withColumnRenamed("recent_run", "abnormal_run").drop(
        "depth", "spikes"
    )
    return verdicts.withColumn("trigger_reason", rules.trigger_reason(settings))


def abnormal_readings(
    telemetry: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """The single readings that break a limit, with a flag for each limit."""
    flags = rules.threshold_flags(settings)
    return (
        build_reading_series(telemetry, lookback=1)
        .rows.where(rules.is_abnormal(settings))
        .withColumns(flags)
        .select(
            "reading_id", *TRIP_KEYS, "ts", "acc_mag", "gyro_mag", "acc_change", *flags
        )
    )


def _motion_features(windows: ColumnArrays) -> ColumnArrays:
    features = {
        f"max_{name}": np.abs(values).max(axis=0) for name, values in windows.items()
    }
    for sensor in ("acc", "gyro"):
        values = windows[f"{sensor}_mag"]
        changes = np.abs(np.diff(values, axis=0))
        features |= {
            f"mean_{sensor}_mag": values.mean(axis=0),
            f"std_{sensor}_mag": values.std(axis=0),
            f"min_{sensor}_mag": values.min(axis=0),
            f"max_{sensor}_change": changes.max(axis=0),
            f"mean_{sensor}_change": changes.mean(axis=0),
        }
    return features


def window_features(
    judged: Series,
    settings: DetectorSettings = DEFAULT_DETECTOR,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Each judged reading's ids, ``keep`` columns and ``WINDOW_FEATURES``, null or 0 until its window is full."""
    statistics = WindowStatistics(
        DETECTOR_CHANNELS,
        make_schema(**double_fields(*MOTION_FEATURES)),
        _motion_features,
    )
    passed_on = [*keep, "depth", "impact_duration"]
    measured = with_window_statistics(
        judged, settings.window, statistics, F.lit(True), passed_on
    )
    is_full = F.col("depth") >= settings.window
    features = [F.when(is_full, F.col(name)).alias(name) for name in MOTION_FEATURES]
    return measured.rows.select(
        "reading_id", *judged.keys, *keep, *features, "impact_duration"
    )
