"""Crash detection rules shared by the batch and streaming detectors.

The rules read the trailing-window columns ``max_acc_mag``, ``max_acc_change`` and ``max_gyro_mag``,
which are null until a series has filled its first window.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import fixed_text

NO_CRASH = "NO_CRASH"
POSSIBLE_CRASH = "POSSIBLE_CRASH"
CRASH_DETECTED = "CRASH_DETECTED"
# Streaming status for an out-of-order reading, which arrives after one with a later device timestamp.
LATE = "LATE"


@dataclass(frozen=True)
class DetectorSettings:
    """Window size and thresholds. Accelerations are in g, rotation in rad/s, lengths in readings."""

    window: int = 20
    acc_limit: float = 8.0
    change_limit: float = 5.0
    gyro_limit: float = 3.0
    severe_acc: float = 15.0
    min_run: int = 5
    min_impact: int = 3
    max_impact: int = 15
    min_confidence: float = 0.7

    def __post_init__(self) -> None:
        if self.window < 2 or self.min_run < 1:
            raise ValueError(
                "the window needs at least two readings and a run at least one"
            )

    @property
    def lookback(self) -> int:
        """Number of preceding readings that can affect a reading's status."""
        return max(self.window, self.min_run + 1)


DEFAULT_DETECTOR = DetectorSettings()


def threshold_flags(settings: DetectorSettings) -> dict[str, Column]:
    """Return a flag for each of the three per-reading thresholds, true where it is exceeded."""
    return {
        "high_acc": F.col("acc_mag") > settings.acc_limit,
        "high_change": F.abs("acc_change") > settings.change_limit,
        "high_gyro": F.col("gyro_mag") > settings.gyro_limit,
    }


def is_abnormal(settings: DetectorSettings) -> Column:
    """Check whether a reading exceeds any threshold."""
    high_acc, high_change, high_gyro = threshold_flags(settings).values()
    return high_acc | high_change | high_gyro


def crash_confidence(run_length: Column, settings: DetectorSettings) -> Column:
    """Compute a weighted confidence score in [0, 1] from the window peaks and the current abnormal run length."""
    acc = F.col("max_acc_mag")
    change = F.col("max_acc_change")
    gyro = F.col("max_gyro_mag")
    max_score = F.lit(1.0)
    # Each component is (condition, weight, score in [0, 1]).
    components = (
        (acc > settings.acc_limit, 0.3, F.least(acc / 30.0, max_score)),
        (change > settings.change_limit, 0.25, F.least(change / 15.0, max_score)),
        (gyro > settings.gyro_limit, 0.2, F.least(gyro / 10.0, max_score)),
        (acc > settings.severe_acc, 0.15, max_score),
        (run_length >= settings.min_run, 0.1, max_score),
    )
    total = sum(
        F.when(condition, score * weight).otherwise(0.0)
        for condition, weight, score in components
    )
    return F.when(acc.isNotNull(), F.least(total, max_score)).otherwise(0.0)


def _meets_crash_thresholds(
    confidence: Column, run_length: Column, settings: DetectorSettings
) -> Column:
    return (run_length >= settings.min_run) & (confidence >= settings.min_confidence)


def is_crash(
    confidence: Column, run_length: Column, duration: Column, settings: DetectorSettings
) -> Column:
    """Check whether confidence and run length meet their thresholds and the impact duration is in range."""
    duration_in_range = duration.between(settings.min_impact, settings.max_impact)
    return _meets_crash_thresholds(confidence, run_length, settings) & duration_in_range


def crash_status(
    confidence: Column, run_length: Column, duration: Column, settings: DetectorSettings
) -> Column:
    """Classify as ``CRASH_DETECTED``, ``POSSIBLE_CRASH`` (a run of at least half ``min_run``) or ``NO_CRASH``."""
    return (
        F.when(is_crash(confidence, run_length, duration, settings), CRASH_DETECTED)
        .when(run_length >= max(settings.min_run // 2, 1), POSSIBLE_CRASH)
        .otherwise(NO_CRASH)
    )


def has_status(status: str) -> Column:
    """Check whether the ``crash_status`` column equals the given status."""
    return F.col("crash_status") == status


def crash_reason() -> Column:
    """Build the operator-facing explanation of a detected crash."""
    peaks = [
        fixed_text(name, 1)
        for name in ("max_acc_mag", "max_acc_change", "max_gyro_mag")
    ]
    template = "High acc (%sg), acc change (%sg), gyro (%srad/s), duration (%d samples)"
    return F.format_string(template, *peaks, "impact_duration")


def trigger_reason(settings: DetectorSettings) -> Column:
    """Build the operator-facing explanation of a detector row's status."""
    run_length = F.col("abnormal_run")
    duration = F.col("impact_duration")
    return (
        F.when(has_status(CRASH_DETECTED), crash_reason())
        .when(
            _meets_crash_thresholds(F.col("confidence"), run_length, settings),
            F.format_string(
                "Abnormal readings but duration %d outside expected range", duration
            ),
        )
        .when(
            has_status(POSSIBLE_CRASH),
            F.format_string("Consecutive abnormal readings: %d", run_length),
        )
        .otherwise("Normal driving")
    )
