"""Derive severity model inputs from an impact's motion metrics.

An impact table has ``peak_acc``, ``peak_gyro``, ``duration_samples``, ``max_acc_x``, ``max_acc_y``,
``delta_v`` and ``energy``, whether it comes from device reports or from the detector.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import impact
from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.functions.numbers import (
    finite_or_null,
    is_positive,
    deterministic_uniform,
)
from roadpulse.operators.cases import derive_delta_v_features
from roadpulse.operators.cleaning import drop_non_finite

RANDOM_SEED = 42

IMPACT_METRICS = (
    "peak_acc",
    "peak_gyro",
    "duration_samples",
    "max_acc_change",
    "mean_acc",
    "max_acc_x",
    "max_acc_y",
    "max_acc_z",
    "delta_v",
    "energy",
)
DELTA_V_COLUMNS = (
    "dvest",
    "dvtotal",
    "impactsp",
    "dvlat",
    "dvlong",
    "abs_dvlat",
    "abs_dvlong",
    "dv_component_mag",
    "energy",
    "pdof1",
)
DAMAGE_COLUMNS = (
    "acctype",
    "rollover",
    "rolldist",
    "rolintyp",
    "dvc1",
    "dvc2",
    "dvc3",
    "dvc4",
    "dvc5",
    "dvc6",
    "dvd",
    "dvl",
    "extent1",
    "extent2",
)

# Sampling probabilities for accident-type codes (above 40 g, above 20 g, otherwise) and rollover-type codes.
SEVERE_ACCIDENT_TYPE_WEIGHTS = {1: 0.5, 2: 0.3, 3: 0.2}
MODERATE_ACCIDENT_TYPE_WEIGHTS = {1: 0.3, 2: 0.4, 4: 0.3}
MILD_ACCIDENT_TYPE_WEIGHTS = {1: 0.2, 4: 0.5, 5: 0.3}
ROLLOVER_TYPE_WEIGHTS = {1: 0.4, 2: 0.4, 3: 0.2}
ROLLOVER_GYRO_THRESHOLD = 10.0

# The range of each crush depth along the damage profile, as a fraction of the nominal crush.
CRUSH_FACTOR_RANGES = {
    "dvc1": (0.8, 1.2),
    "dvc2": (0.6, 1.0),
    "dvc3": (0.4, 0.8),
    "dvc4": (0.2, 0.6),
    "dvc5": (0.1, 0.4),
    "dvc6": (0.0, 0.2),
}

# Model inputs read from road context, mapped to (context field, default value).
CONTEXT_INPUTS = {
    "bodytype": ("vehicle_type", 4.0),
    "splimit": ("speed_limit", 60.0),
    "surtype": ("road_type", 1.0),
    "lgtcond": ("lighting", 1.0),
    "surcond": ("weather", 1.0),
}
TYPICAL_TRAVEL_KMH = 50.0

# Typical values for model inputs that can't be observed at the crash site.
POPULATION_DEFAULTS = {
    "curbwgt": impact.TYPICAL_MASS_KG,
    "maneuver": 1.0,
    "preevent": 1.0,
    "premove": 1.0,
    "preiloc": 1.0,
    "preistab": 1.0,
    "lanes": 2.0,
    "relinter": 0.0,
    "trafcont": 0.0,
    "trafflow": 1.0,
    "pdof2": 0.0,
    "fire": 0.0,
}


def reported_impacts(accidents: DataFrame) -> DataFrame:
    """Return the distinct accident reports whose required impact metrics are finite, with their ``road_context``."""
    required = ("peak_acc", "peak_gyro", "duration_samples", "max_acc_x", "max_acc_y")
    metrics = [f"impact.{name}" for name in (*required, "delta_v", "energy")]
    return drop_non_finite(
        accidents.select("accident_id", "severity", "road_context", *metrics), required
    ).distinct()


def detected_impacts(
    crashes: DataFrame, settings: DetectorSettings = DEFAULT_DETECTOR
) -> DataFrame:
    """Convert the detector's window features for each crash to ``IMPACT_METRICS``.

    The full window length is used as the impact duration.
    """
    column_mapping = {
        "max_acc_mag": "peak_acc",
        "max_gyro_mag": "peak_gyro",
        "mean_acc_mag": "mean_acc",
    }
    return with_impact_duration(
        crashes.withColumnsRenamed(column_mapping), F.lit(settings.window)
    )


def with_impact_duration(impacts: DataFrame, duration_samples: Column) -> DataFrame:
    """Set ``duration_samples`` and derive ``delta_v`` and ``energy`` from it."""
    delta_v = impact.delta_v_kmh(F.col("peak_acc"), duration_samples)
    return impacts.withColumns(
        {
            "duration_samples": duration_samples,
            "delta_v": delta_v,
            "energy": impact.energy_kj(delta_v),
        }
    )


def with_delta_v(impacts: DataFrame) -> DataFrame:
    """Add ``DELTA_V_COLUMNS``, preferring measured delta-v and energy to estimates."""

    def measured_or_estimated(name: str, estimate: Column) -> Column:
        return F.when(is_positive(name), F.col(name)).otherwise(estimate)

    duration = F.col("duration_samples")
    dvest = F.col("dvest")
    return impacts.withColumns(
        {
            "dvest": measured_or_estimated(
                "delta_v", impact.delta_v_kmh(F.col("peak_acc"), duration)
            ),
            "dvlat": impact.speed_change_kmh(F.col("max_acc_y"), duration),
            "dvlong": impact.speed_change_kmh(-F.col("max_acc_x"), duration),
        }
    ).withColumns(
        {
            "dvtotal": 1.2 * dvest,
            "impactsp": dvest,
            "energy": measured_or_estimated("energy", impact.energy_kj(dvest)),
            "pdof1": impact.force_direction(F.col("dvlat"), F.col("dvlong")),
            **derive_delta_v_features(),
        }
    )


def with_damage(impacts: DataFrame, key: str, seed: int = RANDOM_SEED) -> DataFrame:
    """Add ``DAMAGE_COLUMNS``. Values not derivable from motion are sampled deterministically by ``key`` and seed."""
    peak_acc = F.col("peak_acc")
    peak_gyro = F.col("peak_gyro")
    crush = peak_acc / 10
    is_rollover = peak_gyro > ROLLOVER_GYRO_THRESHOLD
    type_draw = deterministic_uniform(key, seed, "acctype")
    return impacts.withColumns(
        {
            "acctype": F.when(
                peak_acc > 40,
                impact.sample_category(type_draw, SEVERE_ACCIDENT_TYPE_WEIGHTS),
            )
            .when(
                peak_acc > 20,
                impact.sample_category(type_draw, MODERATE_ACCIDENT_TYPE_WEIGHTS),
            )
            .otherwise(impact.sample_category(type_draw, MILD_ACCIDENT_TYPE_WEIGHTS)),
            "rollover": is_rollover.cast("double"),
            "rolldist": F.when(is_rollover, 2 * peak_gyro),
            "rolintyp": F.when(
                is_rollover,
                impact.sample_category(
                    deterministic_uniform(key, seed, "rolintyp"), ROLLOVER_TYPE_WEIGHTS
                ),
            ).otherwise(0.0),
            **{
                name: crush
                * (low + (high - low) * deterministic_uniform(key, seed, name))
                for name, (low, high) in CRUSH_FACTOR_RANGES.items()
            },
            "dvd": 50 * crush,
            "dvl": 80 * crush,
            "extent1": impact.damage_zone(crush, 5),
            "extent2": impact.damage_zone(crush, 8),
        }
    )


def with_road_context(impacts: DataFrame) -> DataFrame:
    """Add the vehicle and road inputs, using ``road_context`` where available and defaults otherwise."""

    def get_context(field: str) -> Column:
        has_context = "road_context" in impacts.columns
        return (
            finite_or_null(f"road_context.{field}")
            if has_context
            else F.lit(None).cast("double")
        )

    return impacts.withColumns(
        {
            **{name: F.lit(value) for name, value in POPULATION_DEFAULTS.items()},
            **{
                name: F.coalesce(get_context(field), F.lit(default))
                for name, (field, default) in CONTEXT_INPUTS.items()
            },
            "travelsp": F.least(
                0.9 * get_context("speed_limit"), F.lit(TYPICAL_TRAVEL_KMH)
            ),
        }
    )


def with_severity_inputs(
    impacts: DataFrame, key: str, seed: int = RANDOM_SEED
) -> DataFrame:
    """Add every input of the live severity model. All of them are non-null."""
    return with_road_context(with_damage(with_delta_v(impacts), key, seed))
