"""Approximate crash physics: estimate crash investigation variables from an impact's motion measurements."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.geo import KMH_PER_MPS
from roadpulse.functions.motion import SAMPLE_RATE_HZ

GRAVITY_MPS2 = 9.81
MAX_DELTA_V_KMH = 100.0
TYPICAL_MASS_KG = 1500.0


def speed_change_kmh(acc_g: Column, duration_samples: Column) -> Column:
    """Compute the speed change from a constant acceleration over a number of samples."""
    return acc_g * (GRAVITY_MPS2 * (duration_samples / SAMPLE_RATE_HZ) * KMH_PER_MPS)


def delta_v_kmh(peak_acc_g: Column, duration_samples: Column) -> Column:
    """Estimate an impact's delta-v, capped at a plausible maximum for road crashes."""
    return F.least(
        speed_change_kmh(peak_acc_g, duration_samples), F.lit(MAX_DELTA_V_KMH)
    )


def energy_kj(delta_v: Column, mass_kg: float = TYPICAL_MASS_KG) -> Column:
    """Compute the kinetic energy for a delta-v in km/h."""
    return mass_kg / 2000 * F.pow(delta_v / KMH_PER_MPS, 2)


def force_direction(dvlat: Column, dvlong: Column) -> Column:
    """Return the direction of force as a clock position: 12 for frontal impacts, 3 or 9 for side impacts, else 6."""
    return (
        F.when(dvlong < -10, 12.0)
        .when(dvlat > 10, 3.0)
        .when(dvlat < -10, 9.0)
        .otherwise(6.0)
    )


def damage_zone(crush_dm: Column, dm_per_zone: float) -> Column:
    """Convert a crush depth to a damage extent zone, capped at 6."""
    zones = crush_dm / dm_per_zone
    return F.least(zones - zones % 1 + 1, F.lit(6.0))


def sample_category(draw: Column, probabilities: Mapping[int, float]) -> Column:
    """Sample a code from a categorical distribution using a uniform draw."""
    *codes, last_code = probabilities
    branches = [
        F.when(draw < bound, float(code))
        for code, bound in zip(codes, accumulate(probabilities.values()))
    ]
    return F.coalesce(*branches, F.lit(float(last_code)))
