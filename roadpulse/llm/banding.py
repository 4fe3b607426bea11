"""Band sizing for locality-sensitive hashing (LSH)."""

import math


def bands_needed(band_collision_prob: float, max_miss_prob: float) -> int:
    """Return the number of independent bands needed for a false negative rate of at most ``max_miss_prob``."""
    return (
        1
        if band_collision_prob >= 1
        else math.ceil(math.log(max_miss_prob) / math.log1p(-band_collision_prob))
    )
