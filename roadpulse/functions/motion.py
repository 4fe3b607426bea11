"""The six motion axes, their magnitudes and the driving labels."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import as_column, holds, is_finite

ACC_AXES = ("acc_x", "acc_y", "acc_z")
GYRO_AXES = ("gyro_x", "gyro_y", "gyro_z")
AXES = ACC_AXES + GYRO_AXES
CHANNELS = (*ACC_AXES, "acc_mag", *GYRO_AXES, "gyro_mag")
SAMPLE_RATE_HZ = 20

DRIVING_STYLES = ("SLOW", "NORMAL", "AGGRESSIVE")
DRIVE_MODES = (*DRIVING_STYLES, "CRASH")


def magnitude(x: Column | str, y: Column | str, z: Column | str) -> Column:
    """Compute the Euclidean norm of three axes."""
    x, y, z = as_column(x), as_column(y), as_column(z)
    return F.sqrt(x * x + y * y + z * z)


def magnitudes() -> dict[str, Column]:
    """Return the ``acc_mag`` and ``gyro_mag`` expressions for use in ``withColumns``."""
    return {"acc_mag": magnitude(*ACC_AXES), "gyro_mag": magnitude(*GYRO_AXES)}


def is_usable() -> Column:
    """Check whether a reading has a device timestamp and finite values on all six axes; never null."""
    checks = [F.col(axis).isNotNull() & is_finite(axis) for axis in AXES]
    return reduce(and_, checks, F.col("ts").isNotNull())


def is_labelled_crash() -> Column:
    """Check whether the sending device labelled the reading as a crash; never null."""
    return holds(F.col("drive_mode") == "CRASH")


def behaviour_alert(style: Column | str) -> Column:
    """Map a driving style to its alert level."""
    style = as_column(style)
    return (
        F.when(style == "AGGRESSIVE", "WARNING")
        .when(style == "SLOW", "INFO")
        .otherwise("NORMAL")
    )
