"""Strict validation of the JSON records that sensor devices send, without leaving the JVM."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import holds, is_finite

OK = "OK"
MALFORMED = "MALFORMED"
BAD_FIELD = "BAD_FIELD"
BAD_TIME = "BAD_TIME"

# Each axis's key on the wire, and the spelling that stands in when that key is absent.
AXIS_KEYS = {
    "acc_x": ("accX", "AccX"),
    "acc_y": ("accY", "AccY"),
    "acc_z": ("accZ", "AccZ"),
    "gyro_x": ("gyroX", "GyroX"),
    "gyro_y": ("gyroY", "GyroY"),
    "gyro_z": ("gyroZ", "GyroZ"),
}
# Epoch seconds of 2100-01-01. A later time means that the device sent milliseconds.
LATEST_TIME_S = 4_102_444_800

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_fields(payload: Column) -> Column:
    """The payload's known keys as a struct of variants; null unless it is exactly one JSON object.

    ``from_json`` stops after the first value and ignores what follows. So the payload is parsed as
    the first of two array items, the second being a seal that is only reached if nothing trails it.
    """
    seal = F.xxhash64(payload)
    sealed = F.concat(
        F.lit("["), payload, F.lit(',{"seal":'), seal.cast("string"), F.lit("}]")
    )
    names = {"timestamp": "time", "seal": "seal"}
    for axis, (usual, fallback) in AXIS_KEYS.items():
        names |= {usual: axis, fallback: f"{axis}_fallback"}

    def items(kind: str) -> Column:
        sent, own = (
            ", ".join(f"{name}: {kind}" for name in fields)
            for fields in (names, names.values())
        )
        # Keys that differ only in case can't be selected by name, so the cast renames them by position.
        return F.from_json(sealed, f"array<struct<{sent}>>", _STANDARD_JSON).cast(
            f"array<struct<{own}>>"
        )

    def unsealed(parsed: Column, texts: Column) -> Column:
        def last_value(name: str) -> Column:
            is_nested = F.left(F.get(texts, 0)[name], F.lit(1)).isin("{", "[")
            return (
                F.when(is_nested, F.parse_json(F.lit("{}")))
                .otherwise(F.get(parsed, 0)[name])
                .alias(name)
            )

        is_whole = (F.size(parsed) == 2) & (
            F.get(parsed, 1)["seal"].try_cast("long") == seal
        )
        return F.when(
            is_whole & F.get(parsed, 0).isNotNull(),
            F.struct(*map(last_value, names.values())),
        )

    # A nested object that repeats a key is no variant, and would leave an earlier value of its own key standing.
    # The few payloads with an inner object are therefore also read as text.
    texts = F.when(payload.like("%{%{%"), items("string"))
    # Passing the items through one-element arrays parses them once however often they are used.
    return F.zip_with(F.array(items("variant")), F.array(texts), unsealed)[0]


def _variant_to_double(value: Column) -> Column:
    # Printed back as JSON, a quoted number keeps its quotes and so fails the cast.
    return F.to_json(value).try_cast("double")


def payload_numbers(fields: Column) -> dict[str, Column]:
    """The six axes and ``epoch_s``; each is null unless it was sent as a JSON number."""
    axes = {
        axis: _variant_to_double(F.coalesce(fields[axis], fields[f"{axis}_fallback"]))
        for axis in AXIS_KEYS
    }
    return {**axes, "epoch_s": _variant_to_double(fields["time"])}


def payload_outcome(is_object: Column) -> Column:
    """The first check that a payload fails, or ``OK``, given the columns of :func:`payload_numbers`."""
    complete = reduce(and_, [is_finite(name) for name in (*AXIS_KEYS, "epoch_s")])
    on_time = (F.col("epoch_s") >= 0) & (F.col("epoch_s") < LATEST_TIME_S)
    return (
        F.when(~is_object, MALFORMED)
        .when(~holds(complete), BAD_FIELD)
        .when(~on_time, BAD_TIME)
        .otherwise(OK)
    )
