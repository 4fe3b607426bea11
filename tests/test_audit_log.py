"""Tests for exact number formatting and shuffle-free writes in the audit log."""

import random

import pytest
from pyspark.sql.types import StructType

from roadpulse.functions.numbers import bulk_fixed_text, fixed_text
from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.sources.run_logs import AUDIT_LOG_SCHEMA, read_audit_log, write_audit_log
from roadpulse.sources.schemas import TELEMETRY_SCHEMA
from tests.builders import INF, NAN, calm_motion, frame, make_trip
from tests.compare import column_values
from tests.costs import count_shuffled_rows


@pytest.mark.parametrize("decimals", [0, 4, 6])
def test_bulk_fixed_text_matches_fixed_text(spark, decimals):
    rng = random.Random(1)
    magnitudes = [
        0.0,
        1e-9,
        1e-6,
        0.5,
        2.5,
        0.03125,
        0.0078125,
        0.9999996,
        999_999.9999996,
        1e300,
        INF,
        NAN,
    ]
    magnitudes += [10 ** rng.uniform(-8, 14) for _ in range(3_000)]
    magnitudes += [(rng.randrange(10**7) + 0.5) / 10**decimals for _ in range(500)]
    df = frame(
        spark,
        [
            {},
            *[
                {"value": sign * magnitude}
                for magnitude in magnitudes
                for sign in (1, -1)
            ],
        ],
        "value double",
    )
    actual, expected = zip(
        *df.select(
            bulk_fixed_text("value", decimals), fixed_text("value", decimals)
        ).collect()
    )
    assert actual == expected


def test_write_audit_log_does_not_shuffle(spark, tmp_path):
    readings = make_trip(calm_motion(40), start_s=43_199)
    audit_df = conform_to_schema(
        frame(spark, readings, TELEMETRY_SCHEMA),
        StructType([*TELEMETRY_SCHEMA[:4], *AUDIT_LOG_SCHEMA]),
    )
    assert (
        count_shuffled_rows(spark, lambda: write_audit_log(audit_df, str(tmp_path)))
        == 0
    )
    assert column_values(
        read_audit_log(spark, str(tmp_path)), "log_ts", "log_ts"
    ) == column_values(readings, "ts")
