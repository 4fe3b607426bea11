"""Example-based tests for column functions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import clock, geo, impact, numbers
from roadpulse.functions.motion import behaviour_alert
from roadpulse.functions.severity import severity_label
from tests.builders import INF, NAN, frame
from tests.compare import column_values

QUARTER_CIRCUMFERENCE_M = math.pi / 2 * geo.EARTH_RADIUS_M


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each value, unpacking tuples into separate columns."""

    def evaluate(function, values, data_type="double"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        names = [f"c{i}" for i in range(len(rows[0]))]
        schema = ", ".join(["place int", *[f"{name} {data_type}" for name in names]])
        df = frame(
            spark,
            [{"place": i, **dict(zip(names, row))} for i, row in enumerate(rows)],
            schema,
        )
        return column_values(
            df.withColumn("result", function(*map(F.col, names))), "result", "place"
        )

    return evaluate


def test_parse_number_accepts_only_decimal_and_scientific_notation(apply):
    valid = {"1": 1.0, " -01.50 ": -1.5, "+.5": 0.5, "7.": 7.0, "5.08E-01": 0.508}
    invalid = [
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1,5",
        "1.5g",
        "1.5d",
        "0x10",
        "1e",
        "\t1",
        "1\n",
        "١",
        "1 2",
        None,
    ]
    assert apply(numbers.parse_number, [*valid, *invalid], "string") == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_number_accepts_inf_when_enabled(apply):
    parsed = apply(
        lambda text: numbers.parse_number(text, True),
        [" inf", "-inf", "Infinity", "NaN"],
        "string",
    )
    assert parsed == [INF, -INF, None, None]


def test_percent_rounds_half_to_even(apply):
    fractions = [(1, 800), (3, 800), (1, 3), (2, 3), (0, 7), (7, 7)]
    assert apply(numbers.percent, fractions, "long") == [
        0.12,
        0.38,
        33.33,
        66.67,
        0.0,
        100.0,
    ]


@pytest.mark.parametrize("decimals", [0, 1, 6])
def test_fixed_text_matches_python_formatting(apply, decimals):
    values = [0.5, 1.5, 2.5, 0.25, 0.35, 12.35, 12.45, 999.95, 1234567.125, -3.0000005]
    formatted = apply(
        lambda value: numbers.fixed_text(value, decimals), [*values, None]
    )
    assert formatted == [*[f"{value:.{decimals}f}" for value in values], None]


def test_dates_and_times_use_utc_regardless_of_session_time_zone(apply, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    timestamps = [
        datetime(2026, 3, 8, 2, 5, 9, 42_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        None,
    ]
    assert apply(clock.utc_date, timestamps, "timestamp") == [
        date(2026, 3, 8),
        date(1969, 12, 31),
        None,
    ]
    assert apply(clock.time_of_day_text, timestamps, "timestamp") == [
        "02:05:09.042",
        "23:59:59.999",
        None,
    ]
    assert apply(clock.compact_stamp, timestamps, "timestamp") == [
        "20260308-020509",
        "19691231-235959",
        None,
    ]
    assert apply(clock.time_of_day_millis, ["02:05:09.042", "noon"], "string") == [
        7_509_042,
        None,
    ]


def between(geo_function):
    return lambda *coords: geo_function(geo.Point(*coords[:2]), geo.Point(*coords[2:]))


def test_great_circle_distances(apply):
    point_pairs = [
        (0, 0, 0, 0),
        (0, 0, 90, 17),
        (0, 179.5, 0, -179.5),
        (33.3, 20, -33.3, -160),
    ]
    expected = [
        0,
        QUARTER_CIRCUMFERENCE_M,
        QUARTER_CIRCUMFERENCE_M / 90,
        2 * QUARTER_CIRCUMFERENCE_M,
    ]
    assert apply(between(geo.haversine_m), point_pairs) == pytest.approx(expected)
    assert apply(between(geo.haversine_m), [(0, 0, None, 0)]) == [None]


def test_bearing_is_measured_clockwise_from_north(apply):
    point_pairs = [
        (0, 0, 1, 0),
        (0, 179.5, 0, -179.5),
        (0, 0, -1, 0),
        (0, 0, 0, -1),
        (0, 0, 1, -1e-18),
    ]
    assert apply(between(geo.bearing_deg), point_pairs) == pytest.approx(
        [0, 90, 180, 270, 0]
    )


def test_destination_wraps_across_antimeridian_and_pole(apply):
    def compute_destination(lat, lon, heading):
        return F.array(
            *geo.destination(
                geo.Point(lat, lon), heading, F.lit(QUARTER_CIRCUMFERENCE_M / 45)
            )
        )

    across_antimeridian, across_pole = apply(
        compute_destination, [(0, 179, 90), (89, 10, 0)]
    )
    assert across_antimeridian == pytest.approx(
        [0, -179]
    ) and across_pole == pytest.approx([89, -170])


def test_eta_requires_positive_finite_speed(apply):
    speeds = [60, 0, -1, NAN, INF, None]
    assert apply(geo.eta_minutes, [(3000, speed) for speed in speeds]) == [
        3.0,
        None,
        None,
        None,
        None,
        None,
    ]


def test_severity_classes(apply):
    labels = apply(severity_label, [0, 1, 2, 2.5, 3, 4, 5, 6, 7, 9, None])
    assert labels == [
        None,
        "MINOR",
        "MINOR",
        None,
        "SERIOUS",
        "SERIOUS",
        "CRITICAL",
        "CRITICAL",
        None,
        None,
        None,
    ]


def test_force_direction_prioritizes_frontal_impact(apply):
    accelerations = [(50, -10.1), (10.1, -10), (-10.1, 0), (10, 0), (-10, 99)]
    assert apply(impact.force_direction, accelerations) == [12, 3, 9, 6, 6]


def test_damage_zone_is_truncated_towards_zero_and_capped(apply):
    assert apply(
        lambda crush: impact.damage_zone(crush, 5), [0, 4.9, 5, -7, 1e300]
    ) == [1, 1, 2, 0, 6]


def test_alert_levels(apply):
    assert apply(behaviour_alert, ["AGGRESSIVE", "SLOW", "NORMAL"], "string") == [
        "WARNING",
        "INFO",
        "NORMAL",
    ]
