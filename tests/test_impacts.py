"""Tests for deriving severity model features from impact reports."""

import math
from collections import Counter
from itertools import combinations
from statistics import correlation, fmean

import pytest

from roadpulse.operators import impacts
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.plans import cases
from roadpulse.plans import impacts as queries
from roadpulse.sources.schemas import ACCIDENTS_SCHEMA
from tests.builders import INF, NAN, frame, write_tables
from tests.compare import assert_same_rows, column_values, collect_records

CRUSH_RANGES = {
    "dvc1": (8, 12),
    "dvc2": (6, 10),
    "dvc3": (4, 8),
    "dvc4": (2, 6),
    "dvc5": (1, 4),
    "dvc6": (0, 2),
}


def make_impact_report(
    accident_id: int, context: dict | None = None, **overrides: float | None
) -> dict:
    defaults = {
        "peak_acc": 100.0,
        "peak_gyro": 12.0,
        "duration_samples": 4,
        "max_acc_x": 9.0,
        "max_acc_y": -3.0,
    }
    return {
        "accident_id": accident_id,
        "impact": defaults | overrides,
        "road_context": context,
    }


def run_damage_estimation(spark, reports, seed=impacts.RANDOM_SEED, partitions=1):
    impacts_df = impacts.reported_impacts(
        frame(spark, reports, ACCIDENTS_SCHEMA)
    ).repartition(partitions)
    return collect_records(
        impacts.with_damage(impacts_df, "accident_id", seed), "accident_id"
    )


def value_frequencies(rows: list[dict], column: str) -> dict:
    return {
        value: count / len(rows)
        for value, count in Counter(column_values(rows, column)).items()
    }


@pytest.mark.parametrize(
    ("peak_acc", "chances"),
    [
        (40.1, {1: 0.5, 2: 0.3, 3: 0.2}),
        (40.0, {1: 0.3, 2: 0.4, 4: 0.3}),
        (20.0, {1: 0.2, 4: 0.5, 5: 0.3}),
    ],
)
def test_accident_type_distribution_depends_on_peak_acceleration(
    spark, peak_acc, chances
):
    rows = run_damage_estimation(
        spark, [make_impact_report(i, peak_acc=peak_acc) for i in range(10_000)]
    )
    assert value_frequencies(rows, "acctype") == pytest.approx(chances, abs=0.02)


def test_sampled_features_cover_their_ranges_and_are_uncorrelated(spark):
    rows = run_damage_estimation(spark, [make_impact_report(i) for i in range(10_000)])
    assert value_frequencies(rows, "rolintyp") == pytest.approx(
        {1: 0.4, 2: 0.4, 3: 0.2}, abs=0.02
    )
    samples = {
        name: column_values(rows, name)
        for name in ("acctype", "rolintyp", *CRUSH_RANGES)
    }
    for name, (low, high) in CRUSH_RANGES.items():
        assert (
            low <= min(samples[name]) < low + 0.01
            and high - 0.01 < max(samples[name]) <= high
        )
        assert fmean(samples[name]) == pytest.approx((low + high) / 2, abs=0.05)
    assert (
        max(abs(correlation(a, b)) for a, b in combinations(samples.values(), 2)) < 0.04
    )


def test_sampling_depends_only_on_seed_and_accident(spark):
    reports = [make_impact_report(i) for i in range(50)]
    assert run_damage_estimation(spark, reports)[10:] == run_damage_estimation(
        spark, reports[:9:-1] * 2, partitions=7
    )
    assert run_damage_estimation(spark, reports) != run_damage_estimation(
        spark, reports, seed=1
    )


def test_deterministic_damage_features(spark, tmp_path):
    reports = [
        make_impact_report(1),
        make_impact_report(2, peak_acc=49.0, peak_gyro=10.0),
        make_impact_report(3, peak_gyro=NAN),
        make_impact_report(4, max_acc_y=None),
    ]
    estimates = queries.impact_damage_estimates(
        spark, write_tables(tmp_path, accidents=reports)
    )
    deterministic_df = estimates.select(
        "accident_id", "rollover", "rolldist", "dvd", "dvl", "extent1", "extent2"
    )
    rollover, no_rollover = (
        tuple(row.values()) for row in collect_records(deterministic_df, "accident_id")
    )
    assert rollover == (1, 1, 24, 500, 800, 3, 2)
    assert no_rollover == pytest.approx((2, 0, None, 245, 392, 1, 1))


def test_valid_road_context_values_override_defaults(spark, tmp_path):
    contexts = [
        None,
        {
            "vehicle_type": 9.0,
            "speed_limit": 40.0,
            "road_type": 2.0,
            "lighting": 3.0,
            "weather": 5.0,
        },
        {"vehicle_type": NAN, "speed_limit": 100.0, "lighting": INF},
    ]
    data_dir = write_tables(
        tmp_path,
        accidents=[
            make_impact_report(i, context) for i, context in enumerate(contexts)
        ],
    )
    rows = collect_records(
        queries.severity_feature_rows(spark, data_dir), "accident_id"
    )
    names = (
        "bodytype",
        "splimit",
        "travelsp",
        "surtype",
        "lgtcond",
        "surcond",
        "curbwgt",
        "lanes",
    )
    assert [[row[name] for name in names] for row in rows] == [
        [4, 60, 50, 1, 1, 1, 1500, 2],
        [9, 40, 36, 2, 3, 5, 1500, 2],
        [4, 100, 50, 1, 1, 1, 1500, 2],
    ]
    assert all(len(row) == 41 and None not in row.values() for row in rows)


def test_drift_counts_live_values_outside_training_range(spark, rough_dir):
    training_rows = collect_records(cases.severity_rows(spark, rough_dir))
    live_rows = collect_records(queries.severity_feature_rows(spark, rough_dir))

    def compute_expected_drift(name: str) -> dict:
        training_values = [
            v
            for v in column_values(training_rows, name)
            if v is not None and math.isfinite(v)
        ]
        live_values = column_values(live_rows, name)
        low = min(training_values)
        high = max(training_values)
        training_stats = {
            "training_min": low,
            "training_max": high,
            "training_mean": fmean(training_values),
        }
        out_of_range_counts = {
            "n_below": sum(value < low for value in live_values),
            "n_above": sum(value > high for value in live_values),
        }
        return {
            "feature": name,
            **training_stats,
            "live_mean": fmean(live_values),
            "n_live": len(live_values),
            **out_of_range_counts,
        }

    assert_same_rows(
        queries.severity_input_drift(spark, rough_dir),
        [compute_expected_drift(name) for name in LIVE_FEATURES],
    )
