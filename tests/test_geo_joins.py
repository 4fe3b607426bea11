"""Tests for radius joins, nearest-site joins and first-come, first-served matching against brute-force references."""

import logging
import math
import random

import pytest
from pyspark.sql import functions as F

from roadpulse.functions.geo import point
from roadpulse.operators import matching, nearest, proximity, relay, skew
from roadpulse.operators.matching import match_calls_in_order
from roadpulse.operators.nearest import SiteIndex
from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from roadpulse.operators.stations import NEVER, Stations
from roadpulse.operators.tiling import TILE, TILE_SITES_SETTING, Tiling
from tests.brute_force import haversine_metres, assign_nearest_units
from tests.builders import at, frame
from tests.compare import assert_same_rows, column_values, collect_records

# Covers the prime meridian, the antimeridian, a high northern latitude and both poles.
TOWNS = [(27, 0), (-44, 180), (71, -168), (90, 0), (-89.99, 50)]
CALLS_SCHEMA = "call_id long, lat double, lon double, called_at timestamp"
RELEASED_CALLS_SCHEMA = f"{CALLS_SCHEMA}, released_at timestamp"
UNITS_SCHEMA = "unit_id long, lat double, lon double"


def make_skewed_points(
    id_column: str, n_points: int, seed: int, towns=TOWNS
) -> list[dict]:
    """Generate points clustered around the towns, with one third at identical coordinates."""
    rng, points = random.Random(seed), []
    for point_id in rng.sample(range(n_points), n_points):
        lat, lon = rng.choice(towns)
        lat = min(90, max(-90, lat + rng.uniform(-0.02, 0.02)))
        lon = (
            lon
            + rng.uniform(-0.02, 0.02) / max(math.cos(math.radians(lat)), 1e-4)
            + 180
        ) % 360 - 180
        points.append(
            {id_column: point_id, "lat": lat, "lon": lon}
            if point_id % 3
            else {id_column: point_id, "lat": 27.001, "lon": 0.0}
        )
    return points


def make_calls(n_calls: int, towns=TOWNS) -> list[dict]:
    rng = random.Random(4)
    return [
        {**call, "called_at": at(rng.randrange(n_calls // 2))}
        for call in make_skewed_points("call_id", n_calls, 5, towns)
    ]


def with_release_times(
    calls: list[dict], duration_choices_s: list[int | None]
) -> list[dict]:
    """Add ``released_at`` to each call using a randomly chosen duration. None means the unit is never released."""
    rng = random.Random(9)
    durations = (rng.choice(duration_choices_s) for _ in calls)
    release_times = (
        None if duration is None else call["called_at"] + (at(duration) - at(0))
        for call, duration in zip(calls, durations)
    )
    return [
        {**call, "released_at": released_at}
        for call, released_at in zip(calls, release_times)
    ]


def patch_max_units_per_task(monkeypatch: pytest.MonkeyPatch, max_units: int) -> None:
    def make_bounded_stations(ids, *args, **kwargs):
        if len(ids) > max_units:
            raise ValueError(f"one task holds {len(ids)} units")
        return Stations(ids, *args, **kwargs)

    monkeypatch.setattr(matching, "Stations", make_bounded_stations)
    monkeypatch.setattr(relay, "Stations", make_bounded_stations)


@pytest.mark.parametrize("radius_m", [300, 1000, 9_000_000])
def test_radius_join_finds_every_pair_once(spark, monkeypatch, radius_m):
    monkeypatch.setattr(proximity, "POINTS_PER_SALT", 20)
    probes, targets = make_skewed_points("probe", 120, 1), make_skewed_points(
        "target", 300, 2
    )
    targets += [
        {"target": -1, "lat": -44.0, "lon": 180.0},
        {"target": -2, "lat": -44.0, "lon": -180.0},
    ]
    origins = frame(spark, probes, "probe long, lat double, lon double").select(
        "probe", *point().named("from_")
    )
    joined = proximity.radius_join(
        origins,
        point("from_"),
        frame(spark, targets, "target long, lat double, lon double"),
        point(),
        radius_m,
    )
    pairs = [
        {
            "probe": p["probe"],
            "target": t["target"],
            "distance_m": haversine_metres(p, t),
        }
        for p in probes
        for t in targets
    ]
    assert_same_rows(
        joined.select("probe", "target", "distance_m"),
        [p for p in pairs if p["distance_m"] <= radius_m],
    )


def test_salting_splits_keys_skewed_on_either_side_into_small_buckets(spark):
    left = spark.range(230).selectExpr("id AS a", "int(id >= 200) AS key")
    right = spark.range(400).selectExpr("id AS b", "int(id >= 100) AS key")
    left, right, join_keys = skew.salt_both_sides(left, right, ["key"], 50)
    buckets = (
        left.join(right, join_keys)
        .groupBy(*join_keys)
        .agg(F.count("*"), F.count_distinct("a"), F.count_distinct("b"))
    )
    pair_counts, *side_counts = zip(*buckets.drop(*join_keys).collect())
    assert sum(pair_counts) == 200 * 100 + 30 * 300 and max(map(max, side_counts)) <= 75


def test_tile_size_is_bounded_with_colocated_sites(spark, configure):
    configure(TILE_SITES_SETTING, 200)
    tiling = Tiling.of(
        frame(spark, make_skewed_points("unit_id", 6000, 3), UNITS_SCHEMA), "unit_id"
    )
    assert max(column_values(tiling.sites.groupBy(TILE).count(), "count")) < 400


@pytest.mark.parametrize("tile_sites", [3, 40, 100_000])
@pytest.mark.parametrize("exclude_own", [False, True])
def test_finds_nearest_site_at_any_distance(
    spark, configure, monkeypatch, tile_sites, exclude_own
):
    configure(TILE_SITES_SETTING, tile_sites)
    monkeypatch.setattr(nearest, "QUERIES_PER_TASK", 50)
    sites = make_skewed_points("unit_id", 200, 6, TOWNS[:3])
    queries = make_skewed_points("query", 300, 7, [*TOWNS, (-27, 180), (0, 90)])

    def brute_force_nearest(query: dict) -> dict:
        candidates = [
            site
            for site in sites
            if not exclude_own or site["unit_id"] != query["query"]
        ]
        distance, unit_id = min(
            (haversine_metres(query, site), site["unit_id"]) for site in candidates
        )
        return {**query, "unit_id": unit_id, "distance_m": distance}

    index = SiteIndex.of(frame(spark, sites, UNITS_SCHEMA), "unit_id")
    actual = index.nearest(
        frame(spark, queries, "query long, lat double, lon double"),
        "query",
        exclude_own,
    )
    assert_same_rows(actual, [brute_force_nearest(query) for query in queries])


def test_nearest_site_breaks_ties_by_id_and_returns_null_without_candidates(spark):
    large_id = 2**62 + 1
    sites = [
        {"unit_id": large_id + 2, "lat": 10.0, "lon": -0.25},
        {"unit_id": large_id, "lat": 10.0, "lon": 0.25},
    ]
    query = frame(
        spark,
        [{"query": large_id, "lat": 10.0, "lon": 0.0}],
        "query long, lat double, lon double",
    )

    def find_nearest_ids(candidates, exclude_own=False):
        index = SiteIndex.of(frame(spark, candidates, UNITS_SCHEMA), "unit_id")
        return column_values(index.nearest(query, "query", exclude_own), "unit_id")

    assert find_nearest_ids(sites) == [large_id]
    assert find_nearest_ids(sites, exclude_own=True) == [large_id + 2]
    assert (
        find_nearest_ids(sites[1:], exclude_own=True) == find_nearest_ids([]) == [None]
    )


@pytest.mark.parametrize(
    ("n_calls", "tile_sites", "chunk_rows"),
    [(90, 100_000, 100_000), (50, 25, 100_000), (90, 30, 100_000), (50, 40, 15)],
)
def test_matching_equals_sequential_reference(
    spark, configure, monkeypatch, n_calls, tile_sites, chunk_rows
):
    monkeypatch.setattr(matching, "MERGED_TILES", 1)
    configure(TILE_SITES_SETTING, tile_sites)
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    calls = make_calls(n_calls)
    units = make_skewed_points("unit_id", 70, 8, TOWNS[:4])
    matches = match_calls_in_order(
        frame(spark, calls, CALLS_SCHEMA), frame(spark, units, UNITS_SCHEMA)
    )
    assert_same_rows(matches, assign_nearest_units(calls, units))


def test_pass_count_and_task_size_are_bounded_when_hotspot_exhausts_many_tiles(
    spark, configure, monkeypatch, caplog
):
    patch_max_units_per_task(monkeypatch, 5 * 60)
    configure(TILE_SITES_SETTING, 60)
    calls = make_calls(1300)
    units = make_skewed_points("unit_id", 1500, 11)
    with caplog.at_level(logging.DEBUG, matching.logger.name):
        matches = match_calls_in_order(
            frame(spark, calls, CALLS_SCHEMA), frame(spark, units, UNITS_SCHEMA)
        )
    assert_same_rows(matches, assign_nearest_units(calls, units))
    assert caplog.text.count("after pass") <= 12


def test_task_size_is_bounded_for_hotspot_with_released_units(
    spark, configure, monkeypatch
):
    patch_max_units_per_task(monkeypatch, 5 * 60)
    configure(TILE_SITES_SETTING, 60)
    calls = with_release_times(make_calls(600, TOWNS[:1]), [0, 3, 100, 400, 400, None])
    units = make_skewed_points("unit_id", 420, 11, TOWNS[:1])
    matches = match_calls_in_order(
        frame(spark, calls, RELEASED_CALLS_SCHEMA),
        frame(spark, units, UNITS_SCHEMA),
        10_000,
    )
    assert_same_rows(matches, assign_nearest_units(calls, units, 10_000))


def test_match_in_waves_handles_simultaneous_release_of_all_units(spark, monkeypatch):
    patch_max_units_per_task(monkeypatch, 75)
    units = make_skewed_points("unit_id", 90, 12)
    call_points = make_skewed_points("call_id", 120, 13)
    calls = [
        {**call, "called_at": at(0), "released_at": at(5)} for call in call_points[:90]
    ]
    calls += with_release_times(
        [
            {**call, "called_at": at(5 + n // 4)}
            for n, call in enumerate(call_points[90:])
        ],
        [0, 1, 9],
    )
    time_columns = {
        "start": F.unix_micros("called_at"),
        "until": F.unix_micros("released_at"),
    }
    calls_df = frame(spark, calls, RELEASED_CALLS_SCHEMA).withColumns(time_columns)
    assert_same_rows(
        relay.match_in_waves(calls_df, frame(spark, units, UNITS_SCHEMA), 64, math.inf),
        assign_nearest_units(calls, units),
    )


def test_match_in_waves_respects_radius_with_more_calls_than_units(spark):
    calls = make_calls(80)
    units = make_skewed_points("unit_id", 75, 12)
    calls_df = frame(spark, calls, CALLS_SCHEMA).withColumns(
        {"start": F.unix_micros("called_at"), "until": F.lit(NEVER)}
    )
    matches = relay.match_in_waves(
        calls_df, frame(spark, units, UNITS_SCHEMA), 32, 1500
    )
    assert_same_rows(matches, assign_nearest_units(calls, units, 1500))


@pytest.mark.parametrize(
    ("tile_sites", "chunk_rows"), [(100_000, 100_000), (100_000, 30), (12, 40)]
)
def test_matching_respects_release_times_and_radius(
    spark, configure, tile_sites, chunk_rows
):
    configure(TILE_SITES_SETTING, tile_sites)
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    calls = with_release_times(make_calls(140), [1, 2, 9, 70])
    units = make_skewed_points("unit_id", 30, 10, TOWNS[:4])
    expected = assign_nearest_units(calls, units, 2500)
    assert 30 < len(expected) < len(calls)
    matches = match_calls_in_order(
        frame(spark, calls, RELEASED_CALLS_SCHEMA),
        frame(spark, units, UNITS_SCHEMA),
        2500,
    )
    assert_same_rows(matches, expected)


def test_matching_returns_no_rows_without_calls_or_units(spark):
    calls = frame(spark, make_calls(4), CALLS_SCHEMA)
    units = frame(spark, make_skewed_points("unit_id", 4, 1), UNITS_SCHEMA)
    assert collect_records(match_calls_in_order(calls.limit(0), units)) == []
    assert (
        collect_records(match_calls_in_order(calls, units.limit(0)))
        == collect_records(match_calls_in_order(calls, units.limit(0), 500))
        == []
    )
