"""Tests for the number of rows that operators scan, measured with Spark task metrics."""

from collections.abc import Callable
from uuid import uuid4

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from roadpulse.operators.tracks import build_fix_index, with_position
from roadpulse.plans import detection, tracks
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.lookup import PAGE_ROWS
from roadpulse.sources.schemas import LONG, TELEMETRY_SCHEMA, make_schema
from roadpulse.sources.tables import load
from tests.builders import START, calm_motion, frame, make_trip
from tests.compare import column_values


def count_rows_read(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Return the total number of rows that tasks read from files while building and executing a DataFrame."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setJobGroup(job_group, "counted")
    build_df().write.format("noop").mode("overwrite").save()
    sc.setJobGroup("", "")
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).inputRecords()
        for stage in stages
        if tracker.getStageInfo(stage)
    )


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (detection.crash_detection, ["telemetry"]),
        (tracks.dead_reckoning_track, ["gps_fixes"]),
        (tracks.reading_positions, ["telemetry", "gps_fixes"]),
    ],
)
def test_hot_key_needs_at_most_three_scans_regardless_of_cross_chunk_state(
    spark, configure, data_dir, query, tables
):
    configure(CHUNK_ROWS_SETTING, 100)
    n_rows = sum(load(spark, data_dir, name).count() for name in tables)
    # The small-table check reads one extra batch of rows.
    assert (
        n_rows
        < count_rows_read(spark, lambda: query(spark, data_dir))
        <= 3 * n_rows + 4_096
    )


def test_first_crashes_needs_at_most_two_scans_standalone_and_in_frozen_track(
    spark, configure, data_dir
):
    configure(CHUNK_ROWS_SETTING, 100)
    n_readings, n_fixes = (
        load(spark, data_dir, name).count() for name in ("telemetry", "gps_fixes")
    )
    assert (
        count_rows_read(spark, lambda: detection.first_crashes(spark, data_dir))
        <= 2 * n_readings + n_fixes
    )
    assert (
        count_rows_read(spark, lambda: tracks.frozen_crash_track(spark, data_dir))
        <= 5 * n_readings + 4 * n_fixes + 4_096
    )


@pytest.mark.parametrize("n_keys", [20_000, 200_000])
def test_key_lookup_reads_bounded_pages_regardless_of_table_size(
    spark, tmp_path, n_keys
):
    table = KeyedTable(spark, str(tmp_path), ["key"], make_schema(key=LONG, value=LONG))
    table.seed(
        spark.range(n_keys).select(
            (F.col("id") * 7919 % n_keys).alias("key"), F.col("id").alias("value")
        )
    )
    lookup_keys = frame(
        spark, [{"key": key} for key in (-1, 5, n_keys - 1)], "key long"
    )
    assert (
        column_values(table.unknown(lookup_keys, 0), "key") == [-1]
        and table.known(lookup_keys, 0).count() == 2
    )
    assert (
        0 < count_rows_read(spark, lambda: table.known(lookup_keys, 0)) <= 3 * PAGE_ROWS
    )
    assert (
        0
        < count_rows_read(spark, lambda: table.unknown(lookup_keys, 0))
        <= 3 * PAGE_ROWS
    )


@pytest.mark.parametrize("n_fixes", [20_000, 200_000])
def test_small_batch_position_lookup_reads_bounded_pages_regardless_of_gps_history_size(
    spark, n_fixes
):
    ts_expr = f"timestamp_seconds({START.timestamp():.0f} + id div 2) AS ts"
    history = spark.range(n_fixes).selectExpr(
        "id % 2 AS vehicle_id",
        "id AS fix_id",
        ts_expr,
        "id / 1e4 AS lat",
        "0D AS lon",
        "0D AS speed_kmh",
    )
    fixes = build_fix_index(history)
    readings = frame(spark, make_trip(calm_motion(30), start_s=5_000), TELEMETRY_SCHEMA)
    assert (
        column_values(with_position(readings, fixes), "lat", "ts")
        == [1.0001] * 20 + [1.0003] * 10
    )
    assert (
        0
        < count_rows_read(spark, lambda: with_position(readings, fixes))
        <= 3 * PAGE_ROWS
    )
