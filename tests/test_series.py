"""Chunking a series balances partitions without changing results."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

from roadpulse.operators.asof import as_of_join
from roadpulse.operators.series import (
    Series,
    last_non_null,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from roadpulse.operators.skew import (
    CHUNK,
    CHUNK_ROWS_SETTING,
    SALT,
    chunk_hot_keys,
    lookup_join,
    salt_hot_keys,
)
from roadpulse.operators.thinning import downsample
from tests import brute_force
from tests.builders import at, frame
from tests.compare import assert_same_rows, column_values

SCHEMA = "key string, tick long, id long, value long"
parametrize_chunk_sizes = pytest.mark.parametrize("chunk_rows", [2, 45, 100_000])


def unchunked_window(*segment_cols: str) -> WindowSpec:
    return Window.partitionBy("key", *segment_cols).orderBy("tick", "id")


def make_skewed_series(n_rows: int = 600) -> list[dict]:
    """Generate rows with a hot key, a null key and many small keys, where ticks are often tied or null."""
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"small {i % 40}"]),
            "tick": rng.choice([None, 7, 7, rng.randrange(100)]),
            "id": i,
            "value": rng.randrange(-9, 10) if rng.random() < 0.1 else None,
        }
        for i in range(n_rows)
    ]


@parametrize_chunk_sizes
def test_window_frames_span_chunks_and_ignore_duplicates(spark, configure, chunk_rows):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    rows = make_skewed_series()
    series = Series.of(
        frame(spark, rows + rows[::5], SCHEMA), ["key"], ["tick", "id"], lookback=9
    ).distinct()
    result = series.with_columns(
        total=F.sum("id").over(series.trailing(10)),
        before=F.lag("id").over(series.window),
    )
    expected_df = frame(spark, rows, SCHEMA).withColumns(
        {
            "total": F.sum("id").over(unchunked_window().rowsBetween(-9, 0)),
            "before": F.lag("id").over(unchunked_window()),
        }
    )
    assert series.is_cut == (chunk_rows < 1000)
    assert_same_rows(result.rows, expected_df)


@parametrize_chunk_sizes
def test_running_aggregates_carry_across_chunks(spark, configure, chunk_rows):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    df = frame(spark, make_skewed_series(), SCHEMA)
    value = F.col("value")
    series = Series.of(df, ["key"], ["tick", "id"])
    depth = F.col("depth")
    result = (
        series.accumulate(
            total=running_sum(value),
            top=running_max(value),
            low=running_min(value),
            last=last_non_null(value),
        )
        .accumulate(part=running_count(value > 5))
        .accumulate(within="part", part_total=running_sum(F.col("id")))
        .with_columns(depth=F.row_number().over(series.window))
        .with_columns(
            blanks=depth
            - F.max(F.when(value.isNull(), 0).otherwise(depth)).over(series.window)
        )
        .complete_runs("blanks", value.isNull())
    )
    expected_df = df.withColumns(
        {
            "total": F.sum(value).over(unchunked_window()),
            "top": F.max(value).over(unchunked_window()),
            "last": F.last(value, True).over(unchunked_window()),
            "low": F.min(value).over(unchunked_window()),
            "part": F.count_if(value > 5).over(unchunked_window()),
            "filled": F.count(value).over(unchunked_window()),
        }
    ).withColumns(
        {
            "part_total": F.sum("id").over(unchunked_window("part")),
            "blanks": F.count_if(value.isNull()).over(unchunked_window("filled")),
        }
    )
    assert_same_rows(result.rows.drop("depth"), expected_df.drop("filled"))


def test_row_numbers_are_global_without_partition_keys(spark, configure):
    configure(CHUNK_ROWS_SETTING, 50)
    numbered = Series.of(spark.range(500).repartition(3), [], ["id"]).numbered("place")
    assert numbered.is_cut
    assert column_values(numbered.rows, "place", "id") == list(range(1, 501))


def test_hot_key_with_tied_ticks_is_chunked_evenly(spark, configure):
    configure(CHUNK_ROWS_SETTING, 1000)
    df = spark.range(90_000).select(
        "id",
        F.when(F.col("id") % 3 > 0, F.col("id") % 999).alias("key"),
        F.lit(0).alias("tick"),
    )
    chunk_sizes = (
        chunk_hot_keys(df, ["key"], ["tick", "id"]).rows.groupBy("key", CHUNK).count()
    )
    assert max(column_values(chunk_sizes, "count")) < 2000
    assert chunk_sizes.where(
        F.col("key").isNotNull() & F.col(CHUNK).isNotNull()
    ).isEmpty()


def test_query_planning_scales_to_thousands_of_chunks(spark, configure):
    configure(CHUNK_ROWS_SETTING, 3)
    series = Series.of(
        spark.range(30_000).withColumn("key", F.col("id") % 2),
        ["key"],
        ["id"],
        lookback=1,
    )
    steps_df = series.with_columns(
        step=F.col("id") - F.lag("id").over(series.window)
    ).rows
    assert Counter(column_values(steps_df, "step")) == {2: 29_998, None: 2}


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark, configure):
    configure(CHUNK_ROWS_SETTING, 50)
    rows = make_skewed_series()
    df = frame(spark, rows + [rows[0]] * 300, SCHEMA)
    assert chunk_hot_keys(df, ["key"], ["tick", "id"]).has_heavy_ties
    assert_same_rows(
        Series.of(df, ["key"], ["tick", "id"], lookback=3).distinct().rows, rows
    )


def test_salting_splits_only_hot_keys_and_preserves_join_result(spark):
    large_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100 + 1)
    )
    small_df = spark.range(50).select(
        F.col("id").alias("key"), (-F.col("id")).alias("tag")
    )
    salted_df, replicated_df, join_keys = salt_hot_keys(
        large_df, small_df, ["key"], rows_per_salt=100
    )
    assert max(column_values(salted_df.groupBy(*join_keys).count(), "count")) < 150
    assert replicated_df.count() == 49 + 10
    assert_same_rows(
        salted_df.join(replicated_df, join_keys).drop(SALT),
        large_df.join(small_df, "key"),
    )


def test_default_chunking_splits_only_skewed_keys_into_small_chunks(spark):
    df = spark.range(3_000_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 10)
    )
    chunk_sizes = (
        chunk_hot_keys(df, ["key"], ["id"])
        .rows.dropna(subset=CHUNK)
        .groupBy("key", CHUNK)
        .count()
        .toArrow()
    )
    assert set(column_values(chunk_sizes, "key")) == {None}
    assert max(column_values(chunk_sizes, "count")) < 200_000


def test_lookup_join_spreads_hot_key_across_partitions(spark, configure):
    configure(CHUNK_ROWS_SETTING, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    )
    lookup_df = spark.range(0, 8000, 8).select(
        F.col("id").alias("key"), (-F.col("id")).alias("tag")
    )
    joined_df = lookup_join(skewed_df, [lookup_df], ["key"], "id")
    assert (
        max(
            Counter(
                column_values(
                    joined_df.withColumn("task", F.spark_partition_id()), "task"
                )
            ).values()
        )
        < 3500
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


@parametrize_chunk_sizes
@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_finds_latest_update(spark, configure, chunk_rows, inclusive):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    rng = random.Random(5)
    events = [
        {"key": rng.randrange(4), "time": rng.randrange(60), "id": i}
        for i in range(200)
    ]
    updates = [
        {"key": rng.randrange(3), "time": rng.randrange(10, 60), "id": i}
        for i in range(40)
    ]

    def get_latest_update(event: dict) -> dict | None:
        earlier = [
            u
            for u in updates
            if u["key"] == event["key"] and u["time"] < event["time"] + inclusive
        ]
        return max(
            ({"time": u["time"], "id": u["id"]} for u in earlier),
            key=lambda u: tuple(u.values()),
            default=None,
        )

    input_dfs = [
        frame(spark, rows + rows[:9], "key long, time long, id long")
        for rows in (events, updates)
    ]
    joined_df = as_of_join(
        *input_dfs, ["key"], ("time", "id"), ("time", "id"), "update", inclusive
    )
    assert_same_rows(
        joined_df, [{**event, "update": get_latest_update(event)} for event in events]
    )


@parametrize_chunk_sizes
def test_downsample_measures_interval_from_last_sampled_row(
    spark, configure, chunk_rows
):
    configure(CHUNK_ROWS_SETTING, chunk_rows)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng, rows, expected = random.Random(8), [], []
    for key, intervals_s in enumerate([[0.05], [0, 0.3, 0.7, 1.999999, 2, 9], [0]]):
        elapsed_s = 0.0
        for _ in range(200):
            elapsed_s += rng.choice(intervals_s)
            rows.append({"key": key, "ts": at(elapsed_s), "id": len(rows)})
    for sorted_rows in brute_force.group_series(rows, ("key",), ("ts", "id")):
        sampled = sorted_rows[:1]
        for row in sorted_rows:
            if (row["ts"] - sampled[-1]["ts"]).total_seconds() >= 2:
                sampled.append(row)
        expected += [
            {"id": row["id"], "number": number}
            for number, row in enumerate(sampled, start=1)
        ]
    series = Series.of(
        frame(spark, rows, "key long, ts timestamp, id long"), ["key"], ["ts", "id"]
    )
    assert_same_rows(downsample(series, 2, ["id"], "number"), expected)
