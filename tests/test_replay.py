"""Tests for splitting an archive into replay batches."""

import pytest

from roadpulse.streaming.replay import Replay
from tests.compare import column_values
from tests.costs import count_shuffled_rows


@pytest.fixture
def stuck_clock(spark):
    """Return an unsorted archive whose rows all have the same arrival timestamp."""
    ids = spark.range(2_000, numPartitions=2)
    return ids.selectExpr(
        "id * 7919 % 2000 AS reading_id", "timestamp_seconds(5) AS received_at"
    )


def test_staging_few_batches_does_not_shuffle_archive(spark, stuck_clock):
    # The row count shuffles one row per partition.
    assert (
        count_shuffled_rows(
            spark, lambda: Replay.in_arrival_order(stuck_clock, min_deliveries=4)
        )
        == 2
    )


@pytest.mark.parametrize("n_deliveries", [4, 20])
def test_batches_are_balanced_and_ordered_with_identical_timestamps(
    spark, stuck_clock, n_deliveries
):
    replay = Replay.in_arrival_order(stuck_clock, n_deliveries)
    assert len(replay.waiting) == n_deliveries
    batch_ids = column_values(
        spark.read.parquet(replay.staging), "parcel", "reading_id"
    )
    assert batch_ids == [index * n_deliveries // 2_000 for index in range(2_000)]
