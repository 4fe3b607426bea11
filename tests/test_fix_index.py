"""Tests for the GPS fix index that streaming jobs use for history lookups."""

from roadpulse.operators.tracks import build_fix_index
from tests.costs import count_shuffled_rows


def test_indexing_shuffles_each_fix_once(spark):
    stationary_exprs = "1D AS lat", "2D AS lon", "0D AS speed_kmh"
    history = spark.range(3_000).selectExpr(
        "id % 30 AS vehicle_id",
        "id AS fix_id",
        "timestamp_seconds(id) AS ts",
        *stationary_exprs,
    )
    assert count_shuffled_rows(spark, lambda: build_fix_index(history)) == 3_000
    spans = build_fix_index(history).selectExpr(
        "unix_seconds(next_ts) - unix_seconds(ts) AS span_s"
    )
    assert dict(spans.groupBy("span_s").count().collect()) == {30: 2_970, None: 30}
