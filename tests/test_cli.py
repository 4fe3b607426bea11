"""Tests for the command-line interface."""

import json

import pytest

from roadpulse import cli
from tests.builders import calm_motion, impact_motion, make_trip, write_tables
from tests.compare import column_values


@pytest.mark.parametrize("command", [*cli.JOBS, "query"])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"roadpulse {command}" in capsys.readouterr().out


def test_query_command_writes_to_output_path(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, telemetry=make_trip(calm_motion(20) + impact_motion(6))
    )
    assert (
        cli.main(
            ["query", "trip_summary", data_dir, "--output", f"{tmp_path}/trips.json"]
        )
        == 0
    )
    assert column_values(spark.read.json(f"{tmp_path}/trips.json"), "n_detected") == [2]


def test_stream_detection_replays_archive_with_custom_thresholds(spark, tmp_path):
    write_tables(
        tmp_path, telemetry=make_trip(calm_motion(20) + impact_motion(6))[::-1]
    )
    paths = [f"{tmp_path}/telemetry.parquet", f"{tmp_path}/out"]
    assert cli.main(["stream-detection", *paths, "--replay", "--min-run", "3"]) == 0
    assert (
        column_values(
            spark.read.parquet(f"{tmp_path}/out/detections"), "crash_status"
        ).count("CRASH_DETECTED")
        == 4
    )


def test_evaluate_prints_report_and_exits_nonzero_on_failure(spark, tmp_path, capsys):
    assert cli.main(["evaluate", *[f"{tmp_path}/absent"] * 4, str(tmp_path)]) == 1
    assert json.loads(capsys.readouterr().out)["failures"].keys() == {
        "behaviour",
        "severity",
    }
