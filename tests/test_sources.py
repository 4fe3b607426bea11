"""Tests for table I/O, logs and the shared workspace."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql.conf import RuntimeConfig
from pyspark.sql.types import StructType

from roadpulse import workspace
from roadpulse.operators.cleaning import conform_to_schema
from roadpulse.sources import files
from roadpulse.sources.keyed_table import KeyedTable
from roadpulse.sources.logs import append_and_read_log
from roadpulse.sources.run_logs import (
    AUDIT_LOG_SCHEMA,
    RUN_LOG_SCHEMA,
    read_audit_log,
    read_run_logs,
    write_audit_log,
)
from roadpulse.sources.schemas import LONG, TELEMETRY_SCHEMA, make_schema
from roadpulse.sources.tables import write_and_reload
from tests.builders import INF, NAN, at, calm_motion, frame, make_trip
from tests.compare import assert_same_rows, column_values, collect_records

COUNTERS_SCHEMA = make_schema(key=LONG, value=LONG)


def make_counters_df(spark, values: dict[int, int]):
    return frame(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        COUNTERS_SCHEMA,
    )


def as_dict(df) -> dict[int, int]:
    rows = collect_records(df)
    assert len(rows) == len(set(column_values(rows, "key")))
    return {row["key"]: row["value"] for row in rows}


@pytest.mark.parametrize("suffix", ["csv", "json", "parquet"])
@pytest.mark.parametrize("remark", ["one line", "two\nlines"])
def test_table_round_trip_is_lossless(spark, tmp_path, suffix, remark):
    texts = [None, "", " padded ", 'a,"b"\\', remark, "naïve"]
    numbers = [None, NAN, INF, -INF, 0.1 + 0.2, 1e-300]
    rows = [
        {"id": i, "text": texts[i], "number": numbers[i], "ts": at(i / 7)}
        for i in range(6)
    ]
    df = frame(spark, rows, "id long, text string, number double, ts timestamp")
    assert_same_rows(
        write_and_reload(df, f"{tmp_path}/table.{suffix}"), rows, tolerance=0
    )


def test_log_keeps_first_row_per_key(spark, tmp_path):
    for values in ({}, {1: 1, 5: 1}, {}, {5: 2, 3: 2, 9: 2}):
        log_df = append_and_read_log(
            make_counters_df(spark, values), f"{tmp_path}/log", ["key"]
        )
    assert as_dict(log_df) == {1: 1, 3: 2, 5: 1, 9: 2}


def test_keyed_table_reads_pre_batch_state_even_on_retry(spark, tmp_path):
    def reopen_table() -> KeyedTable:
        table = KeyedTable(
            spark, str(tmp_path), ["key"], COUNTERS_SCHEMA, changes_per_snapshot=2
        )
        table.seed(make_counters_df(spark, {0: -1, 100: -1}))
        return table

    expected = {0: -1, 100: -1}
    for batch_id in (0, 1, 3, 4):
        for table in (reopen_table(), reopen_table()):
            assert as_dict(table.read(before=batch_id)) == expected
            table.upsert(
                make_counters_df(spark, {0: batch_id, batch_id + 1: batch_id}), batch_id
            )
        expected |= {0: batch_id, batch_id + 1: batch_id}

    keys_df = make_counters_df(spark, {0: 0, 3: 0, 100: 0})
    assert (
        as_dict(table.read()) == expected
        and len(list(tmp_path.glob("*-snapshot"))) == 3
    )
    assert (
        as_dict(table.known(keys_df, before=4)),
        as_dict(table.unknown(keys_df, before=4)),
    ) == ({0: 3, 100: -1}, {3: 0})


def test_keyed_table_expires_only_its_own_old_versions(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], COUNTERS_SCHEMA).seed(
        make_counters_df(spark, {-1: 0})
    )
    table = KeyedTable(
        spark, str(tmp_path), ["key"], COUNTERS_SCHEMA, changes_per_snapshot=2
    )
    for batch_id in range(8):
        table.upsert(make_counters_df(spark, {batch_id: 0}), batch_id)
    assert [int(path.name[:12]) for path in sorted(tmp_path.iterdir())] == [
        0,
        6,
        7,
        8,
        8,
    ]
    assert sorted(as_dict(table.read(before=7))) == list(range(-1, 7))


def test_keyed_table_ignores_interrupted_write(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["key"], COUNTERS_SCHEMA).upsert(
        make_counters_df(spark, {1: 1}), 0
    )
    (changes_dir,) = tmp_path.iterdir()
    changes_dir.with_name(changes_dir.name.replace("changes", "snapshot")).mkdir()
    assert as_dict(
        KeyedTable(spark, str(tmp_path), ["key"], COUNTERS_SCHEMA).read()
    ) == {1: 1}


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_run_logs_restore_dates_with_midnight_rollover(spark, tmp_path):
    times = [
        "23:59:59.950",
        "00:00:00.000",
        "00:00:00.000",
        "12:00:00.001",
        "11:00:00.000",
    ]
    lines = [f"{i},1,1,{i},{time},1,2,3,4,5,6" for i, time in enumerate(times, start=1)]
    header = ",".join(RUN_LOG_SCHEMA.names)
    write_lines(tmp_path / "log_date=2026-02-28" / "a.csv", header, *lines[:1:-1])
    write_lines(tmp_path / "log_date=2026-02-28" / "b.csv", header, *lines[:2])
    write_lines(tmp_path / "log_date=2026-03-09" / "empty.csv", header)
    timestamps = column_values(read_run_logs(spark, str(tmp_path)), "log_ts", "line_no")
    days = ["02-28", "03-01", "03-01", "03-01", "03-02"]
    assert timestamps == [
        datetime.fromisoformat(f"2026-{day}T{time}Z") for day, time in zip(days, times)
    ]


def test_audit_log_round_trip_preserves_timestamps(spark, tmp_path):
    readings = make_trip(calm_motion(3), start_s=43_199.95)
    log_df = conform_to_schema(
        frame(spark, readings, TELEMETRY_SCHEMA),
        StructType([*TELEMETRY_SCHEMA[:4], *AUDIT_LOG_SCHEMA]),
    )
    write_audit_log(log_df, str(tmp_path))
    rows = collect_records(read_audit_log(spark, str(tmp_path)), "log_ts")
    assert column_values(rows, "log_ts") == column_values(readings, "ts")
    assert {(row["gyro_y"], row["drive_mode"], row["severity"]) for row in rows} == {
        (-0.1, "NORMAL", None)
    }


def test_scratch_cleans_up_on_exit_and_owned_folder_rejects_existing_path(
    spark, tmp_path
):
    with workspace.scratch(spark, "trial") as stage:
        (staged_file,) = stage(spark.range(3, numPartitions=1)).inputFiles()
        assert files.exists(spark, staged_file)
    assert not files.exists(spark, staged_file)
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))


def test_workspace_uses_configured_checkpoint_dir(spark, monkeypatch, tmp_path):
    workspace.shared_folder(spark)
    # Patch the getter because this config can't be changed in a running session.
    monkeypatch.setattr(
        RuntimeConfig, "get", {"spark.checkpoint.dir": str(tmp_path)}.get
    )
    assert Path(workspace.unique_folder_path(spark, "step")).parent == tmp_path


def test_materialize_raises_on_cluster_without_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(RuntimeConfig, "get", {}.get)
    monkeypatch.setattr(SparkContext, "getCheckpointDir", lambda _: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.materialize(spark.range(1))
