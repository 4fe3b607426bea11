"""Streaming results are unaffected by micro-batch boundaries, duplicates, restarts and failures."""

import os
from dataclasses import replace
from itertools import accumulate, batched
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from roadpulse.operators.detector import ARRIVAL_ORDER, TRIP_KEYS
from roadpulse.operators.skew import CHUNK_ROWS_SETTING
from roadpulse.plans import live, live_sql
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    GPS_FIXES_SCHEMA,
    TELEMETRY_SCHEMA,
)
from roadpulse.sources.tables import load
from roadpulse.streaming import (
    archive,
    chunked,
    detection,
    devices,
    fleet,
    sessions,
    signals,
    traffic,
)
from roadpulse.streaming.feed import HOT_KEY_ROWS_SETTING, Feed
from roadpulse.streaming.replay import Replay
from roadpulse.streaming.routing import carryover_folder, out_of_order_log_path
from tests import brute_force
from tests.builders import (
    NAN,
    to_arrow_table,
    at,
    calm_motion,
    make_noisy_telemetry,
    frame,
    impact_motion,
    loc,
    make_trip,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    assert_valid_predictions,
    column_values,
    collect_records,
    run_sql,
)
from tests.failures import run_with_failure_and_restart

pytestmark = pytest.mark.slow
parametrize_hot_key_threshold = pytest.mark.parametrize(
    "busy_rows", [100_000, 250], ids=["ordinary", "busy"]
)


def write_feed(folder: Path, *batches: list[dict], schema=TELEMETRY_SCHEMA) -> Feed:
    """Append one Parquet file per batch to a folder and return a feed that reads one file per micro-batch."""
    folder.mkdir(exist_ok=True)
    for file_index, rows in enumerate(batches, start=len(list(folder.iterdir()))):
        pq.write_table(to_arrow_table(rows, schema), folder / f"{file_index}.parquet")
        os.utime(folder / f"{file_index}.parquet", (at(file_index).timestamp(),) * 2)
    return Feed(str(folder), max_bytes_per_batch=1)


def split_into_batches(readings: list[dict], batch_size: int) -> list[list[dict]]:
    (sorted_readings,) = brute_force.group_series(readings, (), ARRIVAL_ORDER)
    return [list(batch) for batch in batched(sorted_readings, batch_size)]


def read_state_store_vehicles(spark, checkpoint: Path) -> list[int]:
    return sorted(
        column_values(
            spark.read.format("statestore").load(str(checkpoint)).select("key.*"),
            "vehicle_id",
        )
    )


def read_carryover_vehicles(spark, checkpoint: Path) -> set[int]:
    """Return the IDs of hot-key vehicles with readings carried over by the last committed micro-batch."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint / "commits").glob("[0-9]*")
    )
    folder = Path(carryover_folder(str(checkpoint), last_batch_id), "readings")
    return (
        set(column_values(spark.read.parquet(str(folder)), "vehicle_id"))
        if folder.exists()
        else set()
    )


def test_replay_delivers_in_arrival_order(spark):
    replay = Replay.in_arrival_order(
        frame(spark, make_noisy_telemetry(seed=3), TELEMETRY_SCHEMA), min_deliveries=4
    )
    (sorted_readings,) = split_into_batches(make_noisy_telemetry(seed=3), 10_000)
    reader = spark.read.option("recursiveFileLookup", True)
    cumulative_ids = [
        column_values(reader.parquet(replay.path), "reading_id", *ARRIVAL_ORDER)
        for _ in replay.deliveries()
    ]
    assert len({len(ids) for ids in cumulative_ids}) == 4 and len(
        cumulative_ids[-1]
    ) == len(sorted_readings)
    assert all(
        ids == column_values(sorted_readings[: len(ids)], "reading_id")
        for ids in cumulative_ids
    )


@parametrize_hot_key_threshold
def test_streaming_detector_matches_brute_force_on_accepted_readings(
    spark, configure, tmp_path, busy_rows
):
    configure(HOT_KEY_ROWS_SETTING, busy_rows)
    abnormal_trip = make_trip(calm_motion(2) + [(1, 4)] * 260, vehicle_id=8, start_s=24)
    readings = make_noisy_telemetry(seed=4) + abnormal_trip
    expected = []
    for trip in brute_force.group_series(
        brute_force.filter_usable_readings(readings), TRIP_KEYS, ARRIVAL_ORDER
    ):
        accepted = [
            row
            for row, max_ts in zip(trip, accumulate(column_values(trip, "ts"), max))
            if row["ts"] == max_ts
        ]
        late_fields = {
            "abnormal_run": None,
            "impact_duration": None,
            "confidence": None,
            "crash_status": "LATE",
        }
        expected += brute_force.detect(accepted)
        late = [row for row in trip if row not in accepted]
        expected += [
            {name: row[name] for name in ("reading_id", *TRIP_KEYS, "ts")} | late_fields
            for row in late
        ]
    assert len(set(column_values(expected, "crash_status"))) == 4

    first, second, *rest = split_into_batches(readings, 340)
    for batches in ([first[:11], first[11:14], first[14:], second], [second, *rest]):
        feed = replace(
            write_feed(tmp_path / "feed", *batches),
            like=frame(spark, readings, TELEMETRY_SCHEMA),
        )
        detections_df = detection.run_crash_detection(spark, feed, str(tmp_path))
    assert_same_rows(detections_df, expected)
    assert (
        8 in read_state_store_vehicles(spark, tmp_path / "_checkpoints" / "detections")
    ) == (len(abnormal_trip) <= busy_rows)


@pytest.mark.parametrize("busy_rows", [100_000, 10], ids=["ordinary", "busy"])
def test_event_time_ties_are_broken_by_id_regardless_of_arrival_order(
    spark, configure, tmp_path, busy_rows
):
    configure(HOT_KEY_ROWS_SETTING, busy_rows)
    readings = make_trip(
        calm_motion(20) + impact_motion(2) + calm_motion(2) + impact_motion(6)
    )
    for start in (20, 25):
        tied = readings[start : start + 4]
        for row, reading_id in zip(tied, column_values(tied, "reading_id")[::-1]):
            row |= {"ts": tied[0]["ts"], "reading_id": reading_id}
    feed = write_feed(tmp_path / "feed", readings[:22], readings[22:23], readings[23:])
    feed = replace(feed, like=frame(spark, readings, TELEMETRY_SCHEMA))
    detections_df = detection.run_crash_detection(spark, feed, str(tmp_path))
    assert_same_rows(
        detections_df, brute_force.detect(collect_records(readings, "ts", "reading_id"))
    )


def test_hot_trip_absent_from_batch_is_carried_over_without_reprocessing(
    spark, configure, tmp_path
):
    configure(HOT_KEY_ROWS_SETTING, 10)
    hot_trip = make_trip(calm_motion(20) + impact_motion(6))
    normal_trip = make_trip(calm_motion(3), vehicle_id=2)
    feed = write_feed(tmp_path / "feed", hot_trip[:22], normal_trip, hot_trip[22:])
    feed = replace(feed, like=frame(spark, hot_trip + normal_trip, TELEMETRY_SCHEMA))
    with patch.object(chunked, "verdicts", wraps=chunked.verdicts) as detector_spy:
        detections_df = detection.run_crash_detection(spark, feed, str(tmp_path))
    assert_same_rows(
        detections_df, brute_force.detect(hot_trip) + brute_force.detect(normal_trip)
    )
    assert detector_spy.call_count == 2


def test_idle_trip_state_is_evicted_after_timeout(spark, tmp_path):
    active_trip = make_trip(
        calm_motion(20) + impact_motion(5), vehicle_id=2, start_s=100
    )
    feed = write_feed(
        tmp_path / "feed",
        make_trip(calm_motion(30)),
        active_trip[:22],
        active_trip[22:],
    )
    detections_df = detection.run_crash_detection(
        spark, feed, str(tmp_path), forget_after_s=60
    )
    assert column_values(detections_df, "crash_status", "ts")[-1] == "CRASH_DETECTED"
    assert read_state_store_vehicles(
        spark, tmp_path / "_checkpoints" / "detections"
    ) == [2]


@pytest.mark.parametrize("busy_rows", [100_000, 10], ids=["ordinary", "busy"])
def test_idle_timeout_resets_trip_state_for_normal_and_hot_keys(
    spark, configure, tmp_path, busy_rows
):
    configure(HOT_KEY_ROWS_SETTING, busy_rows)
    readings = make_trip(calm_motion(1), vehicle_id=9, start_s=500)
    for vehicle_id, (start_s, gap_s) in enumerate([(0, 60), (0, 61), (100, 61)]):
        trip = make_trip(
            calm_motion(22) + impact_motion(5), vehicle_id, start_s=start_s
        )
        readings += trip[:22] + [
            row | {"received_at": at(start_s + 1.3 + gap_s)} for row in trip[22:]
        ]
    (sorted_readings,) = split_into_batches(readings, 1_000)
    feed = replace(
        write_feed(tmp_path / "feed", sorted_readings[:44], sorted_readings[44:]),
        like=frame(spark, readings, TELEMETRY_SCHEMA),
    )
    detections = collect_records(
        detection.run_crash_detection(spark, feed, str(tmp_path), forget_after_s=60)
    )
    assert [
        row["vehicle_id"]
        for row in detections
        if row["crash_status"] == "CRASH_DETECTED"
    ] == [0]
    assert len(detections) == len(readings) and not read_carryover_vehicles(
        spark, tmp_path / "_checkpoints" / "detections"
    )


@pytest.mark.parametrize(
    ("busy_rows", "forget_after_s"), [(100_000, None), (100_000, 60), (10, None)]
)
def test_rows_from_out_of_order_files_are_marked_late_and_logged(
    spark, configure, tmp_path, busy_rows, forget_after_s
):
    configure(HOT_KEY_ROWS_SETTING, busy_rows)
    readings = make_trip(calm_motion(40))
    later_trips = [
        make_trip(calm_motion(1), vehicle_id, start_s=900) for vehicle_id in (8, 9)
    ]
    feed = write_feed(
        tmp_path / "feed",
        readings[20:],
        *later_trips[: 2 * bool(forget_after_s)],
        readings[:25],
    )
    feed = replace(feed, like=frame(spark, readings, TELEMETRY_SCHEMA))
    detections_df = detection.run_crash_detection(
        spark, feed, str(tmp_path), forget_after_s=forget_after_s
    )
    assert (
        column_values(detections_df.where("vehicle_id = 1"), "crash_status", "ts")
        == ["LATE"] * 20 + ["NO_CRASH"] * 20
    )
    assert (
        spark.read.parquet(out_of_order_log_path(str(tmp_path), "detections")).count()
        == 25
    )


@parametrize_hot_key_threshold
def test_sessionization_reorders_readings_evicts_state_and_recovers_from_failure(
    spark, configure, tmp_path, busy_rows
):
    configure(HOT_KEY_ROWS_SETTING, busy_rows)
    readings = make_noisy_telemetry(seed=5) + make_trip(
        calm_motion(3), vehicle_id=9, start_s=1000
    )
    feed = replace(
        write_feed(tmp_path / "feed", *split_into_batches(readings, 230)),
        like=frame(spark, readings, TELEMETRY_SCHEMA),
    )
    sessions_df = run_with_failure_and_restart(
        lambda: sessions.run_session_detection(spark, feed, str(tmp_path))
    )
    assert_same_rows(
        sessions_df,
        run_sql(
            str(tmp_path),
            live_sql.LIVE_SESSIONS,
            telemetry=to_arrow_table(readings, TELEMETRY_SCHEMA),
        ),
    )
    assert read_state_store_vehicles(spark, tmp_path / "_checkpoints" / "sessions") == [
        9
    ]
    assert not read_carryover_vehicles(spark, tmp_path / "_checkpoints" / "sessions")
    n_usable = len(brute_force.filter_usable_readings(readings))
    n_distinct = len(set(column_values(readings, "reading_id")))
    expected_dropped = {
        "UNUSABLE": n_distinct - n_usable,
        "UNTIMELY": n_usable - sum(column_values(sessions_df, "n_readings")),
    }
    assert sessions.count_dropped(spark, str(tmp_path)) == expected_dropped


def test_session_closed_within_one_micro_batch_skips_state_store(spark, tmp_path):
    feed = write_feed(
        tmp_path / "feed",
        make_trip(calm_motion(20) + impact_motion(6))
        + make_trip(calm_motion(3), vehicle_id=9, start_s=100),
    )
    assert column_values(
        sessions.run_session_detection(spark, feed, str(tmp_path)),
        "n_readings",
        "vehicle_id",
    ) == [26, 3]
    state_df = (
        spark.read.format("statestore")
        .option("batchId", 0)
        .load(str(tmp_path / "_checkpoints" / "sessions"))
    )
    assert column_values(state_df.select("key.*"), "vehicle_id") == [9]


def test_behaviour_scoring_uses_trailing_window_in_arrival_order(
    spark, data_dir, shared_models
):
    readings = brute_force.filter_usable_readings(
        collect_records(load(spark, data_dir, "telemetry"))
    )
    scored_by_id = {
        row["reading_id"]: row
        for row in collect_records(live.behaviour_scoring_stream(spark, data_dir))
    }
    trips = brute_force.group_series(readings, TRIP_KEYS, ARRIVAL_ORDER)
    windows = [trip[i : i + 20] for trip in trips for i in range(len(trip) - 19)]
    assert scored_by_id.keys() == {window[-1]["reading_id"] for window in windows}
    for window in windows[::50]:
        row, expected = scored_by_id[
            window[-1]["reading_id"]
        ], brute_force.window_statistics(window, window[0])
        assert (row["acc_mag_mean"], row["jerk_std"]) == pytest.approx(
            (expected["acc_mag_mean"], expected["jerk_std"])
        )

    rows = [window[-1] | scored_by_id[window[-1]["reading_id"]] for window in windows]
    alert_levels = {"SLOW": "INFO", "NORMAL": "NORMAL", "AGGRESSIVE": "WARNING"}
    assert_valid_predictions(rows)
    assert {(row["predicted"], row["alert_level"]) for row in rows} == set(
        alert_levels.items()
    )
    assert (
        brute_force.mean_recall(
            [row for row in rows if row["drive_mode"] in alert_levels], "drive_mode"
        )
        >= 0.5
    )


def test_behaviour_scoring_is_unchanged_by_hot_key_chunking(
    spark, configure, rough_dir, shared_models
):
    expected_df = live.behaviour_scoring_stream(spark, rough_dir)
    configure(HOT_KEY_ROWS_SETTING, 5000)
    configure(CHUNK_ROWS_SETTING, 1000)
    assert_same_rows(live.behaviour_scoring_stream(spark, rough_dir), expected_df)


def test_device_crash_alerts_match_sql_with_hot_keys(spark, configure, rough_dir):
    configure(HOT_KEY_ROWS_SETTING, 100)
    assert_same_rows(
        live.device_crash_stream(spark, rough_dir),
        run_sql(rough_dir, live_sql.DEVICE_CRASH_ALERTS),
    )


def test_archive_deduplicates_readings_regardless_of_batch_order(spark, tmp_path):
    day1_trip = make_trip(calm_motion(5) + [(NAN, 0)])
    day2_trip = make_trip(calm_motion(4), trip_id=2, start_s=86_400)
    late = [{**day1_trip.pop(2), "received_at": at(90_000)}]
    for batches in ([day2_trip + late * 2], [day1_trip, day2_trip + late, day1_trip]):
        archive_df = archive.run_archive_merge(
            spark, write_feed(tmp_path / "feed", *batches), str(tmp_path)
        )
    assert_same_rows(
        archive_df,
        [
            {**row, "event_date": row["ts"].date()}
            for row in day1_trip[:-1] + late + day2_trip
        ],
    )
    assert column_values(
        spark.read.parquet(str(tmp_path / "quarantine")), "reading_id"
    ) == [day1_trip[-1]["reading_id"]]


def test_traffic_alerts_evict_join_state_while_no_critical_accidents_arrive(
    spark, tmp_path
):
    def make_timestamps(minute: int) -> dict:
        return dict.fromkeys(("ts", "received_at"), at(60 * minute))

    fixes = [
        {"fix_id": minute, "vehicle_id": 1, **loc(1, 1), **make_timestamps(minute)}
        for minute in range(1_201)
    ]
    accidents = [
        {"accident_id": minute, "loc": loc(1, 1), **make_timestamps(minute)}
        for minute in range(0, 1_201, 100)
    ]
    accidents[0]["severity"] = "CRITICAL"
    feeds = Replay.together(
        [
            frame(spark, accidents, ACCIDENTS_SCHEMA),
            frame(spark, fixes, GPS_FIXES_SCHEMA),
        ],
        min_deliveries=4,
    )
    alerts_df = traffic.run_traffic_alerts(
        spark, *feeds, write_tables(tmp_path / "tables"), str(tmp_path)
    )
    assert column_values(alerts_df, "n_fixes") == [31]
    checkpoint = str(tmp_path / "_checkpoints" / "alerts")
    for batch_id in (3, 7):
        state_df = (
            spark.read.format("statestore")
            .options(joinSide="right", batchId=batch_id)
            .load(checkpoint)
        )
        assert state_df.count() <= 125


def test_corridor_stays_green_across_adjacent_emergencies_until_any_later_report(
    spark, tmp_path
):
    def make_report(
        received_s: int,
        cleared_s: int,
        severity: str = "CRITICAL",
        corridor_id: int = 1,
    ) -> dict:
        timestamps = {
            "ts": at(-1),
            "received_at": at(received_s),
            "cleared_at": at(cleared_s),
        }
        return {
            "accident_id": received_s,
            "severity": severity,
            "corridor_id": corridor_id,
            **timestamps,
        }

    signal_rows = [
        {"signal_id": i, "corridor_id": i, "signal_state": "YELLOW", "cycle_index": 1}
        for i in (1, 2, 3)
    ]
    batches = [
        [make_report(0, 100)],
        [make_report(100, 200), make_report(150, 150, corridor_id=3)],
        [make_report(201, 0, "MINOR", 3)],
    ]
    feed = write_feed(
        tmp_path / "feed",
        *batches,
        [*batches[1], make_report(300, 400, corridor_id=2)],
        schema=ACCIDENTS_SCHEMA,
    )
    data_dir = write_tables(tmp_path / "tables", traffic_signals=signal_rows)
    log_df = signals.run_signal_switching(spark, feed, data_dir, str(tmp_path))
    switches = [
        (row["accident_id"], row["switched_at"], row["signal_state"])
        for row in collect_records(log_df, "switched_at")
    ]
    assert switches == [
        (0, at(0), "GREEN"),
        (0, at(200), "RED"),
        (300, at(300), "GREEN"),
    ]
    signals_df = signals.signal_table(spark, str(tmp_path)).read().orderBy("signal_id")
    expected = [
        ("NORMAL", "RED", 0),
        ("EMERGENCY", "GREEN", 1),
        ("NORMAL", "YELLOW", 1),
    ]
    assert (
        signals_df.select("corridor_mode", "signal_state", "cycle_index").collect()
        == expected
    )


# Maps each job to (streaming source tables, whether it also reads static tables, reference SQL for its final result).
RESUMABLE_JOBS = {
    devices.run_message_ingest: (["device_messages"], False, live_sql.MESSAGE_OUTCOMES),
    devices.run_device_crash_alerts: (
        ["device_messages"],
        False,
        live_sql.DEVICE_CRASH_ALERTS,
    ),
    fleet.run_location_upsert: (["gps_fixes"], True, live_sql.UPDATED_REGISTER),
    fleet.run_fleet_dispatch: (["accidents"], True, live_sql.DISPATCHED_FLEET),
    signals.run_signal_switching: (["accidents"], True, live_sql.SIGNAL_SWITCHES),
    traffic.run_repeat_broadcasts: (["accidents"], True, live_sql.REPEAT_BROADCASTS),
    traffic.run_traffic_alerts: (
        ["accidents", "gps_fixes"],
        True,
        live_sql.TRAFFIC_ALERTS,
    ),
}


@pytest.mark.parametrize("job", RESUMABLE_JOBS, ids=lambda job: job.__name__)
def test_batch_retry_is_idempotent(spark, data_dir, tmp_path, job):
    source_tables, reads_static_tables, sql = RESUMABLE_JOBS[job]
    feeds = [
        Replay.in_arrival_order(load(spark, data_dir, name), min_deliveries=3)
        for name in source_tables
    ]
    job_args = [*feeds, data_dir] if reads_static_tables else feeds
    result_df = run_with_failure_and_restart(
        lambda: job(spark, *job_args, str(tmp_path))
    )
    expected = run_sql(data_dir, sql)
    assert_same_rows(result_df.select(*expected.column_names), expected, tolerance=1e-6)
