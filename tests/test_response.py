"""The chain from a detected crash to dispatch, alerts and logs, in batch and live."""

import csv
import re
from pathlib import Path
from unittest.mock import patch

import pytest

from roadpulse.jobs import accident_logs, crash_response
from roadpulse.jobs.crash_response import (
    log_crash_decisions,
    read_crashes,
    respond_to_crashes,
)
from roadpulse.models.classifier import Classifier, ModelNotFoundError
from roadpulse.models.forest import ForestSettings
from roadpulse.models.severity import SEVERITY
from roadpulse.operators.cases import LIVE_FEATURES
from roadpulse.plans import detection_sql, learning, live, tracks_sql
from roadpulse.sources.run_logs import AUDIT_LOG_SCHEMA
from roadpulse.sources.tables import load
from roadpulse.streaming import response
from roadpulse.streaming.feed import HOT_KEY_ROWS_SETTING
from roadpulse.streaming.replay import Replay
from tests import brute_force
from tests.builders import (
    at,
    calm_motion,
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

LIVE_CRASHES = f"""
SELECT c.*, lat, lon
FROM ({detection_sql.FIRST_LIVE_DETECTIONS}) c JOIN ({tracks_sql.READING_POSITIONS}) USING (reading_id)"""


@pytest.fixture(scope="module")
def crush_model_path(spark, tmp_path_factory):
    """A made-up severity model that goes by the length of the damage alone, so that all classes occur."""
    path = str(tmp_path_factory.mktemp("crush-model"))
    grades = {cm: SEVERITY.classes[(cm > 200) + (cm > 260)] for cm in range(100, 500)}
    rows = [
        {"row_id": cm, "dvl": float(cm), "severity": grade}
        for cm, grade in grades.items()
    ]
    table = frame(spark, rows, "row_id long, dvl double, severity string")
    Classifier.train(
        table, SEVERITY, ["dvl"], ForestSettings(trees=3, max_depth=3), path
    )
    return path


def assert_expected_response(
    outcomes: list[dict], data_dir: str, crashes_sql: str, turn: str
) -> None:
    """The crashes are those of the SQL, and all else follows from their predicted severity."""
    found = ("vehicle_id", "trip_id", "reading_id", "ts", "confidence", "lat", "lon")
    crashes = collect_records(run_sql(data_dir, crashes_sql), "reading_id")
    assert_same_rows(
        *[
            [{name: row[name] for name in found} for row in rows]
            for rows in (outcomes, crashes)
        ]
    )

    graded = [
        crash | outcome
        for crash, outcome in zip(crashes, collect_records(outcomes, "reading_id"))
    ]
    tables = [
        collect_records(run_sql(data_dir, f"FROM {name}"))
        for name in ("ambulances", "vehicles", "traffic_signals")
    ]
    expected = brute_force.compute_crash_responses(graded, turn, *tables)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in outcomes],
        expected,
        tolerance=1e-6,
    )
    assert all(1 / 3 <= row["severity_confidence"] <= 1 for row in outcomes)


def read_audit_lines(folder: Path) -> list[dict]:
    return [
        line
        for file in folder.rglob("part-*.csv")
        for line in csv.DictReader(file.read_text().splitlines())
    ]


def test_the_batch_job_responds_logs_and_adds_nothing_when_rerun(
    spark, rough_dir, crush_model_path, tmp_path
):
    def stored(name: str) -> list[dict]:
        return collect_records(spark.read.parquet(str(tmp_path / name)))

    first, again = (
        respond_to_crashes(spark, rough_dir, crush_model_path, str(tmp_path))
        for _ in range(2)
    )
    outcomes = collect_records(read_crashes(spark, str(tmp_path)))
    assert_expected_response(
        outcomes, rough_dir, detection_sql.FIRST_CRASHES, turn="ts"
    )
    assert first == again and 5 < first.dispatches < first.crashes
    assert [
        len(stored(name)) for name in ("decisions", "dispatches", "alerts")
    ] == list(vars(first).values())

    sent = [row for row in outcomes if row["ambulance_id"] is not None]
    marked = {
        (row["ambulance_id"], row["assigned_accident"])
        for row in stored("fleet")
        if row["dispatched_at"]
    }
    assert marked == {(row["ambulance_id"], row["reading_id"]) for row in sent}
    opened = [row for row in stored("signals") if row["corridor_mode"] == "EMERGENCY"]
    assert set(column_values(opened, "corridor_id")) == set(
        column_values(sent, "corridor_id")
    )
    assert set(column_values(opened, "signal_state")) == {"GREEN"}
    assert (
        sum(row["action"] is not None and row["crashed"] for row in stored("trips"))
        == first.crashes
    )

    crashed = run_sql(rough_dir, tracks_sql.FROZEN_CRASH_TRACK)["crashed"].to_pylist()
    assert sorted(
        line["severity"] != "" for line in read_audit_lines(tmp_path / "readings.csv")
    ) == sorted(crashed)


def test_a_crash_that_arrives_late_gets_a_unit_that_is_still_unsent(
    spark, crush_model_path, tmp_path
):
    def run(*crashed: int) -> list[dict]:
        data_dir = write_tables(
            tmp_path / f"day-{len(crashed)}",
            telemetry=[
                row
                for i in crashed
                for row in make_trip(
                    calm_motion(20) + impact_motion(5), vehicle_id=i, start_s=100 * i
                )
            ],
            gps_fixes=[
                {"fix_id": i, "vehicle_id": i, "ts": at(0), **loc(1, 1)}
                for i in crashed
            ],
            ambulances=[
                {
                    "ambulance_id": i,
                    "loc": loc(1, 1 + i / 1e4),
                    "unit_status": "AVAILABLE",
                }
                for i in (11, 12)
            ],
            vehicles=[{"vehicle_id": i, "loc": loc(1, 1)} for i in crashed],
        )
        respond_to_crashes(spark, data_dir, crush_model_path, str(tmp_path))
        return collect_records(read_crashes(spark, str(tmp_path)), "reading_id")

    (first,), outcomes = run(2), run(1, 2)
    assert outcomes[1] == first and [
        (row["ambulance_id"], row["n_alerts"]) for row in outcomes
    ] == [(12, 6), (11, 3)]
    dispatches, alerts = (
        spark.read.parquet(str(tmp_path / name)) for name in ("dispatches", "alerts")
    )
    assert column_values(dispatches, "ambulance_id", "accident_id") == [12, 11]
    assert column_values(alerts, "message_no", "ambulance_id", "message_no") == [
        1,
        2,
        3,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


def test_the_logged_evidence_explains_and_reproduces_each_decision(
    spark, data_dir, severity_model_path, shared_models, tmp_path
):
    evidence = learning.crash_decision_evidence(spark, data_dir)
    explained = f"""
    SELECT c.* EXCLUDE (impact_duration), trigger_reason
    FROM ({detection_sql.FIRST_CRASHES}) c JOIN ({detection_sql.CRASH_TRIGGER_REASONS}) USING (reading_id)"""
    assert_same_rows(
        evidence.select(evidence.columns[:9]), run_sql(data_dir, explained)
    )
    assert_valid_predictions(
        collect_records(evidence.withColumnRenamed("severity", "predicted"))
    )
    again = Classifier.load(spark, severity_model_path).score(
        evidence.select("reading_id", *LIVE_FEATURES).dropna()
    )
    assert column_values(again, "p_critical", "reading_id") == column_values(
        evidence, "p_critical", "reading_id"
    )
    logs = [
        log_crash_decisions(spark, data_dir, severity_model_path, str(tmp_path)).count()
        for _ in range(2)
    ]
    assert logs == [evidence.count()] * 2


def test_the_batch_job_logs_magnitudes_without_carrying_them_or_the_peaks_along(
    spark, crush_model_path, tmp_path
):
    data_dir = write_tables(tmp_path / "tables", telemetry=make_trip(calm_motion(25)))
    with patch.object(
        crash_response, "attach_positions", wraps=crash_response.attach_positions
    ) as locate:
        respond_to_crashes(spark, data_dir, crush_model_path, str(tmp_path))
    assert not [
        name
        for name in locate.call_args.args[0].columns
        if name.endswith("_mag") or name.startswith("max_")
    ]
    logged = [
        (line["acc_mag"], line["gyro_mag"])
        for line in read_audit_lines(tmp_path / "readings.csv")
    ]
    assert logged == [("1.000000", "0.100000")] * 25


def test_the_batch_job_with_the_trained_model(spark, data_dir, shared_models):
    outcomes = collect_records(learning.crash_response_job(spark, data_dir))
    assert_expected_response(outcomes, data_dir, detection_sql.FIRST_CRASHES, turn="ts")


def test_the_batch_job_copes_with_empty_tables_but_needs_a_model(
    spark, crush_model_path, tmp_path
):
    data_dir = write_tables(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    with pytest.raises(ModelNotFoundError):
        respond_to_crashes(spark, data_dir, str(tmp_path / "absent"), output_dir)
    assert (
        respond_to_crashes(spark, data_dir, crush_model_path, output_dir).crashes == 0
    )


def test_the_live_response_sends_no_unit_twice_after_a_failure(
    spark, data_dir, crush_model_path, tmp_path
):
    telemetry = Replay.in_arrival_order(
        load(spark, data_dir, "telemetry"), min_deliveries=3
    )
    job = response.run_crash_response
    outcomes = collect_records(
        run_with_failure_and_restart(
            lambda: job(spark, telemetry, data_dir, crush_model_path, str(tmp_path))
        )
    )
    assert_expected_response(outcomes, data_dir, LIVE_CRASHES, turn="received_at")

    sent = [row for row in outcomes if row["ambulance_id"] is not None]
    logged = [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("decisions", "dispatches", "alerts")
    ]
    assert (
        logged == [len(outcomes), len(sent), sum(column_values(outcomes, "n_alerts"))]
        and len(sent) > 5
    )
    fleet = (
        response.fleet_table(spark, str(tmp_path)).read().dropna(subset="dispatched_at")
    )
    assert column_values(fleet, "assigned_accident", "ambulance_id") == column_values(
        sent, "reading_id", "ambulance_id"
    )
    corridors = response.corridor_table(spark, str(tmp_path)).read()
    assert sorted(column_values(corridors, "corridor_id")) == sorted(
        set(column_values(sent, "corridor_id"))
    )
    assert column_values(corridors, "corridor_mode", "activated_at")[0] == "NORMAL"


def test_the_live_log_freezes_busy_and_ordinary_trips_and_survives_a_failure(
    spark, configure, rough_dir, crush_model_path, tmp_path
):
    configure(HOT_KEY_ROWS_SETTING, 5000)
    telemetry = Replay.in_arrival_order(
        load(spark, rough_dir, "telemetry"), min_deliveries=3
    )
    job = response.run_telemetry_log
    log = run_with_failure_and_restart(
        lambda: job(spark, telemetry, rough_dir, crush_model_path, str(tmp_path))
    ).toArrow()
    expected = f"""
    SELECT r.reading_id, r.vehicle_id, r.trip_id, strftime(r.ts, '%H:%M:%S.%g') AS log_time,
        r.acc_x, r.acc_y, r.acc_z, r.gyro_x, r.gyro_y, r.gyro_z, r.acc_mag, r.gyro_mag, r.drive_mode,
        r.crash_status, r.confidence, coalesce(r.place >= c.place, false) AS crashed,
        CASE WHEN crashed THEN c.lat ELSE p.lat END AS lat, CASE WHEN crashed THEN c.lon ELSE p.lon END AS lon
    FROM ({detection_sql.ACCEPTED_READINGS}) r JOIN ({tracks_sql.READING_POSITIONS}) p USING (reading_id)
    LEFT JOIN ({LIVE_CRASHES}) c ON c.vehicle_id = r.vehicle_id AND c.trip_id = r.trip_id"""
    flagged = run_sql(
        rough_dir,
        "SELECT * EXCLUDE (severity), severity IS NOT NULL AS crashed FROM log",
        log=log,
    )
    assert_same_rows(flagged, run_sql(rough_dir, expected))

    lines = read_audit_lines(tmp_path / "readings.csv")
    assert len(lines) == len(log) and list(lines[0]) == AUDIT_LOG_SCHEMA.names
    formats = {
        "gyro_z": r"-?\d+\.\d{6}",
        "confidence": r"\d\.\d{4}",
        "lat": r"(-?\d+\.\d{6})?",
    }
    assert all(
        re.fullmatch(pattern, line[name])
        for line in lines
        for name, pattern in formats.items()
    )


def test_the_live_log_and_the_live_response_agree_on_severity(
    spark, tiny_dir, shared_models
):
    graded = ("vehicle_id", "trip_id", "severity")
    outcomes = live.crash_response_stream(spark, tiny_dir)
    assert_expected_response(
        collect_records(outcomes), tiny_dir, LIVE_CRASHES, turn="received_at"
    )
    logged = (
        live.telemetry_log_stream(spark, tiny_dir).select(*graded).dropna().distinct()
    )
    assert_same_rows(logged, outcomes.select(*graded))


def test_later_runs_log_only_new_accidents_and_never_resend_a_unit(spark, tmp_path):
    def run(*accident_ids: int) -> list[list[dict]]:
        accidents = [
            {
                "accident_id": i,
                "ts": at(-50_000 * i),
                "loc": loc(1, 1),
                "severity": "CRITICAL",
            }
            for i in accident_ids
        ]
        statuses = {1: "AVAILABLE", 2: "AVAILABLE", 3: "EN_ROUTE"}
        ambulances = [
            {
                "ambulance_id": i,
                "loc": loc(1, 1 + i / 1000),
                "unit_status": status,
                "assigned_accident": 1,
            }
            for i, status in statuses.items()
        ]
        vehicles = [
            {"vehicle_id": 10 - i, "loc": loc(1, 1.003)} for i in set(accident_ids)
        ]
        data_dir = write_tables(
            tmp_path / f"day-{len(accident_ids)}",
            accidents=accidents,
            ambulances=ambulances,
            vehicles=vehicles,
        )
        jobs = (
            accident_logs.log_decisions,
            accident_logs.log_dispatches,
            accident_logs.log_alerts,
        )
        return [
            collect_records(job(spark, data_dir, str(tmp_path / job.__name__)))
            for job in jobs
        ]

    run(1)
    decisions, dispatches, alerts = run(1, 1, 2, 3)
    assert (
        len(decisions) == 3
        and len(list((tmp_path / "log_decisions").glob("decision_date=*"))) == 2
    )
    assert column_values(dispatches, "ambulance_id", "accident_id") == [1, None, 2]
    assert [
        (row["sender"], row["content"]) for row in collect_records(alerts, "message_no")
    ] == [
        ("AMB-3", "Emergency ambulance approaching. Distance: 0m. Please clear route."),
        ("ACCIDENT-SITE", "Accident ahead at 334m. Proceed with caution."),
        (
            "AMB-3",
            "Green corridor active. Traffic signals coordinated for emergency vehicle.",
        ),
    ]
