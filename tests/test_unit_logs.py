"""Tests for importing and auditing unit logs. All log lines are synthetic, and some are deliberately malformed."""

from datetime import datetime
from pathlib import Path

from roadpulse.jobs.unit_logs import audit_unit_logs, import_unit_logs
from tests.builders import calm_motion, impact_motion
from tests.compare import column_values, collect_records

HEADER = (
    "Timestamp,AccX,AccY,AccZ,GyroX,GyroY,GyroZ,AccMagnitude,GyroMagnitude,DrivingBehaviour,CrashStatus,"
    "CrashConfidence,Severity,Latitude,Longitude"
)


def make_log_line(
    time: str = "12:00:00.000", acc=1, gyro=0, status: str = "NO_CRASH", grade: str = ""
) -> str:
    return f"{time},{acc},0,0,{gyro},0,0,7,8,NORMAL,{status},0.1000,{grade},12.5,77.5"


def write_log(folder: Path, file_timestamp: str, *lines: str) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"live_sensor_data_{file_timestamp}.csv").write_text(
        "".join(f"{line}\r\n" for line in (HEADER, *lines))
    )


def test_time_of_day_resolves_to_timestamp_nearest_previous_line(
    spark, tmp_path, configure
):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    configure("spark.sql.files.maxPartitionBytes", 100)
    timestamps = [
        "03T00:00:00.100",
        "02T23:59:57.000",
        "03T11:59:57.000",
        "03T23:59:57.000",
        "04T07:00:00.000",
    ]
    write_log(
        tmp_path / "logs" / "vehicle_id=7",
        "20260302_235959",
        *[make_log_line(ts[3:]) for ts in timestamps],
    )
    rows = collect_records(
        import_unit_logs(spark, str(tmp_path / "logs"), str(tmp_path)), "reading_no"
    )
    assert column_values(rows, "log_ts") == [
        datetime.fromisoformat(f"2026-03-{ts}Z") for ts in timestamps
    ]
    assert {(row["confidence"], row["severity"], row["lon"]) for row in rows} == {
        (0.1, None, 77.5)
    }
    assert set(column_values(rows, "vehicle_id")) == {7}


def test_malformed_lines_and_misnamed_files_are_reported_without_affecting_valid_rows(
    spark, tmp_path
):
    rejected = [
        HEADER,
        "",
        "boot",
        make_log_line()[:-9],
        f"{make_log_line()},",
        make_log_line("24:00:00.000"),
        make_log_line(" 12:00:00.000"),
    ]
    accepted = [
        make_log_line(acc=text) for text in (" 2.5e0 ", "nan", "1e999", '"1"', "")
    ]
    write_log(
        tmp_path / "logs" / "1", "20260302_120000", *rejected, *accepted, accepted[0]
    )
    write_log(tmp_path / "logs" / "2", "20260302_120000")
    write_log(tmp_path / "logs" / "3", "20260230_120000", make_log_line())
    readings_df = import_unit_logs(spark, str(tmp_path / "logs"), str(tmp_path))
    assert column_values(readings_df, "acc_x", "reading_no") == [
        2.5,
        None,
        None,
        None,
        None,
        2.5,
    ]
    report = collect_records(spark.read.parquet(str(tmp_path / "files")), "vehicle_id")
    assert [(row["is_misnamed"], row["n_rejected"]) for row in report] == [
        (False, 8),
        (False, 1),
        (True, 1),
    ]


def test_audit_classifies_confirmed_unconfirmed_and_missed_crashes(spark, tmp_path):
    for vehicle_id, (has_impact, is_crash_logged) in enumerate(
        [(True, True), (False, True), (True, False), (False, False)]
    ):
        lines = [
            make_log_line(acc=acc, gyro=gyro)
            for acc, gyro in calm_motion(20) + impact_motion(5 * has_impact)
        ]
        crash_lines = [
            make_log_line(acc="ERR", status="CRASH_DETECTED", grade="SERIOUS")
        ] * is_crash_logged
        write_log(
            tmp_path / "logs" / str(vehicle_id), "20260302_120000", *crash_lines, *lines
        )
    audit = collect_records(
        audit_unit_logs(spark, str(tmp_path / "logs"), str(tmp_path)), "vehicle_id"
    )
    assert [
        (
            row["finding"],
            row["replayed_crash_no"],
            row["action"],
            row["n_status_differs"],
        )
        for row in audit
    ] == [
        ("CONFIRMED", 26, "ALERT_AUTHORITIES", 4),
        ("UNCONFIRMED", None, "ALERT_AUTHORITIES", 0),
        ("MISSED", 25, None, 4),
        ("NO_CRASH", None, None, 0),
    ]
