"""Tests for importing, profiling and joining crash investigation data. All hand-written cases are synthetic."""

import logging
import math
import struct

import pytest

from roadpulse.jobs import preparation
from roadpulse.jobs.severity_table import (
    build_severity_table,
    import_case_releases,
    read_severity_table,
)
from roadpulse.operators import profiling
from roadpulse.plans import cases
from roadpulse.sources.catalogue import describe_tables
from roadpulse.sources.tables import MissingColumnsError, load
from tests.builders import NAN, frame, write_tables
from tests.compare import assert_has_rank, column_values, collect_records, run_sql


def test_join_is_null_safe_on_exact_caseno_and_numeric_vehno(spark, tmp_path):
    def make_rows(*keys):
        return [
            {"row_id": i, "caseno": c, "vehno": v, "mais": "3", "dvest": float(i)}
            for i, (c, v) in enumerate(keys)
        ]

    occupants = make_rows(
        ("A", "01"),
        ("A", "U"),
        (None, "1"),
        ("", "1"),
        ("a", "1"),
        ("A", "-0"),
        ("A/1.0", None),
    )
    vehicles = make_rows(
        ("A", "1.0"), ("A", " 1"), ("A", None), (None, "1"), ("", "1"), ("A", "0")
    )
    severity_df = cases.severity_rows(
        spark, write_tables(tmp_path, crash_cases=occupants, case_vehicles=vehicles)
    )
    assert column_values(severity_df, "dvest", "row_id") == [0, 2, 3, 4, None, 5, None]


def test_severity_table_job_ignores_column_name_case_and_drops_empty_features(
    spark, tmp_path
):
    exports = {
        "crash_cases": "ROW_ID,CASENO,VEHNO,OCCID,MAIS,ISS,FATAL\n1,A,1,71,5.0,30,0\n2,A,2,72,9,99,0\n3, B,1,73,2,4,0",
        "case_vehicles": "Row_Id,CaseNo,VehNo,DvLat,DvLong,TravelSp\n1,A,01,-3,4,999\n2, B,1,888,2,UNK",
        "case_damage": "caseno,vehno,pdof1\nA,1,777\n B,1,998\nA,1,12",
    }
    for name, text in exports.items():
        (tmp_path / f"{name}.csv").write_text(text)
    report = build_severity_table(spark, str(tmp_path), str(tmp_path / "table"))

    assert (
        report.input_rows["crash_cases"],
        report.rows_written,
        len(report.empty_features),
    ) == (3, 2, 39)
    assert (
        collect_records(read_severity_table(spark, str(tmp_path / "table")), "row_id")
        == report.preview
    )
    assert [list(row.values()) for row in report.preview] == [
        [1, "A", 1, 71, -3, 4, 777, 3, 4, 5, 5, 30, 0, "CRITICAL", 2],
        [3, " B", 1, 73, None, 2, None, None, 2, None, 2, 4, 0, "MINOR", 0],
    ]


def test_severity_table_job_requires_key_and_outcome_columns(spark, tmp_path):
    (tmp_path / "crash_cases.csv").write_text("row_id,caseno,mais,iss\n")
    with pytest.raises(MissingColumnsError, match="vehno, fatal"):
        build_severity_table(spark, str(tmp_path), str(tmp_path / "table"))


def test_deduplication_writes_first_record_unchanged(spark, tmp_path):
    versions = [("1", NAN), ("01", None), ("1.0", 2.0)]
    damage = [
        {"row_id": 9 - i, "caseno": "A", "vehno": vehno, "dvc1": dvc1}
        for i, (vehno, dvc1) in enumerate(versions)
    ]
    report = preparation.keep_first_records(
        spark, write_tables(tmp_path, case_damage=damage), str(tmp_path / "kept")
    )
    assert [
        (row["row_id"], row["n_records"], row["n_versions"])
        for row in collect_records(report)
    ] == [(7, 3, 2)]
    (written_record,) = collect_records(
        load(spark, str(tmp_path / "kept"), "case_damage")
    )
    assert written_record.items() >= damage[2].items()


def test_describe_tables_handles_missing_and_corrupt_tables(spark, tmp_path):
    write_tables(tmp_path, case_damage=[{"row_id": 1}])
    (tmp_path / "crash_cases.parquet").write_text("deliberately not Parquet")
    entries = collect_records(
        describe_tables(spark, str(tmp_path), ["crash_cases", "absent", "case_damage"])
    )
    assert [(row["table_status"], row["n_rows"]) for row in entries] == [
        ("ERROR", None),
        ("NOT_FOUND", None),
        ("OK", 1),
    ]


def test_value_profile_warns_and_skips_missing_columns(spark, caplog):
    df = frame(
        spark, [{"iss": value} for value in (9.0, NAN, None, 9.0, 4.0)], "iss double"
    )
    with caplog.at_level(logging.WARNING):
        profile = profiling.value_profile(
            {"cases": df, "other": df}, {"cases": ["age", "iss"], "other": ["sex"]}
        )
    assert "no column age" in caplog.text and "no column sex" in caplog.text
    assert column_values(profile, "value_num", "value_rank") == [None, 9, 4]


def test_approximate_profile_is_within_error_bounds(spark, rough_dir):
    profile = collect_records(cases.case_profile_approx(spark, rough_dir))
    assert len(profile) == 41
    for row in profile:
        raw_values = run_sql(
            rough_dir, f"SELECT {row['column_name']} FROM {row['table_name']}"
        )[0].to_pylist()
        values = [
            value for value in raw_values if value is not None and math.isfinite(value)
        ]
        assert (row["n_filled"], row["n_missing"]) == (
            len(values),
            len(raw_values) - len(values),
        )
        assert (row["min_value"], row["max_value"]) == (
            min(values, default=None),
            max(values, default=None),
        )
        assert row["approx_distinct"] == pytest.approx(
            len(set(values)), rel=0.05, abs=2
        )
        if values:
            assert_has_rank(row["approx_median"], values, 0.5, 0.01)


def make_xport_file(columns: dict[str, list[str | int | None]]) -> bytes:
    """Build a SAS transport (XPORT) file with 8-byte fields. Supports strings and integers from 0 to 255."""

    def pad_to_record_length(content: bytes) -> bytes:
        return content + b" " * (-len(content) % 80)

    def make_header(record_type: str, digits: str = "0" * 30) -> bytes:
        return pad_to_record_length(
            f"HEADER RECORD*******{record_type:8}HEADER RECORD!!!!!!!{digits}".encode()
        )

    def encode_field(value: str | int | None) -> bytes:
        if isinstance(value, str):
            return value.encode().ljust(8)
        return (b"." if value is None else bytes([0x42 if value else 0, value])).ljust(
            8, b"\0"
        )

    column_descriptors = [
        struct.pack(
            ">hhhh8s68xl52x",
            1 + isinstance(values[0], str),
            0,
            8,
            i + 1,
            encode_field(name),
            8 * i,
        )
        for i, (name, values) in enumerate(columns.items())
    ]
    dates = "01JAN26:00:00:00" * 2
    sections = [
        make_header("LIBRARY"),
        f"{'SAS':8}{'SAS':8}{'SASLIB':48}{dates}".encode(),
        make_header("MEMBER", "000000000000000001600000000140"),
        make_header("DSCRPTR"),
        f"{'SAS':8}{'TABLE':8}{'SASDATA':48}{dates}".encode(),
        make_header("NAMESTR", f"{len(columns):010d}{'0' * 20}"),
        b"".join(column_descriptors),
        make_header("OBS"),
        b"".join(
            encode_field(value) for row in zip(*columns.values()) for value in row
        ),
    ]
    return b"".join(map(pad_to_record_length, sections))


def test_imports_yearly_releases_with_schema_drift_as_typed_tables(spark, tmp_path):
    releases = {
        "2024/case.xpt": {
            "CASENO": ["É1", "B2"],
            "VEHNO": [16, None],
            "CIRENID": [70, 71],
            "ISS": [25, 0],
        },
        "2025/case-1.xpt": {
            "vehno": ["01"],
            "CaseNo": ["C3"],
            "ISS": ["unknown"],
            "EXTRA": [99],
        },
        "2025/gv.xpt": {"CASENO": ["C3"], "DVEST": [40]},
        "2025/ve.xpt": {"CASENO": ["C3"], "EXTENT1": ["U"]},
    }
    for name, columns in releases.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(make_xport_file(columns))
    counts = import_case_releases(spark, str(tmp_path), str(tmp_path / "tables"))

    assert counts == {"crash_cases": 3, "case_vehicles": 1, "case_damage": 1}
    imported = load(spark, str(tmp_path / "tables"), "crash_cases").drop(
        "mais", "fatal", "narrative"
    )
    assert [tuple(row.values()) for row in collect_records(imported, "row_id")] == [
        (1, "É1", "16", 70, 2024, 25),
        (2, "B2", None, 71, 2024, 0),
        (3, "C3", "01", None, 2025, None),
    ]
