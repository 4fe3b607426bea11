"""Edge-case tests for alerts, traffic signals and fleet coverage."""

from roadpulse.operators.broadcasts import repeat_broadcasts
from roadpulse.operators.dispatch import get_active_responses
from roadpulse.plans import emergency, emergency_sql
from roadpulse.sources.schemas import (
    ACCIDENTS_SCHEMA,
    AMBULANCES_SCHEMA,
    VEHICLES_SCHEMA,
)
from tests.builders import at, frame, loc, write_tables
from tests.compare import assert_has_rank, column_values, collect_records, run_sql
from tests.costs import count_shuffled_rows

SCENE = {
    "accident_id": 1,
    "ts": at(0),
    "loc": loc(27, 0.1),
    "severity": "CRITICAL",
    "corridor_id": 1,
}
STALLED_UNIT = {
    "ambulance_id": 1,
    "loc": loc(27, 0.001),
    "unit_status": "EN_ROUTE",
    "assigned_accident": 1,
}


def test_alert_radius_boundary_is_inclusive(spark):
    # At 50 km/h, these vehicles are 500 m from the ambulance after 36 seconds and 1000 m after 72 seconds.
    departing = [
        {"vehicle_id": h, "loc": loc(27, 0.001), "speed_kmh": 50.0, "heading_deg": h}
        for h in range(0, 360, 10)
    ]
    responses_df = get_active_responses(
        frame(spark, [STALLED_UNIT], AMBULANCES_SCHEMA),
        frame(spark, [SCENE], ACCIDENTS_SCHEMA),
    )
    broadcasts = collect_records(
        repeat_broadcasts(responses_df, frame(spark, departing, VEHICLES_SCHEMA)),
        "elapsed_s",
    )
    assert column_values(broadcasts, "elapsed_s") == list(range(0, 1801, 2))
    for row in broadcasts:
        assert row["n_in_zone"] == (len(departing) if row["elapsed_s"] <= 36 else 0)
        assert row["n_approaching"] == (len(departing) if row["elapsed_s"] <= 72 else 0)


def test_broadcasts_reach_fast_vehicles_without_shuffling_every_vehicle_broadcast_pair(
    spark,
):
    parked = [{"vehicle_id": 10 + i, "loc": loc(27, 0.002)} for i in range(300)]
    # Starting 11,119 m to the south at 100 m/s, this vehicle is in range from 102 to 120 seconds.
    fast_vehicle = {
        "vehicle_id": 2,
        "loc": loc(26.9, 0.001),
        "speed_kmh": 360.0,
        "heading_deg": 0.0,
    }
    responses_df = get_active_responses(
        frame(spark, [STALLED_UNIT], AMBULANCES_SCHEMA),
        frame(spark, [SCENE], ACCIDENTS_SCHEMA),
    )
    vehicles_df = frame(spark, [*parked, fast_vehicle], VEHICLES_SCHEMA)
    broadcasts = []
    n_shuffled = count_shuffled_rows(
        spark,
        lambda: broadcasts.extend(
            collect_records(repeat_broadcasts(responses_df, vehicles_df))
        ),
    )
    assert column_values(broadcasts, "n_approaching", "elapsed_s") == [
        300 + (102 <= s <= 120) for s in range(0, 1801, 2)
    ]
    assert n_shuffled < len(parked) * len(broadcasts) / 10


def test_message_numbers_are_not_truncated_to_four_digits(spark, tmp_path):
    vehicles = [{"vehicle_id": i, "loc": STALLED_UNIT["loc"]} for i in range(5002)]
    data_dir = write_tables(
        tmp_path, accidents=[SCENE], ambulances=[STALLED_UNIT], vehicles=vehicles
    )
    refs = column_values(
        emergency.alert_message_log(spark, data_dir), "message_ref", "message_no"
    )
    assert refs == [f"V2V-{number:04d}" for number in range(1, 10_003)]


def test_adjacent_emergency_periods_merge_and_reset_signals_to_red(spark, tmp_path):
    critical_accidents = [
        SCENE | {"cleared_at": at(100)},
        SCENE | {"accident_id": 2, "ts": at(100), "cleared_at": at(200)},
    ]
    minor_accidents = [
        SCENE | {"accident_id": s, "ts": at(s), "severity": "MINOR"}
        for s in (-31, 200, 229, 230, 320)
    ]
    signal = {
        "signal_id": 1,
        "corridor_id": 1,
        "signal_state": "YELLOW",
        "cycle_index": -2,
        "last_change": at(-60),
    }
    data_dir = write_tables(
        tmp_path,
        accidents=critical_accidents + minor_accidents,
        traffic_signals=[signal],
    )
    assert column_values(
        emergency.corridor_emergency_periods(spark, data_dir), "duration_s"
    ) == [200]
    shown_states = column_values(
        emergency.signal_states(spark, data_dir), "shown_state", "accident_id"
    )
    assert shown_states == ["YELLOW", "GREEN", "GREEN", "RED", "RED", "YELLOW", "GREEN"]


def test_approximate_eta_quantiles_are_within_rank_tolerance(spark, data_dir):
    eta_sql = f"""
    SELECT CASE WHEN severity IN ('MINOR', 'SERIOUS', 'CRITICAL') THEN severity ELSE 'UNKNOWN' END AS grade, eta_minutes
    FROM ({emergency_sql.NEAREST_AMBULANCE}) JOIN ({emergency_sql.ACCIDENT_REPORTS}) USING (accident_id)"""
    etas_by_severity = dict(
        iter(
            run_sql(data_dir, eta_sql)
            .to_pandas()
            .dropna()
            .groupby("grade")["eta_minutes"]
        )
    )
    rows = collect_records(emergency.eta_quantiles_approx(spark, data_dir))
    assert {row["severity"]: row["n_accidents"] for row in rows} == {
        severity: len(etas) for severity, etas in etas_by_severity.items()
    }
    for row in rows:
        for col_name, quantile in {
            "eta_p50": 0.5,
            "eta_p90": 0.9,
            "eta_p99": 0.99,
            "max_eta": 1,
        }.items():
            assert_has_rank(
                row[col_name], etas_by_severity[row["severity"]], quantile, 0.005
            )
