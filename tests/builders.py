"""Builders for small synthetic test tables."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadpulse.sources.schemas import TABLE_SCHEMAS

START = datetime(2026, 3, 2, 12, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def loc(lat: float | None, lon: float | None) -> dict:
    return {"lat": lat, "lon": lon}


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Build an Arrow table with the given schema; missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame with the given schema; missing fields are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all standard tables to a folder as Parquet; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_trip(
    motion: Iterable[tuple[float, float]],
    vehicle_id: int = 1,
    trip_id: int = 1,
    start_s: float = 0,
) -> list[dict]:
    """Build 20 Hz readings from (acceleration, rotation) pairs, each with a 0.25 s arrival delay."""
    return [
        {
            "reading_id": (vehicle_id * 100 + trip_id) * 10_000 + i,
            "vehicle_id": vehicle_id,
            "trip_id": trip_id,
            "ts": at(start_s + i / 20),
            **{
                "acc_x": acc,
                "acc_y": 0.0,
                "acc_z": 0.0,
                "gyro_x": 0.0,
                "gyro_y": -gyro,
                "gyro_z": 0.0,
            },
            "drive_mode": "NORMAL",
            "received_at": at(start_s + i / 20 + 0.25),
        }
        for i, (acc, gyro) in enumerate(motion)
    ]


def calm_motion(n_readings: int) -> list[tuple[float, float]]:
    return [(1.0, 0.1)] * n_readings


def impact_motion(n_readings: int) -> list[tuple[float, float]]:
    return [(35.0, 12.0)] * n_readings


def make_noisy_telemetry(seed: int, n_trips: int = 6) -> list[dict]:
    """Generate random trips with spikes, gaps, tied timestamps, and unusable, late and duplicate readings."""
    rng, readings = random.Random(seed), []
    for trip_id in range(n_trips):
        motion = []
        while len(motion) < (8, 300, 150)[trip_id % 3]:
            acc, gyro = rng.choice(
                [(1, 0.2), (1, 0.2), (7, 2.9), (12, 1), (30, 9), (2, 4)]
            )
            motion += [
                (acc * rng.uniform(0.7, 1.3), gyro * rng.uniform(0.7, 1.3))
                for _ in range(rng.randint(1, 22))
            ]
        time_offset = timedelta()
        for row in make_trip(
            motion, vehicle_id=1 + trip_id // 2, trip_id=trip_id, start_s=25 * trip_id
        ):
            time_offset += timedelta(
                seconds=rng.choices([0, -0.05, 4.95, 5.5, 40], [200, 3, 1, 1, 0.5])[0]
            )
            row["ts"] += time_offset
            row["received_at"] += time_offset + timedelta(
                seconds=rng.choices([0, 3, 9, 60], [100, 2, 2, 1])[0]
            )
            if rng.random() < 0.03:
                row |= rng.choice(
                    [{"ts": None}, {"acc_y": NAN}, {"gyro_z": INF}, {"acc_z": None}]
                )
            readings += [row] * rng.choices([1, 2, 5], [50, 2, 1])[0]
    return readings


_FEEDS = ("telemetry", "gps_fixes", "device_messages", "accidents")
_NON_NULL_COLUMNS = {
    "received_at",
    "vehicle_id",
    "trip_id",
    "recording_id",
    "file_name",
}
_HOT_SPOT = loc(27.0, 0.001)
_HOT_VALUES = {
    "telemetry": {"vehicle_id": 1, "trip_id": 1},
    "gps_fixes": {"vehicle_id": 1},
    "device_messages": {"vehicle_id": 1},
    "motion_samples": {"recording_id": 1, "tick": None},
    "crash_cases": {"caseno": None, "vehno": "U"},
    "case_vehicles": {"caseno": None, "vehno": None},
    "case_damage": {"caseno": None, "vehno": ""},
    "vehicles": {"loc": _HOT_SPOT},
    "ambulances": {"loc": _HOT_SPOT},
    "accidents": {"loc": loc(27.002, -0.001), "corridor_id": 1},
    "traffic_signals": {"corridor_id": 1},
    "unit_logs": {"vehicle_id": 1, "file_name": "live_sensor_data_20260302_120000.csv"},
}


def write_dirty_copy(source: str, target: Path) -> None:
    """Copy the tables, injecting corrupt values, duplicate feed rows and a hot key with a third of the rows."""
    for name in TABLE_SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        id_column, rows = table.column_names[0], []
        protected_columns = {
            id_column,
            *_NON_NULL_COLUMNS,
            *(["ts"] if name == "accidents" else []),
        }
        for row in table.to_pylist():
            # Seed by id so that duplicate rows remain identical after corruption.
            rng = random.Random(f"{name} {row[id_column]}")
            row = {
                column: (
                    value if column in protected_columns else _corrupt_value(value, rng)
                )
                for column, value in row.items()
            }
            if row[id_column] // (100 if table.num_rows > 2000 else 1) % 3 == 0:
                row |= _HOT_VALUES.get(name, {})
            rows += [row] * (
                rng.choices([1, 2, 150], [2000, 60, 1])[0] if name in _FEEDS else 1
            )
        random.Random(name).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{name}.parquet"
        )


def _corrupt_value(value: object, rng: random.Random) -> object:
    if rng.random() < 0.012:
        return (
            rng.choice([None, None, NAN, INF, -INF])
            if isinstance(value, float)
            else None
        )
    if isinstance(value, dict):
        return {name: _corrupt_value(item, rng) for name, item in value.items()}
    return (
        [_corrupt_value(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )
