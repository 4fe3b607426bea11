"""Brute-force reference implementations in plain Python, used to verify the distributed operators."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from statistics import fmean, stdev

from roadpulse.functions.crash_rules import DEFAULT_DETECTOR, DetectorSettings
from roadpulse.functions.motion import ACC_AXES, AXES, GYRO_AXES


def haversine_metres(a: dict, b: dict) -> float:
    dlat = math.radians(b["lat"] - a["lat"])
    dlon = math.radians(b["lon"] - a["lon"])
    cos_product = math.cos(math.radians(a["lat"])) * math.cos(math.radians(b["lat"]))
    return (
        2
        * 6_371_000
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2
                ),
            )
        )
    )


def filter_usable_readings(readings: Iterable[dict]) -> list[dict]:
    deduplicated = {row["reading_id"]: row for row in readings}.values()
    return [
        row
        for row in deduplicated
        if row["ts"] and all(row[a] is not None and math.isfinite(row[a]) for a in AXES)
    ]


def group_series(
    rows: Iterable[dict], keys: tuple[str, ...], order_by: tuple[str, ...]
) -> Iterator[list[dict]]:
    sorted_rows = sorted(rows, key=lambda row: [row[name] for name in keys + order_by])
    return (
        list(group)
        for _, group in groupby(
            sorted_rows, key=lambda row: [row[name] for name in keys]
        )
    )


def detect(
    readings: list[dict], settings: DetectorSettings = DEFAULT_DETECTOR
) -> list[dict]:
    """Run crash detection sequentially over one series, returning a result per reading."""
    accs, gyros, run_length, results = [], [], 0, []
    for row in readings:
        accs.append(math.sqrt(sum(row[axis] ** 2 for axis in ACC_AXES)))
        gyros.append(math.sqrt(sum(row[axis] ** 2 for axis in GYRO_AXES)))
        change = abs(accs[-1] - accs[-2]) if len(accs) > 1 else 0
        is_abnormal = (
            accs[-1] > settings.acc_limit
            or change > settings.change_limit
            or gyros[-1] > settings.gyro_limit
        )
        run_length = run_length + 1 if is_abnormal else 0
        confidence, duration = 0.0, 0
        if len(accs) >= settings.window:
            window = accs[-settings.window :]
            max_acc = max(window)
            max_gyro = max(gyros[-settings.window :])
            max_change = max(abs(b - a) for a, b in pairwise(window))
            duration = max(
                len(list(group)) * is_spike
                for is_spike, group in groupby(a > settings.acc_limit for a in window)
            )
            confidence = (
                (max_acc > settings.acc_limit) * 0.3 * min(max_acc / 30, 1)
                + (max_change > settings.change_limit) * 0.25 * min(max_change / 15, 1)
                + (max_gyro > settings.gyro_limit) * 0.2 * min(max_gyro / 10, 1)
                + (max_acc > settings.severe_acc) * 0.15
                + (run_length >= settings.min_run) * 0.1
            )
        status = "POSSIBLE_CRASH" if run_length >= settings.min_run // 2 else "NO_CRASH"
        if confidence >= settings.min_confidence and run_length >= settings.min_run:
            status = (
                "CRASH_DETECTED"
                if settings.min_impact <= duration <= settings.max_impact
                else status
            )
        result = {
            "abnormal_run": run_length,
            "impact_duration": duration,
            "confidence": confidence,
            "crash_status": status,
        }
        results.append(
            {name: row[name] for name in ("reading_id", "vehicle_id", "trip_id", "ts")}
            | result
        )
    return results


def assign_nearest_units(
    calls: list[dict], units: list[dict], max_distance_m: float = math.inf
) -> list[dict]:
    """Greedily assign the nearest available unit to each call, in call order."""
    busy_until, matches = {}, []
    for call in sorted(calls, key=lambda call: (call["called_at"], call["call_id"])):
        busy_until = {
            unit: released_at
            for unit, released_at in busy_until.items()
            if not released_at or released_at > call["called_at"]
        }
        candidates = [
            (haversine_metres(call, unit), unit["unit_id"])
            for unit in units
            if unit["unit_id"] not in busy_until
        ]
        if candidates and min(candidates)[0] <= max_distance_m:
            distance, unit_id = min(candidates)
            busy_until[unit_id] = call.get("released_at")
            matches.append(
                {"call_id": call["call_id"], "unit_id": unit_id, "distance_m": distance}
            )
    return matches


def channels(readings: list[dict]) -> dict[str, list[float]]:
    values = {axis: [float(row[axis]) for row in readings] for axis in AXES}
    for name, axes in (("acc_mag", ACC_AXES), ("gyro_mag", GYRO_AXES)):
        values[name] = [
            math.hypot(*vector) for vector in zip(*[values[axis] for axis in axes])
        ]
    return values


def window_statistics(window: list[dict], previous_reading: dict) -> dict:
    """Compute the 37 statistics of one window, taking the first difference from ``previous_reading``."""
    stats = {}
    values = channels([previous_reading, *window])
    for name, (_, *window_values) in values.items():
        stats |= {
            f"{name}_mean": fmean(window_values),
            f"{name}_std": stdev(window_values),
        }
        stats |= {f"{name}_min": min(window_values), f"{name}_max": max(window_values)}
    jerks, gyro_changes = (
        [b - a for a, b in pairwise(values[name])] for name in ("acc_mag", "gyro_mag")
    )
    for name, changes in (("jerk", jerks), ("gyro_change", gyro_changes)):
        stats |= {
            f"{name}_mean": fmean(map(abs, changes)),
            f"{name}_max": max(map(abs, changes)),
        }
    return stats | {"jerk_std": stdev(jerks)}


def filter_valid_locations(rows: Iterable[dict]) -> list[dict]:
    """Return the rows with a valid ``loc``, adding its ``lat`` and ``lon`` as top-level fields."""
    flattened = [
        row | row["loc"]
        for row in rows
        if row["loc"] and None not in row["loc"].values()
    ]
    return [
        row for row in flattened if abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180
    ]


def compute_crash_responses(
    crashes: list[dict],
    order_column: str,
    ambulances: list[dict],
    vehicles: list[dict],
    signals: list[dict],
) -> list[dict]:
    """Compute each crash's response by severity, assigning ambulances to critical crashes in ``order_column`` order."""
    units = {
        row["ambulance_id"]: row
        for row in filter_valid_locations(ambulances)
        if row["unit_status"] == "AVAILABLE"
    }
    critical_crashes = [
        row
        for row in crashes
        if row["severity"] == "CRITICAL" and row["lat"] is not None
    ]
    calls = [
        {**row, "call_id": row["reading_id"], "called_at": row[order_column]}
        for row in critical_crashes
    ]
    matches = assign_nearest_units(
        calls, [{**row, "unit_id": unit_id} for unit_id, row in units.items()]
    )
    assigned_units = {match["call_id"]: units[match["unit_id"]] for match in matches}

    def build_response(crash: dict) -> dict:
        if crash["reading_id"] not in assigned_units:
            return {
                **dict.fromkeys(
                    ("ambulance_id", "distance_m", "eta_minutes", "corridor_id")
                ),
                "n_alerts": 0,
            }
        unit = assigned_units[crash["reading_id"]]
        located_vehicles = filter_valid_locations(vehicles)
        n_near_unit = sum(
            haversine_metres(unit, v) <= 1000
            for v in located_vehicles
            if v["vehicle_id"] != unit["ambulance_id"]
        )
        n_near_site = sum(
            haversine_metres(crash, v) <= 1000
            for v in located_vehicles
            if v["vehicle_type"] != "AMBULANCE"
        )
        corridor_signals = [
            signal
            for signal in filter_valid_locations(signals)
            if signal["corridor_id"] is not None
        ]
        has_speed = 0 < (unit["speed_kmh"] or 0) < math.inf
        return {
            "ambulance_id": unit["ambulance_id"],
            "distance_m": haversine_metres(crash, unit),
            "eta_minutes": (
                haversine_metres(crash, unit) / 1000 / unit["speed_kmh"] * 60
                if has_speed
                else None
            ),
            "corridor_id": min(
                corridor_signals,
                key=lambda s: (haversine_metres(crash, s), s["signal_id"]),
            )["corridor_id"],
            "n_alerts": 2 * n_near_unit + n_near_site,
        }

    actions = {
        "MINOR": "LOG_ONLY",
        "SERIOUS": "ALERT_AUTHORITIES",
        "CRITICAL": "FULL_EMERGENCY_RESPONSE",
    }
    return [
        {
            "reading_id": row["reading_id"],
            "action": actions[row["severity"]],
            **build_response(row),
        }
        for row in crashes
    ]


def mean_recall(rows: list[dict], actual: str, predicted: str = "predicted") -> float:
    return fmean(
        fmean(row[predicted] == row[actual] for row in class_rows)
        for class_rows in group_series(rows, (actual,), ())
    )
