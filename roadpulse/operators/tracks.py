"""Vehicle position lookups, GPS track reconstruction and position forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions import geo
from roadpulse.functions.clock import seconds_between
from roadpulse.functions.geo import Point, point
from roadpulse.functions.numbers import holds, is_finite, is_positive
from roadpulse.operators.asof import as_of_join
from roadpulse.operators.cleaning import first_per_key
from roadpulse.operators.detector import TIME_ORDER, TRIP_KEYS, seconds_since_previous
from roadpulse.operators.series import Series, running_count, running_sum
from roadpulse.operators.skew import fits_broadcast, lookup_join, materialize_if_small
from roadpulse.operators.trips import is_session_start
from roadpulse.sources.lookup import build_key_pushdown_filter, write_paged_table
from roadpulse.workspace import materialize, unique_folder_path

FIX_ORDER = ("ts", "fix_id")
TRACK_GAP_S = 60
_FIX_COLUMNS = ("vehicle_id", *FIX_ORDER, "lat", "lon", "speed_kmh")


def filter_valid_fixes(fixes: DataFrame) -> DataFrame:
    """Keep the GPS fixes that have a timestamp and a valid position."""
    return fixes.where(F.col("ts").isNotNull() & geo.is_valid(point()))


def _has_valid_speed() -> Column:
    return is_finite("speed_kmh") & (F.col("speed_kmh") >= 0)


def attach_positions(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """As-of join each distinct reading to its vehicle's latest fix, adding id, position, speed and age, or nulls."""
    speed = F.when(_has_valid_speed(), F.col("speed_kmh")).alias("speed_kmh")
    valid_fixes = filter_valid_fixes(fixes).select(
        "vehicle_id", *FIX_ORDER, "lat", "lon", speed
    )
    return as_of_join(
        readings, valid_fixes, ["vehicle_id"], TIME_ORDER, FIX_ORDER, into="fix"
    ).select(
        *readings.columns,
        "fix.fix_id",
        "fix.lat",
        "fix.lon",
        "fix.speed_kmh",
        seconds_between("fix.ts", "ts").alias("fix_age_s"),
    )


def build_fix_index(fixes: DataFrame) -> DataFrame:
    """Write the valid fixes sorted by vehicle and time, with ``next_ts`` marking when each is superseded.

    This sorts the history once so that :func:`with_position` can read only the pages it needs.
    """
    reverse_order = {
        "_before_ts": -F.unix_micros("ts"),
        "_before_id": F.bitwise_not("fix_id"),
    }
    series = Series.of(
        filter_valid_fixes(fixes).select(*_FIX_COLUMNS).withColumns(reverse_order),
        ["vehicle_id"],
        list(reverse_order),
        1,
    )
    # The window sorts within these range partitions without another shuffle, so the output is globally sorted.
    partitioned = series.transform(
        lambda df: df.repartitionByRange(*series.partitioning)
    )
    fix_intervals = partitioned.distinct(
        next_ts=F.lag("ts").over(series.window)
    ).rows.select(*_FIX_COLUMNS, "next_ts")
    return write_paged_table(
        fix_intervals, unique_folder_path(fixes.sparkSession, "fix-index")
    )


def with_position(readings: DataFrame, fixes: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` to a small, materialized set of readings, such as crashes or one micro-batch.

    Fixes are filtered to the vehicles in ``readings``, and those before a vehicle's first reading are
    reduced to the latest one, so the shuffle doesn't grow with the length of the GPS history. If
    ``fixes`` comes from :func:`build_fix_index`, neither does the scan.
    """
    time_aggs = F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    if time_ranges := materialize_if_small(
        readings.groupBy("vehicle_id").agg(*time_aggs)
    ):
        if "next_ts" in fixes.columns:
            bounds = time_ranges.agg(
                F.unix_micros(F.min("first_ts")), F.unix_micros(F.max("last_ts"))
            ).first()
            min_ts, max_ts = (F.timestamp_micros(F.lit(bound or 0)) for bound in bounds)
            overlaps_range = (F.col("ts") <= max_ts) & (
                F.col("next_ts").isNull() | (F.col("next_ts") > min_ts)
            )
            fixes = fixes.where(
                build_key_pushdown_filter(time_ranges, "vehicle_id") & overlaps_range
            )
        candidates = (
            filter_valid_fixes(fixes)
            .join(F.broadcast(time_ranges), "vehicle_id")
            .where(F.col("ts") <= F.col("last_ts"))
        )
        clamped_fixes = candidates.withColumn("moment", F.greatest("ts", "first_ts"))
        latest_fixes = first_per_key(
            clamped_fixes,
            ["vehicle_id", "moment"],
            [F.desc(name) for name in FIX_ORDER],
        )
        fixes = materialize(latest_fixes.select(*_FIX_COLUMNS))
    return attach_positions(readings, fixes).select(*readings.columns, "lat", "lon")


def freeze_at_crashes(
    readings: DataFrame,
    crashes: DataFrame,
    *extra_columns: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Flag geolocated readings at or after their trip's crash as ``crashed``, and pin them to the crash position.

    ``crashes`` is a materialized table of each trip's crash reading. Its ``extra_columns`` are also
    added, and are null before the crash. ``like`` is a cheaper table with the same trips as ``readings``.
    """
    crash = F.struct(F.struct(*TIME_ORDER).alias("place"), "lat", "lon", *extra_columns)
    crash_sites = crashes.select(*TRIP_KEYS, crash.alias("crash"))
    if fits_broadcast(crash_sites):
        joined = readings.join(F.broadcast(crash_sites), list(TRIP_KEYS), "left")
    else:
        joined = lookup_join(readings, [crash_sites], TRIP_KEYS, "reading_id", like)
    has_crashed = holds(F.struct(*TIME_ORDER) >= F.col("crash.place"))
    lat, lon = point("crash.").only_if(has_crashed, otherwise=point())
    post_crash_columns = {
        name: F.when(has_crashed, F.col(f"crash.{name}")) for name in extra_columns
    }
    return joined.withColumns(
        {"crashed": has_crashed, "lat": lat, "lon": lon, **post_crash_columns}
    ).drop("crash")


def frozen_track(
    readings: DataFrame, fixes: DataFrame, crashes: DataFrame
) -> DataFrame:
    """Add position and speed to each usable reading, using the crash site and zero speed once ``crashed``."""
    track = freeze_at_crashes(
        attach_positions(readings, fixes), materialize(crashes), like=readings
    )
    return track.withColumn(
        "speed_kmh", F.when(F.col("crashed"), 0.0).otherwise(F.col("speed_kmh"))
    )


def _with_previous_fix(
    filtered_fixes: DataFrame, fixes: DataFrame, *columns: str
) -> Series:
    """Deduplicate and order each vehicle's fixes, adding ``elapsed_s`` and lagged ``from_`` columns."""
    series = Series.of(
        filtered_fixes, ["vehicle_id"], FIX_ORDER, lookback=1, like=fixes
    )
    lag_columns = {f"from_{name}": F.lag(name).over(series.window) for name in columns}
    return series.distinct(elapsed_s=seconds_since_previous(series), **lag_columns)


def track_legs(fixes: DataFrame) -> DataFrame:
    """Compute the distance, bearing and implied speed between each vehicle's consecutive fixes."""
    start, end = point("from_"), point()
    has_moved = (start.lat != end.lat) | (start.lon != end.lon)
    return (
        _with_previous_fix(filter_valid_fixes(fixes), fixes, "fix_id", "lat", "lon")
        .rows.where(F.col("from_fix_id").isNotNull())
        .select(
            "fix_id",
            "vehicle_id",
            "from_fix_id",
            "elapsed_s",
            geo.haversine_m(start, end).alias("distance_m"),
            F.when(has_moved, geo.bearing_deg(start, end)).alias("bearing_deg"),
        )
        .withColumn(
            "implied_kmh",
            F.try_divide(geo.KMH_PER_MPS * F.col("distance_m"), "elapsed_s"),
        )
    )


def dead_reckoning(fixes: DataFrame, gap_s: float = TRACK_GAP_S) -> DataFrame:
    """Reconstruct each track from speed and heading alone, and measure its drift from the GPS fixes.

    Latitude is a running sum of northward steps. Longitude needs a second pass, because each eastward
    step is scaled by the previous estimated latitude.
    """
    valid_fixes = filter_valid_fixes(fixes).where(
        _has_valid_speed() & is_finite("heading_deg")
    )
    series = _with_previous_fix(valid_fixes, fixes, "speed_kmh", "heading_deg")
    is_start = is_session_start(gap_s)
    heading = F.radians("from_heading_deg")
    step_deg = geo.travelled_m("from_speed_kmh", "elapsed_s") / geo.METRES_PER_DEGREE
    delta_lat = step_deg * F.cos(heading)
    delta_lon = (
        step_deg * F.sin(heading) / F.cos(F.radians(F.col("est_lat") - delta_lat))
    )
    estimates = (
        series.accumulate(track_no=running_count(is_start))
        .accumulate(
            within="track_no",
            est_lat=running_sum(F.when(is_start, F.col("lat")).otherwise(delta_lat)),
        )
        .accumulate(
            within="track_no",
            est_lon=running_sum(F.when(is_start, F.col("lon")).otherwise(delta_lon)),
        )
    )
    drift = geo.haversine_m(point("est_"), point()).alias("drift_m")
    return estimates.rows.select(
        "fix_id", "vehicle_id", "track_no", "est_lat", "est_lon", drift
    )


def is_moving() -> Column:
    """Return true for a vehicle with a finite heading and a positive speed; never null."""
    return holds(is_finite("heading_deg") & is_positive("speed_kmh"))


def extrapolate_position(start: Point, seconds: Column | str) -> Point:
    """Return a vehicle's position after ``seconds`` at constant ``speed_kmh`` and ``heading_deg``."""
    destination = geo.destination(
        start, F.col("heading_deg"), geo.travelled_m("speed_kmh", seconds)
    )
    return destination.only_if(is_moving(), otherwise=start)


def forecast_positions(
    vehicles: DataFrame, horizons_s: Sequence[int] = (2, 10, 30, 60)
) -> DataFrame:
    """Forecast positions at each horizon for vehicles with a valid location, assuming constant speed and heading."""
    lat, lon = extrapolate_position(point("loc."), "horizon_s")
    return (
        vehicles.where(geo.is_valid(point("loc.")))
        .withColumn("horizon_s", F.explode(F.lit(list(horizons_s))))
        .select(
            "vehicle_id",
            "horizon_s",
            is_moving().alias("moving"),
            lat.alias("lat"),
            lon.alias("lon"),
        )
        .replace(180.0, -180.0, "lon")
    )
