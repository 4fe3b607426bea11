"""Green corridors: the roads on which signals are held green for an ambulance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.clock import seconds_between
from roadpulse.functions.geo import Point, is_valid, planar_m, point
from roadpulse.functions.numbers import holds
from roadpulse.operators.asof import as_of_join
from roadpulse.operators.nearest import SiteIndex
from roadpulse.operators.series import Series, running_count, running_sum
from roadpulse.operators.skew import lookup_join, salt_hot_keys
from roadpulse.operators.triage import (
    deduplicate_reports,
    is_critical,
    filter_valid_locations,
)
from roadpulse.workspace import materialize

NORMAL, EMERGENCY = "NORMAL", "EMERGENCY"
RED, YELLOW, GREEN = "RED", "YELLOW", "GREEN"
# The fallback cycle for signals without one, and the duration of every phase.
DEFAULT_CYCLE = [GREEN, YELLOW, RED, RED]
PHASE_S = 30
ACCIDENTS_PER_SALT = 1000


def signal_route_distance(signals: DataFrame, corridors: DataFrame) -> DataFrame:
    """Find the nearest point on each signal's corridor route, by planar distance."""
    signal_point = point("loc.")

    def build_candidate(waypoint: Column, index: Column) -> Column:
        route_point = Point(waypoint["lat"], waypoint["lon"])
        candidate = F.struct(
            planar_m(signal_point, route_point).alias("distance_m"),
            (index + 1).alias("point_no"),
        )
        return F.when(is_valid(route_point), candidate)

    nearest = F.when(
        is_valid(signal_point), F.array_min(F.transform("route", build_candidate))
    )
    return (
        lookup_join(signals, [corridors], ["corridor_id"], "signal_id")
        .select("signal_id", "corridor_id", nearest.alias("nearest"))
        .select("signal_id", "corridor_id", "nearest.point_no", "nearest.distance_m")
    )


def merge_hold_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each corridor's overlapping or adjacent holds into numbered periods, keeping the first ``accident_id``.

    A sweep line over ``started_at`` and ``ended_at`` counts the open holds; a period begins when that count
    rises from zero. Starts sort before ends, so intervals that only share an endpoint still merge.
    """
    is_end = F.col("is_end")
    order_by = ["at", "is_end", "accident_id"]
    endpoints = materialize(
        intervals.withColumn("is_end", F.explode(F.lit([False, True])))
        .withColumn(
            "at", F.when(is_end, F.col("ended_at")).otherwise(F.col("started_at"))
        )
        .select("corridor_id", *order_by)
    )
    periods = (
        Series.of(endpoints, ["corridor_id"], order_by)
        .accumulate(open_holds=running_sum(F.when(is_end, -1).otherwise(1)))
        .accumulate(period_no=running_count(~is_end & (F.col("open_holds") == 1)))
    )
    return periods.rows.groupBy("corridor_id", "period_no").agg(
        F.min(F.struct(*order_by))["accident_id"].alias("accident_id"),
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        seconds_between(F.min("at"), F.max("at")).alias("duration_s"),
        F.count_if(is_end).alias("n_accidents"),
    )


def emergency_periods(accidents: DataFrame) -> DataFrame:
    """Return the periods in which each corridor had a critical accident whose scene was not yet cleared."""
    critical = accidents.where(is_critical() & F.col("corridor_id").isNotNull())
    reports = deduplicate_reports(critical, "corridor_id", "ts", "released_at")
    return merge_hold_intervals(
        reports.withColumnsRenamed({"ts": "started_at", "released_at": "ended_at"})
    ).drop("accident_id")


def with_signal_counts(periods: DataFrame, signals: DataFrame) -> DataFrame:
    """Add ``n_signals``, the number of signals on the row's corridor."""
    counts = signals.groupBy("corridor_id").agg(F.count("*").alias("n_signals"))
    return periods.join(counts, "corridor_id", "left").fillna(0, "n_signals")


def signal_state_at(
    last_change: Column, state: Column, cycle_index: Column, as_of: Column
) -> Column:
    """Return a signal's state at ``as_of``, assuming it has followed its ``normal_cycle`` since ``last_change``."""
    n_phases = F.coalesce(
        F.floor(seconds_between(last_change, as_of) / PHASE_S), F.lit(1)
    )
    cycle = F.when(F.size("normal_cycle") > 0, F.col("normal_cycle")).otherwise(
        F.lit(DEFAULT_CYCLE)
    )
    return F.when(n_phases < 1, state).otherwise(
        F.get(cycle, F.pmod(cycle_index + n_phases, F.size(cycle)).cast("int"))
    )


def signal_states(accidents: DataFrame, signals: DataFrame) -> DataFrame:
    """Return the state of each signal on an accident's corridor at the time of the accident.

    A signal is held green during an emergency, then reset to red at the start of its cycle.
    """
    reports = materialize(
        deduplicate_reports(
            accidents.where(F.col("corridor_id").isNotNull()), "corridor_id", "ts"
        )
    )
    periods = materialize(
        emergency_periods(accidents).select(
            "corridor_id", "period_no", "started_at", "ended_at"
        )
    )
    with_period = as_of_join(
        reports,
        periods,
        ["corridor_id"],
        ("ts", "accident_id"),
        ("started_at", "period_no"),
        "period",
        inclusive=False,
    )
    accident_ts = F.col("ts")
    period_end = F.col("period.ended_at")
    in_emergency = holds(accident_ts < period_end)
    baseline_state = signal_state_at(
        F.col("last_change"),
        F.coalesce("signal_state", F.lit(RED)),
        F.coalesce("cycle_index", F.lit(0)),
        accident_ts,
    )
    post_emergency_state = signal_state_at(
        period_end, F.lit(RED), F.lit(0), accident_ts
    )
    shown_state = (
        F.when(in_emergency, GREEN)
        .when(period_end.isNull(), baseline_state)
        .otherwise(post_emergency_state)
    )
    salted_reports, salted_signals, join_keys = salt_hot_keys(
        with_period, signals, ["corridor_id"], ACCIDENTS_PER_SALT, like=reports
    )
    return salted_reports.join(salted_signals, join_keys).select(
        "accident_id",
        "signal_id",
        "corridor_id",
        F.when(in_emergency, EMERGENCY).otherwise(NORMAL).alias("corridor_mode"),
        shown_state.alias("shown_state"),
    )


def build_corridor_index(signals: DataFrame) -> SiteIndex:
    """Build the spatial index of signals used to assign a crash site to a corridor."""
    valid_signals = filter_valid_locations(signals).where(
        F.col("corridor_id").isNotNull()
    )
    return SiteIndex.of(
        valid_signals.select("signal_id", "corridor_id", "loc.lat", "loc.lon"),
        "signal_id",
    )


def activate_corridors(signals: DataFrame, corridors: DataFrame) -> DataFrame:
    """Add ``corridor_mode`` to all signals and set those on the given corridors to green."""
    active_corridors = corridors.select(
        "corridor_id", F.lit(EMERGENCY).alias("corridor_mode")
    ).distinct()
    is_active = F.col("corridor_mode").isNotNull()
    return (
        lookup_join(signals, [active_corridors], ["corridor_id"], "signal_id")
        .withColumn(
            "signal_state", F.when(is_active, GREEN).otherwise(F.col("signal_state"))
        )
        .select(
            *signals.columns,
            F.coalesce("corridor_mode", F.lit(NORMAL)).alias("corridor_mode")
        )
    )
