"""First-come, first-served matching in waves (batches of calls), for hot spots that need more units than fit in one task.

A unit that a wave leaves unmatched within a subset of the fleet is also unmatched within the full fleet,
because adding candidates can only reduce demand for it. Available units are therefore hash-partitioned into
groups of bounded size, each group is matched against the entire wave independently, and only matched units
advance to the next round. The final round has one group and gives exactly the same matches as a sequential
pass over the full fleet.

Released units are additional candidates too, so the pruning rounds ignore releases and the final round adds
those units back. There are few of them, because releases count towards the wave size just as calls do.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.series import Series
from roadpulse.operators.skew import force_repartition
from roadpulse.operators.stations import ALWAYS, NEVER, Stations
from roadpulse.operators.tiling import unit_vectors
from roadpulse.sources.logs import BatchLog
from roadpulse.sources.schemas import DOUBLE, LONG, extended, make_schema
from roadpulse.workspace import materialize_with_metrics, unique_folder_path

_UNIT_SCHEMA = make_schema(unit_id=LONG, lat=DOUBLE, lon=DOUBLE, free_at=LONG)
_MATCH_SCHEMA = extended(_UNIT_SCHEMA, call_id=LONG, until=LONG, distance_m=DOUBLE)


def _match_per_group(
    wave: DataFrame, units: DataFrame, n_groups: int, max_distance_m: float
) -> DataFrame:
    """Hash the units into ``n_groups`` groups and match the entire wave against each group independently."""

    def match_calls(calls: pa.Table, fleet: pa.Table) -> pa.Table:
        calls, fleet, matches = (
            calls.sort_by("turn"),
            fleet.select(_UNIT_SCHEMA.names).sort_by("unit_id"),
            [],
        )
        ids, *unit_arrays = (values.to_numpy() for values in fleet.columns)
        call_arrays = [
            calls[name].to_numpy()
            for name in ("call_id", "until", "start", "lat", "lon")
        ]
        stations = Stations(ids, *unit_arrays) if len(ids) else None
        for call_id, until, *search_args in (
            zip(*call_arrays, unit_vectors(*call_arrays[3:])) if stations else ()
        ):
            if (nearest := stations.nearest(*search_args)) and nearest[
                0
            ] <= max_distance_m:
                matches.append((nearest[1], call_id, until, nearest[0]))
                stations.send(nearest[2], until)
        unit_ids, call_ids, release_times, distances = (
            zip(*matches) if matches else ((), (), (), ())
        )
        match_arrays = (
            pa.array(call_ids, pa.int64()),
            pa.array(release_times, pa.int64()),
            pa.array(distances, pa.float64()),
        )
        return pa.table(
            [*fleet.take(ids.searchsorted(unit_ids)).columns, *match_arrays],
            _MATCH_SCHEMA.names,
        )

    bucketed = units.withColumn(
        "group",
        F.pmod(F.xxhash64("unit_id", F.lit(n_groups)), F.lit(n_groups)).cast("int"),
    )
    replicated = wave.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
    )
    return (
        force_repartition(replicated, "group")
        .groupBy("group")
        .cogroup(bucketed.groupBy("group"))
        .applyInArrow(match_calls, _MATCH_SCHEMA)
    )


def _prune_candidate_units(
    wave: DataFrame, candidates: DataFrame, n_groups: int, max_distance_m: float
) -> DataFrame:
    """Reduce the available units to roughly one group that includes every unit the wave could match."""
    wave_without_releases = wave.withColumn("until", F.lit(NEVER))
    while n_groups > 1:
        candidates = _match_per_group(
            wave_without_releases, candidates, n_groups, max_distance_m
        ).select(*_UNIT_SCHEMA.names)
        n_groups = math.ceil(n_groups / 2)
    return candidates


def _with_event_order(queue: DataFrame) -> DataFrame:
    """Add ``turn``, each call's 1-based position among all call and release events. Releases sort first on ties."""
    calls = queue.withColumns({"moment": F.col("start"), "is_call": F.lit(True)})
    releases = queue.where(F.col("until") < NEVER).withColumns(
        {"moment": F.col("until"), "is_call": F.lit(False)}
    )
    events = Series.of(
        calls.unionByName(releases), [], ["moment", "is_call", "call_id"]
    ).numbered("turn")
    return events.rows.where("is_call").drop("moment", "is_call")


def count_waves(n_events: int, group_size: int) -> int:
    """Return the number of waves for ``n_events`` calls and releases. A wave is half a group, so each round halves the units."""
    return math.ceil(n_events / (group_size // 2))


def match_in_waves(
    queue: DataFrame, units: DataFrame, group_size: int, max_distance_m: float
) -> DataFrame:
    """Match calls to the nearest available units and return ``call_id``, ``unit_id`` and ``distance_m``.

    Calls are processed in order of ``start`` and id, and each occupies its unit from ``start`` to ``until``.
    A task holds at most roughly ``group_size`` units and half as many calls.
    """
    spark = units.sparkSession
    wave_size = group_size // 2
    free_at = F.col("free_at")
    ordered_calls, (n_events,) = materialize_with_metrics(
        _with_event_order(queue), F.max("turn")
    )
    fleet, (n_units,) = materialize_with_metrics(
        units.withColumn("free_at", F.lit(ALWAYS)).select(*_UNIT_SCHEMA.names),
        F.count("*"),
    )
    match_log = BatchLog(spark, unique_folder_path(spark, "waves"), _MATCH_SCHEMA)
    for wave_index in range(count_waves(n_events or 0, group_size)):
        wave = ordered_calls.where(
            F.floor((F.col("turn") - 1) / wave_size) == wave_index
        )
        min_start, max_start = wave.agg(F.min("start"), F.max("start")).first()
        if min_start is None:
            continue
        candidates = _prune_candidate_units(
            wave,
            fleet.where(free_at <= min_start),
            math.ceil(n_units / group_size),
            max_distance_m,
        )
        released_units = fleet.where((free_at > min_start) & (free_at <= max_start))
        matches = match_log.write(
            _match_per_group(
                wave, candidates.unionByName(released_units), 1, max_distance_m
            ),
            wave_index,
        )
        release_times = F.broadcast(
            matches.groupBy("unit_id").agg(F.max("until").alias("until"))
        )
        updated_fleet = fleet.join(release_times, "unit_id", "left").withColumn(
            "free_at", F.coalesce("until", free_at)
        )
        fleet, (n_units,) = materialize_with_metrics(
            updated_fleet.where(free_at < NEVER).select(*_UNIT_SCHEMA.names),
            F.count("*"),
        )
    return match_log.read().select("call_id", "unit_id", "distance_m")
