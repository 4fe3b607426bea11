"""Exact, parallel first-come, first-served matching of calls to their nearest available unit.

The sequential algorithm is a single loop over all calls. Here the units are partitioned into tiles,
and each tile runs that loop over only the calls that *bid* in it. The tile *offers* each call its
nearest available unit, and assigns it if it beats the call's best *rival* offer from other tiles.

After each iteration, offers are compared per call. A bid is *stale* if its tile assigned a unit that
is not the call's best offer, or did not assign the one that is. Calls also add bids in tiles that
could contain a nearer unit. Tiles with stale bids are recomputed. Once no bid is stale, the result
equals the sequential one by induction: the earliest call saw all units available and took the nearest,
so the second saw exactly the remaining units, and so on. For the same reason, each iteration resolves
at least the earliest stale call.

The number of iterations is the length of the longest chain of calls that displace each other across
tile boundaries. A hot spot that exhausts several tiles produces long chains, so tiles with many or
persistent conflicts are merged, up to ``MERGED_TILES`` times the tile size. If that is not enough,
matching falls back to sequential waves (see :mod:`roadpulse.operators.relay`), which give the same
result without increasing the task size.

A hot tile is also split into chunks by time. Each chunk starts from the assignments that earlier
chunks made in the previous iteration, and is stale until those stop changing.
"""

import itertools
import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.operators.cleaning import first_per_key
from roadpulse.operators.relay import count_waves, match_in_waves
from roadpulse.operators.series import Series
from roadpulse.operators.skew import (
    CHUNK,
    chunk_hot_keys,
    broadcast_left_join,
    force_repartition,
)
from roadpulse.operators.stations import ALWAYS, NEVER, Stations
from roadpulse.operators.tiling import TILE, Tiling, unit_vectors
from roadpulse.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, make_schema
from roadpulse.sources.tables import create_small_df
from roadpulse.workspace import materialize

logger = logging.getLogger(__name__)

MERGED_TILES = 4
# Number of stale bids that triggers a merge of two tiles after the first iteration. Halves with each further iteration.
_MAX_TOLERATED_CONFLICTS = 256
# A tile pair is high-conflict if its stale bid count reaches this fraction of the units per tile.
_HIGH_CONFLICT_RATIO = 1 / 8
# Cap on new bids per call per iteration. The limit starts at one and doubles with each iteration.
_MAX_NEW_BIDS = 64

_CALL_SCHEMA = make_schema(call_id=LONG, lat=DOUBLE, lon=DOUBLE, start=LONG, until=LONG)
# Field order defines how offers sort. A tile with no unit to offer returns an infinite distance.
_OFFER_SCHEMA = make_schema(
    distance_m=DOUBLE, unit_id=LONG, _tile=INT, taken=BOOLEAN, stale=BOOLEAN
)


def match_calls_in_order(
    calls: DataFrame, units: DataFrame, max_distance_m: float = math.inf
) -> DataFrame:
    """Return the ``call_id``, ``unit_id`` and ``distance_m`` of every call that is assigned a unit.

    ``calls`` has ``call_id``, ``lat``, ``lon`` and ``called_at``, and is processed by time, then id.
    An optional ``released_at`` makes the unit available again; if absent or null, it is never released.
    ``units`` has ``unit_id``, ``lat`` and ``lon``. Distance ties are broken by the lowest unit id.
    """
    tiling = Tiling.of(units, "unit_id")
    queue = _build_call_queue(calls, tiling.n_sites, max_distance_m)
    max_tile_size = MERGED_TILES * tiling.tile_size
    initial_bids = queue.withColumn("offer", _new_bid(tiling.home("call_id")))
    active_bids = initial_bids.select(
        *_CALL_SCHEMA.names, "offer.*", *_rival_columns(F.col("offer"))
    )
    settled_offers = None
    for iteration in itertools.count():
        offers, is_chunked = _compute_tile_offers(
            active_bids, tiling.sites, max_distance_m
        )
        if not (tiling.is_split or is_chunked):
            return materialize(_select_matches(offers))

        all_offers = offers.unionByName(settled_offers) if settled_offers else offers
        bids = materialize(
            _build_next_bids(
                all_offers,
                tiling,
                max_distance_m,
                new_bids=min(2**iteration, _MAX_NEW_BIDS),
            )
        )
        conflicts = _collect_tile_conflicts(bids)
        logger.debug(
            "after pass %d, %d tiles have stale bids", iteration + 1, len(conflicts)
        )
        if not conflicts:
            return _select_matches(bids)

        if tiling.is_split and _needs_waves(
            tiling, conflicts, max_tile_size, iteration, queue
        ):
            return match_in_waves(queue, units, max_tile_size, max_distance_m)

        merge_pairs = [
            (tile, rival)
            for tile, rival, n_bids in conflicts
            if n_bids >= _MAX_TOLERATED_CONFLICTS >> iteration
        ]
        tiling, tile_mapping = (
            tiling.merged(merge_pairs, max_tile_size)
            if tiling.is_split
            else (tiling, {})
        )
        if tile_mapping:
            bids = materialize(
                _build_next_bids(
                    _remap_merged_tiles(bids, tile_mapping),
                    tiling,
                    max_distance_m,
                    new_bids=0,
                )
            )
        stale_tiles = {(tile_mapping.get(tile, tile), True) for tile, _, _ in conflicts}
        flagged_bids = broadcast_left_join(
            bids,
            create_small_df(
                bids.sparkSession, stale_tiles, make_schema(_tile=INT, again=BOOLEAN)
            ),
            [TILE],
        )
        active_bids = flagged_bids.where("again")
        settled_offers = flagged_bids.where(F.isnull("again")).select(*offers.columns)


def _needs_waves(
    tiling: Tiling,
    conflicts: list[tuple],
    max_tile_size: int,
    iteration: int,
    queue: DataFrame,
) -> bool:
    """Return whether high-conflict tiles are too large to merge, or iterating has already cost as much as all waves would."""
    high_conflict_pairs = [
        (tile, rival)
        for tile, rival, n_bids in conflicts
        if n_bids >= _HIGH_CONFLICT_RATIO * tiling.tile_size
    ]
    if not tiling.can_merge(high_conflict_pairs, max_tile_size):
        return True
    merge_threshold_exhausted = iteration > _MAX_TOLERATED_CONFLICTS.bit_length()
    n_events = F.count("*") + F.count_if(F.col("until") < NEVER)
    return merge_threshold_exhausted and iteration >= count_waves(
        queue.agg(n_events).first()[0], max_tile_size
    )


def _build_call_queue(
    calls: DataFrame, n_units: int, max_distance_m: float
) -> DataFrame:
    """Return the calls that could be assigned a unit, with the unit's release time in ``until``."""
    has_release_time = "released_at" in calls.columns
    until = (
        F.coalesce(F.unix_micros("released_at"), F.lit(NEVER))
        if has_release_time
        else F.lit(NEVER)
    )
    start = F.unix_micros("called_at")
    queue = materialize(
        calls.select(
            "call_id", "lat", "lon", start.alias("start"), until.alias("until")
        )
    )
    if has_release_time or math.isfinite(max_distance_m) or queue.count() <= n_units:
        return queue
    # Every call is matched until the units run out, so calls after the first n_units can skip the search.
    numbered_calls = Series.of(queue, [], ["start", "call_id"]).numbered("turn")
    return materialize(numbered_calls.rows.where(F.col("turn") <= n_units).drop("turn"))


def _select_matches(offers: DataFrame) -> DataFrame:
    return offers.where("taken").select("call_id", "unit_id", "distance_m")


def _new_bid(tile: Column) -> Column:
    return F.struct(F.lit(math.inf), F.lit(0), tile, F.lit(False), F.lit(True)).cast(
        _OFFER_SCHEMA
    )


def _rival_columns(offer: Column) -> list[Column]:
    distance = F.coalesce(offer["distance_m"], F.lit(math.inf))
    unit_id = F.coalesce(offer["unit_id"], F.lit(0))
    return [
        distance.alias("rival_m"),
        unit_id.alias("rival_id"),
        offer[TILE].alias("rival_tile"),
    ]


def _match_within_tile(
    bids: pa.Table, units: pa.Table, max_distance_m: float
) -> pa.Table:
    """Offer each call, in order, the tile's nearest available unit, and assign it if it beats the rival offer."""
    bids = bids.sort_by([("start", "ascending"), ("call_id", "ascending")])
    distances = np.full(len(bids), np.inf)
    unit_ids = np.zeros(len(bids), np.int64)
    taken = np.zeros(len(bids), bool)
    if len(bids) and len(units):
        stations = Stations(
            *[units[name].to_numpy() for name in ("unit_id", "lat", "lon", "free_at")]
        )
        bid_arrays = [
            bids[name].to_numpy()
            for name in ("lat", "lon", "start", "until", "rival_m", "rival_id")
        ]
        for i, (lat, lon, start, until, *rival, vector) in enumerate(
            zip(*bid_arrays, unit_vectors(*bid_arrays[:2]))
        ):
            nearest = stations.nearest(start, lat, lon, vector)
            if nearest and nearest[0] <= max_distance_m:
                distances[i], unit_ids[i], station = nearest
                taken[i] = nearest[:2] < tuple(rival)
                if taken[i]:
                    stations.send(station, until)

    assignment_changed = (taken != bids["taken"].to_numpy()) | (
        taken & (unit_ids != bids["unit_id"].to_numpy())
    )
    offer_columns = [
        distances,
        unit_ids,
        bids[TILE],
        taken,
        assignment_changed & bids[CHUNK].is_valid().to_numpy(),
    ]
    return pa.table(
        [*bids.select(_CALL_SCHEMA.names).columns, *offer_columns],
        names=_CALL_SCHEMA.names + _OFFER_SCHEMA.names,
    )


def _compute_tile_offers(
    bids: DataFrame, units: DataFrame, max_distance_m: float
) -> tuple[DataFrame, bool]:
    """Return each tile's recomputed offers, and whether any tile was split into chunks by time."""

    def match_tile(tile_bids: pa.Table, tile_units: pa.Table) -> pa.Table:
        return _match_within_tile(tile_bids, tile_units, max_distance_m)

    chunked = chunk_hot_keys(bids, [TILE], ["start", "call_id"])
    keys = [TILE, CHUNK] if chunked.is_cut else [TILE]
    availability = (
        _unit_availability_per_chunk(chunked.rows, units)
        if chunked.is_cut
        else units.withColumn("free_at", F.lit(ALWAYS))
    )
    cogrouped = (
        force_repartition(chunked.rows, *keys)
        .groupBy(*keys)
        .cogroup(availability.groupBy(*keys))
    )
    return (
        cogrouped.applyInArrow(match_tile, StructType([*_CALL_SCHEMA, *_OFFER_SCHEMA])),
        chunked.is_cut,
    )


def _unit_availability_per_chunk(bids: DataFrame, units: DataFrame) -> DataFrame:
    """Replicate each tile's units to its chunks, with ``free_at`` derived from assignments in earlier chunks."""
    chunk_id = F.coalesce(CHUNK, F.lit(0)).alias("_part")
    assignments = (
        bids.where("taken")
        .groupBy(TILE, chunk_id, "unit_id")
        .agg(F.max("until").alias("held_until"))
    )
    preceding_chunks = (
        Window.partitionBy(TILE, "unit_id")
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    free_at = F.coalesce(
        F.max("held_until").over(preceding_chunks), F.lit(ALWAYS)
    ).alias("free_at")
    return (
        bids.select(TILE, CHUNK, chunk_id)
        .distinct()
        .join(units, TILE)
        .join(assignments, [TILE, "_part", "unit_id"], "left")
        .select(
            *[
                F.col(name).alias(name)
                for name in (TILE, CHUNK, "unit_id", "lat", "lon")
            ],
            free_at
        )
    )


def _build_next_bids(
    offers: DataFrame, tiling: Tiling, max_distance_m: float, new_bids: int
) -> DataFrame:
    """Build every call's bids for the next iteration, each with its rival offer and ``stale`` flag."""
    sorted_offers = F.col("offers")
    best = F.col("best")
    added_bids = F.slice(sorted_offers, 1, 0)
    if new_bids:
        search_radius = F.least(sorted_offers[0]["distance_m"], F.lit(max_distance_m))
        candidate_tiles = tiling.near(
            search_radius, limit=F.size(sorted_offers) + new_bids
        )
        added_bids = F.transform(
            F.array_except(candidate_tiles, sorted_offers[TILE]), _new_bid
        )
    is_best = F.col(TILE) == best[TILE]
    is_misassigned = F.col("taken") != (is_best & (F.col("distance_m") < math.inf))
    return (
        offers.groupBy(*_CALL_SCHEMA.names)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_OFFER_SCHEMA.names))).alias("offers")
        )
        .sortWithinPartitions(sorted_offers[0][TILE])
        .withColumns(
            {
                "opened": added_bids,
                "best": sorted_offers[0],
                "second": F.get(sorted_offers, 1),
            }
        )
        .select(
            *_CALL_SCHEMA.names,
            "best",
            "second",
            F.inline(F.concat(sorted_offers, "opened"))
        )
        .withColumn("stale", F.col("stale") | is_misassigned)
        .select(
            *_CALL_SCHEMA.names,
            *_OFFER_SCHEMA.names,
            *_rival_columns(F.when(is_best, F.col("second")).otherwise(best))
        )
    )


def _collect_tile_conflicts(bids: DataFrame) -> list[tuple[int, int, int]]:
    """Collect each tile with stale bids, its most frequent rival tile, and that pair's stale bid count."""
    pair_counts = (
        bids.where("stale")
        .groupBy(TILE, F.coalesce("rival_tile", TILE).alias("rival_tile"))
        .count()
    )
    return sorted(
        pair_counts.groupBy(TILE)
        .agg(F.max_by("rival_tile", "count"), F.max("count"))
        .collect()
    )


def _remap_merged_tiles(bids: DataFrame, tile_mapping: dict[int, int]) -> DataFrame:
    """Remap offers to the merged tile ids, keeping each call's best offer per tile until the tile is recomputed."""
    mapping_df = create_small_df(
        bids.sparkSession, tile_mapping.items(), make_schema(_tile=INT, merged=INT)
    )
    remapped = broadcast_left_join(bids, mapping_df, [TILE]).withColumn(
        TILE, F.coalesce("merged", TILE)
    )
    return first_per_key(remapped, ["call_id", TILE], ["distance_m", "unit_id"])
