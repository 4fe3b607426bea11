"""Track unit availability within one tile while a task processes the tile's calls in time order."""

import heapq
import math

import numpy as np

from roadpulse.operators.tiling import SHORTLIST_MARGIN, distances_m, unit_vectors

# Sentinel ``free_at`` times: ALWAYS for a unit not yet dispatched, NEVER for one that is never released.
ALWAYS, NEVER = -(2**63), 2**63 - 1

_BLOCK_STATIONS = 256
# Tolerance for floating-point error in a chord length computed from a dot product.
_CHORD_MARGIN = 1e-7


def _build_spatial_blocks(vectors: np.ndarray) -> np.ndarray:
    """Partition row indices into equal-sized blocks of nearby points. A few indices are repeated as padding."""
    depth = (len(vectors) // _BLOCK_STATIONS).bit_length()
    blocks = np.resize(
        np.arange(len(vectors)), (1, math.ceil(len(vectors) / 2**depth) * 2**depth)
    )
    for _ in range(depth):
        split_axis = np.ptp(vectors[blocks], axis=1).argmax(axis=1, keepdims=True)
        sort_order = vectors[blocks, split_axis].argsort(axis=1)
        blocks = np.take_along_axis(blocks, sort_order, axis=1).reshape(
            2 * len(blocks), -1
        )
    return blocks


class Stations:
    """Spatial index of at least one unit. Co-located units form stations, which are grouped into blocks to prune searches."""

    def __init__(
        self, ids: np.ndarray, lat: np.ndarray, lon: np.ndarray, free_at: np.ndarray
    ) -> None:
        locations, location_indices = np.unique(
            np.column_stack([lat, lon]), axis=0, return_inverse=True
        )
        blocks = _build_spatial_blocks(unit_vectors(*locations.T))
        station_indices = np.unique(blocks, return_index=True)[1][location_indices]

        self._lat, self._lon = locations[blocks.ravel()].T
        self._vectors = unit_vectors(self._lat, self._lon).reshape(*blocks.shape, 3)
        self._stations = np.arange(blocks.size).reshape(blocks.shape)
        self._centres = self._vectors[:, blocks.shape[1] // 2].copy()
        self._radii = (
            np.linalg.norm(self._vectors - self._centres[:, None], axis=2).max(axis=1)
            + _CHORD_MARGIN
        )
        self._has_unit = np.zeros(blocks.shape, bool)
        self._units_in_block = np.zeros(len(blocks), int)
        self._waiting: list[list[int]] = [[] for _ in range(blocks.size)]
        self._busy = sorted(
            zip(free_at.tolist(), ids.tolist(), station_indices.tolist())
        )

    def nearest(
        self, now: int, lat: float, lon: float, vector: np.ndarray
    ) -> tuple[float, int, int] | None:
        """Return the distance, id and station of the nearest unit available at ``now``, or None. Break ties by lowest id."""
        while self._busy and self._busy[0][0] <= now:
            _, unit_id, station = heapq.heappop(self._busy)
            heapq.heappush(self._waiting[station], unit_id)
            self._count(station, +1)
        nonempty_blocks = np.flatnonzero(self._units_in_block)
        if not nonempty_blocks.size:
            return None

        chords = np.sqrt(np.abs(2 - 2 * (self._centres @ vector)[nonempty_blocks]))
        radii = self._radii[nonempty_blocks]
        candidate_blocks = nonempty_blocks[chords - radii <= (chords + radii).min()]
        cosine_similarity = np.where(
            self._has_unit[candidate_blocks],
            self._vectors[candidate_blocks] @ vector,
            -np.inf,
        )
        shortlist = self._stations[candidate_blocks][
            cosine_similarity > cosine_similarity.max() - SHORTLIST_MARGIN
        ]
        distances = distances_m(lat, lon, self._lat[shortlist], self._lon[shortlist])
        return min(
            (distance, self._waiting[station][0], station)
            for distance, station in zip(distances, shortlist)
        )

    def send(self, station: int, release_time: int) -> None:
        """Mark the station's available unit with the lowest id as busy until ``release_time``."""
        heapq.heappush(
            self._busy, (release_time, heapq.heappop(self._waiting[station]), station)
        )
        self._count(station, -1)

    def _count(self, station: int, delta: int) -> None:
        self._has_unit.flat[station] = bool(self._waiting[station])
        self._units_in_block[station // self._stations.shape[1]] += delta
