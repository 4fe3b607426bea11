"""Partition geographic sites into tiles of bounded size for nearest-neighbour searches with no distance limit.

A fixed grid works for a fixed search radius, but the nearest ambulance can be at any distance. Tiles
therefore adapt to the data: a k-d tree built on a sample splits space until every tile is small.
Splits favour wide gaps, which keeps clusters such as towns together and most searches within one tile.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_M, point, unit_vector
from roadpulse.functions.numbers import deterministic_uniform

TILE = "_tile"

TILE_SITES_SETTING = "spark.roadpulse.tileSites"
TILE_SITES = 2048
# Caps the sample size, and therefore the tile list sent to each task. Larger inputs get larger tiles.
MAX_SAMPLE = 1_000_000
# Sites within this margin of the best dot product must be ranked by exact distance and id.
SHORTLIST_MARGIN = 1e-14
_SAMPLES_PER_TILE = 32
_SLAB_ROWS = 128
_CHORD_MARGIN = 1e-9


def distances_m(
    lat: np.ndarray, lon: np.ndarray, to_lat: np.ndarray, to_lon: np.ndarray
) -> np.ndarray:
    """Compute great-circle distances in metres with NumPy, for use inside a per-tile task."""
    sin_half_dlat = np.sin(np.radians(to_lat - lat) / 2)
    sin_half_dlon = np.sin(np.radians(to_lon - lon) / 2)
    haversine = (
        sin_half_dlat**2
        + np.cos(np.radians(lat)) * np.cos(np.radians(to_lat)) * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return one unit vector per position. Ranking by dot product is much faster than :func:`distances_m`."""
    lat_rad = np.radians(lat)
    lon_rad = np.radians(lon)
    return np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _coordinates(key: str) -> list[Column]:
    """Return x, y and z, plus a fourth axis of tiny jitter so that co-located sites can still be split."""
    axes = (*unit_vector(point()), deterministic_uniform(key, 0, "tile") * 1e-20)
    return [axis.alias(name) for axis, name in zip(axes, "xyzw")]


def _build_partition_tree(sample: np.ndarray, leaf_size: int) -> pd.DataFrame:
    """Build a k-d tree with one row per node: its split ``axis``, ``offset`` and ``first_child`` (-1 for a leaf)."""
    regions, nodes = [sample], []
    for points in regions:
        sorted_coords = np.sort(points, axis=0)
        left_counts = np.arange(1, len(points))
        split_scores = (
            np.diff(sorted_coords, axis=0)
            * np.minimum(left_counts, left_counts[::-1])[:, None]
        )
        if len(points) <= leaf_size or not split_scores.any():
            nodes.append((0, 0.0, -1))
            continue
        row, axis = np.unravel_index(split_scores.argmax(), split_scores.shape)
        low = sorted_coords[row, axis]
        high = sorted_coords[row + 1, axis]
        midpoint = min((low + high) / 2, np.nextafter(high, low))
        nodes.append((axis, midpoint, len(regions)))
        regions += [
            points[points[:, axis] <= midpoint],
            points[points[:, axis] > midpoint],
        ]
    return pd.DataFrame(nodes, columns=["axis", "offset", "first_child"])


@dataclass(frozen=True)
class Tiling:
    """A spatial partitioning of sites, with tile lookups for any table that has ``lat`` and ``lon``."""

    untiled: DataFrame
    key: str
    n_sites: int
    tile_size: int
    regions: pd.DataFrame | None = None
    """The tree from :func:`_build_partition_tree`, with each leaf's ``tile``, site ``count`` and bounding box."""

    @classmethod
    def of(cls, sites: DataFrame, key: str) -> "Tiling":
        """Build a tiling from sites, which must have a valid ``lat`` and ``lon`` and a unique ``key``."""
        n_sites = sites.count()
        target_size = int(
            sites.sparkSession.conf.get(TILE_SITES_SETTING, str(TILE_SITES))
        )
        tile_size = max(
            target_size, math.ceil(n_sites * _SAMPLES_PER_TILE / MAX_SAMPLE)
        )
        single_tile = cls(sites, key, n_sites, tile_size)
        if n_sites <= tile_size:
            return single_tile

        leaf_size = min(_SAMPLES_PER_TILE, tile_size)
        sample = sites.sample(leaf_size / tile_size, seed=0).select(*_coordinates(key))
        regions = _build_partition_tree(
            sample.toArrow().to_pandas().to_numpy(), leaf_size
        )
        tiling = replace(single_tile, regions=regions.assign(tile=regions.index))
        bound_exprs = [
            agg_func(axis).alias(f"{side}_{name}")
            for side, agg_func in (("low", F.min), ("high", F.max))
            for axis, name in zip(unit_vector(point()), "xyz")
        ]
        bounding_boxes = tiling.sites.groupBy(TILE).agg(
            F.count("*").alias("count"), *bound_exprs
        )
        return replace(
            tiling,
            regions=tiling.regions.join(
                bounding_boxes.toArrow().to_pandas().set_index(TILE)
            ),
        )

    @property
    def is_split(self) -> bool:
        """Whether the sites needed more than one tile."""
        return self.regions is not None

    @property
    def sites(self) -> DataFrame:
        """The sites with their tile id in a ``_tile`` column."""
        return self.untiled.withColumn(TILE, self.home(self.key))

    def home(self, key: str) -> Column:
        """Return the id of the tile that contains each row's position."""
        if not self.is_split:
            return F.lit(0)
        axis, offset, first_child = (
            self.regions[name].to_numpy() for name in ("axis", "offset", "first_child")
        )
        tile_ids = self.regions["tile"].to_numpy()

        @F.pandas_udf("int")
        def find_tile(
            x: pd.Series, y: pd.Series, z: pd.Series, w: pd.Series
        ) -> pd.Series:
            points = np.column_stack([x, y, z, w])
            node_ids = np.zeros(len(x), dtype=np.int64)
            while (active_rows := np.flatnonzero(first_child[node_ids] >= 0)).size:
                parents = node_ids[active_rows]
                node_ids[active_rows] = first_child[parents] + (
                    points[active_rows, axis[parents]] > offset[parents]
                )
            return pd.Series(tile_ids[node_ids])

        return find_tile(*_coordinates(key))

    def near(self, radius_m: Column, limit: Column | None = None) -> Column:
        """Return the tiles that may contain a site within the radius, nearest first. A null radius is unbounded."""
        if not self.is_split:
            return F.array(F.lit(0))
        leaves = self.regions.dropna()
        tile_ids = leaves["tile"].to_numpy()
        low = leaves.filter(like="low_").to_numpy()
        high = leaves.filter(like="high_").to_numpy()

        def box_distances(
            lower: np.ndarray, upper: np.ndarray, indices: np.ndarray | slice
        ) -> np.ndarray:
            return np.linalg.norm(
                np.maximum(np.maximum(low[indices] - upper, lower - high[indices]), 0),
                axis=-1,
            )

        @F.pandas_udf("array<int>")
        def find_nearby_tiles(
            x: pd.Series, y: pd.Series, z: pd.Series, chord: pd.Series, limit: pd.Series
        ) -> pd.Series:
            queries = np.column_stack([x, y, z, chord + _CHORD_MARGIN, limit])
            results = []
            for chunk in np.array_split(queries, math.ceil(len(queries) / _SLAB_ROWS)):
                points, radii = chunk[:, :3], chunk[:, 3:4]
                # Rows arrive grouped by tile, so one bounding-box check prunes most leaves for the whole chunk.
                candidates = np.flatnonzero(
                    box_distances(points.min(axis=0), points.max(axis=0), slice(None))
                    <= radii.max()
                )
                distances = box_distances(points[:, None], points[:, None], candidates)
                ranked_tiles = tile_ids[
                    candidates[np.argsort(distances, axis=1, kind="stable")]
                ]
                for tiles, n_in_range, max_tiles in zip(
                    ranked_tiles, (distances <= radii).sum(axis=1), chunk[:, 4]
                ):
                    results.append(
                        list(dict.fromkeys(tiles[:n_in_range].tolist()))[
                            : int(max_tiles)
                        ]
                    )
            return pd.Series(results, dtype=object)

        chord = 2 * F.sin(F.least(radius_m / (2 * EARTH_RADIUS_M), F.pi() / 2))
        return find_nearby_tiles(
            *unit_vector(point()),
            chord,
            F.lit(self.n_sites) if limit is None else limit,
        )

    def can_merge(self, pairs: Sequence[tuple[int, int]], max_sites: int) -> bool:
        """Return whether all the tile pairs can be merged without exceeding ``max_sites``."""
        return self.merged(pairs, max_sites)[1] == self.merged(pairs, self.n_sites)[1]

    def merged(
        self, pairs: Iterable[tuple[int, int]], max_sites: int
    ) -> tuple["Tiling", dict[int, int]]:
        """Merge tile pairs up to ``max_sites``. Return the new tiling and an old-to-new id map of the merged tiles."""
        old_ids = self.regions["tile"].to_numpy()
        new_ids = old_ids.copy()
        sizes = np.bincount(old_ids, self.regions["count"].fillna(0))
        for pair in pairs:
            target, source = new_ids[list(pair)]
            if target != source and sizes[target] + sizes[source] <= max_sites:
                new_ids[new_ids == source] = target
                sizes[target] += sizes[source]
        is_merged = np.isin(new_ids, new_ids[new_ids != old_ids])
        id_mapping = dict(zip(old_ids[is_merged].tolist(), new_ids[is_merged].tolist()))
        return replace(self, regions=self.regions.assign(tile=new_ids)), id_mapping
