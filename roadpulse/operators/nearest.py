"""Exact nearest-neighbour join of queries to sites, with no distance limit.

Each query first searches its own tile. The resulting distance is an upper bound, so only other tiles
within that distance are searched next. Most queries need no other tiles.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadpulse.operators.cleaning import first_per_key, top_n_per_key
from roadpulse.operators.skew import salt_hot_keys
from roadpulse.operators.tiling import (
    SHORTLIST_MARGIN,
    TILE,
    Tiling,
    distances_m,
    unit_vectors,
)
from roadpulse.sources.schemas import DOUBLE
from roadpulse.workspace import materialize

QUERIES_PER_TASK = 20_000
_MATRIX_CELLS = 1 << 20


def _find_nearest_sites(
    queries: pa.Table, sites: pa.Table, site_key: str, exclude_key: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and distance of each query's nearest site. The distance is infinite if there is none."""
    nearest_idx = np.zeros(len(queries), dtype=np.int64)
    distances = np.full(len(queries), np.inf)
    if not len(queries) or not len(sites):
        return nearest_idx, distances
    lat, lon, site_lat, site_lon = (
        table[name].to_numpy() for table in (queries, sites) for name in ("lat", "lon")
    )
    query_vectors = unit_vectors(lat, lon)
    site_vectors = unit_vectors(site_lat, site_lon)
    site_ids = sites[site_key].to_numpy()
    excluded_ids = queries[exclude_key].to_numpy() if exclude_key else None
    for batch in np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) * len(sites) / _MATRIX_CELLS)
    ):
        similarity = query_vectors[batch] @ site_vectors.T
        if exclude_key:
            similarity[excluded_ids[batch, None] == site_ids] = -np.inf
        row_idx, site_idx = np.nonzero(
            similarity > similarity.max(axis=1, keepdims=True) - SHORTLIST_MARGIN
        )
        query_idx = batch[row_idx]
        exact_distances = distances_m(
            lat[query_idx], lon[query_idx], site_lat[site_idx], site_lon[site_idx]
        )
        sort_order = np.lexsort((site_ids[site_idx], exact_distances, query_idx))
        best = sort_order[np.unique(query_idx[sort_order], return_index=True)[1]]
        nearest_idx[query_idx[best]], distances[query_idx[best]] = (
            site_idx[best],
            exact_distances[best],
        )
    return nearest_idx, distances


@dataclass(frozen=True)
class SiteIndex:
    """A reusable spatial index of sites for nearest-neighbour joins."""

    tiling: Tiling
    key: str

    @classmethod
    def of(cls, sites: DataFrame, key: str) -> "SiteIndex":
        """Index sites, which must have a valid ``lat`` and ``lon`` and a unique integer ``key``."""
        # Ties go to the lowest key, so each location needs only that site and a fallback in case it is excluded.
        candidates = top_n_per_key(sites, ["lat", "lon"], [key], 2, "_rank").drop(
            "_rank"
        )
        return cls(Tiling.of(materialize(candidates), key), key)

    def nearest(
        self,
        queries: DataFrame,
        query_key: str,
        exclude_own: bool = False,
        distance: str = "distance_m",
    ) -> DataFrame:
        """Add the nearest site's columns and ``distance`` to each query, or nulls if there is no site.

        With ``exclude_own``, a site whose key equals the query's key is excluded.
        """
        exclude_key = query_key if exclude_own else None
        matches = self._search(
            queries.withColumn(TILE, self.tiling.home(query_key)), exclude_key, distance
        )
        if self.tiling.is_split:
            matches = materialize(matches)
            other_tiles = F.array_remove(self.tiling.near(F.col(distance)), F.col(TILE))
            probes = materialize(
                matches.select(*queries.columns, F.explode(other_tiles).alias(TILE))
            )
            candidates = matches.unionByName(
                self._search(probes, exclude_key, distance)
            )
            matches = first_per_key(
                candidates, [query_key], [F.asc_nulls_last(distance), self.key]
            )
        return matches.drop(TILE)

    def _search(
        self, probes: DataFrame, exclude_key: str | None, distance: str
    ) -> DataFrame:
        """Find the nearest site within each probe's tile. Hot tiles are salted to spread their probes across tasks."""
        site_key, probe_columns = self.key, probes.columns
        site_schema = self.tiling.sites.drop("lat", "lon", TILE).schema.toNullable()

        def search_tile(queries: pa.Table, sites: pa.Table) -> pa.Table:
            nearest_idx, distances = _find_nearest_sites(
                queries, sites, site_key, exclude_key
            )
            is_unmatched = np.isinf(distances)
            matches = sites.select(site_schema.names).take(
                pa.array(nearest_idx, mask=is_unmatched)
            )
            columns = [
                *queries.select(probe_columns).columns,
                *matches.columns,
                pa.array(distances, mask=is_unmatched),
            ]
            return pa.table(
                columns, names=[*probe_columns, *site_schema.names, distance]
            )

        schema = StructType([*probes.schema.toNullable(), *site_schema]).add(
            distance, DOUBLE
        )
        salted_probes, salted_sites, keys = salt_hot_keys(
            probes, self.tiling.sites, [TILE], QUERIES_PER_TASK
        )
        return (
            salted_probes.groupBy(*keys)
            .cogroup(salted_sites.groupBy(*keys))
            .applyInArrow(search_tile, schema)
        )
