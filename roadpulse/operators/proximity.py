"""Spatial radius join: an equi-join on grid cells, followed by an exact distance filter."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.geo import EARTH_RADIUS_M, Point, haversine_m
from roadpulse.operators.skew import salt_both_sides

CELL = "_cell"
POINTS_PER_SALT = 1000
# Pads the search radius so that floating-point error never drops a pair on the boundary.
_MARGIN_M = 0.01


def _arc_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands, each divided into approximately square cells.

    Cell size is consistent across latitudes, and bands wrap around at the antimeridian.
    """

    cell_m: float

    def cell_of(self, position: Point) -> Column:
        """Return the id of the cell containing a valid position."""
        band = self._band(position.lat)
        n_cells = self._cells_in(band)
        return self._cell(band, self._step(position.lon, n_cells), n_cells)

    def with_cells_near(
        self, df: DataFrame, position: Point, radius_m: float
    ) -> DataFrame:
        """Explode each row to one row per ``_cell`` that may be within ``radius_m`` of its position."""
        radius_deg = _arc_degrees(radius_m + _MARGIN_M)
        min_lat = F.greatest(position.lat - radius_deg, F.lit(-90.0))
        max_lat = F.least(position.lat + radius_deg, F.lit(90.0))
        raw_lon_delta = F.degrees(
            F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(position.lat)))
        )
        lon_delta = F.when(
            F.abs(position.lat) + radius_deg < 90, F.nanvl(raw_lon_delta, F.lit(90.0))
        ).otherwise(180.0)
        band, n_cells = F.col("_band"), F.col("_width")
        first_step = self._step(position.lon - F.col("_spread"), n_cells)
        last_step = F.least(
            self._step(position.lon + F.col("_spread"), n_cells),
            first_step + n_cells - 1,
        )
        return (
            df.withColumn("_spread", lon_delta)
            .withColumn(
                "_band", F.explode(F.sequence(self._band(min_lat), self._band(max_lat)))
            )
            .withColumn("_width", self._cells_in(band))
            .withColumn("_step", F.explode(F.sequence(first_step, last_step)))
            .select(*df.columns, self._cell(band, F.col("_step"), n_cells).alias(CELL))
        )

    def _band(self, lat: Column) -> Column:
        return F.floor((lat + 90.0) / _arc_degrees(self.cell_m))

    def _cells_in(self, band: Column) -> Column:
        height_deg = _arc_degrees(self.cell_m)
        return F.greatest(
            F.floor(360.0 / height_deg * F.sin(F.radians((band + 0.5) * height_deg))),
            F.lit(1),
        )

    @staticmethod
    def _step(lon: Column, n_cells: Column) -> Column:
        return F.floor((lon + 180.0) / 360.0 * n_cells)

    @staticmethod
    def _cell(band: Column, step: Column, n_cells: Column) -> Column:
        # Make the join key non-nullable, or Spark adds a null filter that evaluates the whole expression again.
        return F.coalesce(F.shiftleft(band, 32) + F.pmod(step, n_cells), F.lit(-1))


def is_within(a: Point, b: Point, radius_m: float) -> Column:
    """Return whether two points are at most ``radius_m`` apart, using a cheap latitude check as a prefilter."""
    return (F.abs(a.lat - b.lat) <= _arc_degrees(radius_m + _MARGIN_M)) & (
        haversine_m(a, b) <= radius_m
    )


def radius_join(
    probes: DataFrame,
    origin: Point,
    targets: DataFrame,
    position: Point,
    radius_m: float,
) -> DataFrame:
    """Join each probe to every target at most ``radius_m`` away, and add their ``distance_m``.

    Both sides must have valid positions and no column names in common. Probes are replicated to about
    nine cells, so they should be the smaller side. Each target is in exactly one cell, so there are no
    duplicate pairs. Cells that are hot on either side are salted to spread them across tasks.
    """
    grid = Grid(radius_m)
    salted_targets, salted_probes, join_keys = salt_both_sides(
        targets.withColumn(CELL, grid.cell_of(position)),
        grid.with_cells_near(probes, origin, radius_m),
        [CELL],
        POINTS_PER_SALT,
    )
    return (
        salted_probes.join(salted_targets, join_keys)
        .where(is_within(origin, position, radius_m))
        .select(
            *probes.columns,
            *targets.columns,
            haversine_m(origin, position).alias("distance_m")
        )
    )
