"""Distances, bearings and movement on a sphere. Angles are in degrees and lengths in metres."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import as_column, is_positive

EARTH_RADIUS_M = 6_371_000.0
# Planar approximation of the length of one degree, used for dead reckoning and route distances.
METRES_PER_DEGREE = 111_320.0
KMH_PER_MPS = 3.6

Vector = tuple[Column, Column, Column]


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lon: Column

    def named(self, prefix: str = "") -> tuple[Column, Column]:
        """Alias the columns as ``<prefix>lat`` and ``<prefix>lon`` for use in ``select``."""
        return self.lat.alias(f"{prefix}lat"), self.lon.alias(f"{prefix}lon")

    def only_if(self, condition: Column, otherwise: "Point | None" = None) -> "Point":
        """Return this point where the condition is true, falling back to ``otherwise`` or null."""
        lat, lon = otherwise or (None, None)
        return Point(
            F.when(condition, self.lat).otherwise(lat),
            F.when(condition, self.lon).otherwise(lon),
        )


def point(prefix: str = "") -> Point:
    """Build a point from ``<prefix>lat`` and ``<prefix>lon``; ``point("loc.")`` reads a struct."""
    return Point(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))


def is_valid(position: Point) -> Column:
    """Check whether the coordinates are in range, which excludes NaN and the GPS no-fix sentinel 91/181."""
    return position.lat.between(-90.0, 90.0) & position.lon.between(-180.0, 180.0)


def haversine_m(a: Point, b: Point) -> Column:
    """Compute the great-circle distance between two points."""
    hav_lat = F.pow(F.sin(F.radians(b.lat - a.lat) / 2), 2)
    hav_lon = F.pow(F.sin(F.radians(b.lon - a.lon) / 2), 2)
    half_chord = F.sqrt(
        F.abs(hav_lat + F.cos(F.radians(a.lat)) * F.cos(F.radians(b.lat)) * hav_lon)
    )
    # Floating-point error can push antipodal points just outside the domain of asin.
    return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * EARTH_RADIUS_M)


def planar_m(a: Point, b: Point) -> Column:
    """Compute the planar distance from degree differences, with no cosine correction or antimeridian wrapping."""
    delta_lat = a.lat - b.lat
    delta_lon = a.lon - b.lon
    return F.sqrt(delta_lat * delta_lat + delta_lon * delta_lon) * METRES_PER_DEGREE


def bearing_deg(start: Point, end: Point) -> Column:
    """Compute the initial great-circle bearing, clockwise from north, in [0, 360)."""
    from_lat = F.radians(start.lat)
    to_lat = F.radians(end.lat)
    delta_lon = F.radians(end.lon - start.lon)
    east = F.sin(delta_lon) * F.cos(to_lat)
    north = F.cos(from_lat) * F.sin(to_lat) - F.sin(from_lat) * F.cos(to_lat) * F.cos(
        delta_lon
    )
    return (F.degrees(F.atan2(east, north)) + 360.0) % 360.0


def wrap_longitude(lon: Column) -> Column:
    """Wrap a longitude to [-180, 180)."""
    return F.pmod(lon + 180.0, F.lit(360.0)) - 180.0


def destination(start: Point, heading_deg: Column, distance_m: Column) -> Point:
    """Compute the great-circle destination from a start point, initial heading and distance."""
    lat = F.radians(start.lat)
    heading = F.radians(heading_deg)
    arc = distance_m / EARTH_RADIUS_M
    # Express the destination as a unit vector, in a frame rotated to put the start at longitude 0.
    north = F.sin(arc) * F.cos(heading)
    east = F.sin(arc) * F.sin(heading)
    x = F.cos(lat) * F.cos(arc) - F.sin(lat) * north
    z = F.sin(lat) * F.cos(arc) + F.cos(lat) * north
    return Point(
        F.degrees(F.atan2(z, F.sqrt(F.pow(x, 2) + F.pow(east, 2)))),
        wrap_longitude(start.lon + F.degrees(F.atan2(east, x))),
    )


def unit_vector(position: Point) -> Vector:
    """Convert a position to a Cartesian unit vector, avoiding special cases at the poles and the antimeridian."""
    lat = F.radians(position.lat)
    lon = F.radians(position.lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def heading_vector(position: Point, heading_deg: Column) -> Vector:
    """Return the unit tangent vector at a position for the given heading."""
    lat = F.radians(position.lat)
    lon = F.radians(position.lon)
    heading = F.radians(heading_deg)
    inward = F.cos(heading) * F.sin(lat)
    east = F.sin(heading)
    z = F.cos(heading) * F.cos(lat)
    return (
        -inward * F.cos(lon) - east * F.sin(lon),
        east * F.cos(lon) - inward * F.sin(lon),
        z,
    )


def position_of(vector: Vector) -> Point:
    """Convert a :func:`unit_vector` back to latitude and longitude."""
    x, y, z = vector
    return Point(F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x)))


def travelled_m(speed_kmh: Column | str, seconds: Column | str) -> Column:
    """Compute the distance travelled at a constant speed."""
    return as_column(speed_kmh) / KMH_PER_MPS * as_column(seconds)


def eta_minutes(distance_m: Column | str, speed_kmh: Column | str) -> Column:
    """Compute the travel time in minutes; null unless the speed is finite and positive."""
    return F.when(
        is_positive(speed_kmh), as_column(distance_m) / 1000 / as_column(speed_kmh) * 60
    )
