"""Geometry on a spherical Earth. Angles are in degrees, distances in metres and speeds in km/h."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions.values import Value, to_column

# Earth's radius for great-circle distances, and the coarser approximation for dead reckoning.
EARTH_RADIUS_M = 6_371_000.0
DEAD_RECKONING_KM_PER_DEGREE = 111.0

METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)


class Position(NamedTuple):
    """A latitude/longitude pair of columns, column names or literals."""

    lat: Value
    lon: Value

    @classmethod
    def inside(cls, struct_name: str) -> Position:
        return cls(f"{struct_name}.latitude", f"{struct_name}.longitude")


# Coordinate columns of a row, and of the point matched to it by a spatial join.
ROW_POSITION = Position("latitude", "longitude")
POINT_POSITION = Position("point_lat", "point_lon")


def as_point(position: Position = ROW_POSITION) -> list[Column]:
    """Alias a position to the column names used on the point side of a spatial join."""
    return [
        to_column(position.lat).alias(POINT_POSITION.lat),
        to_column(position.lon).alias(POINT_POSITION.lon),
    ]


def has_valid_coordinates(position: Position = ROW_POSITION) -> Column:
    """Check that both coordinates are in range and not NaN. Supports Parquet predicate pushdown."""
    return to_column(position.lat).between(-90.0, 90.0) & to_column(
        position.lon
    ).between(-180.0, 180.0)


def distance_m(start: Position, end: Position) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null or NaN."""
    lat1, lon1, lat2, lon2 = (to_column(value) for value in (*start, *end))
    lat_term = F.pow(F.sin(F.radians(lat2 - lat1) * 0.5), 2)
    lon_term = F.pow(F.sin(F.radians(lon2 - lon1) * 0.5), 2)
    haversine = lat_term + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lon_term
    # Rounding can push the sum above 1 at antipodes, so clamp to avoid a negative sqrt argument.
    half_angle = F.atan2(
        F.sqrt(haversine), F.sqrt(F.greatest(1.0 - haversine, F.lit(0.0)))
    )
    return F.nanvl(half_angle * (2 * EARTH_RADIUS_M), F.lit(None))


def cartesian_m(position: Position = ROW_POSITION) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates.

    Euclidean distances between these points have the same ordering as great-circle distances.
    """
    lat = F.radians(to_column(position.lat))
    lon = F.radians(to_column(position.lon))
    axis_distance = F.cos(lat) * EARTH_RADIUS_M
    return {
        "x": axis_distance * F.cos(lon),
        "y": axis_distance * F.sin(lon),
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def bearing_radians(start: Position, end: Position) -> Column:
    """Return the initial bearing from ``start`` to ``end``, in radians clockwise from north."""
    lat1 = F.radians(to_column(start.lat))
    lat2 = F.radians(to_column(end.lat))
    delta_lon = F.radians(to_column(end.lon) - to_column(start.lon))
    north = F.sin(lat2 - lat1) + 2 * F.sin(lat1) * F.cos(lat2) * F.pow(
        F.sin(delta_lon / 2), 2
    )
    return F.atan2(F.sin(delta_lon) * F.cos(lat2), north)


def interpolate_great_circle(
    start: Position, end: Position, fraction: Column
) -> Position:
    """Project the point at ``fraction`` along the chord onto the shorter great-circle arc."""
    start_xyz = cartesian_m(start)
    end_xyz = cartesian_m(end)
    x, y, z = (
        start_xyz[axis] * (1 - fraction) + end_xyz[axis] * fraction for axis in "xyz"
    )
    return Position(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))


def latitude_delta(speed: Value, heading: Value, seconds: Value) -> Column:
    """Return the change in latitude after ``seconds`` at a constant speed and heading."""
    north = F.cos(F.radians(to_column(heading)))
    return _distance_travelled_km(speed, seconds) * north / DEAD_RECKONING_KM_PER_DEGREE


def longitude_delta(
    speed: Value, heading: Value, seconds: Value, latitude: Value
) -> Column:
    """Return the change in longitude at a constant speed and heading, starting at ``latitude``."""
    east = F.sin(F.radians(to_column(heading)))
    km_per_degree = F.cos(F.radians(to_column(latitude))) * DEAD_RECKONING_KM_PER_DEGREE
    return _distance_travelled_km(speed, seconds) * east / km_per_degree


def dead_reckon(
    start: Position, speed: Value, heading: Value, seconds: Value
) -> Position:
    """Estimate the next position by dead reckoning, without rounding or wrapping."""
    return Position(
        to_column(start.lat) + latitude_delta(speed, heading, seconds),
        to_column(start.lon) + longitude_delta(speed, heading, seconds, start.lat),
    )


def _distance_travelled_km(speed: Value, seconds: Value) -> Column:
    return to_column(speed) * to_column(seconds) / 3600.0


def wrap_heading(heading: Value) -> Column:
    """Normalise a heading to [0, 360)."""
    return F.pmod(to_column(heading), F.lit(360.0))


def heading_difference(start: Value, end: Value) -> Column:
    """Return the smaller angle between two headings."""
    angle = F.abs(to_column(end) - to_column(start)) % 360.0
    return F.least(angle, 360.0 - angle)


def wrap_longitude(longitude: Value) -> Column:
    """Normalise a longitude to [-180, 180), preserving in-range values exactly."""
    lon = to_column(longitude)
    wrapped = F.pmod(lon + 180.0, F.lit(360.0)) - 180.0
    return F.when((lon >= -180.0) & (lon < 180.0), lon).otherwise(wrapped)


def longitude_difference(start: Value, end: Value) -> Column:
    """Return the shortest signed longitude difference, resolving ties eastward."""
    delta = to_column(end) - to_column(start)
    return (
        F.when(delta > 180.0, delta - 360.0)
        .when(delta <= -180.0, delta + 360.0)
        .otherwise(delta)
    )


def interpolate_linear(start: Position, end: Position, fraction: Value) -> Position:
    """Linearly interpolate latitude and longitude at ``fraction``, without wrapping the result."""
    lat = to_column(start.lat)
    lon = to_column(start.lon)
    return Position(
        lat + (to_column(end.lat) - lat) * to_column(fraction),
        lon + longitude_difference(lon, end.lon) * to_column(fraction),
    )


def map_cell(cells_per_degree: Column | int) -> list[Column]:
    """Return the row's ``cell_lat`` and ``cell_lon`` indexes on a latitude/longitude grid."""
    return [
        F.floor(F.col("latitude") * cells_per_degree).alias("cell_lat"),
        F.floor(F.col("longitude") * cells_per_degree).alias("cell_lon"),
    ]


def pack_map_cell(cell_lat: Value, cell_lon: Value) -> Column:
    """Pack both grid cell indexes into one integer that sorts by latitude index first."""
    return F.shiftleft(to_column(cell_lat), 32) + (to_column(cell_lon) + 2**31)


def unpack_map_cell(cell: Value) -> list[Column]:
    return [
        F.shiftright(to_column(cell), 32).alias("cell_lat"),
        (to_column(cell).bitwiseAND(2**32 - 1) - 2**31).alias("cell_lon"),
    ]
