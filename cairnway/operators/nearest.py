"""Exact nearest-neighbour joins for any distance and point density.

Input rows have ``latitude`` and ``longitude``; points have ``point_id``, ``point_lat`` and
``point_lon``. Distance ties are broken by the lowest ``point_id``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    EARTH_RADIUS_M,
    ROW_POSITION,
    POINT_POSITION,
    Position,
    distance_m,
    has_valid_coordinates,
)
from cairnway.operators.proximity import Fence
from cairnway.sources.scratch import checkpoint

MAX_DISTANCE_M = math.ceil(math.pi * EARTH_RADIUS_M)

# Up to this many points are inlined into an expression to avoid shuffling the input rows.
MAX_BRUTE_FORCE_POINTS = 32


def nearest_points(
    df: DataFrame,
    points: DataFrame,
    key: str,
    count: int = 1,
    within_m: float = MAX_DISTANCE_M,
) -> DataFrame:
    """Return the ``count`` nearest points for each row.

    The output columns are ``key``, ``rank``, ``point_id`` and ``distance_m``.
    """
    # Among points with identical coordinates, only the ``count`` lowest ids can be in the result.
    id_rank = F.row_number().over(
        Window.partitionBy(*POINT_POSITION).orderBy("point_id")
    )
    points = points.select("point_id", *POINT_POSITION, id_rank.alias("_copy"))
    geofence = Fence(
        checkpoint(points.where(F.col("_copy") <= count).drop("_copy")), within_m
    )
    nearest = geofence.nearest(df.select(key, *ROW_POSITION), [key], count)
    return nearest.select(key, "rank", "point_id", "distance_m")


def with_nearest_point(df: DataFrame, points: DataFrame, key: str) -> DataFrame:
    """Add the ``point_id`` and ``distance_m`` of each row's nearest point, with no distance limit.

    Both are null if the row has invalid coordinates or no point is valid. ``key`` must be unique.
    """
    points = points.where(has_valid_coordinates(POINT_POSITION)).select(
        "point_id", *POINT_POSITION
    )
    collected_points = points.take(MAX_BRUTE_FORCE_POINTS + 1)
    if 0 < len(collected_points) <= MAX_BRUTE_FORCE_POINTS:
        return _nearest_by_brute_force(df, sorted(collected_points))
    return df.join(nearest_points(df, points, key).drop("rank"), key, "left")


def _nearest_by_brute_force(df: DataFrame, points: list[Row]) -> DataFrame:
    def format_points(template: str) -> str:
        return ", ".join(template.format(**point.asDict()) for point in points)

    # Must match ``distance_m`` bit for bit, as different haversines can round to the same distance.
    # Spark's subexpression elimination evaluates the repeated term once, in a separate method,
    # which keeps the generated code small enough to compile.
    haversine = (
        "(pow(sin(radians(({point_lat!r}D) - _lat) * 0.5D), 2) + cos(radians(_lat))"
        " * cos(radians({point_lat!r}D)) * pow(sin(radians(({point_lon!r}D) - _lon) * 0.5D), 2))"
    )
    half_angle = f"atan2(sqrt({haversine}), sqrt(greatest(1D - {haversine}, 0D)))"
    distances = format_points(f"{half_angle} * {2 * EARTH_RADIUS_M}D")
    nearest_index = F.expr(
        f"int(array_position(array({distances}), least({distances}, 1E9D))) - 1"
    )
    valid_coords = {
        "_lat": F.when(has_valid_coordinates(), F.col(ROW_POSITION.lat)),
        "_lon": F.col(ROW_POSITION.lon),
    }
    indexed_df = df.withColumns(valid_coords).withColumn("_chosen", nearest_index)
    point_id, lat, lon = (
        F.expr(f"get(array({format_points(literal)}), _chosen)")
        for literal in ("{point_id}L", "{point_lat!r}D", "{point_lon!r}D")
    )
    return indexed_df.select(
        *df.columns,
        point_id.alias("point_id"),
        distance_m(ROW_POSITION, Position(lat, lon)).alias("distance_m"),
    )
