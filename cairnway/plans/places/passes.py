"""Detect site geofence crossings between consecutive fixes that are both outside the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    EARTH_RADIUS_M,
    ROW_POSITION,
    POINT_POSITION,
    Position,
    interpolate_great_circle,
    bearing_radians,
    distance_m,
)
from cairnway.functions.values import expand_struct
from cairnway.operators.proximity import VariableRadiusIndex
from cairnway.plans.places.sites import deduplicate_circles
from cairnway.plans.tracks.steps import (
    MAX_STEP_S,
    PREVIOUS_POSITION,
    is_drivable,
    order_fixes_per_vehicle,
    step_seconds,
)
from cairnway.sources.scratch import materialize

# Maximum subsegment length. Paths are looked up in the spatial index by subsegment midpoint.
SUBSEGMENT_LENGTH_M = 100.0

_START = Position("start_lat", "start_lon")
_END = Position("end_lat", "end_lon")
_STEP_COLUMNS = ("reading_id", "previous_id", "vehicle", "timestamp")


def find_missed_passes(readings: DataFrame, site_points: DataFrame) -> DataFrame:
    """Pair each drivable step with the sites that intersect its path but contain neither endpoint.

    The path is the shorter great-circle arc. Any intersecting circle is within half a subsegment
    of some midpoint, so buffering circles by that distance lets the grid find every candidate.
    """
    buffered_circles = deduplicate_circles(site_points, "site_id").withColumns(
        {
            "fence_m": F.col("radius_m"),
            "radius_m": F.col("radius_m") + SUBSEGMENT_LENGTH_M / 2 + 1,
        }
    )
    index = VariableRadiusIndex(buffered_circles)
    # A large index scans its input twice; materialize to avoid sorting all fixes twice.
    midpoints = materialize(index.near(_explode_subsegment_midpoints(readings)))
    pairs = index.pairs(midpoints).select(
        *_STEP_COLUMNS, *_START, *_END, *POINT_POSITION, "site_id", "fence_m"
    )
    pairs = _add_columns_without_inlining(
        pairs,
        start_m=distance_m(_START, POINT_POSITION),
        end_m=distance_m(_END, POINT_POSITION),
    )
    geofence_radius = F.col("fence_m")
    # Null if the circle does not intersect the path.
    covers_fix = F.when(F.least("start_m", "end_m") <= geofence_radius, True).when(
        _cross_track_distance_m(F.col("start_m")) <= geofence_radius, False
    )
    return (
        _add_columns_without_inlining(pairs, covers_fix=covers_fix)
        .where(F.col("covers_fix").isNotNull())
        .groupBy(*_STEP_COLUMNS, "site_id")
        .agg(F.bool_or("covers_fix").alias("covers_fix"))
        .where(~F.col("covers_fix"))
        .select("reading_id", "site_id", "previous_id", "vehicle", "timestamp")
    )


def _explode_subsegment_midpoints(readings: DataFrame) -> DataFrame:
    """Explode each drivable step into one row per subsegment, positioned at its midpoint."""
    metres = F.col("metres")
    seconds = F.col("seconds")
    steps = (
        order_fixes_per_vehicle(readings)
        .rows.withColumn("previous_id", F.col("previous.reading_id"))
        .select(*_STEP_COLUMNS, *PREVIOUS_POSITION, *ROW_POSITION, step_seconds())
        .toDF(*_STEP_COLUMNS, *_START, *_END, "seconds")
        .where(seconds <= MAX_STEP_S)
    )
    num_subsegments = F.ceil(metres / SUBSEGMENT_LENGTH_M)
    subsegments = (
        _add_columns_without_inlining(steps, metres=distance_m(_START, _END))
        .where((metres > 0) & is_drivable(metres, seconds))
        .withColumn("piece", F.explode(F.sequence(F.lit(1), num_subsegments)))
    )
    midpoint = interpolate_great_circle(
        _START, _END, (F.col("piece") - 0.5) / num_subsegments
    )
    return _add_columns_without_inlining(
        subsegments, **dict(zip(ROW_POSITION, midpoint))
    ).select(*_STEP_COLUMNS, *_START, *_END, *ROW_POSITION)


def _add_columns_without_inlining(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without Spark inlining them into later filters and join conditions.

    Each call also gets its own codegen method; a single method for all the geometry expressions
    would be too large to compile.
    """
    extended = rows.withColumns(columns)
    return extended.select(expand_struct(F.struct(*extended.columns)))


def _cross_track_distance_m(start_distance_m: Column) -> Column:
    """Return the point's cross-track distance from the path, or null if an endpoint is nearest."""
    start_angle = bearing_radians(_START, POINT_POSITION) - bearing_radians(
        _START, _END
    )
    end_angle = bearing_radians(_END, POINT_POSITION) - bearing_radians(_END, _START)
    sin_cross_track = F.sin(start_distance_m / EARTH_RADIUS_M) * F.abs(
        F.sin(start_angle)
    )
    return F.when(
        (F.cos(start_angle) > 0) & (F.cos(end_angle) > 0),
        F.asin(sin_cross_track) * EARTH_RADIUS_M,
    )
