"""Distance, visit and occupancy metrics for the fleet base, geofenced around the base points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import WINDOW_S, period_index, start_of_period
from cairnway.functions.geo import ROW_POSITION, Position, as_point
from cairnway.functions.telemetry import is_valid_fix
from cairnway.operators.nearest import with_nearest_point
from cairnway.operators.proximity import DEFAULT_RADIUS_M, Fence
from cairnway.plans.tracks.episodes import MAX_TRIP_GAP_S
from cairnway.plans.tracks.steps import (
    TIME_ORDER,
    step_seconds,
    order_readings_per_vehicle,
)

_BASE_POSITION = Position("base_lat", "base_lon")


def build_base_geofence(
    base_points: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> Fence:
    return Fence(base_points.select(*as_point(_BASE_POSITION)), radius_m)


def compute_base_distance(readings: DataFrame, base_points: DataFrame) -> DataFrame:
    """Return each reading's nearest base point and distance, or nulls if it has no position."""
    points = base_points.select("point_id", *as_point(_BASE_POSITION))
    nearest = with_nearest_point(
        readings.select("reading_id", *ROW_POSITION), points, "reading_id"
    )
    return nearest.select("reading_id", "point_id", "distance_m")


def _flag_fixes_in_geofence(readings: DataFrame, geofence: Fence) -> DataFrame:
    return geofence.flag(
        readings.where(is_valid_fix()).select("vehicle", *TIME_ORDER, *ROW_POSITION),
        "inside",
    )


def detect_base_visits(
    readings: DataFrame, geofence: Fence, max_gap_s: float = MAX_TRIP_GAP_S
) -> DataFrame:
    """Sessionise each vehicle's consecutive fixes inside the geofence into visits.

    ``left_at`` is the time of the first fix outside. It is null if the visit ends with the
    vehicle's last fix or with a reporting gap longer than ``max_gap_s``.
    """
    inside = F.col("inside")
    timestamp = F.col("timestamp")
    # The exit fix is included in the visit it closes.
    continues_visit = F.col("previous.inside") & (step_seconds() <= max_gap_s)
    return (
        order_readings_per_vehicle(
            _flag_fixes_in_geofence(readings, geofence), "inside"
        )
        .runs(
            "visit_no",
            member=inside | continues_visit,
            continues=continues_visit,
            entered_at=(F.min, timestamp),
            last_inside_at=(F.max, F.when(inside, timestamp)),
            left_at=(F.max, F.when(~inside, timestamp)),
            fixes=(F.sum, inside.cast("long")),
        )
        .withColumn("visit_no", F.col("visit_no").cast("int"))
    )


def compute_occupancy(readings: DataFrame, geofence: Fence) -> DataFrame:
    """Count present, newly arrived and active vehicles for each window with a geofence hit."""
    window_index = period_index("timestamp", WINDOW_S)
    # Each hit also emits a marker row in the next window, so the vehicle is not an arrival there.
    marker_flags = F.when(F.col("inside"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    is_marker = F.col("is_trace")
    is_present = F.col("hits") > 0
    return (
        _flag_fixes_in_geofence(readings, geofence)
        .withColumn("is_trace", F.explode(marker_flags))
        .groupBy((window_index + is_marker.cast("long")).alias("window"), "vehicle")
        .agg(
            F.count_if(F.col("inside") & ~is_marker).alias("hits"),
            F.bool_or(~is_marker).alias("is_active"),
            F.bool_or(is_marker).alias("was_present"),
        )
        .groupBy(start_of_period("window", WINDOW_S).alias("window_start"))
        .agg(
            F.sum("hits").alias("hits"),
            F.count_if(is_present).alias("vehicles"),
            F.count_if(is_present & ~F.col("was_present")).alias("arrivals"),
            F.count_if("is_active").alias("fleet_vehicles"),
        )
        .where(is_present)
    )
