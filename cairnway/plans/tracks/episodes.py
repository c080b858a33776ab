"""Sessionization of vehicle tracks into trips, stops and speeding episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import WINDOW_S, seconds_between
from cairnway.functions.geo import ROW_POSITION
from cairnway.functions.telemetry import (
    has_usable_speed,
    is_plausible_speed,
    is_stationary,
)
from cairnway.operators.sequences import first_in_order, last_in_order
from cairnway.plans.tracks.steps import (
    MAX_STEP_S,
    is_drivable,
    order_fixes_per_vehicle,
    step_metres,
    step_seconds,
    order_readings_per_vehicle,
)

# A reporting gap longer than this ends a trip, a visit or a session.
MAX_TRIP_GAP_S = 300


def detect_trips(readings: DataFrame, pause_s: float = MAX_TRIP_GAP_S) -> DataFrame:
    """Split tracks into trips and return each trip's endpoints, fix count and distance.

    Physically implausible steps are excluded from the distance.
    """
    is_same_trip = step_seconds() <= pause_s
    metres = F.col("metres")
    driven_m = F.when(
        is_same_trip & is_drivable(metres, step_seconds()), metres
    ).otherwise(0.0)
    return (
        order_fixes_per_vehicle(readings)
        .with_columns(metres=step_metres())
        .runs(
            "trip_no",
            continues=is_same_trip,
            start_time=(F.min, "timestamp"),
            end_time=(F.max, "timestamp"),
            start_latitude=(first_in_order, "latitude"),
            start_longitude=(first_in_order, "longitude"),
            end_latitude=(last_in_order, "latitude"),
            end_longitude=(last_in_order, "longitude"),
            fixes=(F.sum, 1),
            distance_m=(F.sum, driven_m),
        )
        .withColumn("trip_no", F.col("trip_no").cast("int"))
    )


def detect_stops(readings: DataFrame, min_duration_s: float = 60) -> DataFrame:
    """Detect runs of stationary fixes that last at least ``min_duration_s``.

    Each stop takes the position of its first fix.
    Fixes without a plausible speed are ignored and do not interrupt a stop.
    """
    return (
        order_fixes_per_vehicle(readings.where(is_plausible_speed()), "speed")
        .runs(
            "stop",
            member=is_stationary(),
            continues=is_stationary("previous.speed") & (step_seconds() <= MAX_STEP_S),
            start_time=(F.min, "timestamp"),
            end_time=(F.max, "timestamp"),
            fixes=(F.sum, 1),
            latitude=(first_in_order, "latitude"),
            longitude=(first_in_order, "longitude"),
        )
        .withColumn("seconds", seconds_between("start_time", "end_time"))
        .where(F.col("seconds") >= min_duration_s)
        .select("vehicle", "start_time", "end_time", "seconds", "fixes", *ROW_POSITION)
    )


def detect_speeding(
    readings: DataFrame, limit_kmh: float = 100.0, min_duration_s: float = 10
) -> DataFrame:
    """Detect runs of readings above ``limit_kmh`` that last at least ``min_duration_s``.

    Each episode reports its average speed, its peak speed and when it first reached that peak.
    Readings without a plausible speed are ignored. A gap longer than ``WINDOW_S`` ends a run.
    """
    return (
        order_readings_per_vehicle(readings.where(has_usable_speed()), "speed")
        .runs(
            "episode",
            member=F.col("speed") > limit_kmh,
            continues=(F.col("previous.speed") > limit_kmh)
            & (step_seconds() <= WINDOW_S),
            start_time=(F.min, "timestamp"),
            end_time=(F.max, "timestamp"),
            readings=(F.sum, 1),
            speed_sum=(F.sum, "speed"),
            peak=(F.min, F.struct(-F.col("speed"), "timestamp", "speed")),
        )
        .where(seconds_between("start_time", "end_time") >= min_duration_s)
        .selectExpr(
            "vehicle",
            "start_time",
            "end_time",
            "readings",
            "speed_sum / readings AS avg_speed",
            "peak.speed AS max_speed",
            "peak.timestamp AS peak_time",
        )
    )
