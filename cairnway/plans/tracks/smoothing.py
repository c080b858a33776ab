"""Track smoothing: fuse recorded positions with dead reckoning into one track per vehicle.

Recorded positions are noisy and contain outliers, but do not drift. Dead reckoning is smooth, but
drifts. Each neighbouring fix is therefore propagated along the dead-reckoned path to the target
timestamp, giving one position estimate. Estimates far from the median are rejected, and the rest
are averaged, with lower weights for those that may have drifted more.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    ROW_POSITION,
    METRES_PER_DEGREE,
    Position,
    distance_m,
    latitude_delta,
    longitude_delta,
    has_valid_coordinates,
    wrap_longitude,
)
from cairnway.functions.telemetry import (
    has_valid_position,
    has_vehicle_and_timestamp,
    is_plausible_speed,
    is_stationary,
)
from cairnway.functions.values import clamp, holds, is_finite
from cairnway.operators import kernels
from cairnway.operators.sequences import Sequences, order_within_keys
from cairnway.plans.tracks.reckoning import union_with_start_positions
from cairnway.plans.tracks.steps import MAX_STEP_S, TIME_ORDER, step_seconds

NEIGHBOURS_PER_SIDE = 4

# Variance of a recorded position in square metres, and variance added per second of dead reckoning.
FIX_VARIANCE = 4.0
DRIFT_VARIANCE_PER_S = 1.0

# An estimate further than this from the median is an outlier.
AGREEMENT_TOLERANCE_M = 60.0


def smooth(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Estimate a position per vehicle and timestamp, with its ``shift_m`` from the recorded one.

    ``source`` is ``blended`` if the recorded position agrees with the estimate, ``corrected`` if
    it was an outlier, ``reckoned`` if it was missing, and ``unknown`` if no estimate is available.
    """
    point = F.struct(*Position.inside("fix"), "leg", "elapsed", "north", "east")
    # During a long outage, extrapolate from the last fix that was consistent with its predecessor.
    lat, lon = Position.inside("previous.fix")
    expected = _offset(F.col(lat), F.col(lon), F.col("northwards"), F.col("eastwards"))
    is_reliable = ~F.col("is_reading") | (
        distance_m(expected, Position.inside("fix")) <= AGREEMENT_TOLERANCE_M
    )
    smoothed = (
        _build_dead_reckoning_path(readings, starts)
        .last_known(anchor=F.when(is_reliable, point))
        .around("near", point, NEIGHBOURS_PER_SIDE)
        .rows.where("is_reading")
        .select(
            "vehicle",
            *TIME_ORDER,
            "fix",
            "near",
            _propagate_position(F.col("anchor")).alias("far"),
        )
        .withColumn("best", F.coalesce(_blend_estimates("near"), "far"))
        .withColumn(
            "shift_m", distance_m(Position.inside("fix"), Position.inside("best"))
        )
    )
    has_estimate = F.col("best").isNotNull()
    source = (
        F.when(~has_estimate, "unknown")
        .when(F.col("fix").isNull(), "reckoned")
        .when(F.col("shift_m") > AGREEMENT_TOLERANCE_M, "corrected")
        .otherwise("blended")
    )
    return smoothed.select(
        "reading_id",
        "vehicle",
        "timestamp",
        F.when(has_estimate, clamp("best.latitude", -90.0, 90.0)).alias("latitude"),
        wrap_longitude("best.longitude").alias("longitude"),
        source.alias("source"),
        "shift_m",
    )


def _build_dead_reckoning_path(readings: DataFrame, starts: DataFrame) -> Sequences:
    """Deduplicate readings and add running sums of the dead-reckoned displacement.

    The last received reading is kept for each vehicle and timestamp. ``north`` and ``east`` are in
    degrees of latitude. A new ``leg`` begins wherever the displacement is unknown.
    """
    readings = readings.where(has_vehicle_and_timestamp()).select(
        "vehicle",
        *TIME_ORDER,
        (-F.unix_micros("received_at")).alias("age"),
        F.when(has_valid_position(), F.struct(*ROW_POSITION)).alias("fix"),
        F.when(is_plausible_speed(), F.col("speed")).alias("speed"),
        F.when(is_finite("heading"), F.col("heading")).alias("heading"),
    )
    start = F.struct(
        F.col("start_lat").alias("latitude"), F.col("start_lon").alias("longitude")
    )
    starts = starts.where(has_valid_coordinates(Position("start_lat", "start_lon")))
    starts = starts.select("vehicle", F.lit(0).alias("age"), start.alias("fix"))

    has_previous_reading = F.col("previous.is_reading")
    speed = F.coalesce("previous.speed", "speed")
    heading = F.coalesce(
        "previous.heading", "heading", F.when(is_stationary(speed), 0.0)
    )
    seconds = F.when(~has_previous_reading, 0.0).when(
        step_seconds() <= MAX_STEP_S, step_seconds()
    )
    order_cols = ["is_reading", "timestamp", "age", "reading_id"]
    return (
        order_within_keys(
            union_with_start_positions(readings, starts),
            ["vehicle"],
            order_cols,
            accumulating=True,
        )
        .where(~holds(has_previous_reading & (step_seconds() == 0)))
        .with_columns(
            seconds=seconds,
            northwards=latitude_delta(speed, heading, seconds),
            eastwards=longitude_delta(speed, heading, seconds, latitude=0.0),
        )
        .running_sums(
            leg=F.col("northwards").isNull().cast("long"),
            elapsed=F.zeroifnull("seconds"),
            north=F.zeroifnull("northwards"),
            east=F.zeroifnull("eastwards"),
        )
    )


def _offset(lat: Column, lon: Column, north: Column, east: Column) -> Position:
    return Position(lat + north, lon + east / F.cos(F.radians(lat)))


def _propagate_position(anchor: Column) -> Column:
    """Propagate ``anchor`` to the current row by dead reckoning; null if their legs differ."""
    north, east = (F.col(name) - anchor[name] for name in ("north", "east"))
    lat, lon = _offset(anchor["latitude"], anchor["longitude"], north, east)
    position = F.struct(lat.alias("latitude"), lon.alias("longitude"))
    return F.when(anchor["leg"] == F.col("leg"), position)


def _blend_estimates(neighbours_col: str) -> Column:
    """Return the weighted mean of the inliers, falling back to the highest-weighted estimate."""
    blend = partial(
        kernels.blend_votes,
        fix_variance=FIX_VARIANCE,
        drift_variance_per_s=DRIFT_VARIANCE_PER_S,
        agreement_degrees=AGREEMENT_TOLERANCE_M / METRES_PER_DEGREE,
    )
    return F.arrow_udf(
        lambda neighbours: blend(neighbours), "latitude double, longitude double"
    )(neighbours_col)
