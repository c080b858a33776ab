"""Dead reckoning: position estimation from speed and heading.

A reading's speed and heading apply to the interval that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import seconds_between
from cairnway.functions.geo import (
    ROW_POSITION,
    Position,
    distance_m,
    latitude_delta,
    longitude_delta,
    dead_reckon,
    has_valid_coordinates,
)
from cairnway.functions.telemetry import (
    COORDINATE_DECIMALS,
    has_vehicle_and_timestamp,
    is_plausible_speed,
)
from cairnway.functions.values import Value, to_column, holds, is_finite
from cairnway.operators.sequences import order_within_keys
from cairnway.plans.tracks.steps import (
    MAX_STEP_S,
    TIME_ORDER,
    order_fixes_per_vehicle,
    step_seconds,
    order_readings_per_vehicle,
)


def _is_non_polar_position() -> Column:
    return has_valid_coordinates() & (F.abs("latitude") < 90.0)


def _is_valid_anchor() -> Column:
    """Check whether a reading is a valid starting point for dead reckoning."""
    return holds(_is_non_polar_position() & is_plausible_speed() & is_finite("heading"))


def _dead_reckon_from(anchor: str, seconds: Column) -> Position:
    return dead_reckon(
        Position.inside(anchor), f"{anchor}.speed", f"{anchor}.heading", seconds
    )


def project_positions(readings: DataFrame, step_s: Value = 1.0) -> DataFrame:
    """Project each reading's position ahead by ``step_s`` seconds, given as a number or column.

    The result is null unless the position is valid and non-polar, and speed and heading are finite.
    """
    can_project = _is_non_polar_position() & is_finite("speed") & is_finite("heading")
    lat, lon = dead_reckon(ROW_POSITION, "speed", "heading", step_s)
    return readings.select(
        "reading_id",
        F.when(can_project, lat).alias("next_latitude"),
        F.when(can_project, lon).alias("next_longitude"),
    )


def union_with_start_positions(readings: DataFrame, starts: DataFrame) -> DataFrame:
    """Union ``readings`` with ``starts``, adding an ``is_reading`` flag that sorts starts first.

    This attaches each start position to its vehicle without joining on a potentially skewed key.
    """
    start_defaults = {
        "is_reading": F.lit(False),
        "timestamp": F.timestamp_seconds(F.lit(0)),
    }
    return readings.withColumn("is_reading", F.lit(True)).unionByName(
        starts.withColumns({**start_defaults, "reading_id": F.lit(0)}),
        allowMissingColumns=True,
    )


def reconstruct_tracks(
    readings: DataFrame, starts: DataFrame, step_s: Value = 1.0
) -> DataFrame:
    """Compute each vehicle's position after every reading by dead reckoning from its start.

    Every reading advances the vehicle for ``step_s``, unless its speed or heading is null or not
    finite. Latitude is a running sum; longitude is a second running sum that uses the latitude
    before each step. Only the output is rounded. Vehicles without a start position are excluded.
    """
    is_valid_step = is_finite("speed") & is_finite("heading") & is_finite(step_s)
    steps = readings.where(has_vehicle_and_timestamp()).select(
        "vehicle",
        *TIME_ORDER,
        F.when(is_valid_step, latitude_delta("speed", "heading", step_s))
        .otherwise(0.0)
        .alias("north"),
        F.when(
            is_valid_step,
            F.struct("speed", "heading", to_column(step_s).alias("seconds")),
        ).alias("move"),
    )
    starts = starts.select("vehicle", F.col("start_lat").alias("north"), "start_lon")
    previous_lat = F.col("latitude") - F.col("north")
    lon_delta = longitude_delta(
        "move.speed", "move.heading", "move.seconds", previous_lat
    )
    order_cols = ["is_reading", *TIME_ORDER]
    return (
        order_within_keys(
            union_with_start_positions(steps, starts),
            ["vehicle"],
            order_cols,
            accumulating=True,
        )
        .running_sums(
            latitude=F.col("north"), starts=(~F.col("is_reading")).cast("long")
        )
        .running_sums(longitude=F.coalesce("start_lon", lon_delta, F.lit(0.0)))
        .rows.where(F.col("is_reading") & (F.col("starts") > 0))
        .select(
            "reading_id",
            "vehicle",
            "timestamp",
            *(F.round(name, COORDINATE_DECIMALS).alias(name) for name in ROW_POSITION),
        )
    )


def compute_prediction_error(readings: DataFrame) -> DataFrame:
    """Aggregate, per vehicle, the distance between each fix and its prediction from the prior fix.

    The median is exact. It is computed from ranks, so no task holds a vehicle's errors in memory.
    """
    seconds = step_seconds()
    errors = (
        order_fixes_per_vehicle(
            readings, "speed", "heading", _is_valid_anchor().alias("can_anchor")
        )
        .where(F.col("previous.can_anchor") & (seconds > 0) & (seconds <= MAX_STEP_S))
        .with_columns(
            error_m=distance_m(_dead_reckon_from("previous", seconds), ROW_POSITION)
        )
        .ranked_by(["error_m", "reading_id"], rank="rank", size="size")
    )
    is_median_rank = F.abs(F.col("rank") * 2 - F.col("size") - 1) <= 1
    return errors.groupBy("vehicle").agg(
        F.count("*").alias("pairs"),
        F.avg(F.when(is_median_rank, F.col("error_m"))).alias("median_error_m"),
        F.count_if(F.col("error_m") > 10.0).alias("over_10m"),
    )


def fill_gaps(readings: DataFrame) -> DataFrame:
    """Impute each missing or invalid position from the most recent valid anchor reading.

    The estimate and ``anchor_id`` are null if there is no anchor within the last ``MAX_STEP_S``.
    """
    anchor = F.when(
        _is_valid_anchor(), F.struct(*TIME_ORDER, *ROW_POSITION, "speed", "heading")
    )
    timestamped_readings = readings.where(has_vehicle_and_timestamp())
    missing_positions = (
        order_readings_per_vehicle(
            timestamped_readings, *ROW_POSITION, "speed", "heading", accumulating=True
        )
        .last_known(anchor=anchor)
        .rows.where(~holds(has_valid_coordinates()))
    )
    age_s = seconds_between("anchor.timestamp", "timestamp")
    lat, lon = _dead_reckon_from("anchor", age_s)
    return missing_positions.withColumn(
        "anchor", F.when(age_s <= MAX_STEP_S, F.col("anchor"))
    ).select(
        "reading_id",
        F.col("anchor.reading_id").alias("anchor_id"),
        lat.alias("latitude"),
        lon.alias("longitude"),
    )
