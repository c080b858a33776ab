"""Metrics for the steps between a vehicle's consecutive readings.

Readings are ordered by timestamp and then by id, and are not deduplicated. A *fix* is a reading
with a vehicle, a timestamp and valid coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import seconds_between
from cairnway.functions.geo import (
    ROW_POSITION,
    Position,
    distance_m,
    heading_difference,
)
from cairnway.functions.telemetry import MAX_SPEED_KMH, has_usable_speed, is_valid_fix
from cairnway.functions.values import is_finite
from cairnway.operators.sequences import Sequences, order_within_keys

TIME_ORDER = ("timestamp", "reading_id")
PREVIOUS_POSITION = Position.inside("previous")

# A vehicle's movement is treated as unknown across gaps longer than this.
MAX_STEP_S = 60

KMH_PER_METRE_PER_SECOND = 3.6


def order_readings_per_vehicle(
    readings: DataFrame, *columns: Column | str, accumulating: bool = False
) -> Sequences:
    """Order each vehicle's readings by time, shuffling only the keys and ``columns``."""
    projected_df = readings.select("vehicle", *TIME_ORDER, *columns)
    return order_within_keys(
        projected_df, ["vehicle"], TIME_ORDER, accumulating=accumulating
    )


def order_fixes_per_vehicle(readings: DataFrame, *columns: Column | str) -> Sequences:
    return order_readings_per_vehicle(
        readings.where(is_valid_fix()), *ROW_POSITION, *columns
    )


def step_seconds() -> Column:
    return seconds_between("previous.timestamp", "timestamp")


def step_metres() -> Column:
    return distance_m(PREVIOUS_POSITION, ROW_POSITION)


def implied_speed(metres: Column, seconds: Column) -> Column:
    """Return a step's average speed in km/h, or null if its duration is zero."""
    return F.try_divide(metres * KMH_PER_METRE_PER_SECOND, seconds)


def is_drivable(metres: Column, seconds: Column) -> Column:
    return implied_speed(metres, seconds) <= MAX_SPEED_KMH


def compute_segments(readings: DataFrame) -> DataFrame:
    """Compute the elapsed time, distance and speed between each vehicle's consecutive fixes."""
    steps = order_fixes_per_vehicle(readings).rows.where(F.col("previous").isNotNull())
    return steps.select(
        "reading_id",
        "vehicle",
        F.col("previous.reading_id").alias("previous_id"),
        step_seconds().alias("seconds"),
        step_metres().alias("distance_m"),
    ).withColumn("implied_speed", implied_speed(F.col("distance_m"), F.col("seconds")))


def detect_spikes(readings: DataFrame, jump_threshold_m: float = 500.0) -> DataFrame:
    """Return fixes far from both neighbours, where the neighbours are close in space and time."""
    fix = F.struct(*TIME_ORDER, *ROW_POSITION)
    jumps = order_fixes_per_vehicle(readings).rows.where(
        step_metres() > jump_threshold_m
    )
    # Jumps are rare. Emit one row per endpoint to group a fix's incoming and outgoing jumps.
    endpoints = F.array(
        F.struct(fix.alias("fix"), F.col("previous").alias("other")),
        F.struct(F.col("previous").alias("fix"), fix.alias("other")),
    )
    before = Position.inside("before")
    after = Position.inside("after")
    return (
        jumps.select("vehicle", F.inline(endpoints))
        .groupBy("vehicle", "fix")
        .agg(F.min("other").alias("before"), F.max("other").alias("after"))
        .where(F.col("before") != F.col("after"))
        .where(distance_m(before, after) <= jump_threshold_m)
        .where(seconds_between("before.timestamp", "after.timestamp") <= MAX_STEP_S)
        .select(
            "fix.reading_id",
            "vehicle",
            "fix.timestamp",
            distance_m(before, Position.inside("fix")).alias("from_previous_m"),
            distance_m(Position.inside("fix"), after).alias("to_next_m"),
        )
    )


def harsh_manoeuvres(
    readings: DataFrame,
    max_kmh_per_second: float = 9.0,
    max_degrees_per_second: float = 15.0,
    min_turn_speed_kmh: float = 50.0,
    step_range_s: tuple[float, float] = (1, 10),
) -> DataFrame:
    """Return one row per reading and ``kind`` of harsh change since the previous one, with its rate.

    Steps outside ``step_range_s`` are skipped: shorter ones are noisy, longer ones too coarse.
    """
    ordered_df = order_readings_per_vehicle(
        readings.where(has_usable_speed()), "speed", "heading"
    ).rows
    seconds = step_seconds()
    speed_delta = F.col("speed") - F.col("previous.speed")
    has_headings = is_finite("heading") & is_finite("previous.heading")
    is_turn_candidate = has_headings & (F.col("speed") >= min_turn_speed_kmh)
    heading_delta = F.when(
        is_turn_candidate, heading_difference("previous.heading", "heading")
    )

    def build_candidate(kind: str, delta: Column, threshold: float) -> Column:
        rate = F.try_divide(delta, seconds)
        return F.struct(
            F.lit(kind).alias("kind"),
            rate.alias("rate"),
            F.lit(threshold).alias("limit"),
        )

    candidates = F.array(
        build_candidate("accelerate", speed_delta, max_kmh_per_second),
        build_candidate("brake", -speed_delta, max_kmh_per_second),
        build_candidate("turn", heading_delta, max_degrees_per_second),
    )
    return (
        ordered_df.where(seconds.between(*step_range_s))
        .select("reading_id", "vehicle", "timestamp", F.inline(candidates))
        .where(F.col("rate") > F.col("limit"))
        .select("reading_id", "kind", "vehicle", "timestamp", "rate")
    )
