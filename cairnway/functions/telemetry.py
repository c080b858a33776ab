"""Validation predicates and output precision for GPS readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions.geo import has_valid_coordinates, wrap_heading
from cairnway.functions.values import Value, to_column

# Speeds below the minimum count as stationary; speeds above the maximum are sensor errors.
MIN_MOVING_SPEED_KMH = 2.0
MAX_SPEED_KMH = 300.0

# Decimal places for published coordinates, and for published speeds and headings.
COORDINATE_DECIMALS = 6
MOTION_DECIMALS = 2


def has_vehicle_and_timestamp() -> Column:
    """Check that the vehicle and timestamp are both non-null."""
    return F.col("vehicle").isNotNull() & F.col("timestamp").isNotNull()


def is_valid_fix() -> Column:
    """Check that the reading has a vehicle, a timestamp and valid coordinates."""
    return has_vehicle_and_timestamp() & has_valid_coordinates()


def has_valid_position() -> Column:
    """Check that coordinates are valid and not (0, 0), which receivers report without a fix."""
    return has_valid_coordinates() & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )


def is_plausible_speed(speed: Value = "speed") -> Column:
    return to_column(speed).between(0.0, MAX_SPEED_KMH)


def has_usable_speed() -> Column:
    """Check that the reading has a vehicle, a timestamp and a plausible speed."""
    return has_vehicle_and_timestamp() & is_plausible_speed()


def is_moving(speed: Value = "speed") -> Column:
    return to_column(speed).between(MIN_MOVING_SPEED_KMH, MAX_SPEED_KMH)


def is_stationary(speed: Value = "speed") -> Column:
    return (to_column(speed) >= 0.0) & (to_column(speed) < MIN_MOVING_SPEED_KMH)


def round_to_published_precision() -> dict[str, Column]:
    """Round the four numeric GPS fields for publishing, with ties rounded away from zero.

    The heading is wrapped before rounding, so 359.996 becomes 360.0.
    """
    return {
        "latitude": F.round("latitude", COORDINATE_DECIMALS),
        "longitude": F.round("longitude", COORDINATE_DECIMALS),
        "speed": F.round("speed", MOTION_DECIMALS),
        "heading": F.round(wrap_heading("heading"), MOTION_DECIMALS),
    }
