"""Drive time estimation based on the fleet's historical drives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    DAY_S,
    period_index,
    add_seconds,
    seconds_between,
)
from cairnway.functions.geo import ROW_POSITION, Position, distance_m
from cairnway.functions.telemetry import is_moving, is_plausible_speed
from cairnway.operators.joins import lookup_join
from cairnway.operators.sequences import first_in_order, last_in_order
from cairnway.plans.tracks.steps import (
    MAX_STEP_S,
    order_fixes_per_vehicle,
    step_seconds,
)
from cairnway.sources.scratch import materialize_and_measure

MIN_DRIVE_DURATION_S = 30

# The time spent starting and stopping, expressed as a roughly equivalent extra distance.
_OVERHEAD_M = 100.0
# Shrinkage prior: a vehicle's pace offset gets 50% weight at this number of drives.
_PRIOR_DRIVES = 3


def detect_drives(readings: DataFrame) -> DataFrame:
    """Detect runs of moving fixes that last at least ``MIN_DRIVE_DURATION_S``.

    Each drive has a duration (``seconds``) and a straight-line distance (``metres``).
    Fixes without a plausible speed are ignored and do not interrupt a drive.
    """
    return (
        order_fixes_per_vehicle(readings.where(is_plausible_speed()), "speed")
        .runs(
            "drive",
            member=is_moving(),
            continues=is_moving("previous.speed") & (step_seconds() <= MAX_STEP_S),
            start_time=(F.min, "timestamp"),
            end_time=(F.max, "timestamp"),
            origin=(first_in_order, F.struct(*ROW_POSITION)),
            goal=(last_in_order, F.struct(*ROW_POSITION)),
        )
        .select(
            "vehicle",
            "start_time",
            "end_time",
            seconds_between("start_time", "end_time").alias("seconds"),
            distance_m(Position.inside("origin"), Position.inside("goal")).alias(
                "metres"
            ),
        )
        .where(F.col("seconds") >= MIN_DRIVE_DURATION_S)
    )


def estimate_drive_times(trips: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to ``trips``, using only its ``vehicle`` and ``metres`` columns.

    The estimate uses the fleet's median pace for the distance band, scaled by a per-vehicle
    factor. Medians make it robust to position outliers. Distance bands missing from ``history``
    fall back to its overall median duration.
    """
    effective_distance = F.col("metres") + _OVERHEAD_M
    distance_band = F.floor(2 * F.log2(effective_distance)).alias("band")
    log_pace = F.log(F.col("seconds") / effective_distance)
    fleet_paces = history.groupBy(distance_band).agg(
        _approx_median(log_pace).alias("fleet_pace")
    )

    def with_fleet_pace(df: DataFrame) -> DataFrame:
        # Safe to broadcast: distances on Earth span fewer than 40 bands.
        return df.select("*", distance_band).join(
            F.broadcast(fleet_paces), "band", "left"
        )

    weight = F.count("*") / (F.count("*") + _PRIOR_DRIVES)
    pace_offset = (weight * _approx_median(log_pace - F.col("fleet_pace"))).alias(
        "own_pace"
    )
    vehicle_offsets = with_fleet_pace(history).groupBy("vehicle").agg(pace_offset)
    [median_seconds] = history.agg(F.exp(_approx_median(F.log("seconds")))).first()
    seconds = effective_distance * F.exp(F.col("fleet_pace") + F.zeroifnull("own_pace"))
    predicted = F.greatest(
        F.coalesce(seconds, F.lit(median_seconds)), F.lit(MIN_DRIVE_DURATION_S)
    )
    return lookup_join(
        with_fleet_pace(trips), vehicle_offsets, ["vehicle"], "left"
    ).select(*trips.columns, predicted.alias("predicted_seconds"))


def forecast_last_day(readings: DataFrame) -> DataFrame:
    """Forecast drive times for the latest UTC day that has any drives.

    The history includes only drives known to have ended before that day.
    """
    start_day = period_index("start_time", DAY_S)
    drives, last_day = materialize_and_measure(
        detect_drives(readings), F.max(start_day)
    )
    is_complete = period_index(add_seconds("end_time", MAX_STEP_S), DAY_S) < F.lit(
        last_day
    )
    return estimate_drive_times(
        drives.where(start_day == F.lit(last_day)), drives.where(is_complete)
    ).select(
        "vehicle",
        "start_time",
        F.col("seconds").alias("actual_seconds"),
        "predicted_seconds",
    )


def _approx_median(log_value: Column) -> Column:
    """Approximate the median of a log-scale column, to within 1% on the original scale.

    Rounding lowers cardinality, keeping the aggregation state small and independent of row order.
    """
    return F.median(F.rint(log_value * 100) / 100)
