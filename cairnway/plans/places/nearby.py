"""Vehicle-to-hut and vehicle-to-vehicle proximity analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    WINDOW_S,
    period_index,
    start_of_period,
    utc_date,
)
from cairnway.functions.geo import ROW_POSITION, POINT_POSITION, Position, as_point
from cairnway.functions.telemetry import is_valid_fix
from cairnway.functions.values import max_struct
from cairnway.operators.joins import lookup_join
from cairnway.operators.nearest import nearest_points
from cairnway.operators.proximity import Fence
from cairnway.plans.huts.geography import get_enabled_hut_points
from cairnway.plans.tracks.steps import TIME_ORDER
from cairnway.sources.scratch import checkpoint, materialize


def compute_hut_traffic(
    readings: DataFrame, huts: DataFrame, radius_m: float = 100.0
) -> DataFrame:
    """Count fixes and vehicles per enabled hut and UTC day. A fix counts for every hut in range."""
    points = checkpoint(get_enabled_hut_points(huts))
    day = utc_date("timestamp").alias("day")
    fixes = readings.where(is_valid_fix()).select(
        "vehicle", day, *TIME_ORDER, *ROW_POSITION
    )
    # Deduplicate positions so traffic is aggregated only once for co-located listings.
    positions = points.groupBy(*POINT_POSITION).agg(F.min("point_id").alias("point_id"))
    traffic_by_position = (
        Fence(checkpoint(positions), radius_m)
        .partial_totals(
            fixes,
            ["day", "vehicle"],
            F.count("*").alias("fixes"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .groupBy(*POINT_POSITION, "day")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    traffic = lookup_join(points, traffic_by_position, POINT_POSITION)
    return traffic.drop(*POINT_POSITION).withColumnRenamed("point_id", "hut_id")


def find_nearest_hut(readings: DataFrame, huts: DataFrame) -> DataFrame:
    """Find the enabled hut nearest to each vehicle's latest fix, at any distance; null if none."""
    latest_fixes = checkpoint(
        readings.where(is_valid_fix())
        .groupBy("vehicle")
        .agg(max_struct(*TIME_ORDER, *ROW_POSITION).alias("last"))
        .select("vehicle", "last.*")
    )
    nearest = nearest_points(latest_fixes, get_enabled_hut_points(huts), "reading_id")
    return latest_fixes.join(nearest, "reading_id", "left").select(
        "vehicle", "reading_id", F.col("point_id").alias("hut_id"), "distance_m"
    )


def detect_encounters(readings: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Find vehicle pairs whose latest fixes in a window are within ``radius_m`` of each other.

    Return each pair's window count, first and last window, and longest consecutive run.
    """
    positions = materialize(
        readings.where(is_valid_fix())
        .groupBy(period_index("timestamp", WINDOW_S).alias("window"), "vehicle")
        .agg(max_struct(*TIME_ORDER, *ROW_POSITION).alias("last"))
        .select("window", "vehicle", *Position.inside("last"))
    )
    other_positions = positions.select(
        "window", F.col("vehicle").alias("vehicle_b"), *as_point()
    )
    encounters = (
        Fence(other_positions, radius_m, on=["window"])
        .pairs(positions.withColumnRenamed("vehicle", "vehicle_a"))
        .where(F.col("vehicle_a") < F.col("vehicle_b"))
    )
    # A pair has at most one row per window, so the time range bounds its partition size.
    # Gaps and islands: window index minus row number is constant across consecutive windows.
    pair_key = ("vehicle_a", "vehicle_b")
    run_id = F.col("window") - F.row_number().over(
        Window.partitionBy(*pair_key).orderBy("window")
    )
    return (
        encounters.withColumn("run", run_id)
        .groupBy(*pair_key, "run")
        .agg(
            F.count("*").alias("n"),
            F.min("window").alias("first"),
            F.max("window").alias("last"),
        )
        .groupBy(*pair_key)
        .agg(
            F.sum("n").alias("windows"),
            start_of_period(F.min("first"), WINDOW_S).alias("first_window"),
            start_of_period(F.max("last"), WINDOW_S).alias("last_window"),
            F.max("n").alias("longest_run"),
        )
    )
