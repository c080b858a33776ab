"""Daily per-vehicle summary of distance driven, moving time, idle time and fixes at the base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.event_time import add_seconds, utc_date
from cairnway.functions.telemetry import is_valid_fix, is_moving, is_stationary
from cairnway.operators.proximity import Fence
from cairnway.plans.tracks.steps import (
    MAX_STEP_S,
    is_drivable,
    order_fixes_per_vehicle,
    step_metres,
    step_seconds,
)
from cairnway.sources.stored import StoredTable


class DailySummaries:
    """Incrementally maintained ``table`` of ``daily_summary`` results, partitioned by day.

    A late-arriving fix changes the adjacent steps, so a day must be recomputed from all its fixes.
    Input fixes are therefore persisted in a hidden subdirectory of the table.
    """

    SCHEMA = """
        vehicle string, day date, fixes long, base_fixes long,
        distance_m double, moving_seconds double, idle_seconds double
    """
    FIXES = """
        reading_id long, vehicle string, latitude double, longitude double, speed double,
        timestamp timestamp, day date
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, self.SCHEMA, "day")
        self._fixes = StoredTable(spark, f"{location}/_inputs/fixes", self.FIXES, "day")

    def load(self, readings: DataFrame, geofence: Fence) -> None:
        """Recompute the partitions affected by ``readings``. Reloaded readings are deduplicated."""
        fixes = readings.where(is_valid_fix()).withColumn("day", utc_date("timestamp"))
        self._fixes.recover()
        if not self._fixes.exists():
            self._fixes.replace(fixes)
            self.table.replace(daily_summary(self._fixes.read(), geofence))
            return
        existing_fixes = self._fixes.read(self._fixes.partitions_of(fixes))
        self._fixes.replace(
            existing_fixes.union(fixes.select(*existing_fixes.columns)).distinct()
        )

        # A step that crosses midnight is attributed to the previous day.
        step_day = utc_date(add_seconds("timestamp", -MAX_STEP_S))
        affected_days = self._days(fixes, step_day, F.col("day"))
        required_fixes = self._fixes.read(
            {*affected_days, *self._days(fixes, F.date_add("day", 1))}
        )
        summary = daily_summary(required_fixes, geofence)
        self.table.replace(
            summary.where(F.col("day").cast("string").isin(affected_days))
        )

    def _days(self, fixes: DataFrame, *day_columns: Column) -> list[str]:
        return self.table.partitions_of(
            fixes.select(F.explode(F.array(*day_columns)).alias("day"))
        )


def daily_summary(readings: DataFrame, geofence: Fence) -> DataFrame:
    """Aggregate fixes to one row per vehicle and UTC day.

    Each step is attributed to the day it starts. Steps that span a reporting gap or are physically
    implausible are excluded from the distance and time totals.
    """
    metres = F.col("metres")
    seconds = F.col("seconds")
    is_valid_step = (seconds <= MAX_STEP_S) & is_drivable(metres, seconds)

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    partial_totals = (
        geofence.flag(order_fixes_per_vehicle(readings, "speed").rows, "inside")
        .withColumns({"metres": step_metres(), "seconds": step_seconds()})
        .groupBy(
            "vehicle",
            utc_date("timestamp").alias("fix_day"),
            utc_date(F.coalesce("previous.timestamp", "timestamp")).alias("step_day"),
        )
        .agg(
            F.count("*").alias("fixes"),
            F.count_if("inside").alias("base_fixes"),
            sum_if(metres, is_valid_step).alias("distance_m"),
            sum_if(seconds, is_valid_step & is_moving("previous.speed")).alias(
                "moving_seconds"
            ),
            sum_if(seconds, is_valid_step & is_stationary("previous.speed")).alias(
                "idle_seconds"
            ),
        )
    )
    day_col_by_metric = {
        "fixes": "fix_day",
        "base_fixes": "fix_day",
        "distance_m": "step_day",
        "moving_seconds": "step_day",
        "idle_seconds": "step_day",
    }
    day = F.col("day")
    return (
        partial_totals.withColumn(
            "day", F.explode(F.array_distinct(F.array("fix_day", "step_day")))
        )
        .groupBy("vehicle", day)
        .agg(
            *(
                sum_if(F.col(name), day == F.col(day_col)).alias(name)
                for name, day_col in day_col_by_metric.items()
            )
        )
    )
