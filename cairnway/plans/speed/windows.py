"""Speed statistics per vehicle and epoch-aligned window. Window ends are exclusive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    DAY_S,
    HOUR_S,
    WINDOW_S,
    period_start,
    add_seconds,
    seconds_between,
)
from cairnway.functions.geo import wrap_heading
from cairnway.functions.telemetry import has_usable_speed, is_moving
from cairnway.functions.values import min_struct, is_finite
from cairnway.operators import skew
from cairnway.plans.tracks.steps import order_readings_per_vehicle

ROLLUP_PERIODS_S = (300, HOUR_S, DAY_S)

# The circular mean is undefined if the heading unit vectors sum to a length below this threshold.
MIN_RESULTANT_LENGTH = 0.001

# An approximate quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1000


def compute_window_statistics(
    events: DataFrame,
    *extra_aggregates: Column,
    by: str = "vehicle",
    length_s: int = WINDOW_S,
    slide_s: int | None = None,
) -> DataFrame:
    """Compute ``event_count``, ``avg_speed`` and any ``extra_aggregates`` per key and window.

    Accepts batch or streaming input. Duplicates and null speeds count as events, but the mean
    ignores nulls. Events without a timestamp are dropped. Set ``slide_s`` for sliding windows.
    """
    window = F.window(
        "timestamp", f"{length_s} seconds", f"{slide_s or length_s} seconds"
    )
    return (
        events.groupBy(window, by)
        .agg(
            F.count("*").alias("event_count"),
            F.avg("speed").alias("avg_speed"),
            *extra_aggregates,
        )
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        .drop("window")
    )


def additive_speed_aggregates() -> list[Column]:
    """Return count and sum aggregates that, unlike a mean, can be summed across windows."""
    return [
        F.count("*").alias("events"),
        F.count("speed").alias("speeds"),
        F.coalesce(F.sum("speed"), F.lit(0.0)).alias("speed_sum"),
    ]


def rollup(
    readings: DataFrame, periods_s: Sequence[int] = ROLLUP_PERIODS_S
) -> DataFrame:
    """Roll up window statistics to longer periods, each a multiple of the window length."""
    if any(period % WINDOW_S for period in periods_s):
        raise ValueError(f"every period must be a multiple of {WINDOW_S} seconds")
    windows = (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy(period_start("timestamp", WINDOW_S).alias("window_start"), "vehicle")
        .agg(
            *additive_speed_aggregates(),
            F.min("speed").alias("slowest"),
            F.max("speed").alias("fastest"),
        )
    )
    start = period_start("window_start", F.col("period_s"))
    return (
        windows.withColumn("period_s", F.explode(F.lit(list(periods_s))))
        .groupBy("period_s", start.alias("period_start"), "vehicle")
        .agg(
            F.sum("events").alias("event_count"),
            F.count("*").alias("active_windows"),
            F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_speed"),
            F.min("slowest").alias("min_speed"),
            F.max("fastest").alias("max_speed"),
        )
    )


def compute_motion_statistics(readings: DataFrame) -> DataFrame:
    """Compute time-weighted speed and mean heading per window from irregularly sampled readings.

    Each speed is weighted by the time until the next reading in its window, or until the window's
    end for the last reading. Headings use the circular mean, so 350 and 10 average to 0.
    """
    ordered = order_readings_per_vehicle(
        readings.where(has_usable_speed()), "speed", "heading"
    ).rows
    start = F.col("window_start")
    weighted_previous_speed = F.col("previous.speed") * seconds_between(
        "previous.timestamp", "timestamp"
    )
    heading_rad = F.when(is_finite("heading"), F.radians("heading"))
    windows = (
        ordered.withColumn("window_start", period_start("timestamp", WINDOW_S))
        .groupBy(start, "vehicle")
        .agg(
            F.sum(
                F.when(
                    F.col("previous.timestamp") >= start, weighted_previous_speed
                ).otherwise(0.0)
            ).alias("held"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.max_by("speed", "place").alias("last_speed"),
            F.sum(F.sin(heading_rad)).alias("east"),
            F.sum(F.cos(heading_rad)).alias("north"),
        )
    )
    end = add_seconds(start, WINDOW_S)
    weighted_sum = F.col("held") + F.col("last_speed") * seconds_between(
        "last_time", end
    )
    mean_heading = wrap_heading(F.round(F.degrees(F.atan2("east", "north")), 6))
    return windows.select(
        start,
        "vehicle",
        (weighted_sum / seconds_between("first_time", end)).alias("weighted_speed"),
        F.when(F.hypot("east", "north") >= MIN_RESULTANT_LENGTH, mean_heading).alias(
            "mean_heading"
        ),
    )


def rank_fastest_per_hour(
    readings: DataFrame, top_n: int = 5, min_readings: int = 3
) -> DataFrame:
    """Return the ``top_n`` vehicles per UTC hour, ranked by their highest window mean speed.

    Windows with fewer than ``min_readings`` readings are ignored. Means are rounded to 6 decimals
    so that floating-point summation order does not affect tie-breaking.
    """
    fastest_windows = (
        readings.where(has_usable_speed())
        .groupBy(period_start("timestamp", WINDOW_S).alias("window_start"), "vehicle")
        .agg(
            F.count("*").alias("readings"),
            F.round(F.avg("speed"), 6).alias("avg_speed"),
        )
        .where(F.col("readings") >= min_readings)
        .groupBy(period_start("window_start", HOUR_S).alias("hour_start"), "vehicle")
        .agg(min_struct(-F.col("avg_speed"), "window_start", "avg_speed").alias("best"))
        .select("hour_start", "vehicle", "best.window_start", "best.avg_speed")
    )
    # Spark applies the rank limit per task before the shuffle, so a busy hour does not cause skew.
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("avg_speed"), "vehicle"
    )
    return (
        fastest_windows.withColumn("speed_rank", F.row_number().over(rank_window))
        .where(F.col("speed_rank") <= top_n)
        .select("hour_start", "speed_rank", "vehicle", "window_start", "avg_speed")
    )


def estimate_moving_speed_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate the 50th, 85th and 99th percentiles of moving speed, per vehicle and fleet-wide."""
    quantiles = {"p50": 0.5, "p85": 0.85, "p99": 0.99}
    estimates = F.percentile_approx(
        "speed", list(quantiles.values()), QUANTILE_ACCURACY
    )
    # Limit partitions because the fleet-wide aggregate merges one quantile sketch per task.
    return (
        skew.limit_partitions(
            readings.where(F.col("vehicle").isNotNull() & is_moving())
        )
        .rollup("vehicle")
        .agg(
            F.when(F.grouping("vehicle") == 1, "fleet")
            .otherwise("vehicle")
            .alias("scope"),
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
        .select("scope", "vehicle", "readings", *quantiles)
    )
