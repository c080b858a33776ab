"""Track sampling: gap detection, resampling and simplification.

Gap detection and resampling need only the first and last reading in each time bucket. Those are
aggregated before the shuffle, so a vehicle's window partition has at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    HOUR_S,
    WINDOW_S,
    period_index,
    seconds_between,
    start_of_period,
)
from cairnway.functions.geo import (
    ROW_POSITION,
    Position,
    interpolate_linear,
    wrap_longitude,
)
from cairnway.functions.telemetry import has_vehicle_and_timestamp, is_valid_fix
from cairnway.functions.values import min_struct, max_struct
from cairnway.operators.simplify import simplify_tracks
from cairnway.plans.tracks.steps import MAX_STEP_S, TIME_ORDER


def gaps(readings: DataFrame, threshold_s: int = WINDOW_S) -> DataFrame:
    """Find gaps longer than ``threshold_s`` between a vehicle's consecutive readings."""
    buckets = (
        readings.where(has_vehicle_and_timestamp())
        .groupBy("vehicle", period_index("timestamp", threshold_s))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    )
    return (
        buckets.select(
            "vehicle",
            F.lag("last")
            .over(Window.partitionBy("vehicle").orderBy("first"))
            .alias("gap_start"),
            F.col("first").alias("gap_end"),
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .where(F.col("gap_seconds") > threshold_s)
    )


def resample(readings: DataFrame, interval_s: int = WINDOW_S) -> DataFrame:
    """Resample each track at epoch-aligned times by interpolating between the surrounding fixes.

    Timestamp ties are resolved by the highest ``reading_id``. Sample times inside a gap longer
    than ``MAX_STEP_S`` are omitted.
    """
    previous_microsecond = F.timestamp_micros(F.unix_micros("timestamp") - 1)
    next_sample_index = period_index(previous_microsecond, interval_s) + 1
    reading_id_desc = F.bitwise_not("reading_id")
    buckets = (
        readings.where(is_valid_fix())
        .groupBy(next_sample_index.alias("number"), "vehicle")
        .agg(
            min_struct("timestamp", reading_id_desc, *ROW_POSITION).alias("first"),
            max_struct(*TIME_ORDER, *ROW_POSITION).alias("earlier"),
        )
    )
    window = Window.partitionBy("vehicle").orderBy("number")
    gap_s = seconds_between("earlier.timestamp", "later.timestamp")
    samples = (
        buckets.withColumns(
            {
                "later": F.lead("first").over(window),
                "until": F.lead("number").over(window),
            }
        )
        .where(gap_s <= MAX_STEP_S)
        .withColumn("number", F.explode(F.sequence("number", F.col("until") - 1)))
        .withColumn("mark", start_of_period("number", interval_s))
    )
    fraction = seconds_between("earlier.timestamp", "mark") / gap_s
    lat, lon = interpolate_linear(
        Position.inside("earlier"), Position.inside("later"), fraction
    )
    return samples.select(
        "vehicle", "mark", lat.alias("latitude"), lon.alias("longitude")
    ).withColumn("longitude", wrap_longitude("longitude"))


def simplify(readings: DataFrame, tolerance_m: float = 10.0) -> DataFrame:
    """Keep the fixes needed to reproduce tracks within ``tolerance_m``, per vehicle and UTC hour."""
    fixes = readings.where(is_valid_fix()).withColumn(
        "hour", period_index("timestamp", HOUR_S)
    )
    simplified = simplify_tracks(fixes, ["vehicle", "hour"], "reading_id", tolerance_m)
    return simplified.select("reading_id", "vehicle", "timestamp", *ROW_POSITION)
