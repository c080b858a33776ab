"""Per-vehicle data quality checks that identify devices to repair or rename."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import LATENESS_S, seconds_between
from cairnway.functions.telemetry import has_valid_position, is_plausible_speed
from cairnway.functions.values import min_struct, holds
from cairnway.operators.joins import lookup_join
from cairnway.sources.scratch import checkpoint


def device_faults(
    readings: DataFrame, allowed_delay_s: float = LATENESS_S
) -> DataFrame:
    """Count each vehicle's readings, in total and per fault. A reading can have several faults."""
    delay = seconds_between("timestamp", "received_at")
    heading = F.col("heading")
    faults = {
        "no_timestamp": F.col("timestamp").isNull(),
        "no_position": ~holds(has_valid_position()),
        "bad_speed": ~holds(is_plausible_speed()),
        "bad_heading": ~holds((heading >= 0) & (heading < 360)),
        "clock_ahead": delay < 0,
        "delayed": delay > allowed_delay_s,
    }
    return readings.groupBy("vehicle").agg(
        F.count("*").alias("readings"),
        *(F.count_if(condition).alias(fault) for fault, condition in faults.items()),
    )


def find_vehicle_name_variants(readings: DataFrame) -> DataFrame:
    """Find names that match a more frequent ``usual_name`` after trimming and lowercasing.

    The other jobs compare names exactly, so each variant splits a vehicle's track in two.
    """
    name_counts = checkpoint(
        readings.where(F.col("vehicle").isNotNull())
        .groupBy("vehicle")
        .agg(F.count("*").alias("readings"))
        .withColumn("plain", F.lower(F.trim("vehicle")))
    )
    most_frequent = min_struct(-F.col("readings"), "vehicle")["vehicle"].alias(
        "usual_name"
    )
    canonical = name_counts.groupBy("plain").agg(
        most_frequent, F.count("*").alias("spellings")
    )
    return (
        lookup_join(name_counts, canonical.where(F.col("spellings") > 1), ["plain"])
        .where(F.col("vehicle") != F.col("usual_name"))
        .select("vehicle", "usual_name", "readings")
    )
