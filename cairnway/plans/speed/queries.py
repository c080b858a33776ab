"""Entry points that run the speed queries on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.plans.speed import lateness, models, windows
from cairnway.sources.scratch import create_scratch_folder
from cairnway.sources.tables import read_table


def speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event count and mean speed per vehicle and 30-second window, including late data."""
    return windows.compute_window_statistics(
        read_table(spark, data_dir, "gps_readings")
    )


def speed_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each vehicle's speed statistics to five-minute, hourly and daily periods."""
    return windows.rollup(read_table(spark, data_dir, "gps_readings"))


def motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted speed and mean heading per vehicle and 30-second window."""
    return windows.compute_motion_statistics(
        read_table(spark, data_dir, "gps_readings")
    )


def fastest_vehicles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vehicles per hour, ranked by their fastest 30-second window."""
    return windows.rank_fastest_per_hour(read_table(spark, data_dir, "gps_readings"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of moving speed, per vehicle and fleet-wide."""
    return windows.estimate_moving_speed_quantiles(
        read_table(spark, data_dir, "gps_readings")
    )


def lateness_allowance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings each lateness threshold would drop, to help choose a watermark."""
    return lateness.audit_lateness_thresholds(
        read_table(spark, data_dir, "gps_readings")
    )


def speed_windows_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store on-time window statistics, merge in late readings and return the corrections."""
    readings = read_table(spark, data_dir, "gps_readings")
    store = lateness.WindowStore(spark, create_scratch_folder(spark, "windows"))
    store.store_on_time(readings, "all")
    store.repair(readings, "all")
    return store.corrections()


def speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and forecast speed one 30-second window ahead for the last day."""
    return models.forecast_speed(read_table(spark, data_dir, "gps_readings"))


def driving_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into three driving style profiles."""
    return models.driving_profiles(read_table(spark, data_dir, "gps_readings"))
