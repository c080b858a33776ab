"""Entry points for the track queries, each reading its tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.plans.tracks import (
    drive_times,
    episodes,
    reckoning,
    routes,
    sampling,
    smoothing,
    steps,
)
from cairnway.sources.tables import read_table


def position_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each reading's position one second ahead."""
    return reckoning.project_positions(read_table(spark, data_dir, "gps_readings"))


def track_reconstruct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each track from its start position by dead reckoning, one second per reading."""
    return reckoning.reconstruct_tracks(
        read_table(spark, data_dir, "gps_readings"),
        read_table(spark, data_dir, "track_starts"),
    )


def dead_reckoning_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify vehicles whose speed or heading sensors are inconsistent with their positions."""
    return reckoning.compute_prediction_error(
        read_table(spark, data_dir, "gps_readings")
    )


def track_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing positions by dead reckoning."""
    return reckoning.fill_gaps(read_table(spark, data_dir, "gps_readings"))


def track_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment metrics between each vehicle's consecutive fixes."""
    return steps.compute_segments(read_table(spark, data_dir, "gps_readings"))


def track_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated outlier fixes more than 500 m from an otherwise consistent track."""
    return steps.detect_spikes(read_table(spark, data_dir, "gps_readings"))


def harsh_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh acceleration, harsh braking and sharp turns at speed."""
    return steps.harsh_manoeuvres(read_table(spark, data_dir, "gps_readings"))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split tracks into trips at reporting gaps longer than five minutes."""
    return episodes.detect_trips(read_table(spark, data_dir, "gps_readings"))


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stops where a vehicle was stationary for at least one minute."""
    return episodes.detect_stops(read_table(spark, data_dir, "gps_readings"))


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes where a vehicle exceeded 100 km/h for at least ten seconds."""
    return episodes.detect_speeding(read_table(spark, data_dir, "gps_readings"))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vehicle's reporting gaps longer than 30 seconds."""
    return sampling.gaps(read_table(spark, data_dir, "gps_readings"))


def track_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks to a shared 30-second time grid so that vehicles can be compared."""
    return sampling.resample(read_table(spark, data_dir, "gps_readings"))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and display, with a maximum error of 10 m."""
    return sampling.simplify(read_table(spark, data_dir, "gps_readings"))


def track_smooth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each track, using dead reckoning to reduce noise, correct outliers and fill gaps."""
    return smoothing.smooth(
        read_table(spark, data_dir, "gps_readings"),
        read_table(spark, data_dir, "track_starts"),
    )


def common_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fleet's recurring routes and the trips that match none of them."""
    return routes.find_common_routes(read_table(spark, data_dir, "gps_readings"))


def common_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring stop-to-stop legs, even within multi-stop trips that differ overall."""
    return routes.find_common_legs(read_table(spark, data_dir, "gps_readings"))


def drive_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration of each drive on the last day, using earlier days as history."""
    return drive_times.forecast_last_day(read_table(spark, data_dir, "gps_readings"))
