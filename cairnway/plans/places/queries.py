"""Geospatial queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.operators.proximity import Fence
from cairnway.plans.places import base, daily, maps, nearby, passes, sites, zones
from cairnway.sources.scratch import checkpoint, create_scratch_folder
from cairnway.sources.tables import read_table


def _read_gps_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "gps_readings")


def _load_base_geofence(spark: SparkSession, data_dir: str) -> Fence:
    return base.build_base_geofence(read_table(spark, data_dir, "base_points"))


def geofence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings within 10 m of a base point."""
    return _load_base_geofence(spark, data_dir).inside(
        _read_gps_readings(spark, data_dir).drop("received_at")
    )


def gps_base_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's nearest base point and the distance to it."""
    points = read_table(spark, data_dir, "base_points")
    return base.compute_base_distance(_read_gps_readings(spark, data_dir), points)


def base_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's base visits with entry and exit times."""
    return base.detect_base_visits(
        _read_gps_readings(spark, data_dir), _load_base_geofence(spark, data_dir)
    )


def base_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute base occupancy and active fleet size per 30-second window."""
    return base.compute_occupancy(
        _read_gps_readings(spark, data_dir), _load_base_geofence(spark, data_dir)
    )


def vehicle_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each vehicle's distance, moving time, idle time and base fixes, partitioned by day."""
    summaries = daily.DailySummaries(spark, create_scratch_folder(spark, "daily"))
    summaries.load(
        _read_gps_readings(spark, data_dir), _load_base_geofence(spark, data_dir)
    )
    return summaries.table.read()


def site_geofence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reading to the site geofences that contain it."""
    return sites.find_site_hits(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "site_points")
    )


def site_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage metrics for every site, including unvisited ones."""
    return sites.compute_site_usage(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "site_points")
    )


def site_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's site visits with start, end and dwell times."""
    return sites.detect_site_visits(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "site_points")
    )


def site_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transfer counts and mean travel time per origin-destination site pair."""
    return sites.compute_site_flows(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "site_points")
    )


def site_missed_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that crossed a site geofence between consecutive fixes."""
    site_points = read_table(spark, data_dir, "site_points")
    return passes.find_missed_passes(_read_gps_readings(spark, data_dir), site_points)


def fence_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge intersecting geofence circles into zones to identify overlapping sites."""
    return zones.fence_zones(read_table(spark, data_dir, "site_points"))


def hut_vehicle_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles within 100 m of each enabled hut per day."""
    return nearby.compute_hut_traffic(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "huts")
    )


def vehicle_nearest_hut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the enabled hut nearest to each vehicle's last known position."""
    return nearby.find_nearest_hut(
        _read_gps_readings(spark, data_dir), read_table(spark, data_dir, "huts")
    )


def vehicle_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicle pairs within 50 m of each other, briefly or over consecutive windows."""
    return nearby.detect_encounters(_read_gps_readings(spark, data_dir))


def traffic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic heatmap layers with cell sizes of 0.1, 0.01 and 0.001 degrees."""
    return maps.traffic_grid(_read_gps_readings(spark, data_dir))


def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the grid cells with at least 0.1% of all fixes, using approximate counts."""
    return maps.find_high_traffic_cells(_read_gps_readings(spark, data_dir))


def stop_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequent stop locations into candidate geofence sites."""
    return maps.stop_hotspots(_read_gps_readings(spark, data_dir))


def unfenced_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stop hotspots whose centroid is outside the base and all site geofences."""
    hotspots = _load_base_geofence(spark, data_dir).flag(
        checkpoint(stop_hotspots(spark, data_dir))
    )
    outside_base = hotspots.where("NOT inside").drop("inside")
    site_points = read_table(spark, data_dir, "site_points")
    return sites.filter_outside_sites(
        outside_base, ["cell_lat", "cell_lon"], site_points
    )
