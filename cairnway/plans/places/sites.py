"""Geofence analytics for the fleet's sites. A site is a set of circles with individual radii."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.event_time import DAY_S, period_index, seconds_between
from cairnway.functions.geo import (
    ROW_POSITION,
    POINT_POSITION,
    as_point,
    has_valid_coordinates,
)
from cairnway.functions.telemetry import is_valid_fix
from cairnway.functions.values import is_finite
from cairnway.operators.proximity import DEFAULT_RADIUS_M, VariableRadiusIndex
from cairnway.plans.tracks.episodes import MAX_TRIP_GAP_S
from cairnway.plans.tracks.steps import (
    TIME_ORDER,
    step_seconds,
    order_readings_per_vehicle,
)
from cairnway.sources.scratch import checkpoint, materialize

# Travel between two sites that takes longer than this is not considered a direct transfer.
MAX_TRANSFER_S = 1800


def filter_valid_site_points(site_points: DataFrame) -> DataFrame:
    """Return the points with valid coordinates and radius. A null radius uses the default."""
    radius = F.coalesce("radius_m", F.lit(DEFAULT_RADIUS_M))
    return site_points.where(
        has_valid_coordinates() & is_finite(radius) & (radius >= 0)
    ).select("point_id", "site_id", *as_point(), radius.alias("radius_m"))


def build_site_circles(site_points: DataFrame) -> VariableRadiusIndex:
    """Build a spatial index of site circles, deduplicated per site by lowest ``point_id``."""
    return VariableRadiusIndex(
        deduplicate_circles(site_points, "site_id"), group="site_id"
    )


def deduplicate_circles(site_points: DataFrame, *group_cols: str) -> DataFrame:
    """Deduplicate valid site circles within ``group_cols``, keeping the lowest ``point_id``."""
    first_site = F.min_by("site_id", "point_id").alias("first_site")
    return checkpoint(
        filter_valid_site_points(site_points)
        .where(F.col("site_id").isNotNull())
        .groupBy(*group_cols, *POINT_POSITION, "radius_m")
        .agg(F.min("point_id").alias("point_id"), first_site)
        .select(
            "point_id",
            F.col("first_site").alias("site_id"),
            *POINT_POSITION,
            "radius_m",
        )
    )


def find_site_hits(readings: DataFrame, site_points: DataFrame) -> DataFrame:
    """Return the nearest covering point for each reading and each site that contains it."""
    return (
        build_site_circles(site_points)
        .nearest(
            readings.select("reading_id", *ROW_POSITION), ["reading_id", "site_id"]
        )
        .select("reading_id", "site_id", "point_id", "distance_m")
    )


def _aggregate_site_presence(
    readings: DataFrame, site_points: DataFrame, period_s: int
) -> DataFrame:
    """Compute the fix count and first and last timestamps per site, vehicle and ``period``.

    Fixes near a site are pre-aggregated by position, vehicle and period, so a stationary vehicle
    inside many overlapping sites is joined to them once per period rather than once per fix.
    """
    site_index = build_site_circles(site_points)
    position_totals = (
        site_index.near(
            readings.where(is_valid_fix()).select("vehicle", *TIME_ORDER, *ROW_POSITION)
        )
        .groupBy(
            *ROW_POSITION,
            "vehicle",
            period_index("timestamp", period_s).alias("period"),
        )
        .agg(
            F.min("reading_id").alias("spot"),
            F.count("*").alias("fixes"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    aggregations = {"fixes": F.sum, "first": F.min, "last": F.max}
    return (
        site_index.covering_groups(materialize(position_totals), "spot")
        .groupBy("site_id", "vehicle", "period")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )


def compute_site_usage(readings: DataFrame, site_points: DataFrame) -> DataFrame:
    """Count fixes, vehicles and UTC days per site, with zeros for unvisited sites."""
    presence = _aggregate_site_presence(readings, site_points, DAY_S)
    all_sites = site_points.select("site_id", F.lit(0).alias("fixes")).dropna()
    return (
        presence.unionByName(all_sites, allowMissingColumns=True)
        .groupBy("site_id")
        .agg(
            F.sum("fixes").alias("fixes"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.count_distinct("period").alias("days"),
            F.max("last").alias("last_seen"),
        )
    )


def detect_site_visits(
    readings: DataFrame, site_points: DataFrame, max_gap_s: int = MAX_TRIP_GAP_S
) -> DataFrame:
    """Sessionise fixes into visits per vehicle and site, splitting on gaps over ``max_gap_s``."""
    # A gap over max_gap_s cannot fall within one period of that length. Pre-aggregating by period
    # is therefore safe, and bounds the window partition size by the time range.
    presence = _aggregate_site_presence(readings, site_points, max_gap_s)
    window_spec = Window.partitionBy("site_id", "vehicle").orderBy("first")
    is_new_visit = seconds_between(F.lag("last").over(window_spec), "first") > max_gap_s
    return (
        presence.withColumn("comes_back", is_new_visit)
        .withColumn("stay", F.count_if("comes_back").over(window_spec))
        .groupBy("site_id", "vehicle", "stay")
        .agg(
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            seconds_between(F.min("first"), F.max("last")).alias("seconds"),
            F.sum("fixes").alias("fixes"),
        )
        .drop("stay")
    )


def filter_outside_sites(
    df: DataFrame, key_cols: list[str], site_points: DataFrame
) -> DataFrame:
    """Return rows outside all sites. ``key_cols`` must be a unique key; ``df`` is scanned twice."""
    matched = build_site_circles(site_points).covering_groups(
        df.select(*key_cols, *ROW_POSITION)
    )
    return df.join(matched.select(*key_cols), key_cols, "left_anti")


def compute_site_flows(readings: DataFrame, site_points: DataFrame) -> DataFrame:
    """Compute direct transfer counts and mean travel time per origin-destination site pair.

    Where sites overlap, a fix is assigned to the one with the nearest covering point.
    """
    fixes = readings.where(is_valid_fix()).select("vehicle", *TIME_ORDER, *ROW_POSITION)
    # Ties between identical circles go to the lowest point_id, so deduplicate across sites.
    nearest = VariableRadiusIndex(deduplicate_circles(site_points)).nearest(
        fixes, ["reading_id"]
    )
    site_fixes = materialize(nearest.select("vehicle", *TIME_ORDER, "site_id"))
    origin = F.col("previous.site_id")
    destination = F.col("site_id")
    return (
        order_readings_per_vehicle(site_fixes, "site_id")
        .rows.where((origin != destination) & (step_seconds() <= MAX_TRANSFER_S))
        .groupBy(origin.alias("from_site_id"), destination.alias("to_site_id"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.avg(step_seconds()).alias("avg_seconds"),
        )
    )
