"""Group geofence circles into zones: the connected components of intersecting circles.

A dense group of mutually intersecting circles has a quadratic number of edges, few of which are
needed for connectivity. Circles of similar size whose centres are close enough to guarantee an
intersection are therefore clustered first (the ``clump`` column), and only edges between clusters
are computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    ROW_POSITION,
    POINT_POSITION,
    Position,
    as_point,
    cartesian_m,
    distance_m,
)
from cairnway.operators import grid
from cairnway.operators.graphs import connected_components
from cairnway.operators.joins import LookupTable, size_in_bytes
from cairnway.operators.proximity import VariableRadiusIndex
from cairnway.plans.places.sites import filter_valid_site_points
from cairnway.sources.scratch import checkpoint, checkpoint_and_measure

# Circles with a radius below the minimum voxel size are clustered only by exact position. Up to
# the maximum voxel size, great-circle distance divided by chord length stays below the ratio.
_MIN_VOXEL_SIZE_M = 0.001
_MAX_VOXEL_SIZE_M = 2.0**20
_ARC_TO_CHORD_RATIO = 1.01

_REGION_SIZE_M = 100_000.0
_EDGE_COLUMNS = ("source", "target", "region")


def fence_zones(site_points: DataFrame) -> DataFrame:
    """Return each valid point's zone id (its zone's lowest point id) and point and site counts."""
    circle = F.struct(
        "radius_m",
        *(
            F.col(name).alias(alias)
            for name, alias in zip(POINT_POSITION, ROW_POSITION)
        ),
    )
    points = (
        filter_valid_site_points(site_points)
        .withColumns({"circle": circle, **cartesian_m(POINT_POSITION)})
        .withColumn("cube", _voxel_key())
    )
    squared_diagonal = " + ".join(
        f"pow(max({axis}) - min({axis}), 2)" for axis in "xyz"
    )
    clusters = points.groupBy("cube").agg(
        F.min("point_id").alias("clump"),
        F.max("circle").alias("largest"),
        (
            F.max("radius_m")
            + F.expr(f"sqrt({squared_diagonal})") * _ARC_TO_CHORD_RATIO
        ).alias("reach_m"),
    )
    # The lookups below have narrower rows and at most one per cluster, so this size bounds them.
    clusters, size_bytes = checkpoint_and_measure(clusters, size_in_bytes(clusters))
    cluster_lookup = LookupTable(clusters.select("cube", "clump"), ["cube"], size_bytes)
    members = cluster_lookup.join(points).select(
        "point_id", "site_id", "clump", "circle"
    )
    members = members if cluster_lookup.is_broadcast else checkpoint(members)

    components = connected_components(_build_cluster_edges(clusters, members)).toDF(
        "clump", "component"
    )
    component_lookup = LookupTable.bounded(components, ["clump"], size_bytes)
    point_zones = component_lookup.join(members, "left").select(
        "point_id", "site_id", F.coalesce("component", "clump").alias("zone")
    )
    zones = point_zones.groupBy("zone").agg(
        F.min("point_id").alias("zone_id"),
        F.count("*").alias("zone_points"),
        F.count_distinct("site_id").alias("zone_sites"),
    )
    return (
        LookupTable.bounded(zones, ["zone"], size_bytes)
        .join(point_zones)
        .drop("site_id", "zone")
    )


def _voxel_key() -> Column:
    """Return the key of the voxel containing a circle's centre.

    The voxel size is at most the radius, so all circles with the same key intersect.
    """
    radius = F.least("radius_m", F.lit(_MAX_VOXEL_SIZE_M))
    voxel_size = F.pow(2.0, F.floor(F.log2(radius)))
    indices = (F.floor(F.col(axis) / voxel_size).cast("double") for axis in "xyz")
    return F.when(radius >= _MIN_VOXEL_SIZE_M, F.array(voxel_size, *indices)).otherwise(
        F.array(*POINT_POSITION)
    )


def _circles_intersect(left: str, right: str) -> Column:
    centre_distance = distance_m(Position.inside(left), Position.inside(right))
    return centre_distance <= F.col(f"{left}.radius_m") + F.col(f"{right}.radius_m")


def _build_cluster_edges(clusters: DataFrame, members: DataFrame) -> DataFrame:
    """Return at least one edge for each pair of clusters with intersecting circles."""
    # A cluster's bounding circle (hull) encloses all its circles. If two bounding circles
    # intersect, the distance between their centres is at most twice the larger radius.
    bounding_circle = F.col("largest").withField("radius_m", F.col("reach_m"))
    centre = Position.inside("largest")

    def select_join_side(side: str, *extra_columns: Column | str) -> DataFrame:
        columns = {
            side: F.col("clump"),
            f"{side}_largest": F.col("largest"),
            f"{side}_hull": bounding_circle,
        }
        return clusters.select(
            *(value.alias(alias) for alias, value in columns.items()), *extra_columns
        )

    target_index = VariableRadiusIndex(
        select_join_side(
            "target", *as_point(centre), (F.col("reach_m") * 2).alias("radius_m")
        )
    )
    candidates = (
        target_index.pairs(select_join_side("source", *centre))
        .where(F.struct("source_hull", "source") < F.struct("target_hull", "target"))
        .where(_circles_intersect("source_hull", "target_hull"))
        .select(
            "source",
            "target",
            "source_hull",
            "target_hull",
            grid.grid_cell_id(ROW_POSITION, _REGION_SIZE_M).alias("region"),
            _circles_intersect("source_largest", "target_largest").alias("is_certain"),
        )
    )
    candidates, size_bytes = checkpoint_and_measure(
        candidates, size_in_bytes(candidates)
    )
    unverified = candidates.where(~F.col("is_certain"))
    return (
        candidates.where("is_certain")
        .select(*_EDGE_COLUMNS)
        .union(_verify_candidate_pairs(unverified, size_bytes or 0, members))
    )


def _verify_candidate_pairs(
    candidates: DataFrame, max_bytes: int, members: DataFrame
) -> DataFrame:
    """Return edges for the candidate cluster pairs whose member circles actually intersect.

    Only circles that intersect the other cluster's bounding circle are compared, and the semi join
    stops at each circle's first match.
    """
    sides = F.array(
        F.struct(
            F.col("source").alias("clump"), F.col("target_hull").alias("other_hull")
        ),
        F.struct(
            F.col("target").alias("clump"), F.col("source_hull").alias("other_hull")
        ),
    )
    pair_lookup = LookupTable.bounded(
        candidates.select(*_EDGE_COLUMNS, F.inline(sides)), ["clump"], 2 * max_bytes
    )
    candidate_circles = pair_lookup.join(
        members, where=_circles_intersect("circle", "other_hull")
    )
    candidate_circles, size_bytes = checkpoint_and_measure(
        candidate_circles, size_in_bytes(candidate_circles)
    )
    target_circles = candidate_circles.where("clump = target").selectExpr(
        "source", "target", "circle AS partner"
    )
    matches = LookupTable(target_circles, ["source", "target"], size_bytes).join(
        candidate_circles.where("clump = source"),
        "left_semi",
        _circles_intersect("circle", "partner"),
    )
    return matches.select(*_EDGE_COLUMNS)
