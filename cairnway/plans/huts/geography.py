"""Spatial relationships between huts. Huts without valid coordinates are excluded."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    ROW_POSITION,
    POINT_POSITION,
    as_point,
    has_valid_coordinates,
)
from cairnway.functions.values import is_finite
from cairnway.operators import grid
from cairnway.operators.boxes import DENSE_CELL_THRESHOLD
from cairnway.operators.graphs import shortest_path_costs
from cairnway.operators.joins import LookupTable, lookup_join
from cairnway.operators.nearest import nearest_points
from cairnway.operators.proximity import Fence
from cairnway.plans.huts.catalogue import WHITE_SPACE, enabled, deduplicate_by_id
from cairnway.sources.scratch import checkpoint, materialize

METRES_PER_MILE = 1609.344

# Region width in hops. Paths within a region are fully traversed in a single task.
_HOPS_PER_REGION = 200


def located(huts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct ``hut_id``, position and ``columns`` for huts with valid coordinates."""
    return deduplicate_by_id(
        huts.where(has_valid_coordinates()), *ROW_POSITION, *columns
    )


def get_enabled_hut_points(huts: DataFrame) -> DataFrame:
    """Return the enabled huts as points for a spatial join."""
    return located(enabled(huts)).select(F.col("hut_id").alias("point_id"), *as_point())


def has_mileage() -> Column:
    return is_finite("mileage_one_way") & (F.col("mileage_one_way") >= 0)


def find_duplicate_listings(huts: DataFrame, radius_m: float = 100.0) -> DataFrame:
    """Find pairs of nearby huts whose names match after normalising case and whitespace."""
    match_name = F.trim(F.regexp_replace(F.lower("name"), f"{WHITE_SPACE}+", " "))
    named_huts = materialize(
        located(huts, match_name.alias("match_name")).where("match_name != ''")
    )
    candidates = named_huts.select(
        F.col("hut_id").alias("hut_id_b"), "match_name", *as_point()
    )
    return (
        Fence(candidates, radius_m, on=["match_name"])
        .pairs(named_huts)
        .where(F.col("hut_id") < F.col("hut_id_b"))
        .select(
            F.col("hut_id").alias("hut_id_a"), "hut_id_b", "match_name", "distance_m"
        )
    )


def find_nearest_neighbours(
    huts: DataFrame, k: int = 3, radius_m: float = 2000.0
) -> DataFrame:
    """Find each hut's ``k`` nearest enabled neighbours within ``radius_m``, ranked from 1."""
    # Request one extra neighbour because an enabled hut matches itself.
    nearest = nearest_points(
        located(huts), get_enabled_hut_points(huts), "hut_id", k + 1, radius_m
    )
    distance_window = Window.partitionBy("hut_id").orderBy("distance_m", "point_id")
    return (
        nearest.where(F.col("point_id") != F.col("hut_id"))
        .select(
            "hut_id",
            F.row_number().over(distance_window).alias("neighbour_rank"),
            F.col("point_id").alias("neighbour_id"),
            "distance_m",
        )
        .where(F.col("neighbour_rank") <= k)
    )


def compute_shortest_approach(huts: DataFrame, max_hop_m: float = 1000.0) -> DataFrame:
    """Compute each enabled hut's distance from the road: ``direct_m`` and shortest ``approach_m``.

    A path runs from the road to any enabled hut with a known mileage, and may continue hut to hut.
    """
    direct_m = F.when(has_mileage(), F.col("mileage_one_way") * METRES_PER_MILE)
    huts = located(enabled(huts), direct_m.alias("direct_m"))
    # Collapse huts at the same position into one node to avoid generating edges between them.
    nodes = materialize(
        huts.groupBy(*ROW_POSITION)
        .agg(F.min("hut_id").alias("node"), F.min("direct_m").alias("cost"))
        .withColumn("cell", grid.grid_cell_id(ROW_POSITION, max(max_hop_m, 1.0)))
    )
    start_nodes = nodes.where(F.col("cost").isNotNull())
    dense_cells = (
        nodes.groupBy("cell")
        .count()
        .where(F.col("count") > DENSE_CELL_THRESHOLD)
        .select("cell")
    )
    if dense_cells.isEmpty():
        min_costs = shortest_path_costs(
            start_nodes, _build_hop_edges(nodes, nodes, max_hop_m)
        )
    else:
        # Dense cells have too many outgoing edges to list, so each node searches for its cheapest.
        dense_lookup = LookupTable.pinned(dense_cells, ["cell"])
        sparse_edges = _build_hop_edges(
            dense_lookup.join(nodes, "left_anti"), nodes, max_hop_m
        )
        relax_dense_edges = partial(
            _compute_min_hop_costs,
            dense_lookup.join(nodes, "left_semi"),
            nodes,
            max_hop_m,
        )
        min_costs = shortest_path_costs(start_nodes, sparse_edges, relax_dense_edges)
    costs_by_position = (
        nodes.drop("cost").join(min_costs, "node").select(*ROW_POSITION, "cost")
    )
    return lookup_join(huts, costs_by_position, ROW_POSITION, "left").select(
        "hut_id", "direct_m", F.col("cost").alias("approach_m")
    )


def _build_hop_edges(
    sources: DataFrame, targets: DataFrame, longest_m: float
) -> DataFrame:
    """Build an edge for each hop shorter than its target's direct route from the road, if any."""
    target_nodes = targets.select(
        F.col("node").alias("target"), F.col("cost").alias("own"), *ROW_POSITION
    )
    return (
        Fence(sources.select(F.col("node").alias("source"), *as_point()), longest_m)
        .pairs(target_nodes)
        .where(F.col("source") != F.col("target"))
        .where(F.col("own").isNull() | (F.col("distance_m") < F.col("own")))
        .select(
            "source",
            "target",
            F.col("distance_m").alias("length"),
            grid.grid_cell_id(
                POINT_POSITION, _HOPS_PER_REGION * max(longest_m, 1.0)
            ).alias("region"),
        )
    )


def _compute_min_hop_costs(
    sources: DataFrame, targets: DataFrame, longest_m: float, costs: DataFrame
) -> DataFrame:
    """Return the minimum cost of reaching each target in one hop from a source in ``costs``."""
    source_costs = sources.drop("cost").join(costs, "node")
    points = checkpoint(
        source_costs.select(F.col("node").alias("point_id"), *as_point(), "cost")
    )
    return (
        Fence(points, longest_m)
        .nearest(targets.select("node", *ROW_POSITION), ["node"], handicap_m="cost")
        .select("node", (F.col("cost") + F.col("distance_m")).alias("cost"))
    )
