"""Traffic aggregations on an unprojected latitude/longitude grid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    ROW_POSITION,
    map_cell,
    pack_map_cell,
    unpack_map_cell,
)
from cairnway.functions.telemetry import is_valid_fix, is_moving, is_stationary
from cairnway.operators.frequent import frequent_items
from cairnway.operators.graphs import connected_components
from cairnway.operators.joins import lookup_join
from cairnway.sources.scratch import checkpoint, materialize

ZOOM_LEVELS = (10, 100, 1000)

# Offsets to the cell itself and four of its eight neighbours; symmetry covers the other four.
_FORWARD_NEIGHBOURS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))

# Adjacent cells are merged locally, in a single task, within regions of 2**10 by 2**10 cells.
_REGION_BITS = 10


def traffic_grid(
    readings: DataFrame, cells_per_degree: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate fixes, vehicles, stationary fixes and mean moving speed per cell and zoom level."""
    return (
        readings.where(is_valid_fix())
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .groupBy("cells_per_degree", *map_cell(F.col("cells_per_degree")))
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.count_if(is_stationary()).alias("standing_fixes"),
            F.avg(F.when(is_moving(), F.col("speed"))).alias("avg_moving_speed"),
        )
    )


def find_high_traffic_cells(
    readings: DataFrame, min_support: float = 0.001, cells_per_degree: int = 1000
) -> DataFrame:
    """Find the heavy-hitter cells that contain at least a ``min_support`` fraction of all fixes.

    The result is approximate: it may include cells with as little as 75% of that threshold, and
    ``fixes`` may undercount by up to ``min_support / 4 * total_fixes``.
    """
    cell = pack_map_cell(*map_cell(cells_per_degree))
    return frequent_items(
        readings.where(is_valid_fix()), cell, min_support, error=min_support / 4
    ).select(
        *unpack_map_cell("item"),
        F.col("count").alias("fixes"),
        F.col("total").alias("total_fixes"),
    )


def stop_hotspots(
    readings: DataFrame, cells_per_degree: int = 5000, min_fixes: int = 10
) -> DataFrame:
    """Cluster adjacent cells that each have at least ``min_fixes`` stationary fixes.

    Each cluster is identified by its lowest cell.
    """
    stationary_totals = materialize(
        readings.where(is_valid_fix() & is_stationary())
        .groupBy(pack_map_cell(*map_cell(cells_per_degree)).alias("node"), "vehicle")
        .agg(
            F.count("*").alias("fixes"),
            *(F.sum(name).alias(name) for name in ROW_POSITION),
        )
    )
    cell_counts = stationary_totals.groupBy("node").agg(F.sum("fixes").alias("fixes"))
    dense_cells = checkpoint(
        cell_counts.where(F.col("fixes") >= min_fixes).select("node")
    )
    return (
        lookup_join(
            stationary_totals,
            connected_components(_build_adjacency_edges(dense_cells)),
            ["node"],
        )
        .groupBy("component")
        .agg(
            *unpack_map_cell(F.min("node")),
            F.count_distinct("node").alias("cells"),
            F.sum("fixes").alias("fixes"),
            F.count_distinct("vehicle").alias("vehicles"),
            *((F.sum(name) / F.sum("fixes")).alias(name) for name in ROW_POSITION),
        )
        .drop("component")
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    lat, lon = F.col("cell_lat"), F.col("cell_lon")
    neighbours = (
        pack_map_cell(lat + d_lat, lon + d_lon) for d_lat, d_lon in _FORWARD_NEIGHBOURS
    )
    region = pack_map_cell(
        F.shiftright(lat, _REGION_BITS), F.shiftright(lon, _REGION_BITS)
    )
    return (
        cells.select(F.col("node").alias("source"), *unpack_map_cell("node"))
        .select(
            "source",
            F.explode(F.array(*neighbours)).alias("target"),
            region.alias("region"),
        )
        .join(cells.toDF("target"), "target", "left_semi")
    )
