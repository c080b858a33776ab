"""Connected components and shortest paths on graphs of any size and diameter.

Edges have 64-bit ``source`` and ``target`` ids and a ``region``, a partition key that nearby edges
tend to share. In each iteration, tasks solve their blocks of edges locally and Spark reconciles the
nodes shared between blocks, so a long chain needs far fewer iterations than it has hops. Regions
only affect the iteration count; a region too large for one task is split. Every iteration is
materialized, so losing an executor recomputes only part of one iteration.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.operators import kernels
from cairnway.operators.joins import lookup_join
from cairnway.settings import BLOCK_ROWS
from cairnway.sources.scratch import materialize, materialize_and_measure

_LABELS_SCHEMA = "node long, root long, priority long"


def _partition_by_region(edges: DataFrame) -> DataFrame:
    return (
        edges.hint("rebalance", "region")
        .sortWithinPartitions("region", "source")
        .drop("region")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` that has an edge with its ``component``, the id of one member node.

    Each iteration contracts every node into the node with the lowest random priority that any task
    found connected to it. This removes a constant fraction of the nodes in expectation, regardless
    of partitioning (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once the remaining edges fit in one block, they are processed in a single task.
    """
    block_rows = BLOCK_ROWS.get(edges.sparkSession)
    edges = edges.select("source", "target", "region")
    contractions: list[DataFrame] = []
    while True:
        label_partition = partial(
            kernels.label_components, block_rows=block_rows, seed=len(contractions)
        )
        edges, num_edges = materialize_and_measure(edges, F.count("*"))
        if (num_edges or 0) <= block_rows:
            final_labels = (
                edges.drop("region")
                .coalesce(1)
                .mapInArrow(label_partition, _LABELS_SCHEMA)
            )
            contractions.append(
                materialize(final_labels.selectExpr("node", "root AS component"))
            )
            break
        local_labels = materialize(
            _partition_by_region(edges).mapInArrow(label_partition, _LABELS_SCHEMA)
        )
        merged_labels = local_labels.groupBy("node").agg(
            F.min_by("root", "priority").alias("component"),
            (F.min("root") != F.max("root")).alias("disputed"),
        )
        assignments, num_conflicts = materialize_and_measure(
            merged_labels, F.count_if("disputed")
        )
        contractions.append(assignments.drop("disputed"))
        if not num_conflicts:
            break
        edges = _contract_edges(local_labels, assignments)

    labels = contractions.pop()
    for contraction in reversed(contractions):
        component_mapping = labels.toDF("component", "merged_into")
        labels = lookup_join(
            contraction, component_mapping, ["component"], "left"
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def _contract_edges(local_labels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Build the contracted edges, linking each node's component to those of its local roots."""
    root_edges = local_labels.join(assignments, "node").select(
        F.col("root").alias("node"), F.col("component").alias("source")
    )
    return (
        root_edges.distinct()
        .join(assignments, "node")
        .where(F.col("source") != F.col("component"))
        .select(
            "source",
            F.col("component").alias("target"),
            F.col("source").alias("region"),
        )
        .distinct()
    )


def shortest_path_costs(
    sources: DataFrame,
    edges: DataFrame,
    relax_implicit_edges: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the shortest-path ``cost`` for every reachable ``node``.

    ``sources`` has one row per source node, with its initial ``cost``. Edges are directed and have
    a non-negative ``length``. All edges with the same source must have the same region.

    ``relax_implicit_edges`` handles edges too numerous to materialize. It takes the ``node`` and
    ``cost`` of the nodes whose cost improved, and returns the same columns for their neighbours
    along those edges.
    """
    relax = partial(kernels.relax_edges, block_rows=BLOCK_ROWS.get(edges.sparkSession))
    edges = materialize(edges.select("source", "target", "length", "region"))
    regions = edges.select(F.col("source").alias("node"), "region").distinct()
    costs = frontier = sources.select("node", "cost")
    active_edges = edges
    while True:
        edges_with_costs = active_edges.join(
            costs.toDF("source", "cost"), "source", "left"
        )
        relaxed_costs = _partition_by_region(
            edges_with_costs.fillna({"cost": float("inf")})
        ).mapInArrow(relax, "node long, cost double")
        if relax_implicit_edges:
            relaxed_costs = relaxed_costs.unionByName(relax_implicit_edges(frontier))
        candidates = costs.withColumn("before", F.col("cost")).unionByName(
            relaxed_costs, True
        )
        min_costs = candidates.groupBy("node").agg(
            F.min("cost").alias("cost"),
            (~F.min("cost").eqNullSafe(F.min("before"))).alias("improved"),
        )
        min_costs, num_improved = materialize_and_measure(
            min_costs, F.count_if("improved")
        )
        costs = min_costs.drop("improved")
        if not num_improved:
            return costs
        frontier = min_costs.where("improved").drop("improved")
        active_regions = regions.join(frontier, "node").select("region").distinct()
        active_edges = lookup_join(edges, active_regions, ["region"], "left_semi")
