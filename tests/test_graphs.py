"""Test connected components and shortest path costs against reference results."""

from __future__ import annotations

import heapq
from random import Random

from cairnway.operators.graphs import connected_components, shortest_path_costs
from tests.support import assert_rows, rows, table

EDGES_SCHEMA = "source long, target long, region int, length double"


def test_connected_components_handle_chain_star_self_loop_and_duplicate_edges(
    spark, strategy
):
    rng = Random(1)
    chain = rng.sample(range(-(2**61), 2**61), 300)
    star = list(range(100))
    edges = [
        *zip(chain, chain[1:]),
        *((0, leaf) for leaf in star),
        (500, 500),
        *[(600, 601)] * 30,
    ]
    edges_with_region = [(*edge, rng.randrange(20)) for edge in edges]
    nodes_by_component = {}
    for node, component in rows(
        connected_components(table(spark, EDGES_SCHEMA, edges_with_region))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        [sorted(chain), star, [500], [600, 601]]
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_shortest_paths_cross_regions_and_exclude_unreachable_nodes(spark, strategy):
    rng = Random(2)
    pairs = [(rng.randrange(40), rng.randrange(40)) for _ in range(90)] + [(77, 1)]
    edges = [(a, b, a % 3, rng.choice([0.0, 1.0, 2.5, 9.0])) for a, b in pairs]
    initial_costs = [(0, 4.0), (1, 50.0), (2, 0.5), (99, 1.0)]

    expected_costs = {}
    queue = sorted((cost, node) for node, cost in initial_costs)
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in expected_costs:
            expected_costs[node] = cost
            for _, target, _, length in (edge for edge in edges if edge[0] == node):
                heapq.heappush(queue, (cost + length, target))

    result_df = shortest_path_costs(
        table(spark, "node long, cost double", initial_costs),
        table(spark, EDGES_SCHEMA, edges),
    )
    assert 77 not in expected_costs and len(expected_costs) > 20
    assert_rows(result_df, expected_costs.items())
