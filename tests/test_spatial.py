"""Test that spatial joins match a brute-force pairwise comparison anywhere on Earth."""

from __future__ import annotations

from random import Random

import pytest

from cairnway.operators import nearest
from cairnway.operators.proximity import VariableRadiusIndex, Fence
from cairnway.plans.places.zones import fence_zones
from cairnway.schemas import SITE_POINT_SCHEMA
from tests.awkward import INVALID_POSITIONS, PLACES, YARD_POSITION, near
from tests.support import (
    NAN,
    assert_rows,
    metres_to_degrees,
    metres,
    get_executed_plan,
    rows,
    table,
)

POINTS_SCHEMA = "point_id long, point_lat double, point_lon double"


def generate_positions(
    seed: int, count: int, within_m: float
) -> dict[int, tuple[float, float]]:
    rng = Random(seed)
    return {n: near(rng, PLACES[n % len(PLACES)], within_m) for n in range(count)}


def create_positions_df(spark, positions: dict):
    invalid_rows = [(-n, *position) for n, position in enumerate(INVALID_POSITIONS, 1)]
    valid_rows = [(n, *position) for n, position in positions.items()]
    return table(
        spark, "id long, latitude double, longitude double", valid_rows + invalid_rows
    )


def create_points_df(spark, positions: dict):
    return create_positions_df(spark, positions).toDF(
        "point_id", "point_lat", "point_lon"
    )


@pytest.mark.parametrize("radius", [10.0, 900.0, 2_000_000.0])
def test_geofence_matches_brute_force(spark, strategy, radius):
    positions = generate_positions(1, 180, radius * 3)
    points = generate_positions(2, 24, radius * 3)
    pairs = [
        (n, p)
        for n in positions
        for p in points
        if metres(positions[n], points[p]) <= radius
    ]
    inside_ids = {n for n, _ in pairs}
    assert 0 < len(inside_ids) < min(len(positions), len(pairs))

    geofence = Fence(create_points_df(spark, points), radius)
    positions_df = create_positions_df(spark, positions)
    assert_rows(geofence.pairs(positions_df).select("id", "point_id"), pairs)
    assert_rows(geofence.inside(positions_df).select("id"), [(n,) for n in inside_ids])
    expected_flags = [
        (n, n in inside_ids) for n in range(-len(INVALID_POSITIONS), len(positions))
    ]
    assert_rows(geofence.flag(positions_df).select("id", "inside"), expected_flags)


def test_near_keeps_covered_rows_and_drops_distant_rows(spark, strategy):
    positions = generate_positions(1, 180, 30)
    points = generate_positions(2, 24, 30)
    inside_ids = {
        n
        for n in positions
        if any(metres(positions[n], p) <= 10 for p in points.values())
    }
    distant_positions = {1000 + n: (n - 50.0, 100.0) for n in range(100)}
    candidates_df = Fence(create_points_df(spark, points)).near(
        create_positions_df(spark, positions | distant_positions)
    )
    candidate_ids = [n for n, _, _ in rows(candidates_df)]
    assert inside_ids and len(candidate_ids) == len(set(candidate_ids))
    assert inside_ids <= set(candidate_ids) <= set(positions)


def test_geofence_boundary_is_inclusive(spark):
    positions_df = create_positions_df(
        spark, {1: (0.0, 0.0), 2: (0.000089, 0.0), 3: (0.00009, 0.0)}
    )
    centre_df = create_points_df(spark, {1: (0.0, 0.0)})
    assert rows(Fence(centre_df).inside(positions_df).select("id")) == [(1,), (2,)]
    assert rows(Fence(centre_df, 0).inside(positions_df).select("id")) == [(1,)]


@pytest.mark.parametrize("radius", [-1.0, NAN])
def test_geofence_rejects_invalid_radius(spark, radius):
    with pytest.raises(ValueError, match="radius"):
        Fence(create_points_df(spark, {}), radius)


def test_variable_radius_index_handles_wide_range_of_radii(spark, strategy):
    positions = generate_positions(3, 180, 400)
    centres = generate_positions(4, 90, 400)
    radii = {p: [0.0, 40.0, 150.0, 150.0, 300.0][p % 5] for p in centres} | {
        0: 5e4,
        1: 9e6,
    }
    pairs = [
        (n, p)
        for n in positions
        for p in centres
        if metres(positions[n], centres[p]) <= radii[p]
    ]
    records = [(p, *centres[p], radii[p], p % 12) for p in centres]
    spatial_index = VariableRadiusIndex(
        table(spark, f"{POINTS_SCHEMA}, radius_m double, site int", records), "site"
    )
    positions_df = create_positions_df(spark, positions)
    assert_rows(spatial_index.pairs(positions_df).select("id", "point_id"), pairs)
    covered_df = spatial_index.covering_groups(positions_df).select("id", "site")
    assert_rows(covered_df, {(n, p % 12) for n, p in pairs})


def brute_force_nearest(
    origin, points: dict, count: int, within_m: float = 1e9
) -> list[tuple[int, float]]:
    ranked = sorted((metres(origin, position), p) for p, position in points.items())
    return [(p, distance) for distance, p in ranked[:count] if distance <= within_m]


@pytest.mark.parametrize("within_m", [60.0, nearest.MAX_DISTANCE_M])
def test_nearest_points_handles_clustered_duplicate_and_distant_points(
    spark, strategy, within_m
):
    rng = Random(6)
    cluster = {1000 + n: near(rng, YARD_POSITION, 3) for n in range(400)}
    points = (
        generate_positions(5, 60, 100)
        | cluster
        | {2000 - n: YARD_POSITION for n in range(100)}
    )
    positions = generate_positions(7, 60, 100) | {
        100: YARD_POSITION,
        101: (-40.0, -100.0),
        102: (30.0, 100.0),
    }
    result_df = nearest.nearest_points(
        create_positions_df(spark, positions),
        create_points_df(spark, points),
        "id",
        count=3,
        within_m=within_m,
    )
    expected = [
        (n, rank, *match)
        for n, position in positions.items()
        for rank, match in enumerate(
            brute_force_nearest(position, points, 3, within_m), 1
        )
    ]
    assert_rows(
        result_df.select("id", "rank", "point_id", "distance_m"), expected, within=1e-6
    )


@pytest.mark.parametrize(
    "count", [0, 1, nearest.MAX_BRUTE_FORCE_POINTS, nearest.MAX_BRUTE_FORCE_POINTS + 1]
)
def test_every_row_gets_its_nearest_point_or_nulls(spark, count):
    points = generate_positions(8, count, 500)
    positions = generate_positions(9, 90, 5000)
    if count > 1:
        points[0] = points[count - 1]
    result_df = nearest.with_nearest_point(
        create_positions_df(spark, positions), create_points_df(spark, points), "id"
    )
    nearest_by_id = {
        n: match
        for n, position in positions.items()
        for match in brute_force_nearest(position, points, 1)
    }
    expected = [
        (n, *nearest_by_id.get(n, (None, None)))
        for n in range(-len(INVALID_POSITIONS), len(positions))
    ]
    assert_rows(result_df.select("id", "point_id", "distance_m"), expected, within=1e-6)
    if 0 < count <= nearest.MAX_BRUTE_FORCE_POINTS:
        assert "Exchange" not in get_executed_plan(result_df)


def test_zones_merge_transitive_overlaps_and_separate_disjoint_clusters(
    spark, strategy
):
    rng = Random(10)
    chain = [
        (0.0, (metres_to_degrees(19.9 * n) + 359.99) % 360 - 180) for n in range(150)
    ]
    cluster = [near(rng, (0.0, 0.0), 0.01) for _ in range(150)]
    nearby_cluster = [
        near(rng, (metres_to_degrees(20.05), 0.0), 0.01) for _ in range(150)
    ]
    points = [
        (n, n % 2, *position)
        for n, position in enumerate(chain + cluster + nearby_cluster)
    ]
    zones_df = fence_zones(table(spark, SITE_POINT_SCHEMA, points))
    assert_rows(zones_df, [(n, n - n % 150, 150, 2) for n in range(450)])


def test_ties_break_by_lowest_id_in_brute_force_and_indexed_search(spark):
    positions_df = create_positions_df(
        spark, {n: (n / 37 - 27, 10.2) for n in range(2000)}
    ).where("id >= 0")
    tied_points = {2: (0.0, 10.1), 1: (0.0, 10.3)}
    distant_points = {n: (70.0, n - 170.0) for n in range(3, 34)}
    brute_force_rows, indexed_rows = (
        rows(
            nearest.with_nearest_point(
                positions_df, create_points_df(spark, points), "id"
            )
        )
        for points in (tied_points, tied_points | distant_points)
    )
    lowest_id_rows = rows(
        nearest.with_nearest_point(
            positions_df, create_points_df(spark, {1: tied_points[1]}), "id"
        )
    )
    assert brute_force_rows == indexed_rows
    assert all(
        row[3] == 1
        for row, lowest_id_row in zip(brute_force_rows, lowest_id_rows)
        if row[4] == lowest_id_row[4]
    )
