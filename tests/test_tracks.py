"""Test track reconstruction, smoothing, simplification and clustering against ground truth."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest

from cairnway.functions.geo import ROW_POSITION
from cairnway.functions.telemetry import is_valid_fix, is_moving
from cairnway.operators import grid
from cairnway.plans.tracks import reckoning, routes, sampling, smoothing
from cairnway.schemas import TRACK_START_SCHEMA
from cairnway.sources.tables import read_table
from tests.awkward import near
from tests.support import (
    NAN,
    assert_rows,
    metres_to_degrees,
    limits,
    metres,
    make_reading,
    readings,
    rows,
    table,
)


def drive(
    vehicle: str, start: tuple[float, float], count: int, step_s: float = 5
) -> list[dict]:
    """Generate noise-free readings along a winding road, each dead-reckoned from the last."""
    rng, (lat, lon), heading, records = Random(vehicle), start, 90.0, []
    for n in range(count):
        speed = rng.uniform(30, 60)
        heading = heading + rng.uniform(-12, 12)
        position = {"latitude": lat, "longitude": (lon + 180) % 360 - 180}
        records.append(
            make_reading(vehicle, n * step_s, **position, speed=speed, heading=heading)
        )
        distance_deg = speed * step_s / 3600 / 111
        lon += (
            distance_deg * math.sin(math.radians(heading)) / math.cos(math.radians(lat))
        )
        lat += distance_deg * math.cos(math.radians(heading))
    return records


def place(record: dict) -> tuple[float, float]:
    return record["latitude"], record["longitude"]


def with_position(record: dict, position: tuple) -> dict:
    return {**record, "latitude": position[0], "longitude": position[1]}


def test_reconstruction_matches_iterative_dead_reckoning(spark, strategy):
    ground_truth = drive("a", (70.0, 20.0), 500, step_s=1)
    records = [with_position(r, (NAN, None)) for r in ground_truth[:-1]]
    records += [
        make_reading("a", 900, speed=NAN),
        make_reading("a", None),
        make_reading("no start", 0),
    ]
    starts_df = table(
        spark, TRACK_START_SCHEMA, [("a", 70.0, 20.0), ("silent", 1.0, 1.0)]
    )
    track_df = reckoning.reconstruct_tracks(readings(spark, *records), starts_df)
    expected = [
        (n, *place(r)) for n, r in enumerate([*ground_truth[1:], ground_truth[-1]], 1)
    ]
    assert_rows(
        track_df.select("reading_id", "latitude", "longitude"), expected, within=5.1e-7
    )


def test_project_positions_accepts_column_as_time_step(spark):
    readings_df = readings(
        spark, make_reading("a", 0, speed=111.0), make_reading("a", 0, speed=-111.0)
    )
    projected_df = reckoning.project_positions(
        readings_df, step_s=readings_df.reading_id * 3600
    )
    assert_rows(projected_df, [(1, 41.0, -105.0), (2, 38.0, -105.0)])


@pytest.mark.parametrize("start", [(40.0, -105.0), (-16.8, 179.99), (78.0, -0.02)])
def test_smoothing_reduces_noise_corrects_outliers_and_fills_gaps(spark, start):
    rng = Random(1)
    ground_truth = drive("a", start, 200)
    records = [with_position(r, near(rng, place(r), 12)) for r in ground_truth]
    outliers = {30: near(rng, start, 40_000), 31: start[::-1], 70: (-start[0], 10.0)}
    missing_fixes = {
        n: [(None, None), (NAN, 1.0), (0.0, 0.0)][n % 3]
        for n in [0, 1, *range(100, 130)]
    }
    records = [
        with_position(r, (outliers | missing_fixes).get(n, place(r)))
        for n, r in enumerate(records)
    ]

    smoothed_df = smoothing.smooth(
        readings(spark, *records), table(spark, TRACK_START_SCHEMA, [("a", *start)])
    )
    actual = rows(smoothed_df.select("reading_id", "latitude", "longitude", "source"))
    errors_m = [
        metres(row[1:3], place(r)) for row, r in zip(actual, ground_truth, strict=True)
    ]
    valid_indices = [n for n in range(200) if n not in outliers | missing_fixes]
    mean_noise_m = np.mean(
        [metres(place(records[n]), place(ground_truth[n])) for n in valid_indices]
    )
    assert (
        max(errors_m) < 17
        and np.mean([errors_m[n] for n in valid_indices]) < 0.55 * mean_noise_m
    )
    assert {actual[n][3] for n in valid_indices} == {"blended"}
    assert {actual[n][3] for n in missing_fixes} == {"reckoned"}
    assert actual[30][3] == actual[70][3] == "corrected"


def test_smoothing_keeps_latest_duplicate_and_does_not_extrapolate_across_reporting_gaps(
    spark,
):
    null_position = {"latitude": None, "longitude": None}
    original = make_reading("a", 0)
    correction = {
        **original,
        "latitude": 41.0,
        "received_at": make_reading("a", 9)["timestamp"],
    }
    records = [
        original,
        correction,
        make_reading("a", 900, **null_position),
        make_reading("b", 0, **null_position),
    ]
    records += [make_reading(None, 0), make_reading("a", None)]
    smoothed_df = smoothing.smooth(
        readings(spark, *records), table(spark, TRACK_START_SCHEMA, [])
    )
    expected = [(2, 41.0, "blended"), (3, None, "unknown"), (4, None, "unknown")]
    assert_rows(smoothed_df.select("reading_id", "latitude", "source"), expected)


def test_smoothing_is_independent_of_track_partitioning(spark):
    rng = Random(2)
    records = [
        with_position(r, near(rng, place(r), 9))
        for r in drive("a", (40.0, -105.0), 300)
    ]
    records[100:140] = [with_position(r, (None, None)) for r in records[100:140]]
    track_df = readings(spark, *records, *records[::7])
    starts_df = table(spark, TRACK_START_SCHEMA, [])
    expected = rows(smoothing.smooth(track_df, starts_df))
    with limits(spark, hot_key_rows=2):
        assert_rows(smoothing.smooth(track_df, starts_df), expected, within=1e-6)


def test_simplified_track_interpolates_within_tolerance(spark, strategy):
    ground_truth = drive("a", (40.0, -105.0), 60)
    simplified_rows = rows(
        sampling.simplify(readings(spark, *ground_truth), tolerance_m=25.0)
    )
    times, lats, lons = zip(
        *((row[2].timestamp(), *row[3:]) for row in simplified_rows)
    )
    assert 2 < len(simplified_rows) < 30
    for record in ground_truth:
        interpolated = [
            np.interp(record["timestamp"].timestamp(), times, coords)
            for coords in (lats, lons)
        ]
        assert metres(place(record), interpolated) <= 25


def trip(
    vehicle: str, waypoints: list[tuple[float, float]], start_s: int = 0
) -> list[dict]:
    """Generate noisy readings along straight lines between (north, east) waypoints in metres."""
    rng = Random(vehicle)
    steps = np.linspace(0, len(waypoints) - 1, rng.randrange(150, 250))
    north, east = (
        np.interp(steps, range(len(waypoints)), axis) for axis in zip(*waypoints)
    )
    positions = (
        near(rng, (metres_to_degrees(n), 179.98 + metres_to_degrees(e)), 8)
        for n, e in zip(north, east)
    )
    return [
        with_position(make_reading(vehicle, start_s + 5 * n), position)
        for n, position in enumerate(positions)
    ]


def test_trips_on_same_road_share_route_regardless_of_direction(spark, strategy):
    # Both roads have the same endpoints.
    north_road = [(0, 0), (5000, 300), (5200, 5100)]
    south_road = [(0, 0), (400, 5000), (5200, 5100)]
    records = [
        r
        for n in range(6)
        for r in trip(f"high-{n}", north_road[:: 1 if n % 2 else -1])
    ]
    records += [r for n in range(4) for r in trip(f"low-{n}", south_road)]
    records += trip("stray", [(0, 0), (-9000, 900)]) + trip("parked", [(0, 0), (5, 5)])
    records += [
        make_reading("high-0", 7, latitude=NAN),
        make_reading("low-0", 7),
        make_reading(None, 0),
    ]

    routes_df = routes.find_common_routes(readings(spark, *records))
    trips = rows(routes_df.select("vehicle", "verdict", "route", "route_trips"))
    route_assignments = {(vehicle.split("-")[0], *rest) for vehicle, *rest in trips}
    assert len(trips) == 12 and len(route_assignments) == 4
    actual = {
        (prefix, verdict, route and route.split("-")[0], n)
        for prefix, verdict, route, n in route_assignments
    }
    assert actual == {
        ("high", "common", "high", 6),
        ("low", "common", "low", 4),
        ("stray", "unusual", None, None),
        ("parked", "too_short", None, None),
    }


def test_trips_diverging_after_stop_share_first_leg(spark):
    records, depot = [], (4000, 300)
    for vehicle, destination in {
        "a": (9000, 9000),
        "b": (9000, -9000),
        "c": (-4000, 9000),
    }.items():
        first_leg = trip(vehicle, [(0, 0), depot])
        stop_records = [
            make_reading(vehicle, 5 * (len(first_leg) + n), speed=0.0)
            for n in range(12)
        ]
        records += first_leg + [
            with_position(r, place(first_leg[-1])) for r in stop_records
        ]
        records += trip(
            vehicle, [depot, destination], 5 * (len(first_leg) + len(stop_records))
        )
    legs_df = routes.find_common_legs(
        readings(spark, *records, make_reading("a", 7, speed=NAN, latitude=None))
    )
    expected = [
        (vehicle, *leg) for vehicle in "abc" for leg in [(1, "common"), (2, "unusual")]
    ]
    assert rows(legs_df.select("vehicle", "trip_no", "verdict")) == expected


def test_flags_off_route_trip_but_not_trips_made_of_common_legs(spark):
    hub = (0, 0)
    endpoints = [(6100, 130), (130, 6100), (-6100, -130), (-130, -6100), (4400, 4500)]
    waypoints_by_vehicle = {
        f"tour-{a}-{b}": [endpoints[a], hub, endpoints[b]]
        for a in range(5)
        for b in range(a)
    }
    records = [
        r
        for vehicle, waypoints in waypoints_by_vehicle.items()
        for r in trip(vehicle, waypoints)
    ]
    records += trip("stray", [endpoints[0], hub, (-9000, 9000), (-9000, 20_000)])
    actual = dict(
        rows(
            routes.find_common_routes(readings(spark, *records)).select(
                "vehicle", "verdict"
            )
        )
    )
    assert actual == dict.fromkeys(waypoints_by_vehicle, "familiar") | {
        "stray": "unusual"
    }


def test_route_matching_ignores_spikes_and_null_island(spark):
    road = [(0, 0), (3000, 100)]
    faulty = trip("faulty", road)
    faulty[5::5] = [
        with_position(r, (n / 10, n / 10)) for n, r in enumerate(faulty[5::5])
    ]
    parked = [
        make_reading("parked", n, latitude=n % 2 * n, longitude=0.0) for n in range(40)
    ]
    records = [*faulty, *trip("a", road), *trip("b", road), *parked]
    routes_df = routes.find_common_routes(readings(spark, *records))
    expected = [
        ("a", "common"),
        ("b", "common"),
        ("faulty", "common"),
        ("parked", "too_short"),
    ]
    assert rows(routes_df.select("vehicle", "verdict")) == expected


def test_routes_agree_with_pairwise_jaccard_similarity(spark, data_root):
    readings_df = read_table(spark, f"{data_root}/sf0.1", "gps_readings").where(
        is_valid_fix() & is_moving()
    )
    trips = (
        routes.find_common_legs(readings_df).where("verdict != 'too_short'").toPandas()
    )
    trips.index = trips.vehicle + "#" + trips.trip_no.astype(str)
    cells = readings_df.select(
        "vehicle",
        "timestamp",
        grid.grid_cell_id(ROW_POSITION, routes.CELL_SIZE_M).alias("cell"),
    )
    cells = cells.toPandas().merge(trips.reset_index(names="trip"), on="vehicle")
    in_trip = cells.timestamp.between(cells.start_time, cells.end_time)
    cells_by_trip = cells[in_trip].groupby("trip").cell.agg(frozenset).to_dict()

    def jaccard_similarity(trip_a: str, trip_b: str) -> float:
        return len(cells_by_trip[trip_a] & cells_by_trip[trip_b]) / len(
            cells_by_trip[trip_a] | cells_by_trip[trip_b]
        )

    route_by_trip = trips.route.dropna()
    assert (
        min(
            jaccard_similarity(trip_id, route)
            for trip_id, route in route_by_trip.items()
        )
        > 0.4
    )
    expected_common_trips = [
        t
        for t in cells_by_trip
        if sum(jaccard_similarity(t, other) >= 0.8 for other in cells_by_trip) >= 3
    ]
    assert (
        len(expected_common_trips) > 100
        and trips.route[expected_common_trips].notna().mean() > 0.97
    )
