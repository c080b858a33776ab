"""Boundary-value tests for queries, using small synthetic inputs and hand-computed results.

Positions are metres north of (0, 10) along one meridian, so distances are plain differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    NAN,
    QUERIES,
    assert_rows,
    timestamp_at,
    metres_to_degrees,
    message,
    with_sequential_ids,
    make_reading,
    write_tables,
)

SECONDS_PER_DAY = 86_400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
NULL_POSITION = {"latitude": None, "longitude": None}


def north(metres: float) -> dict:
    return {"latitude": metres_to_degrees(metres), "longitude": 10.0}


def fix(
    vehicle: str | None, second: float | None, metres: float = 0.0, **overrides: object
) -> dict:
    return make_reading(vehicle, second, **north(metres) | overrides)


def site(site_id: int | None, metres: float, radius_m: float | None = None) -> dict:
    return {"site_id": site_id, **north(metres), "radius_m": radius_m}


def hut(name: str | None, metres: float = 0.0, **overrides: object) -> dict:
    defaults = {"status": "T", "system": "N", "name": name, "state": "New Mexico"}
    return defaults | north(metres) | overrides


@dataclass(frozen=True, eq=False)
class Example:
    """A query's inputs and ``expected`` rows for selected ``columns``. Input IDs start at 1."""

    query: str
    columns: str
    expected: list[tuple]
    readings: list[dict] = field(default_factory=list)
    sites: list[dict] = field(default_factory=list)
    huts: list[dict] = field(default_factory=list)
    gps_topic: list[dict] = field(default_factory=list)
    hut_topic: list[dict] = field(default_factory=list)

    def tables(self) -> dict[str, list]:
        return {
            "gps_readings": with_sequential_ids("reading_id", self.readings),
            "site_points": with_sequential_ids("point_id", self.sites),
            # Write every hut twice to check that duplicates do not affect the results.
            "huts": with_sequential_ids("hut_id", self.huts) * 2,
            "gps_topic": with_sequential_ids("message_id", self.gps_topic),
            "hut_topic": with_sequential_ids("message_id", self.hut_topic),
            "base_points": [(1, 0.0, 10.0), (2, 0.0, 10.0)],
        }


TRACK_EXAMPLES = [
    Example(
        "vehicle_trips",
        "vehicle trip_no start_time end_time fixes distance_m",
        [
            ("a", 1, timestamp_at(0), timestamp_at(301), 4, 100.0),
            ("a", 2, timestamp_at(601.001), timestamp_at(601.001), 1, 0.0),
        ],
        readings=[
            *(fix("a", 0), fix("a", 300, 100), fix("a", 300, 150), fix("a", 301, 234)),
            *(
                fix("a", 450, **NULL_POSITION),
                fix("a", 601.001),
                fix(None, 5),
                fix("a", None),
            ),
        ],
    ),
    Example(
        "vehicle_stops",
        "vehicle start_time seconds fixes latitude",
        [("a", timestamp_at(0), 60.0, 2, metres_to_degrees(1))],
        readings=[
            *(
                fix("a", 0, 1, speed=1.9),
                fix("a", 30, speed=655.35),
                fix("a", 60, 3, speed=0.0),
            ),
            *(
                fix("a", 120.001, speed=0.0),
                fix("a", 180, speed=0.0),
                fix("a", 190, speed=2.0),
            ),
        ],
    ),
    Example(
        "speeding_episodes",
        "vehicle start_time end_time readings avg_speed max_speed peak_time",
        [
            ("a", timestamp_at(0), timestamp_at(35), 3, 120.0, 125.0, timestamp_at(5)),
            (
                "a",
                timestamp_at(80),
                timestamp_at(90),
                2,
                200.5,
                300.0,
                timestamp_at(90),
            ),
        ],
        readings=[
            fix("a", second, speed=speed)
            for second, speed in [
                *(
                    (0, 110.0),
                    (5, 125.0),
                    (20, NAN),
                    (35, 125.0),
                    (65.001, 150.0),
                    (75, 150.0),
                ),
                *((76, 100.0), (80, 101.0), (90, 300.0)),
            ]
        ],
    ),
    Example(
        "track_spikes",
        "reading_id from_previous_m to_next_m",
        [(2, 1000.0, 501.0)],
        readings=[
            *(fix("a", 0), fix("a", 30, 1000), fix("a", 60, 499)),
            *(fix("slow", 0), fix("slow", 30, 1000), fix("slow", 60.001)),
            *(
                fix("near", 0),
                fix("near", 1, 900),
                fix("near", 2, 401),
                fix("near", 3, 700),
            ),
        ],
    ),
    Example(
        "track_resample",
        "vehicle mark latitude longitude",
        [("a", timestamp_at(0), 1.0, 179.0), ("a", timestamp_at(30), 2.0, -179.5)],
        readings=[
            fix("a", 0, latitude=9.0),
            fix("a", 0, latitude=1.0, longitude=179.0),
            fix("a", 60, latitude=3.0, longitude=-178.0),
            fix("a", 120.001),
        ],
    ),
    Example(
        "track_gap_fill",
        "reading_id anchor_id latitude longitude",
        [(1, None, None, None), (4, 2, 1 / 60, 10.0), (5, None, None, None)],
        readings=[
            *(
                fix("a", -1, **NULL_POSITION),
                fix("a", 0, speed=111.0),
                fix("a", 9, heading=None),
            ),
            *(fix("a", 60, latitude=NAN), fix("a", 60.001, **NULL_POSITION)),
        ],
    ),
    Example(
        "track_segments",
        "reading_id previous_id seconds distance_m implied_speed",
        [(3, 1, 10.0, 100.0, 36.0), (4, 3, 0.0, 50.0, None)],
        readings=[
            fix("a", 0),
            fix("a", 5, **NULL_POSITION),
            fix("a", 10, 100),
            fix("a", 10, 50),
        ],
    ),
    Example(
        "harsh_manoeuvres",
        "reading_id kind rate",
        [(3, "accelerate", 10.0), (4, "brake", 10.0), (4, "turn", 15.1)],
        readings=[
            fix("a", second, speed=speed, heading=heading)
            for second, speed, heading in [
                *(
                    (0, 131.0, 359.0),
                    (1, 140.0, 1.0),
                    (2, 150.0, 16.0),
                    (12, 50.0, 167.0),
                ),
                *((12.999, 200.0, 0.0), (23, 0.0, 0.0)),
            ]
        ],
    ),
    Example(
        "reporting_gaps",
        "vehicle gap_start gap_end gap_seconds",
        [
            ("a", timestamp_at(30), timestamp_at(60.5), 30.5),
            (
                "a",
                timestamp_at(60.5),
                timestamp_at(SECONDS_PER_DAY),
                SECONDS_PER_DAY - 60.5,
            ),
        ],
        readings=[
            fix("a", SECONDS_PER_DAY),
            fix("a", 30, **NULL_POSITION),
            fix("a", 0),
            fix("a", 60.5),
            fix("a", 30),
        ],
    ),
    Example(
        "dead_reckoning_error",
        "vehicle pairs median_error_m over_10m",
        [("a", 4, 10.0, 2)],
        readings=[
            fix("a", second, metres, speed=0.0)
            for second, metres in [
                (0, 0),
                (60, 1),
                (61, 10),
                (62, 21),
                (63, 121),
                (123.5, 0),
            ]
        ],
    ),
    Example(
        "drive_time_forecast",
        "vehicle start_time actual_seconds",
        [
            ("a", timestamp_at(SECONDS_PER_DAY), 30.0),
            ("a", timestamp_at(SECONDS_PER_DAY + 90.001), 60.0),
        ],
        readings=[
            *(fix("a", 0), fix("a", 50, 900)),
            *(
                fix("a", SECONDS_PER_DAY),
                fix("a", SECONDS_PER_DAY + 9, speed=None),
                fix("a", SECONDS_PER_DAY + 30, speed=2.0),
            ),
            *(
                fix("a", SECONDS_PER_DAY + 90.001),
                fix("a", SECONDS_PER_DAY + 150.001),
                fix("a", SECONDS_PER_DAY + 151, speed=1.9),
            ),
            *(
                fix("a", SECONDS_PER_DAY + 152),
                fix("a", SECONDS_PER_DAY + 181.999),
                fix("a", 2 * SECONDS_PER_DAY),
            ),
        ],
    ),
]

SPEED_EXAMPLES = [
    Example(
        "motion_windows",
        "window_start weighted_speed mean_heading",
        [(timestamp_at(0), 25.0, 0.0), (timestamp_at(30), 36.0, None)],
        readings=[
            *(
                fix("a", 10, speed=10.0, heading=350.0),
                fix("a", 15, speed=30.0, heading=10.0),
            ),
            *(
                fix("a", 20, speed=-1.0),
                fix("a", 30, heading=0.0),
                fix("a", 59, heading=180.0),
            ),
        ],
    ),
    Example(
        "speed_rollup",
        "period_s period_start event_count active_windows avg_speed min_speed max_speed",
        [
            (300, timestamp_at(0), 3, 2, 30.0, 10.0, 60.0),
            (300, timestamp_at(300), 1, 1, None, None, None),
            (3600, timestamp_at(0), 4, 3, 30.0, 10.0, 60.0),
            (SECONDS_PER_DAY, timestamp_at(0), 4, 3, 30.0, 10.0, 60.0),
        ],
        readings=[
            fix(None, second, speed=speed)
            for second, speed in [(0, 10.0), (29, 20.0), (30, 60.0), (300, None)]
        ],
    ),
    Example(
        "fastest_vehicles_hourly",
        "speed_rank vehicle window_start avg_speed",
        [
            (1, "z", timestamp_at(0), 50.0),
            *(
                (rank, vehicle, timestamp_at(0), 36.0)
                for rank, vehicle in enumerate("Babc", 2)
            ),
        ],
        readings=[
            *(
                fix(vehicle, second)
                for vehicle in "abcdB"
                for second in (0, 1, 29, 30, 31, 32)
            ),
            *(fix("z", 0, speed=speed) for speed in (40.0, 50.0, 60.0, 301.0)),
            *[fix("twice", 0, speed=200.0)] * 2,
        ],
    ),
    Example(
        "lateness_allowance_audit",
        "allowance_s readings dropped windows_affected",
        [
            (0, 6, 3, 2),
            (5, 6, 3, 2),
            (30, 6, 1, 1),
            *((allowance_s, 6, 0, 0) for allowance_s in (300, 3600, SECONDS_PER_DAY)),
        ],
        readings=[
            fix(vehicle, second, received_at=timestamp_at(arrival_s))
            for vehicle, second, arrival_s in [
                *(("a", 35, 100), ("b", 1, 100), ("b", 2, 101), ("b", 3, 101)),
                *(("a", 60, 102), (None, 29, 103), ("a", None, 104)),
            ]
        ],
    ),
    Example(
        "gps_dedup",
        "reading_id speed copies conflicting",
        [(1, None, 2, True), (4, NAN, 2, False)],
        readings=[
            *(fix("a", 0, speed=None, received_at=timestamp_at(9)), fix("a", 0)),
            *(fix("A", 0, speed=NAN), fix("A", 0, speed=NAN), fix(None, 0)),
        ],
    ),
]

PLACE_EXAMPLES = [
    Example(
        "base_visits",
        "visit_no entered_at last_inside_at left_at fixes",
        [
            (1, timestamp_at(0), timestamp_at(300), None, 2),
            (2, timestamp_at(600.001), timestamp_at(600.001), timestamp_at(900.001), 1),
        ],
        readings=[
            fix("a", 0),
            fix("a", 300, 9.999),
            fix("a", 600.001),
            fix("a", 900.001, 10.001),
        ],
    ),
    Example(
        "base_occupancy",
        "window_start hits vehicles arrivals fleet_vehicles",
        [
            (timestamp_at(0), 2, 1, 1, 2),
            (timestamp_at(30), 2, 2, 1, 2),
            (timestamp_at(90), 1, 1, 1, 1),
        ],
        readings=[
            *(fix("a", 0), fix("a", 29.999), fix("b", 5, 99)),
            *(fix("a", 30), fix("b", 31), fix("a", 60, 99), fix("a", 90)),
        ],
    ),
    Example(
        "site_flows",
        "from_site_id to_site_id transfers vehicles avg_seconds",
        [(7, 8, 2, 2, 950.0)],
        readings=[
            *(fix("a", 0), fix("a", 10), fix("a", 500, 500), fix("a", 1810, 1000)),
            *(fix("a", 3610.001), fix("b", 0), fix("b", 100, 1000)),
        ],
        sites=[
            site(7, 0),
            site(6, 0),
            site(9, 1005, 50.0),
            site(8, 1001),
            site(None, 500),
        ],
    ),
    Example(
        "site_visits",
        "site_id first_seen last_seen seconds fixes",
        [
            (7, timestamp_at(0), timestamp_at(300), 300.0, 3),
            (7, timestamp_at(600.001), timestamp_at(600.001), 0.0, 1),
        ],
        readings=[
            fix("a", 0),
            fix("a", 0),
            fix("a", 100, 99),
            fix("a", 300),
            fix("a", 600.001),
        ],
        sites=[site(7, 0), site(7, 1)],
    ),
    Example(
        "site_usage",
        "site_id fixes vehicles days last_seen",
        [
            (7, 3, 2, 2, timestamp_at(SECONDS_PER_DAY)),
            (8, 1, 1, 1, timestamp_at(SECONDS_PER_DAY)),
            (9, 0, 0, 0, None),
        ],
        readings=[
            fix("a", 0),
            fix("a", 0),
            fix("A", SECONDS_PER_DAY, 9),
            fix(None, 0),
            fix("a", 5, 99),
        ],
        sites=[site(7, 0), site(7, 1), site(8, 15), site(9, 0, -1.0)],
    ),
    Example(
        "site_missed_passes",
        "reading_id site_id previous_id",
        [(2, 7, 1), (5, 20, 4), (7, 21, 6)],
        readings=[
            *(fix("a", 0), fix("a", 60, 1000), fix("a", 120.001)),
            *(fix("b", 0, longitude=179.999), fix("b", 9, longitude=-179.999)),
            *(
                fix("c", 0, latitude=89.999),
                fix("c", 9, latitude=89.999, longitude=-170.0),
            ),
            *(fix("too fast", 0, 400), fix("too fast", 2, 600)),
        ],
        sites=[
            *[site(7, 500) | {"longitude": 10 + metres_to_degrees(9.99)}] * 2,
            site(8, 500) | {"longitude": 10 + metres_to_degrees(10.01)},
            *(site(9, 300), site(9, 1005), site(10, 1011)),
            site(20, 0) | {"longitude": 180.0},
            site(21, 0) | {"latitude": 90.0},
        ],
    ),
    Example(
        "fence_zones",
        "point_id zone_id zone_points zone_sites",
        [(1, 1, 3, 1), (2, 1, 3, 1), (3, 1, 3, 1), (4, 4, 1, 1)],
        sites=[
            site(7, 0),
            site(7, 39.9),
            site(None, 19.95),
            site(7, 49.91, 0.0),
            site(8, 0, -1.0),
        ],
    ),
    Example(
        "vehicle_encounters",
        "vehicle_a vehicle_b windows first_window last_window longest_run",
        [("B", "a", 3, timestamp_at(0), timestamp_at(90), 2)],
        readings=[
            *(fix("a", second) for second in (0, 30, 60, 90)),
            *(fix("B", 29.999, 49.99), fix("B", 30, 900), fix("B", 30, 1)),
            *(fix("B", 60), fix("B", 61, 50.01), fix("B", 90)),
        ],
    ),
    Example(
        "traffic_grid",
        "cells_per_degree cell_lat cell_lon fixes vehicles standing_fixes avg_moving_speed",
        [
            (cells_per_degree, -1, 10 * cells_per_degree, 3, 2, 1, 2.0)
            for cells_per_degree in (10, 100, 1000)
        ],
        readings=[
            fix(vehicle, 0, -1, speed=speed)
            for vehicle, speed in zip("aab", (1.9, 2.0, 301.0))
        ],
    ),
    Example(
        "stop_hotspots",
        "cell_lat cell_lon cells fixes vehicles",
        [(0, 50_000, 2, 20, 2), (3, 50_000, 1, 10, 1)],
        readings=[
            fix(vehicle, 0, metres, speed=0.0)
            for vehicle, metres, count in zip("abaa", (10, 30, 55, 75), (10, 10, 9, 10))
            for _ in range(count)
        ],
    ),
    Example(
        "hut_vehicle_traffic",
        "hut_id day fixes vehicles first_seen last_seen",
        [
            (1, MONDAY, 2, 2, timestamp_at(0), timestamp_at(SECONDS_PER_DAY - 1)),
            (
                1,
                TUESDAY,
                1,
                1,
                timestamp_at(SECONDS_PER_DAY),
                timestamp_at(SECONDS_PER_DAY),
            ),
        ],
        readings=[
            fix("a", 0, 99.99),
            fix("b", SECONDS_PER_DAY - 1),
            fix("a", SECONDS_PER_DAY),
            fix("a", 9, 100.01),
        ],
        huts=[hut("Aspen"), hut("Birch", status="t")],
    ),
]

HUT_EXAMPLES = [
    Example(
        "hut_duplicate_listings",
        "hut_id_a hut_id_b match_name distance_m",
        [(1, 2, "äspen hut", 99.9)],
        huts=[
            *(hut("Äspen Hut"), hut(" äspen\t HUT\n", 99.9)),
            *(hut("Aspen Hut"), hut("äspen hut", 200)),
        ],
    ),
    Example(
        "hut_nearest_neighbours",
        "hut_id neighbour_rank neighbour_id distance_m",
        [(1, 1, 2, 1999.0), (1, 2, 3, 1999.0), (2, 1, 3, 0.0), (3, 1, 2, 0.0)],
        huts=[hut("a", status="F"), hut("b", 1999), hut("c", 1999), hut("d", 4000)],
    ),
    Example(
        "hut_shortest_approach",
        "hut_id direct_m approach_m",
        [(1, 0.0, 0.0), (2, None, 999.0), (3, 3218.688, 1998.0), (4, None, None)],
        huts=[
            *(hut("a", mileage_one_way=0.0), hut("b", 999, mileage_one_way=-1.0)),
            *(
                hut("c", 1998, mileage_one_way=2.0),
                hut("d", 2999),
                hut("e", 2500, status="F"),
            ),
        ],
    ),
    Example(
        "hut_capacity_rollup",
        "level system huts enabled_huts enabled_beds avg_elevation",
        [
            *((level, None, 3, 2, 8, 150.0) for level in ("all", "state")),
            ("system", "N", 2, 2, 8, 100.0),
            ("system", None, 1, 0, 0, 200.0),
        ],
        huts=[
            *(hut("a", capacity=8, elevation=100), hut("b", capacity=-1)),
            hut("c", status="F", system=None, capacity=5, elevation=200),
        ],
    ),
    Example(
        "hut_topic_reconcile",
        "value catalog_count topic_count verdict last_received",
        [
            ("F|N|a|New Mexico", 0, 1, "stale", timestamp_at(0)),
            ("T|N|a|New Mexico", 1, 0, "unpublished", None),
            ("T|N|b|New Mexico", 2, 1, "published", timestamp_at(0)),
            ("T|N|null|New Mexico", 1, 2, "repeated", timestamp_at(7)),
        ],
        huts=[hut("a"), hut("b"), hut("b"), hut(None), hut("c", state="Utah")],
        hut_topic=[
            *map(message, ["F|N|a|New Mexico", "T|N|b|New Mexico", "T|N|c|Utah", None]),
            *(message("T|N|null|New Mexico", second) for second in (7, 3)),
        ],
    ),
    Example(
        "hut_status_history",
        "version status valid_from valid_to messages",
        [
            (1, "T", timestamp_at(0), timestamp_at(5), 2),
            (2, "", timestamp_at(5), timestamp_at(9), 1),
            (3, "T", timestamp_at(9), None, 1),
        ],
        hut_topic=[
            message(f"{status}|N|a|Utah", second)
            for status, second in [("T", 9), ("T", 0), ("T", 5), ("", 5), ("F|x", 7)]
        ],
    ),
]

STREAM_EXAMPLES = [
    Example(
        "gps_feed_health",
        "hour_start messages unreadable vehicles delayed max_delay_s",
        [(timestamp_at(0), 3, 1, 1, 1, 5.5), (timestamp_at(3600), 1, 1, 0, 0, None)],
        gps_topic=[
            *(message(fix("a", 0), 5), message(fix("a", 0), 5.5)),
            *(message(""), message(None, 3600)),
        ],
    ),
    Example(
        "stream_late_data",
        "window_start vehicle counted lost",
        [(timestamp_at(0), "a", 1, 1), (timestamp_at(0), "b", 0, 1)],
        gps_topic=[
            *(message(fix("a", second)) for second in (0, 35)),
            *(
                message(fix(*late_event), SECONDS_PER_DAY)
                for late_event in [("a", 29.999), ("b", 1), ("a", 30), ("a", 65)]
            ),
        ],
    ),
    Example(
        "stream_sliding_speed",
        "window_start event_count avg_speed max_speed",
        [(timestamp_at(-90), 2, 10.0, 10.0), (timestamp_at(-60), 3, 20.0, 30.0)],
        gps_topic=[
            message(fix("a", second, speed=speed))
            for second, speed in [(0, 10.0), (29, None), (30, 30.0), (94.999, 0.0)]
        ],
    ),
    Example(
        "stream_disabled_hut_alerts",
        "message_id hut_id status_message_id",
        [(2, 1, 2), (4, 2, None), (6, 1, 2)],
        huts=[hut(None), hut("Birch", 1000, status=None)],
        hut_topic=[
            message(f"{status}|N|null|New Mexico", second)
            for status, second in [("T", 10), ("F", 10), ("T", SECONDS_PER_DAY)]
        ],
        gps_topic=[
            message(fix("a", second, metres), arrival_s)
            for second, metres, arrival_s in [
                *(
                    (9.999, 0, 20),
                    (10, 99.99, 20),
                    (20, 0, 9),
                    (0, 1000, 0),
                    (50, 100.01, 50),
                ),
                *(
                    (50, 0, 2 * SECONDS_PER_DAY),
                    (SECONDS_PER_DAY, 0, 2 * SECONDS_PER_DAY),
                ),
            ]
        ],
    ),
]


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory) -> Iterator[dict[Example, Future]]:
    """Yield a future per selected example. They run concurrently since each uses only one core."""

    def check_example(example: Example, tmp_dir: Path) -> None:
        data_dir = write_tables(tmp_dir, **example.tables())
        result_df = QUERIES[example.query](spark.newSession(), data_dir)
        assert_rows(
            result_df.select(*example.columns.split()), example.expected, within=1e-6
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            example: pool.submit(
                check_example, example, tmp_path_factory.mktemp(example.query)
            )
            for example in (test.callspec.params["example"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "example",
    TRACK_EXAMPLES + SPEED_EXAMPLES + PLACE_EXAMPLES + HUT_EXAMPLES + STREAM_EXAMPLES,
    ids=lambda example: example.query,
)
def test_worked_example(checks, example):
    checks[example].result()
