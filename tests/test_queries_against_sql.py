"""Test that queries match their reference SQL, and smoke test those without reference SQL.

The checks run on sample, edge-case and empty tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest

from tests import awkward
from tests.support import (
    QUERIES,
    SQL_BY_QUERY,
    assert_matches_sql,
    limits,
    write_tables,
)

# Queries that switch strategy for hot keys or for oversized tables or files.
ADAPTIVE_QUERIES = """
    hut_csv_scan hut_csv_quarantine hut_catalog_upsert
    hut_duplicate_listings hut_nearest_neighbours hut_shortest_approach hut_status_history
    gps_archive_merge vehicle_name_variants motion_windows lateness_allowance_audit
    track_reconstruct dead_reckoning_error track_gap_fill track_segments track_spikes
    harsh_manoeuvres vehicle_trips vehicle_stops speeding_episodes track_simplify
    geofence_hits base_visits base_occupancy vehicle_daily_summary site_geofence_hits site_usage
    site_flows fence_zones hut_vehicle_traffic vehicle_nearest_hut vehicle_encounters stop_hotspots
    site_visits unfenced_hotspots stream_hut_report gps_feed_end_to_end stream_geofence
    stream_site_windows stream_fence_transitions site_missed_passes stream_disabled_hut_alerts
""".split()

# Queries that search a bounding-box tree when points are densely clustered.
SKEW_RESISTANT_QUERIES = """
    hut_nearest_neighbours hut_shortest_approach hut_vehicle_traffic vehicle_nearest_hut
    site_geofence_hits site_usage site_visits site_flows
""".split()

LARGE_DATA_SETTINGS = {
    "broadcast_bytes": -1,
    "hot_key_rows": 4,
    "block_rows": 200,
    "long_file_bytes": 900,
}


class Case(NamedTuple):
    query: str
    tables: str
    as_if_large: bool = False


def parametrize_cases(query_names, dataset: str, as_if_large: bool = False):
    return pytest.mark.parametrize(
        "case",
        [Case(name, dataset, as_if_large) for name in query_names],
        ids=query_names,
    )


@pytest.fixture(scope="module")
def row_counts(
    request, spark, data_root, tmp_path_factory
) -> Iterator[dict[Case, Future]]:
    """Yield a row count future per selected case. Cases run concurrently as each uses only one core."""
    dataset_dirs = {
        "sample": f"{data_root}/sf0.01",
        "awkward": write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables()),
        "crowded": write_tables(
            tmp_path_factory.mktemp("crowded"), **awkward.generate_skewed_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }

    def run_case(case: Case) -> int:
        session = spark.newSession()
        with limits(session, **(LARGE_DATA_SETTINGS if case.as_if_large else {})):
            if case.query in SQL_BY_QUERY:
                return assert_matches_sql(
                    session, dataset_dirs[case.tables], case.query
                )
            return (
                QUERIES[case.query](session, dataset_dirs[case.tables])
                .toArrow()
                .num_rows
            )

    tests = [test for test in request.session.items if test.module is request.module]
    with ThreadPoolExecutor(max_workers=6) as pool:
        selected_cases = (test.callspec.params["case"] for test in tests)
        yield {case: pool.submit(run_case, case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@parametrize_cases(list(SQL_BY_QUERY), "sample")
def test_sample_tables(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(ADAPTIVE_QUERIES, "sample", as_if_large=True)
def test_sample_tables_with_large_input_strategies(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(list(QUERIES), "awkward")
def test_edge_case_tables(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(ADAPTIVE_QUERIES, "awkward", as_if_large=True)
def test_edge_case_tables_with_large_input_strategies(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(SKEW_RESISTANT_QUERIES, "crowded")
def test_skewed_tables(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(
    ["hut_vehicle_traffic", "site_geofence_hits"], "crowded", as_if_large=True
)
def test_skewed_tables_with_large_input_strategies(row_counts, case):
    assert row_counts[case].result() > 0


@parametrize_cases(list(QUERIES), "empty")
def test_empty_tables(row_counts, case):
    fixed_row_counts = {
        "hut_report": 9,
        "hut_state_counts": 7,
        "hut_capacity_rollup": 1,
        "lateness_allowance_audit": 6,
        "approx_active_vehicles": 1,
    }
    assert row_counts[case].result() == fixed_row_counts.get(case.query, 0)
