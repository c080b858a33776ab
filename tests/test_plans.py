"""Regression tests for the physical plan properties that let queries scale."""

from __future__ import annotations

import re

import pytest

from cairnway.functions.payloads import decode_gps
from cairnway.functions.telemetry import is_valid_fix
from cairnway.plans.huts import catalogue
from cairnway.session import overridden
from cairnway.sources.hut_csv import CsvDialect, read_huts
from cairnway.sources.tables import read_delivered_huts, read_table
from tests.support import (
    QUERIES,
    assert_rows,
    capture_executed_plans,
    limits,
    get_executed_plan,
    rows,
)

SINGLE_LINE_DIALECT = CsvDialect(multi_line=False)


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange\b", plan))


def test_report_scans_and_parses_files_once(spark, data_dir):
    plan = get_executed_plan(
        catalogue.build_report(read_delivered_huts(spark, data_dir))
    )
    assert (
        plan.count("FileScan")
        == plan.count("from_csv")
        == plan.count("extract_all")
        == 1
    )


def test_report_prunes_columns_for_single_line_csv(spark, tmp_path):
    plan = get_executed_plan(
        catalogue.build_report(read_huts(spark, str(tmp_path), SINGLE_LINE_DIALECT))
    )
    assert plan.count("FileScan") == 1 and "struct<status:string,state:string>" in plan


def test_hut_filters_are_pushed_down_to_csv_and_parquet_scans(
    spark, data_dir, tmp_path
):
    for huts_df in (
        read_huts(spark, str(tmp_path), SINGLE_LINE_DIALECT),
        read_table(spark, data_dir, "huts"),
    ):
        plan = get_executed_plan(
            catalogue.filter_by_states(catalogue.enabled(huts_df), "Utah")
        )
        assert "EqualTo(status,T)" in plan and "EqualTo(state,Utah)" in plan


@pytest.mark.parametrize(
    "name", ["track_reconstruct", "track_smooth", "track_gap_fill"]
)
def test_hot_key_splitting_scans_twice_and_preserves_results(spark, data_dir, name):
    expected = rows(QUERIES[name](spark, data_dir))
    with limits(spark, hot_key_rows=40):
        plans = capture_executed_plans(
            spark,
            lambda: assert_rows(QUERIES[name](spark, data_dir), expected, within=1e-6),
        )
    assert any("_slice" in plan for plan in plans)
    assert len(re.findall(r"Location: .*gps_readings", "".join(plans))) == 2


def test_missed_passes_sort_fixes_once_when_index_is_not_broadcast(spark, data_dir):
    query = QUERIES["site_missed_passes"]
    expected = rows(query(spark, data_dir))
    with limits(spark, broadcast_bytes=-1):
        plans = capture_executed_plans(
            spark, lambda: assert_rows(query(spark, data_dir), expected)
        )
    assert expected and sum("lag(" in plan for plan in plans) == 1


def test_missed_passes_codegen_stays_within_jit_method_size_limit(
    spark, data_dir, strategy, capsys
):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        QUERIES["site_missed_passes"](spark, data_dir).explain("codegen")
    method_bytes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods over 8000 bytes instead of JIT-compiling them.
    assert max(map(int, method_bytes)) <= 8000


def test_enabled_huts_can_be_cached_for_reuse(spark, data_dir):
    cached_df = catalogue.enabled(read_table(spark, data_dir, "huts"), cache=True)
    try:
        assert "InMemoryTableScan" in get_executed_plan(
            catalogue.state_counts(cached_df)
        )
    finally:
        cached_df.unpersist()


def test_event_filters_do_not_reparse_json(spark, data_dir):
    events_df = decode_gps(read_table(spark, data_dir, "gps_topic"))
    assert get_executed_plan(events_df.where(is_valid_fix())).count(
        "from_json"
    ) == get_executed_plan(events_df).count("from_json")


@pytest.mark.parametrize(
    ("name", "most_shuffles"),
    {
        "hut_csv_scan": 0,
        "hut_envelopes": 0,
        "gps_normalize": 0,
        "position_project": 0,
        "geofence_hits": 0,
        "gps_base_distance": 0,
        "speed_windows": 1,
        "gps_dedup": 1,
        "motion_windows": 1,
        "track_reconstruct": 1,
        "track_segments": 1,
        "dead_reckoning_error": 1,
        "vehicle_trips": 1,
        "base_visits": 1,
        "site_geofence_hits": 1,
        "base_occupancy": 2,
        "speed_rollup": 2,
    }.items(),
)
def test_queries_run_in_jvm_within_shuffle_limit(spark, data_dir, name, most_shuffles):
    plan = get_executed_plan(QUERIES[name](spark, data_dir))
    assert count_shuffles(plan) <= most_shuffles
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|SinglePartition", plan
    )
