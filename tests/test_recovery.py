"""Test that multi-stage jobs return the same rows under repeated executor loss."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, wait

from tests.support import assert_matches_sql, limits, simulate_executor_loss

RECOVERY_QUERIES = """
    hut_catalog_upsert hut_shortest_approach fence_zones
    track_reconstruct vehicle_trips site_flows vehicle_encounters stream_latest_position
""".split()

MAX_EXECUTOR_LOSSES = 60


def test_executor_loss_triggers_recomputation(spark):
    clock_df = (
        spark.range(1)
        .selectExpr("reflect('java.lang.System', 'nanoTime')")
        .repartition(2)
    )
    initial_rows = clock_df.collect()
    assert clock_df.collect() == initial_rows
    simulate_executor_loss(spark)
    assert clock_df.collect() != initial_rows


def test_results_are_unaffected_by_executor_loss(spark, data_root):
    def check_query(query_name: str) -> int:
        session = spark.newSession()
        with limits(
            session, broadcast_bytes=-1, hot_key_rows=100, long_file_bytes=20_000
        ):
            return assert_matches_sql(session, f"{data_root}/sf0.01", query_name)

    with ThreadPoolExecutor(len(RECOVERY_QUERIES)) as pool:
        futures = [
            pool.submit(check_query, query_name) for query_name in RECOVERY_QUERIES
        ]
        for _ in range(MAX_EXECUTOR_LOSSES):
            wait(futures, timeout=0.4)
            simulate_executor_loss(spark)
        assert all(future.result() > 0 for future in futures)
