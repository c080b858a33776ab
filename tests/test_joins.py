"""Test that lookups return the same rows with broadcast and salted shuffle joins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cairnway.operators.joins import LookupTable, lookup_join, size_in_bytes
from tests.support import assert_rows, limits, get_executed_plan, table

FACT_ROWS = [(n, 0 if n % 3 else [None, 1, 2, 3][n % 4]) for n in range(120)]
DIMENSION_ROWS = [(0, 10), (0, 70), (1, 50), (None, 0), (8, 0)]


def matches(value: int, join_key: int | None) -> list[int]:
    return [
        threshold
        for dim_key, threshold in DIMENSION_ROWS
        if join_key is not None and dim_key == join_key and value > threshold
    ]


@pytest.mark.parametrize(
    ("how", "extensions"),
    [
        ("inner", lambda matched: [(threshold,) for threshold in matched]),
        ("left", lambda matched: [(threshold,) for threshold in matched or [None]]),
        ("left_semi", lambda matched: [()] if matched else []),
        ("left_anti", lambda matched: [] if matched else [()]),
    ],
)
def test_lookup_join_supports_each_join_type(spark, strategy, how, extensions):
    fact_df = table(spark, "n int, key int", FACT_ROWS)
    dimension_df = table(spark, "key int, over int", DIMENSION_ROWS)
    joined_df = lookup_join(
        fact_df, dimension_df, ["key"], how, F.col("n") > F.col("over")
    )
    assert_rows(
        joined_df,
        [
            fact + dim_values
            for fact in FACT_ROWS
            for dim_values in extensions(matches(*fact))
        ],
    )


def test_flag_returns_each_row_exactly_once(spark, strategy):
    lookup = LookupTable(table(spark, "key int, over int", DIMENSION_ROWS), ["key"])
    assert lookup.is_broadcast == (strategy == "small_input")
    flagged_df = lookup.flag(
        table(spark, "n int, key int", FACT_ROWS), "has", F.col("n") > F.col("over")
    )
    assert_rows(flagged_df, [(*fact, bool(matches(*fact))) for fact in FACT_ROWS])


def test_long_strings_count_towards_broadcast_threshold(spark):
    long_text_df = table(
        spark, "key int, notes array<struct<text: string>>", [(1, [("x" * 5000,)] * 2)]
    )
    assert 10_000 < long_text_df.agg(size_in_bytes(long_text_df)).first()[0] < 11_000
    with limits(spark, broadcast_bytes=10_000):
        assert not LookupTable(long_text_df, ["key"]).is_broadcast
        assert not LookupTable.pinned(long_text_df, ["key"]).is_broadcast


def test_exploded_table_above_threshold_is_not_broadcast(spark):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(999))).alias("key")
    )
    fact_df = spark.range(990, 1010).toDF("key")
    with limits(spark, broadcast_bytes=10_000):
        lookup = LookupTable(exploded_df, ["key"])
    for matched_df in (
        lookup.join(fact_df, "left_semi"),
        lookup.flag(fact_df, "has").where("has"),
    ):
        assert "SortMergeJoin" in get_executed_plan(matched_df)
        assert_rows(matched_df.select("key"), [(key,) for key in range(990, 1000)])


def test_salting_spreads_skewed_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    with limits(session, broadcast_bytes=1000, hot_key_rows=500):
        joined_df = lookup_join(skewed_df, session.range(5000).toDF("key"), ["key"])
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    rows_per_partition = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_partition) == 300_000
        and max(rows_per_partition) < 2 * 300_000 / 32
    )
