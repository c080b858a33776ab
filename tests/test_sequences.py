"""Test that order-dependent operators match a sequential loop, regardless of how keys are sliced."""

from __future__ import annotations

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from cairnway.operators import skew
from cairnway.operators.sequences import (
    first_in_order,
    last_in_order,
    order_within_keys,
)
from tests.support import assert_rows, limits, get_executed_plan, rows, table

ROW_COUNTS_BY_KEY = {"hot": 300, None: 60, "short": 3, "single": 1}


@pytest.fixture(scope="module")
def values() -> dict[str | None, list[int | None]]:
    rng = Random(3)
    return {
        key: rng.choices([None, None, None, 1, 2, 9], k=n)
        for key, n in ROW_COUNTS_BY_KEY.items()
    }


@pytest.fixture
def ordered(spark, strategy, values):
    # Give many rows the same time to simulate a stuck clock.
    records = [
        (key, n // 100, n, v)
        for key, group_values in values.items()
        for n, v in enumerate(group_values)
    ]
    Random(4).shuffle(records)
    unordered_df = table(spark, "key string, time int, n int, value int", records)
    sequences = order_within_keys(unordered_df, ["key"], ["time", "n"])
    assert sequences.sliced == (strategy == "large_input")
    return sequences


def assert_column(result_df, column_name: str, values: dict, compute_expected) -> None:
    expected = [
        (key, n, v)
        for key, group_values in values.items()
        for n, v in enumerate(compute_expected(group_values))
    ]
    assert_rows(result_df.select("key", "n", column_name), expected)


def test_previous_row(ordered, values):
    assert_column(
        ordered.rows,
        "previous.n",
        values,
        lambda group_values: [None, *range(len(group_values) - 1)],
    )


def test_place_column_is_strictly_increasing_per_key(ordered):
    actual = rows(ordered.rows.select("key", "n", "place"))
    assert all(a[2] < b[2] for a, b in zip(actual, actual[1:]) if a[0] == b[0])


def test_running_sums_can_be_chained(ordered, values):
    chained_sums = ordered.running_sums(once=F.zeroifnull("value")).running_sums(
        twice=F.col("once")
    )
    assert_column(
        chained_sums.rows,
        "twice",
        values,
        lambda group_values: accumulate(accumulate(v or 0 for v in group_values)),
    )


def test_running_minima(ordered, values):
    def compute_running_minima(group_values):
        scaled = [v and v * 50 - n for n, v in enumerate(group_values)]
        return accumulate(scaled, lambda acc, x: min({acc, x} - {None}, default=None))

    minima = ordered.running_minima(least=F.col("value") * 50 - F.col("n"))
    assert_column(minima.rows, "least", values, compute_running_minima)


def test_last_known_forward_fills_across_all_null_slices(ordered, values):
    def forward_fill_matches(group_values):
        match_positions = (
            n + 1 if value == 9 else None for n, value in enumerate(group_values)
        )
        return accumulate(match_positions, lambda acc, x: x or acc)

    filled = ordered.last_known(known=F.when(F.col("value") == 9, F.col("n") + 1))
    assert_column(filled.rows, "known", values, forward_fill_matches)


def test_neighbours_are_collected_across_slices(ordered, values):
    neighbours_df = (
        ordered.where(F.col("value").isNotNull()).around("near", F.col("n"), 4).rows
    )
    expected = {}
    for key, group_values in values.items():
        non_null_indices = [n for n, value in enumerate(group_values) if value]
        padded = [None] * 4 + non_null_indices + [None] * 4
        expected |= {
            (key, n): padded[index : index + 9]
            for index, n in enumerate(non_null_indices)
        }
    assert {(row.key, row.n): row.near for row in neighbours_df.collect()} == expected


def test_runs_are_numbered_and_merged_across_slices(ordered, values):
    def find_null_runs(group_values):
        runs = groupby(range(len(group_values)), lambda n: group_values[n] is None)
        return [list(run) for is_null, run in runs if is_null]

    runs_df = ordered.runs(
        "run",
        member=F.isnull("value"),
        continues=F.isnull("previous.value"),
        length=(F.sum, 1),
        first=(first_in_order, "n"),
        last=(last_in_order, "n"),
    )
    expected = [
        (key, run_number, len(run), run[0], run[-1])
        for key, group_values in values.items()
        for run_number, run in enumerate(find_null_runs(group_values), 1)
    ]
    assert_rows(runs_df, expected)


def test_ranking_by_different_sort_key(ordered):
    ranked_df = ordered.with_columns(back=-F.col("n")).ranked_by(
        ["back"], "rank", "size"
    )
    assert_rows(
        ranked_df,
        [
            (k, -n, size - n, size)
            for k, size in ROW_COUNTS_BY_KEY.items()
            for n in range(size)
        ],
    )


def test_hot_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    skewed_df = session.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "id"
    )
    with limits(session, hot_key_rows=500):
        ordered_df = order_within_keys(skewed_df, ["key"], ["id"]).rows
    partition_counts_df = ordered_df.groupBy(F.spark_partition_id()).agg(
        F.count("previous")
    )
    assert max(count for _, count in partition_counts_df.collect()) < 2 * 300_000 / 32


def test_plan_stays_small_with_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "PARTS_PER_TASK", skew.MOST_PARTS)
    with limits(spark, hot_key_rows=8):
        ordered = order_within_keys(
            spark.range(100_000).withColumn("key", F.lit("a")), ["key"], ["id"]
        )
    sums_df = ordered.running_sums(total=F.col("id")).rows
    assert len(get_executed_plan(sums_df.where(F.isnotnull("_slice")))) < 20_000
    assert (
        sums_df.where("total != id * (id + 1) div 2 OR previous.id != id - 1").count()
        == 0
    )
    assert sums_df.agg(F.count("previous"), F.max("_slice")).first() == (99_999, 12_499)
