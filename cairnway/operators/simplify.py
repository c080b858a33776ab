"""Douglas-Peucker simplification by time-synchronised distance, for tracks of any length.

A *span* is a track segment between two retained rows. Spans that fit in a block are simplified
within a single task. Longer ones are first split by Spark, at the same rows at which a task
would split them, so the result does not depend on the block size.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    EARTH_RADIUS_M,
    ROW_POSITION,
    Position,
    distance_m,
    interpolate_linear,
)
from cairnway.functions.values import min_struct, max_struct
from cairnway.operators import kernels
from cairnway.operators.joins import LookupTable, lookup_join
from cairnway.settings import BLOCK_ROWS, HOT_KEY_ROWS
from cairnway.sources.scratch import ScratchTable, materialize


def simplify_tracks(
    fixes: DataFrame, track_keys: Sequence[str], row_id: str, tolerance_m: float
) -> DataFrame:
    """Keep the fixes needed to linearly interpolate each track to within ``tolerance_m``.

    Returns the ``track_keys`` columns, ``row_id``, ``timestamp``, ``latitude`` and ``longitude``.
    Fixes are deduplicated by track and timestamp, keeping the highest ``row_id``.
    """
    block_rows = max(BLOCK_ROWS.get(fixes.sparkSession), 2)
    columns = [*track_keys, "timestamp", row_id, *ROW_POSITION]
    span_keys = [*track_keys, "_span"]
    initial_span = {"_span": F.lit(-(2**63)), "_borrowed": F.lit(False)}
    df = fixes.select(*columns).withColumns(initial_span)

    short_spans = [df]
    if hot_keys := _find_oversized_spans(
        df, span_keys, min(block_rows, HOT_KEY_ROWS.get(fixes.sparkSession))
    ):
        # Deduplicate first: a stuck device clock inflates a track with identical timestamps.
        by_timestamp = hot_keys.join(df, "left_semi").groupBy("timestamp", *track_keys)
        latest = by_timestamp.agg(max_struct(row_id, *ROW_POSITION).alias("fix"))
        latest = latest.select(*track_keys, "timestamp", "fix.*").withColumns(
            initial_span
        )
        split_spans = _split_oversized_spans(latest, span_keys, block_rows, tolerance_m)
        short_spans = [hot_keys.join(df, "left_anti"), *split_spans]

    simplify_batches = partial(
        kernels.simplify_spans,
        block_rows=block_rows,
        tolerance_m=tolerance_m,
        earth_radius_m=EARTH_RADIUS_M,
    )
    sorted_df = _line_up(reduce(DataFrame.unionByName, short_spans), span_keys, row_id)
    return (
        sorted_df.mapInArrow(simplify_batches, sorted_df.schema)
        .where("NOT _borrowed")
        .select(*columns)
    )


def _find_oversized_spans(
    df: DataFrame, span_keys: list[str], max_rows: int
) -> LookupTable | None:
    row_counts = df.groupBy(*span_keys).count()
    spans = LookupTable.pinned(
        row_counts.where(F.col("count") > max_rows).drop("count"), span_keys
    )
    return spans if spans.size else None


def _line_up(df: DataFrame, span_keys: list[str], row_id: str) -> DataFrame:
    """Partition by span, then deduplicate and sort each span by timestamp, in a single shuffle."""
    next_time = F.lead("timestamp").over(
        Window.partitionBy(*span_keys).orderBy("timestamp", row_id)
    )
    return (
        df.withColumn("_next_time", next_time)
        .where(~F.col("timestamp").eqNullSafe(F.col("_next_time")))
        .select(*df.columns, F.col("_next_time").isNull().alias("_ends_span"))
        .sortWithinPartitions(*span_keys, "timestamp")
    )


def _split_oversized_spans(
    df: DataFrame, span_keys: list[str], max_rows: int, tolerance_m: float
) -> list[DataFrame]:
    """Split spans until none exceeds ``max_rows``. Each pass drops the previous scratch table."""
    short_spans, current = [], ScratchTable(df)
    while oversized := _find_oversized_spans(current.rows, span_keys, max_rows):
        short_spans.append(materialize(oversized.join(current.rows, "left_anti")))
        with current as df:
            halves = _split_at_max_deviation(
                oversized.join(df, "left_semi"), span_keys, tolerance_m
            )
            current = ScratchTable(halves)
    return [*short_spans, current.keep()]


def _split_at_max_deviation(
    df: DataFrame, span_keys: list[str], tolerance_m: float
) -> DataFrame:
    """Split each span in two, or reduce it to its endpoints if all rows are within tolerance.

    The pivot row belongs to the later half. The earlier half ends with a copy marked ``_borrowed``.
    """
    endpoints = df.groupBy(*span_keys).agg(
        min_struct("timestamp", *ROW_POSITION).alias("_start"),
        max_struct("timestamp", *ROW_POSITION).alias("_end"),
    )
    time, start, end = map(
        F.unix_micros, ("timestamp", "_start.timestamp", "_end.timestamp")
    )
    fraction = F.try_divide(time - start, end - start)
    interpolated = interpolate_linear(
        Position.inside("_start"), Position.inside("_end"), fraction
    )
    is_endpoint = (time == start) | (time == end)
    deviation = F.when(is_endpoint, 0.0).otherwise(
        distance_m(ROW_POSITION, interpolated)
    )
    with_endpoints = lookup_join(df, endpoints, span_keys)
    max_deviations = with_endpoints.groupBy(*span_keys).agg(
        min_struct((-deviation).alias("closeness"), time.alias("time")).alias("_worst")
    )

    should_split = -F.col("_worst.closeness") > tolerance_m
    pivot = F.col("_worst.time")
    unchanged = F.struct("_span", "_borrowed")
    later_half = F.struct(pivot.alias("_span"), "_borrowed")
    pivot_copy = F.struct("_span", F.lit(True).alias("_borrowed"))
    halves = (
        F.when(~should_split | (time < pivot), F.array(unchanged))
        .when(time > pivot, F.array(later_half))
        .otherwise(F.array(pivot_copy, later_half))
    )
    retained_df = lookup_join(with_endpoints, max_deviations, span_keys).where(
        should_split | is_endpoint
    )
    return retained_df.select(*df.drop("_span", "_borrowed").columns, F.inline(halves))
