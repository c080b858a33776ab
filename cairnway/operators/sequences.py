"""Skew-tolerant window operations per key, such as lag/lead, running sums and run aggregation.

A window partitioned by key sends all of a key's rows to one task, and fixed time buckets do not
help when a device reports at high frequency or has a stuck clock. Skewed keys are therefore
range-partitioned into *slices*, with boundaries at evenly spaced ranks in a sample. Windows run
per slice, and cross-slice state comes from a summary table with one row per slice. There are at
most about ``skew.MOST_PARTS`` slices regardless of input size, so that table is broadcast. If no
key is skewed, the plan is a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cairnway.functions.values import Value, to_column, holds
from cairnway.operators import skew
from cairnway.sources.scratch import (
    ScratchTable,
    checkpoint,
    checkpoint_and_measure,
    materialize,
)

# Zero-based slice index within a key. Null for keys that are not sliced.
_SLICE = "_slice"

# 1 for the copy of a slice's last row that is prepended to the next slice to supply ``previous``.
_IS_BOUNDARY_COPY = "_borrowed"

# An aggregate that can merge its own partial results, such as ``F.sum`` but not ``F.avg``.
Fold = Callable[[Column], Column]


def first_in_order(value: Column) -> Column:
    return F.min_by(value, "place")


def last_in_order(value: Column) -> Column:
    return F.max_by(value, "place")


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    accumulating: bool = False,
) -> Sequences:
    """Order ``df`` within each key and add the ``previous`` and ``place`` columns.

    ``previous`` is the preceding row as a struct. ``place`` increases monotonically within a key,
    so ``first_in_order`` and ``last_in_order`` can find the ends of a run without another sort.

    The ``order_by`` columns must be non-null and jointly unique within a key. ``df`` is read twice,
    the first time only to sample those columns and the keys. Set ``accumulating`` if running
    aggregates or neighbour lookups will follow: rows of sliced keys are then stored in a separate
    partition, so the extra passes scan only those rows.
    """
    keys, order_by = tuple(keys), tuple(order_by)
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    bounds, max_bounds = _compute_slice_bounds(
        df.select(*keys, *order_by), keys, order_by
    )
    if max_bounds:
        df = _assign_slices(df, keys, order_by, bounds, max_bounds)
    if max_bounds and accumulating:
        flagged_df = df.withColumn("is_cut_key", F.isnotnull(_SLICE))
        df = ScratchTable(flagged_df, "is_cut_key").keep().drop("is_cut_key")
    sequences = Sequences(df, keys, order_by, sliced=bool(max_bounds))
    local = sequences.with_columns(
        previous=F.lag(row_struct).over(sequences._window),
        place=F.row_number().over(sequences._window).cast("long"),
    )
    if not max_bounds:
        return local
    global_position = F.shiftleft(F.zeroifnull(_SLICE).cast("long"), 32) + F.col(
        "place"
    )
    deduplicated_df = local.rows.where(F.col(_IS_BOUNDARY_COPY) == 0).drop(
        _IS_BOUNDARY_COPY
    )
    return replace(local, rows=deduplicated_df.withColumn("place", global_position))


@dataclass(frozen=True)
class Sequences:
    """Immutable result of ``order_within_keys``. ``rows`` is the underlying DataFrame.

    All methods reuse the single shuffle from ``order_within_keys``. If keys were sliced, each
    method that adds running aggregates or neighbours makes one extra pass over those keys' rows.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool

    def with_columns(self, **columns: Column) -> Sequences:
        return replace(self, rows=self.rows.withColumns(columns))

    def where(self, condition: Column) -> Sequences:
        """Filter rows. ``previous`` still refers to the preceding row in the unfiltered order."""
        return replace(self, rows=self.rows.where(condition))

    def running_sums(self, **values: Column) -> Sequences:
        """Add the inclusive running sum of each value. Values must be non-null."""
        return self._running(
            values, F.sum, F.sum, lambda local, prefix: F.nvl(prefix + local, local)
        )

    def running_minima(self, **values: Column) -> Sequences:
        """Add the inclusive running minimum of each value, ignoring nulls."""
        return self._running(values, F.min, F.min, F.least)

    def last_known(self, **values: Column) -> Sequences:
        """Add a forward-filled column for each value."""

        def last_non_null(value: Column) -> Column:
            return F.max_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

        return self._running(
            values, partial(F.last, ignorenulls=True), last_non_null, F.coalesce
        )

    def around(self, output_col: str, value: Column, radius: int) -> Sequences:
        """Add an array of ``value`` over a centred window of ``radius`` rows on each side.

        ``value`` must be non-null. The array is null-padded beyond a key's first and last rows.
        """
        offsets = range(-radius, radius + 1)
        shifted = (
            F.lead("_own", n).over(self._window) if n else F.col("_own")
            for n in offsets
        )
        windowed = self.with_columns(_own=value).with_columns(
            **{output_col: F.array(*shifted)}
        )
        if self.sliced:
            windowed = windowed._fill_across_cuts(output_col, radius)
        return replace(self, rows=windowed.rows.drop("_own"))

    def runs(
        self,
        run_id_col: str,
        continues: Column,
        member: Column | None = None,
        by: Sequence[str] = (),
        **aggs: tuple[Fold, Value],
    ) -> DataFrame:
        """Aggregate each run of ``member`` rows to its keys, 1-based ``run_id_col`` and ``aggs``.

        A member row starts a new run unless ``continues`` is true for it. Each aggregate is a
        (function, value) pair, such as ``rows=(F.sum, 1)``. ``by`` adds grouping columns within
        each run.
        """
        member = F.lit(True) if member is None else holds(member)
        starts_run = member & (F.isnull("previous") | ~holds(continues))
        members = self.rows.withColumn(
            run_id_col, F.count_if(starts_run).over(self._so_far)
        ).where(member)
        agg_exprs = [
            agg_fn(to_column(value)).alias(name)
            for name, (agg_fn, value) in aggs.items()
        ]
        group_cols = (*self.keys, run_id_col, *by)
        if not self.sliced:
            return members.groupBy(*group_cols).agg(*agg_exprs)

        # Run ids are local to each slice; a run continued from the previous slice has id 0.
        partials = members.groupBy(_SLICE, *group_cols).agg(
            *agg_exprs, F.min("place").alias("place")
        )
        partials = replace(self, rows=materialize(partials))
        run_offset = F.sum("_summary").over(
            _slice_window(Window.unboundedPreceding, -1)
        )
        renumbered = partials._amend(
            partials._summarise_slices(F.max(run_id_col)).withColumn(
                "_summary", run_offset
            ),
            **{run_id_col: F.col(run_id_col) + F.zeroifnull("_summary")},
        )
        merge_exprs = (
            agg_fn(F.col(name)).alias(name) for name, (agg_fn, _) in aggs.items()
        )
        return renumbered.rows.groupBy(*group_cols).agg(*merge_exprs)

    def ranked_by(self, order_by: Sequence[str], rank: str, size: str) -> DataFrame:
        """Return the keys and ``order_by`` columns with a 1-based rank and per-key row count."""
        df = self.rows.select(*self.keys, *order_by)
        if self.sliced:
            sequences = order_within_keys(materialize(df), self.keys, order_by)
        else:
            sequences = Sequences(df, self.keys, tuple(order_by), sliced=False)
        return sequences._ranked(rank, size).rows.select(
            *self.keys, *order_by, rank, size
        )

    @property
    def _window(self) -> WindowSpec:
        partition_cols = (_SLICE, *self.keys) if self.sliced else self.keys
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    @property
    def _so_far(self) -> WindowSpec:
        return self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _running(
        self,
        values: dict[str, Column],
        window_agg: Fold,
        slice_agg: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Sequences:
        """Compute running aggregates per slice, then ``combine`` them with the preceding slices."""
        exprs = {
            name: window_agg(value).over(self._so_far) for name, value in values.items()
        }
        local = self.with_columns(**exprs)
        if not self.sliced:
            return local
        summary = F.struct(
            *(slice_agg(value).alias(name) for name, value in values.items())
        )
        prefix_window = _slice_window(Window.unboundedPreceding, -1)
        prefixes = (
            window_agg(F.col("_summary")[n]).over(prefix_window).alias(n)
            for n in values
        )
        return local._amend(
            checkpoint(
                self._summarise_slices(summary).withColumn(
                    "_summary", F.struct(*prefixes)
                )
            ),
            **{name: combine(F.col(name), F.col("_summary")[name]) for name in values},
        )

    def _ranked(self, rank: str, size: str) -> Sequences:
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        count = F.count("*")
        full_frame = self._window.rowsBetween(start, end)
        local = self.with_columns(
            **{rank: count.over(self._so_far), size: count.over(full_frame)}
        )
        if not self.sliced:
            return local
        summaries = self._summarise_slices(F.count("*")).withColumns(
            {
                "_earlier": F.sum("_summary").over(_slice_window(start, -1)),
                "_total": F.sum("_summary").over(_slice_window(start, end)),
            }
        )
        global_exprs = {
            rank: F.col(rank) + F.zeroifnull("_earlier"),
            size: F.coalesce("_total", size),
        }
        return local._amend(summaries, **global_exprs)

    def _fill_across_cuts(self, array_col: str, radius: int) -> Sequences:
        """Fill arrays truncated at a slice boundary with values from neighbouring slices."""
        neighbours = F.col(array_col)
        at_head = neighbours[0].isNull()
        at_tail = neighbours[2 * radius].isNull()

        def collect_where(condition: Column) -> Column:
            return F.sort_array(
                F.collect_list(F.when(condition, F.struct("place", "_own")))
            )["_own"]

        def collect_adjacent(side: str, start: int, end: int) -> Column:
            return F.flatten(
                F.collect_list(f"_summary.{side}").over(_slice_window(start, end))
            )

        boundary_values = F.struct(
            collect_where(at_head).alias("head"), collect_where(at_tail).alias("tail")
        )
        padding = F.array_repeat(F.lit(None), radius)
        adjacent_df = (
            self.where(at_head | at_tail)
            ._summarise_slices(boundary_values)
            .select(
                "_key",
                "_number",
                F.slice(
                    F.concat(padding, collect_adjacent("tail", -radius, -1)),
                    -radius,
                    radius,
                ),
                F.slice(
                    F.concat(collect_adjacent("head", 1, radius), padding), 1, radius
                ),
            )
            .toDF("_key", "_number", "_earlier", "_later")
        )
        preceding = F.concat(
            "_earlier", F.array_compact(F.slice(neighbours, 1, radius))
        )
        from_current = F.concat(
            F.array_compact(F.slice(neighbours, radius + 1, radius + 1)), "_later"
        )
        filled = F.concat(
            F.slice(preceding, -radius, radius), F.slice(from_current, 1, radius + 1)
        )
        is_truncated = F.col("_earlier").isNotNull() & (at_head | at_tail)
        complete = F.when(is_truncated, filled).otherwise(neighbours)
        return self._amend(checkpoint(adjacent_df), **{array_col: complete})

    def _summarise_slices(self, aggregate: Column) -> DataFrame:
        sliced_df = self.rows.where(F.col(_SLICE).isNotNull())
        summaries = sliced_df.groupBy(_SLICE, *self.keys).agg(
            aggregate.alias("_summary")
        )
        return summaries.select(
            F.struct(*self.keys).alias("_key"),
            F.col(_SLICE).alias("_number"),
            "_summary",
        )

    def _amend(self, summary_df: DataFrame, **columns: Column) -> Sequences:
        """Broadcast-join a table with one row per slice and use it to recompute ``columns``."""
        same_slice = (F.struct(*self.keys) == F.col("_key")) & (
            F.col(_SLICE) == F.col("_number")
        )
        joined_df = self.rows.join(F.broadcast(summary_df), same_slice, "left")
        return replace(
            self, rows=joined_df.withColumns(columns).drop(*summary_df.columns)
        )


def _slice_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("_key").orderBy("_number").rowsBetween(start, end)


def _compute_slice_bounds(
    df: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> tuple[DataFrame | None, int | None]:
    """Return the slice boundaries and the maximum number of boundaries for any key.

    The DataFrame has one row per skewed ``_key``; ``_bounds`` holds its sorted slice upper bounds.
    """
    spark = df.sparkSession
    rate = skew.sample_rate(spark)
    sample_df = skew.limit_partitions(df.sample(rate, skew.SAMPLE_SEED))
    sample_df, sample_count = checkpoint_and_measure(sample_df, F.count("*"))
    samples_per_slice = skew.skew_threshold(spark, (sample_count or 0) / rate) * rate
    if (sample_count or 0) <= samples_per_slice:
        return None, None

    # Downsample to at most about SAMPLES_PER_PART * MOST_PARTS rows, few enough to rank by key.
    downsample_rate = min(1.0, skew.SAMPLES_PER_PART / samples_per_slice)
    stride = math.ceil(samples_per_slice * downsample_rate)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    bounds = (
        sample_df.sample(downsample_rate, skew.SAMPLE_SEED + 1)
        .withColumn("_rank", rank)
        .where(F.col("_rank") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_bounds"))
        .select(F.struct(*keys).alias("_key"), "_bounds")
    )
    return checkpoint_and_measure(bounds, F.max(F.size("_bounds")))


def _assign_slices(
    df: DataFrame,
    keys: tuple[str, ...],
    order_by: tuple[str, ...],
    bounds: DataFrame,
    max_bounds: int,
) -> DataFrame:
    """Assign each row a slice index by binary search over its key's boundaries."""
    broadcast_bounds = F.broadcast(
        bounds.select("_key", "_bounds", F.lit(0).alias("_passed"))
    )
    joined_df = df.join(broadcast_bounds, F.struct(*keys) == F.col("_key"), "left")
    joined_df = joined_df.withColumn("_position", F.struct(*order_by))
    for bit in reversed(range(max_bounds.bit_length())):
        exceeds_bound = f"_position > get(_bounds, _passed | {2**bit - 1})"
        joined_df = joined_df.withColumn(
            "_passed", F.expr(f"_passed | if({exceeds_bound}, {2**bit}, 0)")
        )
    slices_sql = "if(_position = get(_bounds, _passed), array(_passed, _passed + 1), array(_passed))"
    return joined_df.select(
        *df.columns, F.posexplode(F.expr(slices_sql)).alias(_IS_BOUNDARY_COPY, _SLICE)
    )
