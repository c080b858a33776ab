"""Within-distance joins between rows and circles, for batch and streaming DataFrames.

Each circle is indexed by the few grid cells it overlaps, and each row is joined on its own cell,
so distances are computed only for nearby candidates. When cells are dense, the search is refined
with a bounding-box tree.

Input rows have ``latitude`` and ``longitude``; circles have ``point_lat`` and ``point_lon``.
Invalid coordinates never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    ROW_POSITION,
    POINT_POSITION,
    distance_m,
    has_valid_coordinates,
)
from cairnway.functions.values import Value, to_column, once
from cairnway.operators import grid
from cairnway.operators.boxes import DENSE_CELL_THRESHOLD, BoxTree
from cairnway.operators.grid import CELL
from cairnway.operators.joins import LookupTable, lookup_join, size_in_bytes
from cairnway.sources.scratch import checkpoint, measure

DEFAULT_RADIUS_M = 10.0

# Size of a coarse grid cell (district). Half a million cover the Earth, few enough to broadcast.
DISTRICT_M = 32_000.0

# Number of 64-bit words in the broadcast bitmap of a large index's occupied cells.
BITMAP_WORDS = 2**20


class CircleIndex:
    """Base class of ``Geofence`` and ``VariableRadiusIndex``: circles indexed by grid cell.

    ``cell_sizes`` holds each grid's cell size in ascending order. The constructor eagerly
    computes statistics on ``cells``.
    """

    _group: Sequence[str] = ()

    def __init__(
        self,
        cells: DataFrame,
        radius: Column,
        cell_sizes: list[float],
        on: Sequence[str],
    ):
        lat = F.col(POINT_POSITION.lat)
        radius_deg = grid.radius_to_latitude_degrees(radius)
        bucket_count = F.approx_count_distinct(F.hash(CELL, *self._group))
        avg_bucket_size = F.try_divide(F.count("*"), bucket_count)
        extent_aggs = (F.min(lat - radius_deg), F.max(lat + radius_deg), F.max(radius))
        self._size, self._usual_crowd, min_lat, max_lat, self._widest = measure(
            cells, size_in_bytes(cells), avg_bucket_size, *extent_aggs
        )
        self._cells = cells
        self._radius = radius
        self._edges = cell_sizes
        self._on = on
        self._lookup = LookupTable(cells, [*on, CELL], self._size)
        self._distance = distance_m(ROW_POSITION, POINT_POSITION)
        # The latitude check prunes most candidates in a cell before any trigonometry.
        self._covers = (F.abs(F.col(ROW_POSITION.lat) - lat) <= radius_deg) & (
            self._distance <= radius
        )
        # Pushed down to the scan to skip row groups outside the circles' latitude range.
        self._in_reach = has_valid_coordinates() & F.col(ROW_POSITION.lat).between(
            min_lat, max_lat
        )

    def pairs(self, df: DataFrame) -> DataFrame:
        """Join each row to every circle that covers it and add ``distance_m``."""
        matches = self._lookup.join(self._with_cells(df), "inner", self._covers)
        return matches.withColumn("distance_m", self._distance).drop(CELL)

    def near(self, df: DataFrame) -> DataFrame:
        """Prefilter to rows a circle may cover, without a shuffle. False positives can remain."""
        if len(self._edges) > 1:
            return df.where(self._in_reach)
        if not self._lookup.is_broadcast:
            return self._in_marked_cells(self._with_cells(df)).drop(CELL)
        return self._lookup.join(self._with_cells(df), "left_semi").drop(CELL)

    def nearest(
        self,
        df: DataFrame,
        keys: Sequence[str],
        count: int = 1,
        handicap_m: Value = 0.0,
    ) -> DataFrame:
        """Return the ``count`` closest ``pairs`` per ``keys``, with a 1-based ``rank``.

        The first key identifies a row; an optional second is the circle group. ``handicap_m`` is
        a penalty added to the distance for ranking. Ties are broken by the lowest ``point_id``.
        """
        return self._nearest(
            self._tree_if_crowded(), df, keys, count, to_column(handicap_m)
        )

    def partial_totals(
        self, df: DataFrame, group_cols: Sequence[str], *aggs: Column
    ) -> DataFrame:
        """Compute ``aggs`` over the covered rows, grouped by the circle columns and ``group_cols``.

        A circle may have several partial aggregates, so callers must re-aggregate by circle.
        """
        if tree := self._tree_if_crowded():
            return tree.partial_totals(self._with_cells(df), group_cols, *aggs)
        return (
            self.pairs(df)
            .groupBy(*self._cells.drop(CELL).columns, *group_cols)
            .agg(*aggs)
        )

    def _nearest(
        self,
        tree: BoxTree | None,
        df: DataFrame,
        keys: Sequence[str],
        count: int,
        penalty: Column,
    ) -> DataFrame:
        if tree:
            pairs = tree.contenders(self._with_cells(df), keys, count, penalty)
            pairs = pairs.withColumn("distance_m", self._distance)
        else:
            pairs = self.pairs(df)
        rank_window = Window.partitionBy(*keys).orderBy(
            F.col("distance_m") + penalty, "point_id"
        )
        ranked_df = pairs.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.where(F.col("rank") <= count)

    def _tree_if_crowded(self) -> BoxTree | None:
        if self._on:
            raise ValueError(
                "circles that match on other columns can only be paired or tested"
            )
        cell_counts = self._cells.groupBy(CELL, *self._group).count()
        if (self._usual_crowd or 0) <= DENSE_CELL_THRESHOLD and cell_counts.where(
            F.col("count") > DENSE_CELL_THRESHOLD
        ).isEmpty():
            return None
        circles = self._cells.withColumn("radius_m", self._radius)
        return BoxTree(
            circles, self._group, extent_m=self._edges[-1] + 2 * self._widest
        )

    def _in_marked_cells(self, df: DataFrame) -> DataFrame:
        """Filter rows by a bitmap of occupied cells. Bit collisions cause false positives."""
        word_index = F.pmod(F.shiftright(CELL, 6), F.lit(BITMAP_WORDS))
        bit_mask = F.expr(f"shiftleft(1L, int({CELL} & 63))")
        bitmap = self._cells.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        )
        is_bit_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(checkpoint(bitmap)), is_bit_set, "left_semi")

    def _with_cells(self, df: DataFrame) -> DataFrame:
        """Explode each candidate row into one row per grid, with its cell id in that grid."""
        cell_sizes = F.lit(self._edges)
        if df.isStreaming:
            # Spark would push a filter below the watermark, which must also see out-of-range rows.
            cell_sizes = F.when(self._in_reach, cell_sizes)
        else:
            df = df.where(self._in_reach)
        cell = once(grid.grid_cell_id(ROW_POSITION, "_edge"))
        return (
            df.withColumn("_edge", F.explode(cell_sizes))
            .withColumn(CELL, cell)
            .drop("_edge")
        )


class Fence(CircleIndex):
    """Fixed-radius circles around any number of points. The boundary is inclusive.

    ``on`` lists additional equi-join keys that must match between a row and a circle.
    """

    SMALLEST_EDGE_M = 32.0

    def __init__(
        self,
        points: DataFrame,
        radius_m: float = DEFAULT_RADIUS_M,
        on: Sequence[str] = (),
    ):
        if not radius_m >= 0:
            raise ValueError(f"a radius must be zero or more, not {radius_m}")
        cell_size = max(2.0 * radius_m, self.SMALLEST_EDGE_M)
        radius = F.lit(float(radius_m))
        cells = grid.with_covering_cells(
            points.where(has_valid_coordinates(POINT_POSITION)),
            CELL,
            POINT_POSITION,
            radius,
            cell_size,
        )
        super().__init__(cells, radius, [cell_size], on)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows inside the geofence, once each even if several circles match."""
        return self._lookup.join(self._with_cells(df), "left_semi", self._covers).drop(
            CELL
        )

    def flag(self, df: DataFrame, output_col: str = "inside") -> DataFrame:
        """Add a non-null boolean column indicating whether each row is inside the geofence."""
        # Out-of-range rows need no real cell id, but a constant key would skew a shuffle join.
        dummy_cell = F.lit(0) if self._lookup.is_broadcast else F.xxhash64(*df.columns)
        cell = F.when(
            self._in_reach, grid.grid_cell_id(ROW_POSITION, self._edges[0])
        ).otherwise(dummy_cell)
        return self._lookup.flag(
            df.withColumn(CELL, cell), output_col, self._covers
        ).drop(CELL)


class VariableRadiusIndex(CircleIndex):
    """Index of circles with individual ``radius_m`` values, which must be finite and non-negative.

    Circles of very different sizes are indexed at different grid resolutions. Circles with the
    same value in the ``group`` column share a grid, as ``covering_groups`` requires.
    """

    SMALLEST_EDGE_M = 128.0
    LARGEST_EDGE_M = 2.0**25

    # Each additional grid costs one more lookup per row, so a size class reuses a finer grid as
    # long as the extra cells per point and each circle's span in cells stay within these limits.
    EXTRA_CELLS_PER_POINT = 4
    WIDEST_SPAN = 64

    def __init__(self, points: DataFrame, group: str | None = None):
        self._group = [group] if group else []
        radius = F.col("radius_m")
        max_cell_size = F.lit(self.LARGEST_EDGE_M)
        diameter = F.greatest(F.least(radius * 2, max_cell_size), F.lit(1.0))
        level = F.greatest(F.ceil(F.log2(diameter / self.SMALLEST_EDGE_M)), F.lit(0))
        points = points.where(has_valid_coordinates(POINT_POSITION)).withColumn(
            "_class", F.least(F.pow(2.0, level) * self.SMALLEST_EDGE_M, max_cell_size)
        )
        size_classes = [self.SMALLEST_EDGE_M]
        while size_classes[-1] < self.LARGEST_EDGE_M:
            size_classes.append(size_classes[-1] * 2)
        counts = measure(
            points, *(F.count_if(F.col("_class") == size) for size in size_classes)
        )
        cell_sizes = self._choose_grids(
            {size: n for size, n in zip(size_classes, counts) if n}
        )
        if group and len(cell_sizes) > 1:
            max_class_df = points.groupBy(group).agg(F.max("_class").alias("_class"))
            points = lookup_join(points.drop("_class"), max_class_df, [group])

        cell_size = F.lit(cell_sizes[0])
        for coarser_size in cell_sizes[1:]:
            cell_size = F.when(F.col("_class") >= coarser_size, coarser_size).otherwise(
                cell_size
            )
        cells = grid.with_covering_cells(
            points, CELL, POINT_POSITION, radius, cell_size
        ).drop("_class")
        super().__init__(cells, radius, cell_sizes, ())

    @classmethod
    def _choose_grids(cls, circles_per_class: dict[float, int]) -> list[float]:
        cell_budget = cls.EXTRA_CELLS_PER_POINT * sum(circles_per_class.values())
        cell_sizes = [min(circles_per_class, default=cls.SMALLEST_EDGE_M)]
        for diameter, circle_count in sorted(circles_per_class.items()):
            span = diameter / cell_sizes[-1]
            if span > cls.WIDEST_SPAN or circle_count * (span + 1) ** 2 > cell_budget:
                cell_sizes.append(diameter)
        return cell_sizes

    def covering_groups(self, df: DataFrame, key: str | None = None) -> DataFrame:
        """Return one row per input row and group with at least one circle covering it.

        A semi join stops at the first match in each group, so there are no duplicates to remove:
        batch queries need no extra shuffle and streams need no state. However, this takes two
        joins, and a near miss in a dense cell is tested against every circle there. If ``key``
        uniquely identifies the rows of a batch DataFrame, a dense or large index uses a
        nearest-neighbour search instead.
        """
        tree = self._tree_if_crowded() if key else None
        if tree or (key and not self._lookup.is_broadcast):
            nearest = self._nearest(tree, df, [key, *self._group], 1, F.lit(0.0))
            return nearest.select(*df.columns, *self._group)
        if df.isStreaming and not self._lookup.is_broadcast:
            df = self._in_reached_districts(df)
        join_keys = [CELL, *self._group]
        cell_groups = self._cells.select(*join_keys).distinct()
        # Checkpoint to avoid recomputing this for every micro-batch.
        cell_groups = checkpoint(cell_groups) if df.isStreaming else cell_groups
        group_lookup = LookupTable(cell_groups, [CELL], self._size)
        candidates = group_lookup.join(self._with_cells(df))
        circle_lookup = LookupTable(self._cells, join_keys, self._size)
        return circle_lookup.join(candidates, "left_semi", self._covers).drop(CELL)

    def _in_reached_districts(self, df: DataFrame) -> DataFrame:
        """Prefilter rows on a coarse grid to reduce the shuffle that a large index requires."""
        circles = self._cells.select(*POINT_POSITION, "radius_m").distinct()
        coarse_cells = grid.with_covering_cells(
            circles, "_district", POINT_POSITION, "radius_m", DISTRICT_M
        )
        districts = F.broadcast(checkpoint(coarse_cells.select("_district").distinct()))
        district_id = F.when(
            has_valid_coordinates(), grid.grid_cell_id(ROW_POSITION, DISTRICT_M)
        )
        keyed_df = df.withColumn("_district", once(district_id))
        return keyed_df.join(districts, "_district").drop("_district")
