"""Bounding box tree over each grid cell's circles, avoiding all-pairs comparisons in dense cells.

Rows traverse the tree with one join per level. At each level, a row is joined to the children of
the boxes in its frontier, which are then pruned using their distance bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.functions.geo import (
    EARTH_RADIUS_M,
    ROW_POSITION,
    POINT_POSITION,
    cartesian_m,
    distance_m,
)
from cairnway.functions.values import expand_struct
from cairnway.operators import skew
from cairnway.operators.grid import CELL
from cairnway.operators.joins import LookupTable, size_in_bytes
from cairnway.sources.scratch import materialize, materialize_and_measure, measure

# Maximum number of circles per group that a row is compared with directly.
DENSE_CELL_THRESHOLD = 256

# Branching factor per axis. Subdivision stops when every box is within the leaf capacity, or the
# boxes are too small to distinguish positions.
_CHILDREN_PER_AXIS = 8
_CIRCLES_PER_LEAF = 64
_MAX_LEAF_SIZE_M = 100_000.0
_MIN_LEAF_SIZE_M = 1e-4
_LEVELS_PER_PASS = 4

# Tolerance applied to every bound, well above its floating-point error.
_MARGIN_M = 1e-6

# Estimated size of a box's ids, bounds and sample in a lookup table.
_BOX_BYTES = 160

_BOX = "_box"


class BoxTree:
    """Spatial index of circles, with grid cells at level 0 recursively subdivided into cubes.

    ``circles`` has a cell, ``point_id``, a position and ``radius_m``. Circles in the same cell lie
    within ``extent_m`` of each other. Circles that differ in a ``group`` column never share a box.
    """

    def __init__(self, circles: DataFrame, group: Sequence[str], extent_m: float):
        self._columns = circles.drop(CELL).columns
        self._circles, self._level_bytes = materialize_and_measure(
            circles.withColumns(cartesian_m(POINT_POSITION)),
            size_in_bytes(circles) + F.count("*") * _BOX_BYTES,
        )
        self._group = group
        self._extent_m = min(extent_m, 2 * EARTH_RADIUS_M)
        self._depth = self._depth_needed()

    def _depth_needed(self) -> int:
        start_level = 1
        while self._edge(start_level) > _MAX_LEAF_SIZE_M:
            start_level += 1
        while True:
            levels = range(start_level, start_level + _LEVELS_PER_PASS)
            boxes = self._circles.select(F.posexplode(F.array(*map(self._box, levels))))
            max_counts = measure(
                boxes.groupBy("pos", "col").count(),
                *(
                    F.max(F.when(F.col("pos") == n - start_level, F.col("count")))
                    for n in levels
                ),
            )
            for level, max_count in zip(levels, max_counts):
                if (
                    max_count <= _CIRCLES_PER_LEAF
                    or self._edge(level) < _MIN_LEAF_SIZE_M
                ):
                    return level
            start_level = levels.stop

    def contenders(
        self, df: DataFrame, keys: Sequence[str], k: int, distance_penalty: Column
    ) -> DataFrame:
        """Join rows to candidate covering circles, including the ``k`` nearest per ``keys``.

        Each box provides one sample circle. A box is pruned if it lies entirely beyond ``k``
        samples that cover the row. The first key must identify a row.
        """
        # Repartition before the joins fan out, so that broadcast levels need no further shuffle.
        frontier = _prepare_for_traversal(
            df.repartition(skew.num_shuffle_partitions(df.sparkSession), keys[0])
        )
        columns = frontier.drop(_BOX).columns
        sample_distance = _chord_to_arc_m("_sample.{0} - {0}", _MARGIN_M)
        ordered_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("_offer"))
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sample_covers = F.col("_apart") <= F.col("_sample.radius_m")
        for boxes in self._levels(distance_penalty):
            frontier = (
                boxes.join(frontier)
                .withColumns(
                    {"_near": _min_distance_to_box(), "_apart": sample_distance}
                )
                .where(F.col("_near") <= F.col("_widest"))
                .select(
                    *columns,
                    *self._group,
                    F.col("_child").alias(_BOX),
                    (F.col("_near") + F.col("_sample.handicap")).alias("_at_best"),
                    F.when(
                        sample_covers, F.col("_apart") + F.col("_sample.handicap")
                    ).alias("_offer"),
                )
                .withColumn("_limit", F.nth_value("_offer", k).over(full_window))
                .where(F.isnull("_limit") | (F.col("_at_best") <= F.col("_limit")))
                .select(*columns, _BOX)
            )
            if not boxes.is_broadcast:
                frontier = materialize(frontier)
        pairs = self._leaves().join(frontier, where=_circle_covers())
        return pairs.drop(_BOX, *"xyz")

    def partial_totals(
        self, df: DataFrame, group_cols: Sequence[str], *aggregates: Column
    ) -> DataFrame:
        """Return each circle's columns with partial ``aggregates`` per ``group_cols``.

        The partials cover disjoint subsets of the circle's rows. A row covered by every circle in a
        box is aggregated once for that box, so it only descends into boxes where coverage may be
        partial. Each circle receives the aggregates of all the boxes that contain it.
        """
        frontier = _prepare_for_traversal(df).withColumn("_settled", F.lit(False))
        columns = frontier.columns
        fully_covered = F.col("_settled")
        in_range = _min_distance_to_box() <= F.col("_widest")
        for boxes in self._levels(F.lit(0.0)):
            leaf_id = _leaf_box_id(F.col("_child"))
            frontier = (
                boxes.join(frontier, "left", in_range)
                .where(fully_covered | F.isnotnull("_child"))
                .withColumn(
                    "_settled",
                    fully_covered | (_max_distance_to_box() <= F.col("_narrowest")),
                )
                .withColumn(
                    _BOX, F.coalesce(F.when(fully_covered, leaf_id), "_child", _BOX)
                )
                # Give each level its own codegen method, so that it stays small enough to compile.
                .select(expand_struct(F.struct(*columns)))
            )
            if not boxes.is_broadcast:
                frontier = materialize(frontier)
        aggregation_key = F.when(fully_covered, F.col(_BOX)).otherwise(
            F.xxhash64(_BOX, "point_id")
        )
        partial_aggregates = (
            self._leaves()
            .join(frontier, "left", _circle_covers())
            .where(fully_covered | F.isnotnull("point_id"))
            .groupBy(aggregation_key.alias(_BOX), *group_cols)
            .agg(*aggregates)
        )
        ancestor_keys = [
            _leaf_box_id(self._box(level)) for level in range(1, self._depth + 1)
        ]
        circle_key = F.xxhash64(self._box(self._depth), "point_id")
        keyed_circles = self._under(F.explode(F.array(*ancestor_keys, circle_key)))
        return (
            LookupTable.pinned(partial_aggregates, [_BOX])
            .join(keyed_circles)
            .drop(_BOX)
        )

    def _levels(self, distance_penalty: Column) -> list[LookupTable]:
        """Return a box lookup table per level, reusing one broadcast if all levels fit in it."""
        levels = range(1, self._depth + 1)
        combined = LookupTable(
            self._boxes(levels, distance_penalty),
            [_BOX],
            self._level_bytes * self._depth,
        )
        if combined.is_broadcast:
            return [combined] * self._depth
        return [
            self._lookup(self._boxes([level], distance_penalty)) for level in levels
        ]

    def _boxes(self, levels: Sequence[int], distance_penalty: Column) -> DataFrame:
        """Build the boxes for ``levels``, keyed by parent id, with their own id in ``_child``."""
        parent_child_pairs = (
            F.struct(self._box(level - 1).alias(_BOX), self._box(level).alias("_child"))
            for level in levels
        )
        sample = F.struct(
            distance_penalty.alias("handicap"), -F.col("radius_m"), "radius_m", *"xyz"
        )
        exploded_df = self._circles.select("*", F.inline(F.array(*parent_child_pairs)))
        return exploded_df.groupBy(_BOX, "_child", *self._group).agg(
            F.min(sample).alias("_sample"),
            F.min("radius_m").alias("_narrowest"),
            F.max("radius_m").alias("_widest"),
            *(
                F.expr(f"{agg}({a}) AS _{agg}_{a}")
                for a in "xyz"
                for agg in ("min", "max")
            ),
        )

    def _leaves(self) -> LookupTable:
        """Return a lookup table of circles keyed by their deepest box id."""
        return self._lookup(self._under(self._box(self._depth)))

    def _under(self, box_id: Column) -> DataFrame:
        return self._circles.select(box_id.alias(_BOX), *self._columns)

    def _lookup(self, table: DataFrame) -> LookupTable:
        # A level's size is bounded by the size of all circles plus one box per circle.
        return LookupTable.bounded(table, [_BOX], self._level_bytes)

    def _edge(self, level: int) -> float:
        return self._extent_m / _CHILDREN_PER_AXIS**level

    def _box(self, level: int) -> Column:
        if level == 0:
            return F.col(CELL)
        corner = (F.floor(F.col(axis) / self._edge(level)) for axis in "xyz")
        return F.xxhash64(CELL, *self._group, F.lit(level), *corner)


def _prepare_for_traversal(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed(CELL, _BOX).withColumns(cartesian_m())


def _leaf_box_id(box_id: Column) -> Column:
    """Return an alternative box id that matches no children, which stops the traversal."""
    return F.bitwise_not(box_id)


def _circle_covers() -> Column:
    return distance_m(ROW_POSITION, POINT_POSITION) <= F.col("radius_m")


def _min_distance_to_box() -> Column:
    return _chord_to_arc_m("greatest(_min_{0} - {0}, {0} - _max_{0}, 0D)", -_MARGIN_M)


def _max_distance_to_box() -> Column:
    return _chord_to_arc_m("greatest({0} - _min_{0}, _max_{0} - {0})", _MARGIN_M)


def _chord_to_arc_m(offset_template: str, margin_m: float) -> Column:
    """Convert a chord to great-circle distance, given a SQL template for its per-axis offset."""
    chord = F.sqrt(
        F.expr(" + ".join(f"pow({offset_template.format(axis)}, 2)" for axis in "xyz"))
    )
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.least((chord + margin_m) / diameter, F.lit(1.0))) * diameter
