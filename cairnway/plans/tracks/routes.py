"""Route clustering: group trips with similar paths, regardless of direction.

A trip's path is the set of grid cells containing its fixes, reduced to a fixed-size MinHash
signature. Locality-sensitive hashing (LSH) buckets trips whose signatures match on a whole band.
Each trip is compared only with its buckets' leaders, so comparisons grow linearly with the number
of trips on a route. A route is the set of trips similar to one exemplar; matches are not transitive.

Multi-stop trips rarely match end to end, so a trip without a route is classified as unusual only if
much of its path lies outside the legs it shares with other trips.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import WINDOW_S
from cairnway.functions.geo import ROW_POSITION
from cairnway.functions.telemetry import has_valid_position, is_stationary
from cairnway.functions.values import holds, max_struct
from cairnway.operators import grid
from cairnway.operators.joins import lookup_join
from cairnway.plans.tracks.episodes import MAX_TRIP_GAP_S
from cairnway.plans.tracks.steps import (
    is_drivable,
    order_fixes_per_vehicle,
    step_metres,
    step_seconds,
)
from cairnway.sources.scratch import checkpoint, checkpoint_and_measure, materialize

# Large enough that a vehicle reporting every five seconds has a fix in each cell it fully crosses.
CELL_SIZE_M = 250.0

# With these LSH settings, paths with 70% Jaccard similarity share a bucket with 99% probability.
NUM_BANDS = 16
HASHES_PER_BAND = 4
NUM_HASHES = NUM_BANDS * HASHES_PER_BAND


def find_common_routes(
    readings: DataFrame,
    pause_s: float = MAX_TRIP_GAP_S,
    min_similarity: float = 0.6,
    min_trips: int = 3,
    min_cells: int = 5,
    min_common_share: float = 0.5,
) -> DataFrame:
    """Cluster trips into routes and classify every trip in a ``verdict`` column.

    ``common_share`` is the fraction of a trip's cells visited by at least ``min_trips`` trips.
    A ``common`` trip also has a ``route``, named after the exemplar trip; the route's trip count,
    ``route_trips``; and its estimated Jaccard ``similarity`` to the exemplar. Other trips are
    ``too_short`` if they cover fewer than ``min_cells`` cells, ``familiar`` if they reach
    ``min_common_share``, and ``unusual`` otherwise.
    """
    cells = materialize(_cells(readings, pause_s))
    signatures = materialize(_build_trip_signatures(cells, min_trips))
    has_enough_cells = F.col("cells") >= min_cells
    clustered_trips = _cluster_trips(
        signatures.where(has_enough_cells), min_similarity, min_trips
    )
    classification = (
        F.when(F.col("leader").isNotNull(), "common")
        .when(~has_enough_cells, "too_short")
        .when(F.col("common_share") >= min_common_share, "familiar")
        .otherwise("unusual")
    )
    return signatures.join(clustered_trips, "trip", "left").select(
        "trip.vehicle",
        "trip.trip_no",
        "start_time",
        "end_time",
        classification.alias("verdict"),
        F.concat("leader.vehicle", F.lit("#"), "leader.trip_no").alias("route"),
        "route_trips",
        "similarity",
        "common_share",
    )


def find_common_legs(readings: DataFrame, max_stop_s: float = WINDOW_S) -> DataFrame:
    """Run ``find_common_routes`` with trips also split at stops longer than ``max_stop_s``.

    Multi-stop trips rarely match end to end, even when their individual legs do.
    """
    return find_common_routes(
        readings.where(~holds(is_stationary())), pause_s=max_stop_s
    )


def _cells(readings: DataFrame, pause_s: float) -> DataFrame:
    """Return each trip's first and last timestamp in each grid ``cell``.

    A fix is assigned a cell only if it is plausibly reachable from the previous fix. Spikes and
    the (0, 0) reported by a receiver without a position get a null cell.
    """
    is_plausible = has_valid_position() & is_drivable(step_metres(), step_seconds())
    is_same_trip = step_seconds() <= pause_s
    cell = F.when(
        is_plausible & is_same_trip, grid.grid_cell_id(ROW_POSITION, CELL_SIZE_M)
    )
    fixes = order_fixes_per_vehicle(readings).with_columns(cell=cell)
    return fixes.runs(
        "trip_no",
        continues=is_same_trip,
        by=["cell"],
        start_time=(F.min, "timestamp"),
        end_time=(F.max, "timestamp"),
    )


def _build_trip_signatures(cells: DataFrame, min_trips: int) -> DataFrame:
    """Compute each trip's time range, cell count, ``common_share`` and MinHash ``signature``."""
    is_common = (F.count("*") >= min_trips).cast("int").alias("is_common")
    cell_flags = cells.where(F.isnotnull("cell")).groupBy("cell").agg(is_common)
    minhash_sql = ", ".join(
        f"min(nvl2(cell, xxhash64(cell, {seed}), NULL))" for seed in range(NUM_HASHES)
    )
    # Put the hash first so that the trip sort order is not biased towards any vehicle.
    trip_key = F.struct(
        F.xxhash64("vehicle", "trip_no").alias("lot"), "vehicle", "trip_no"
    )
    return (
        lookup_join(cells, cell_flags, ["cell"], "left")
        .groupBy(trip_key.alias("trip"))
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.count("cell").alias("cells"),
            F.avg("is_common").alias("common_share"),
            F.expr(f"array({minhash_sql})").alias("signature"),
        )
    )


def _cluster_trips(
    signatures: DataFrame, min_similarity: float, min_trips: int
) -> DataFrame:
    """Return the trips in clusters of at least ``min_trips``, with their exemplar as ``leader``.

    A trip stays unassigned when its leader joins a route that the trip does not match. Unassigned
    trips get new leaders in the next iteration, until an iteration assigns no trips.
    """
    assignments = []
    while True:
        members = _assign_to_exemplars(
            _find_similar_leaders(signatures, min_similarity)
        )
        sizes = members.groupBy("leader").agg(F.count("*").alias("route_trips"))
        assigned = lookup_join(
            members, sizes.where(F.col("route_trips") >= min_trips), ["leader"]
        )
        assigned, assigned_count = checkpoint_and_measure(assigned, F.count("*"))
        assignments.append(assigned)
        if not assigned_count:
            return reduce(DataFrame.union, assignments)
        signatures = materialize(signatures.join(assigned, "trip", "left_anti"))


def _find_similar_leaders(signatures: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each ``trip`` with every similar ``leader`` of its LSH buckets, including self-pairs."""
    bands_sql = ", ".join(
        f"xxhash64({band}, slice(signature, {band * HASHES_PER_BAND + 1}, {HASHES_PER_BAND}))"
        for band in range(NUM_BANDS)
    )
    buckets = signatures.selectExpr("trip", f"explode(array({bands_sql})) AS bucket")
    leaders = buckets.groupBy("bucket").agg(
        F.min("trip").alias("leader"), F.count("*").alias("n")
    )
    pairs = lookup_join(buckets, leaders.where("n > 1").drop("n"), ["bucket"])
    pairs = pairs.select("trip", "leader").distinct()
    pairs = pairs.join(signatures.select("trip", "signature"), "trip")
    leader_signatures = signatures.selectExpr(
        "trip AS leader", "signature AS leader_signature"
    )
    num_matching_hashes = F.size(F.array_intersect("signature", "leader_signature"))
    return checkpoint(
        lookup_join(pairs, leader_signatures, ["leader"])
        .select(
            "trip", "leader", (num_matching_hashes / NUM_HASHES).alias("similarity")
        )
        .where(F.col("similarity") >= min_similarity)
    )


def _assign_to_exemplars(similar_pairs: DataFrame) -> DataFrame:
    """Assign each trip to its most similar exemplar.

    An exemplar is a leader that is not similar to any leader with more matching trips.
    """
    follower_counts = similar_pairs.groupBy("leader").agg(
        F.count("*").alias("followers")
    )
    exemplars = (
        lookup_join(similar_pairs, follower_counts, ["leader"])
        .groupBy("trip")
        .agg(max_struct("followers", "leader")["leader"].alias("leader"))
        .where(F.col("trip") == F.col("leader"))
        .select("leader")
    )
    return checkpoint(
        lookup_join(similar_pairs, exemplars, ["leader"], "left_semi")
        .groupBy("trip")
        .agg(max_struct("similarity", "leader").alias("best"))
        .select("trip", "best.*")
    )
