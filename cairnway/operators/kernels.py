"""NumPy kernels that run on executors over bounded blocks of rows already partitioned by Spark."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

# Arrays of this length stay in the CPU cache between operations.
_CACHED_ROWS = 16_000


def _rebatch(batches: Batches, block_rows: int) -> Iterator[pa.Table]:
    """Regroup a partition's batches into tables of ``block_rows`` rows; the last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= block_rows:
            yield pa.Table.from_batches(
                [*buffer, batch.slice(0, block_rows - buffered_rows)]
            )
            batch = batch.slice(block_rows - buffered_rows)
            buffer = []
            buffered_rows = 0
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _concatenate_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def _index_edge_endpoints(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct nodes, and each edge's source and target as indices into them."""
    endpoints = np.concatenate([edges["source"].to_numpy(), edges["target"].to_numpy()])
    nodes, inverse = np.unique(endpoints, return_inverse=True)
    return nodes, inverse[: edges.num_rows], inverse[edges.num_rows :]


def label_components(batches: Batches, block_rows: int, seed: int) -> Batches:
    """Label each node with the lowest-``priority`` node of its connected component, per block."""
    for edges in _rebatch(batches, block_rows):
        nodes, source, target = _index_edge_endpoints(edges)
        priority = _permute_ids(nodes, seed)
        by_priority = np.argsort(priority)
        rank = np.argsort(by_priority)
        source, target = rank[source], rank[target]
        parent = np.arange(len(nodes))
        while len(source):
            np.minimum.at(
                parent, np.maximum(source, target), np.minimum(source, target)
            )
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
            roots_differ = parent[source] != parent[target]
            source = parent[source[roots_differ]]
            target = parent[target[roots_differ]]
        root = by_priority[parent[rank]]
        yield pa.record_batch(
            {"node": nodes, "root": nodes[root], "priority": priority[root]}
        )


def _permute_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Apply a pseudo-random bijection to 64-bit ids that is deterministic across tasks."""
    bits = ids.astype(np.uint64)
    for factor in np.random.default_rng(seed).integers(2**63, size=3, dtype=np.uint64):
        bits = (bits ^ (bits >> np.uint64(31)) ^ factor) * (factor | np.uint64(1))
    return bits.astype(np.int64)


def relax_edges(batches: Batches, block_rows: int) -> Batches:
    """Relax each block's edges from their source ``cost`` and yield the improved node costs."""
    for edges in _rebatch(batches, block_rows):
        edges = edges.sort_by("source")
        nodes, source, target = _index_edge_endpoints(edges)
        length = edges["length"].to_numpy()
        edge_offsets = np.searchsorted(source, np.arange(len(nodes) + 1))
        out_degree = np.diff(edge_offsets)
        initial = np.full(len(nodes), np.inf)
        initial[source] = edges["cost"].to_numpy()

        cost = initial.copy()
        frontier = np.flatnonzero(np.isfinite(cost))
        while len(frontier):
            out_edges = _concatenate_ranges(
                edge_offsets[frontier], out_degree[frontier]
            )
            candidate_cost = cost[source[out_edges]] + length[out_edges]
            improved = candidate_cost < cost[target[out_edges]]
            np.minimum.at(cost, target[out_edges[improved]], candidate_cost[improved])
            frontier = np.unique(target[out_edges[improved]])
        yield pa.record_batch(
            {"node": nodes[cost < initial], "cost": cost[cost < initial]}
        )


def drop_copies(batches: Batches) -> Batches:
    """Deduplicate rows within each batch."""
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def count_frequent(batches: Batches, block_rows: int, counters: int) -> Batches:
    """Yield a partition's Misra-Gries summary of ``item``, then its row count under a null item."""
    items = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    row_count = 0
    for block in _rebatch(batches, block_rows):
        row_count += block.num_rows
        new_items, new_counts = np.unique(block["item"].to_numpy(), return_counts=True)
        items, inverse = np.unique(
            np.concatenate([items, new_items]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
            np.int64
        )
        if len(items) > counters:
            counts -= np.partition(counts, -counters - 1)[-counters - 1]
            items = items[counts > 0]
            counts = counts[counts > 0]
    yield pa.record_batch({"item": items, "count": counts})
    yield pa.record_batch({"item": pa.nulls(1, pa.int64()), "count": [row_count]})


def simplify_spans(
    batches: Batches, block_rows: int, tolerance_m: float, earth_radius_m: float
) -> Batches:
    """Simplify spans with Douglas-Peucker. Each span must be contiguous and sorted by time."""
    remainder = []
    for block in _rebatch(batches, min(block_rows, _CACHED_ROWS)):
        table = pa.concat_tables([*remainder, block])
        ends = np.flatnonzero(table["_ends_span"].to_numpy())
        complete_rows = ends[-1] + 1 if len(ends) else 0
        remainder = [table.slice(complete_rows)]
        if complete_rows:
            table = table.slice(0, complete_rows)
            keep_mask = _douglas_peucker(table, ends, tolerance_m, earth_radius_m)
            yield from table.filter(keep_mask).to_batches()


def _douglas_peucker(
    table: pa.Table, ends: np.ndarray, tolerance_m: float, earth_radius_m: float
) -> np.ndarray:
    """Return a keep mask, splitting all spans at their maximum-error row until within tolerance."""
    time = table["timestamp"].cast(pa.int64()).to_numpy()
    lat = table["latitude"].to_numpy()
    lon = table["longitude"].to_numpy()
    cos_lat = np.cos(np.radians(lat))
    starts = np.concatenate([[0], ends[:-1] + 1])
    keep_mask = np.zeros(table.num_rows, bool)
    keep_mask[starts] = keep_mask[ends] = True

    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        interior = _concatenate_ranges(starts + 1, sizes)
        span = np.repeat(np.arange(len(sizes)), sizes)

        delta_lon = lon[ends] - lon[starts]
        delta_lon += 360.0 * (delta_lon <= -180.0) - 360.0 * (delta_lon > 180.0)
        fraction = (time[interior] - time[starts][span]) / (time[ends] - time[starts])[
            span
        ]
        interp_lat = lat[starts][span] + (lat[ends] - lat[starts])[span] * fraction
        interp_lon = lon[starts][span] + delta_lon[span] * fraction
        haversine = np.sin(np.radians(interp_lon - lon[interior]) / 2) ** 2
        haversine *= cos_lat[interior] * np.cos(np.radians(interp_lat))
        haversine += np.sin(np.radians(interp_lat - lat[interior]) / 2) ** 2
        error = 2 * earth_radius_m * np.arcsin(np.sqrt(np.minimum(haversine, 1.0)))

        max_error = np.maximum.reduceat(error, np.cumsum(sizes) - sizes)
        candidates = np.flatnonzero((error == max_error[span]) & (error > tolerance_m))
        split, first_candidate = np.unique(span[candidates], return_index=True)
        pivot = interior[candidates[first_candidate]]
        keep_mask[pivot] = True
        starts = np.concatenate([starts[split], pivot])
        ends = np.concatenate([pivot, ends[split]])
    return keep_mask


def blend_votes(
    near: pa.ListArray,
    fix_variance: float,
    drift_variance_per_s: float,
    agreement_degrees: float,
) -> pa.StructArray:
    """Estimate each row's position as a weighted mean of the fixes in ``near``, ignoring outliers.

    All lists have the same length and are centred on the current row. Each point holds its
    recorded position, ``leg``, elapsed time and cumulative dead-reckoning displacement. The
    result is null for rows with no usable fix.
    """
    points = near.flatten()
    lat, lon, leg, elapsed, north, east = (
        pc.struct_field(points, name)
        .to_numpy(zero_copy_only=False)
        .reshape(len(near), -1)
        for name in ("latitude", "longitude", "leg", "elapsed", "north", "east")
    )
    current = np.s_[:, [lat.shape[1] // 2]]
    is_valid = ~np.isnan(lat) & (leg == leg[current])
    drift_variance = drift_variance_per_s * np.abs(elapsed - elapsed[current])
    weight = np.where(is_valid, 1.0 / (fix_variance + drift_variance), 0.0)
    lon = np.where(
        is_valid, lon + (east[current] - east) / np.cos(np.radians(lat)), np.nan
    )
    lat = np.where(is_valid, lat + (north[current] - north), np.nan)

    def median(values: np.ndarray) -> np.ndarray:
        return np.take_along_axis(
            np.sort(values), is_valid.sum(1, keepdims=True) // 2, 1
        )

    # Use longitudes from 0 to 360 near the antimeridian to avoid the discontinuity at 180.
    lon += 360.0 * ((lon < 0) & (median(np.abs(lon)) > 90.0))
    median_lat = median(lat)
    deviation = np.hypot(
        lat - median_lat, (lon - median(lon)) * np.cos(np.radians(median_lat))
    )
    inliers = deviation <= agreement_degrees
    no_consensus = np.flatnonzero(is_valid.any(1) & ~inliers.any(1))
    inliers[no_consensus, weight[no_consensus].argmax(1)] = True

    total = weight.sum(1, where=inliers)
    means = [
        (weight * v).sum(1, where=inliers) / np.where(total, total, 1.0)
        for v in (lat, lon)
    ]
    return pa.StructArray.from_arrays(
        means, ["latitude", "longitude"], mask=pa.array(total == 0)
    )
