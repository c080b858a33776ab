"""Shingling, b-bit MinHash signatures, and the Arrow batch transforms that run on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, groupby
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cairnway.llm.arrays import (
    TokenizedTexts,
    hash_strings,
    mixed,
    hash_multipliers,
    offsets,
    runs,
    slice_by_bytes,
)

Batches = Iterable[pa.RecordBatch]

KEY_HASH_BITS = 52

# Sized so that a slice's shingles stay in the CPU cache while all slots are computed.
_SLICE_BYTES = 512 * 1024
# Number of probe signatures compared with a tile's residents at a time.
_PROBE_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for comparing texts.

    A signature has ``chunks`` chunks of ``chunk_slots`` slots, and each slot stores ``bits`` bits
    of one minimum hash. Two signatures within Hamming distance ``radius`` must have a chunk that
    differs in at most ``chunk_errors`` slots. Each way of masking that many slots of a chunk yields
    an index key, so the two signatures share a key (Norouzi, Punjani and Fleet, "Fast search in
    Hamming space with multi-index hashing", 2012).

    The default radius is 63 of 160 slots. Two sets fall outside it with probability 2e-5 at a
    Jaccard similarity of exactly 0.75, and 5e-9 at 0.8.
    """

    threshold: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    chunks: int = 32
    chunk_slots: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if not (0 <= self.chunk_errors < self.chunk_slots and 1 <= self.bits <= 16):
            raise ValueError(
                "a chunk needs more slots than errors, and a slot 1 to 16 bits"
            )
        if self.chunks * comb(self.chunk_slots, self.chunk_errors) > 2 ** (
            63 - KEY_HASH_BITS
        ):
            raise ValueError("so many chunks and errors give a signature too many keys")

    @property
    def slots(self) -> int:
        return self.chunks * self.chunk_slots

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad between texts so that a short text's only shingle does not run into the next.
        padded = np.zeros(len(words.tokens) + padding * (len(texts) + 1), np.uint64)
        positions = np.arange(len(words.tokens)) + padding * words.owners()
        padded[positions] = hash_strings(words.vocabulary)[words.tokens]
        multipliers = enumerate(hash_multipliers(self.shingle_words, seed=1))
        shingles = mixed(
            sum(padded[i : len(padded) - padding + i] * m for i, m in multipliers)
        )

        starts = offsets(words.counts + padding)[:-1]
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature row per set. The row for an empty set is only a placeholder."""
        sizes = np.array([len(shingles) for shingles in sets])
        starts = offsets(sizes)[:-1][sizes > 0]
        values = np.concatenate(sets).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        minima = np.empty((self.slots, len(starts)), np.uint32)
        for slot, factor in enumerate(
            hash_multipliers(self.slots, seed=2).astype(np.uint32)
        ):
            np.minimum.reduceat(
                np.multiply(values, factor, out=permuted), starts, out=minima[slot]
            )
        signatures = np.zeros((len(sets), self.slots), np.uint16)
        signatures[sizes > 0] = mixed(minima.T.astype(np.uint64)) >> (64 - self.bits)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of index keys per signature, one for each chunk and choice of masked slots.

        A key's column index is stored in the bits above its ``KEY_HASH_BITS`` hash bits.
        """
        terms = (signatures.astype(np.uint64) + 1) * hash_multipliers(
            self.slots, seed=3
        )
        terms = terms.reshape(len(signatures), self.chunks, self.chunk_slots)
        slot_subsets = combinations(
            range(self.chunk_slots), self.chunk_slots - self.chunk_errors
        )
        sums = np.hstack(
            [sum(terms[:, :, slot] for slot in subset) for subset in slot_subsets]
        )
        hashes = (sums >> (64 - KEY_HASH_BITS)).view(np.int64)
        return np.arange(hashes.shape[1]) << KEY_HASH_BITS | hashes

    def unpacked(self, signatures: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.frombuffer(b"".join(signatures.to_pylist()), np.uint16).reshape(
            -1, self.slots
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles``, shingle set ``fingerprint`` and ``signature``."""
        sets, signatures = zip(*self.described(texts))
        fields = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "signature": pa.array((row.tobytes() for row in signatures), pa.binary()),
        }
        return pa.StructArray.from_arrays(fields.values(), fields.keys())

    def described(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the shingle set and signature of each text."""
        for text_slice in slice_by_bytes(texts, _SLICE_BYTES):
            sets = self.shingle_sets(text_slice)
            yield from zip(sets, self.signatures(sets))

    def is_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        union_size = len(_distinct(np.concatenate([left, right])))
        intersection_size = len(left) + len(right) - union_size
        numerator, denominator = self.threshold.as_integer_ratio()
        return intersection_size * denominator >= union_size * numerator


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    return values[np.append(True, ~is_duplicate)] if is_duplicate.any() else values


def index_entries(batches: Batches, scheme: MinHash) -> Batches:
    """Emit a (``key``, ``salt``, ``node``) entry for every index key of every signature.

    Two unsalted entries per batch are enough to detect a key collision. Further entries get a
    batch-specific salt, so that no single task has to process all entries of a hot key.
    """
    for batch in filter(len, batches):
        nodes = batch["node"].to_numpy()
        for keys in scheme.keys(scheme.unpacked(batch["signature"])).T:
            order = np.argsort(keys)
            keys, salts = keys[order], np.zeros(len(keys), np.int64)
            salts[2:][keys[2:] == keys[:-2]] = nodes[0] + 1
            yield pa.record_batch({"key": keys, "salt": salts, "node": nodes[order]})


def near_groups(batches: Batches, scheme: MinHash) -> Batches:
    """Find candidate matches by comparing each tile's probes with its residents (the build side).

    Input must be sorted by ``tile``. For two signatures from different groups that are within the
    Hamming radius, emit the node of the lower-weight group, with the higher-weight group as its
    ``target``. A pair is only emitted for the first key it shares, to avoid duplicates.
    """
    for rows in _rebatch_by_tile(batches):
        signatures = scheme.unpacked(rows["signature"])
        keys = scheme.keys(signatures)
        key_positions = rows["key"].to_numpy() >> KEY_HASH_BITS
        node, group, weight, is_probe, is_resident = (
            rows[name].to_numpy()
            for name in ("node", "group", "weight", "is_probe", "is_resident")
        )
        # Rank groups by ascending weight.
        groups, rank = np.unique(
            np.stack([weight, group], axis=1), axis=0, return_inverse=True
        )
        candidates = [np.empty(0, np.int64)]
        for start, end in runs(rows["tile"].to_numpy()):
            probes = start + np.flatnonzero(is_probe[start:end])
            residents = start + np.flatnonzero(is_resident[start:end])
            is_candidate = (
                _hamming_distances(signatures[probes], signatures[residents])
                <= scheme.radius
            )
            is_candidate &= rank[probes, None] != rank[residents]
            if is_candidate.any():
                pos = key_positions[start]
                is_first_key = (
                    _hamming_distances(keys[probes, :pos], keys[residents, :pos]) == pos
                )
                probe_idx, resident_idx = np.nonzero(is_candidate & is_first_key)
                left = probes[probe_idx]
                right = residents[resident_idx]
                source = np.where(rank[left] < rank[right], left, right)
                candidates.append(
                    _distinct(
                        source * len(groups) + np.maximum(rank[left], rank[right])
                    )
                )
        row, target = np.divmod(np.concatenate(candidates), len(groups))
        columns = [node[row], group[row], groups[target, 1], groups[target, 0]]
        yield pa.record_batch(columns, ["node", "group", "target", "weight"])


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by ``tile`` so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = np.searchsorted(tiles, tiles[-1])
        pending = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if pending:
        yield pa.Table.from_batches(pending)


def _hamming_distances(probes: np.ndarray, residents: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between probe rows and resident rows."""
    by_column = np.ascontiguousarray(residents.T)
    counts = np.empty((len(probes), len(residents)), np.min_scalar_type(len(by_column)))
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = slice(start, start + _PROBE_BATCH_SIZE)
        counts[batch] = (
            (probes[batch, :, None] != by_column).view(np.uint8).sum(1, counts.dtype)
        )
    return counts


class _SketchedText(NamedTuple):
    target: int
    block: int
    is_probe: bool
    group: int
    shingles: np.ndarray
    signature: np.ndarray


def confirmed_links(batches: Batches, scheme: MinHash) -> Batches:
    """Emit an edge from a probe's group to its ``target`` if the probe matches a resident.

    Matches are verified by exact Jaccard similarity. Each block's rows must be contiguous, with
    residents first. Only the residents are buffered in memory; probes are streamed.
    """
    edges: list[tuple[int, int]] = []
    for (target, _), block in groupby(
        _iter_sketched_texts(batches, scheme), lambda t: (t.target, t.block)
    ):
        residents: list[_SketchedText] = []
        for is_probe, texts in groupby(block, lambda text: text.is_probe):
            if not is_probe:
                residents = list(texts)
            elif residents:
                edges += (
                    (group, target)
                    for group in _find_similar_groups(texts, residents, scheme)
                )
    sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
    yield pa.record_batch({"source": sources, "target": targets})


def _iter_sketched_texts(batches: Batches, scheme: MinHash) -> Iterator[_SketchedText]:
    for batch in batches:
        metadata_rows = zip(
            *(batch[name].to_pylist() for name in _SketchedText._fields[:4])
        )
        for metadata, sketch in zip(metadata_rows, scheme.described(batch["text"])):
            yield _SketchedText(*metadata, *sketch)


def _find_similar_groups(
    probes: Iterable[_SketchedText], residents: list[_SketchedText], scheme: MinHash
) -> set[int]:
    signatures = np.stack([resident.signature for resident in residents])
    matched_groups = set()
    for probe in probes:
        distances = (signatures != probe.signature).sum(axis=1)
        nearest_first = np.argsort(distances)[
            : np.count_nonzero(distances <= scheme.radius)
        ]
        if probe.group not in matched_groups and any(
            scheme.is_similar(probe.shingles, residents[i].shingles)
            for i in nearest_first
        ):
            matched_groups.add(probe.group)
    return matched_groups
