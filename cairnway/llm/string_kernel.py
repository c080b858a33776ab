"""Support vector machine using a gap-weighted subsequence kernel and the Nystrom approximation.

String similarity is based on shared subsequences, each down-weighted by the number of characters
it skips (Lodhi et al., "Text classification using string kernels", 2002). Limiting the skips makes
the cost linear in string length (Seewald and Kleedorfer, "Lambda pruning", 2007).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd

from cairnway.llm.arrays import (
    SparseMatrix,
    code_points,
    mixed,
    hash_multipliers,
    concatenate_ranges,
    run_starts,
    runs,
    sum_by_group,
)

# Batch sizes: characters per feature extraction batch, and training examples held in double
# precision at a time.
_BLOCK_CHARACTERS = 8192
_BLOCK_EXAMPLES = 512
# The low bits of a subsequence hash store its skip count while duplicates are aggregated.
_SKIP_BITS = 3


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel over subsequences of the given ``lengths`` that skip up to ``skips`` characters.

    Each skip multiplies the weight by ``decay``. Strings are padded with a boundary character at
    each end. The kernel is normalised, so identical strings have similarity 1.
    """

    lengths: tuple[int, ...] = (3, 4)
    skips: int = 2
    decay: float = 0.6

    def __post_init__(self) -> None:
        if min(self.lengths) < 1 or not 0 <= self.skips < 1 << _SKIP_BITS:
            raise ValueError("lengths must be positive, and skips from 0 to 7")

    def features(self, strings: list[str]) -> Iterator[tuple[np.ndarray, SparseMatrix]]:
        """Yield batches of string indices and their L2-normalised subsequence vectors."""
        sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
        order = np.argsort(sizes)
        for start, end in runs(sizes[order]):
            size = sizes[order[start]]
            batch_size = max(1, _BLOCK_CHARACTERS // size)
            for offset in range(
                start, end if size >= min(self.lengths) else start, batch_size
            ):
                indices = order[offset : min(offset + batch_size, end)]
                chars, _ = code_points(
                    [f" {strings[index]} " for index in indices.tolist()]
                )
                yield indices, self._vectors(mixed(chars).reshape(-1, size))

    def _vectors(self, chars: np.ndarray) -> SparseMatrix:
        n_strings, size = chars.shape
        pos_hashes = [
            chars * m << _SKIP_BITS for m in hash_multipliers(max(self.lengths), seed=4)
        ]
        hashes = []
        for length in self.lengths:
            for tail in combinations(
                range(1, min(length + self.skips, size)), length - 1
            ):
                offsets = (0, *tail)
                n_windows, n_skips = size - offsets[-1], offsets[-1] + 1 - length
                parts = (
                    pos_hashes[i][:, pos : pos + n_windows]
                    for i, pos in enumerate(offsets)
                )
                hashes.append(sum(parts, np.uint64(n_skips)))
        hashes = np.sort(np.hstack(hashes), axis=1)

        feature_ids = (hashes >> _SKIP_BITS).view(np.int64)
        is_first = np.ones(hashes.shape, bool)
        is_first[:, 1:] = feature_ids[:, 1:] != feature_ids[:, :-1]
        starts = np.flatnonzero(is_first)
        decay_factors = self.decay ** np.arange(1 << _SKIP_BITS)
        weights = decay_factors[
            hashes.view(np.int64).ravel() & (len(decay_factors) - 1)
        ]
        values = sum_by_group(np.cumsum(is_first) - 1, weights, len(starts))
        rows = starts // hashes.shape[1]
        norms = np.sqrt(sum_by_group(rows, values * values, n_strings))
        return SparseMatrix(
            rows, feature_ids.ravel()[starts], values / norms[rows], n_strings
        )


class Landmarks:
    """Basis strings for the kernel approximation, stored as an inverted index by subsequence."""

    def __init__(self, kernel: SubsequenceKernel, strings: list[str]):
        self.kernel = kernel
        self.strings = strings
        self.count = len(strings)
        batches = [
            (ids[v.rows], v.columns, v.values) for ids, v in kernel.features(strings)
        ]
        empty_batch = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        landmark_ids, feature_ids, values = map(
            np.concatenate, zip(empty_batch, *batches)
        )
        order = np.argsort(feature_ids, kind="stable")
        self._owners = landmark_ids[order]
        self._values = values[order]
        self._starts = run_starts(feature_ids[order])
        self._sizes = np.diff(self._starts, append=len(feature_ids))
        self._names = pd.Index(feature_ids[order][self._starts])

    def similarities(self, strings: list[str]) -> np.ndarray:
        """Compute the kernel matrix between ``strings`` and the landmarks."""
        matrix = np.zeros((len(strings), self.count), np.float32)
        for indices, features in self._shared(strings):
            sizes = self._sizes[features.columns]
            postings = concatenate_ranges(self._starts[features.columns], sizes)
            flat_indices = (
                np.repeat(features.rows * self.count, sizes) + self._owners[postings]
            )
            products = np.repeat(features.values, sizes) * self._values[postings]
            totals = sum_by_group(flat_indices, products, len(indices) * self.count)
            matrix[indices] = totals.reshape(len(indices), self.count)
        return matrix

    def weighted_sums(self, strings: list[str], coefficients: np.ndarray) -> np.ndarray:
        """Compute ``similarities(strings) @ coefficients`` without building the kernel matrix.

        The cost per string is independent of the number of landmarks.
        """
        columns = np.repeat(np.arange(len(self._sizes)), self._sizes)
        weights = sum_by_group(
            columns, self._values * coefficients[self._owners], len(self._sizes)
        )
        totals = np.zeros(len(strings))
        for indices, features in self._shared(strings):
            totals[indices] = features.times(weights)
        return totals

    def _shared(self, strings: list[str]) -> Iterator[tuple[np.ndarray, SparseMatrix]]:
        """Yield the features shared with any landmark, with columns remapped to the index."""
        for indices, vectors in self.kernel.features(strings):
            columns = self._names.get_indexer(vectors.columns)
            matched = np.flatnonzero(columns >= 0)
            rows = vectors.rows[matched]
            values = vectors.values[matched]
            yield indices, SparseMatrix(rows, columns[matched], values, vectors.height)


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM that assigns a positive margin to strings similar to the positive examples.

    The bias is fixed so that a string with no similarity to any landmark lies on the negative
    margin.
    """

    landmarks: Landmarks
    coefficients: np.ndarray

    BIAS = -1.0

    @classmethod
    def fit(
        cls,
        landmarks: Landmarks,
        strings: list[str],
        labels: np.ndarray,
        costs: np.ndarray,
    ) -> KernelMachine:
        """Minimise the squared hinge loss, weighted by ``costs``, in the span of the landmarks.

        ``labels`` must be -1 or +1.
        """
        eigvals, eigvecs = np.linalg.eigh(
            landmarks.similarities(landmarks.strings).astype(float)
        )
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        embeddings = np.empty((len(strings), whitening.shape[1]), np.float32)
        for offset in range(0, len(strings), _BLOCK_EXAMPLES):
            batch = slice(offset, offset + _BLOCK_EXAMPLES)
            embeddings[batch] = landmarks.similarities(strings[batch]) @ whitening
        return cls(
            landmarks, whitening @ _fit_linear_svm(embeddings, labels, costs, cls.BIAS)
        )

    def margins(self, strings: list[str]) -> np.ndarray:
        return self.landmarks.weighted_sums(strings, self.coefficients) + self.BIAS


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray, bias: float
) -> np.ndarray:
    """Solve the primal SVM problem with Newton's method (Keerthi and DeCoste, 2005)."""

    def hinge_loss(weights: np.ndarray) -> np.ndarray:
        return np.maximum(
            0, 1 - labels * (features @ weights.astype(features.dtype) + bias)
        )

    def total_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ hinge_loss(weights) ** 2

    weights = np.zeros(features.shape[1])
    while True:
        active = np.flatnonzero(hinge_loss(weights))
        previous_loss = total_loss(weights)
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for batch in np.split(
            active, range(_BLOCK_EXAMPLES, len(active), _BLOCK_EXAMPLES)
        ):
            sqrt_costs = np.sqrt(costs[batch])
            scaled = features[batch] * sqrt_costs[:, None]
            hessian += scaled.T @ scaled
            rhs += scaled.T @ (sqrt_costs * (labels[batch] - bias))
        step = np.linalg.solve(hessian, rhs) - weights
        while total_loss(weights + step) > previous_loss:
            step /= 2
        weights = weights + step
        if previous_loss - total_loss(weights) <= 1e-3 * previous_loss:
            return weights
