"""Logistic regression on the hashed character n-grams of a URL's host and path."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cairnway.llm.arrays import SparseMatrix, code_points, mixed
from cairnway.llm.optimisers import fit_logistic, sigmoid

NGRAM_LENGTHS = range(3, 6)
FEATURE_BITS = 18


@dataclass(frozen=True)
class UrlModel:
    """URL classifier. Each input must be a host concatenated with its path, without a scheme."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, urls: pa.Array, is_blocked: np.ndarray, penalty: float) -> UrlModel:
        features, active_columns = _ngram_features(urls).compacted()
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[active_columns], intercept = fit_logistic(
            features, len(active_columns), is_blocked, penalty
        )
        return cls(weights, intercept)

    def probabilities(self, urls: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(_ngram_features(urls).times(self.weights) + self.intercept)
        )


def _ngram_features(urls: pa.Array) -> SparseMatrix:
    """Hash the n-grams of the space-padded host and path, using a separate seed for each."""
    parts = []
    for url in urls.to_pylist():
        host, slash, rest = url.partition("/")
        parts += [f" {host} ", f" {slash}{rest} "]
    characters, lengths = code_points(parts)
    part_ids = np.repeat(np.arange(len(parts)), lengths)

    hashes = (part_ids % 2 + 1).astype(np.uint64) << 32
    rows = []
    columns = []
    for n in range(1, NGRAM_LENGTHS.stop):
        last_chars = characters[n - 1 :]
        hashes = mixed(hashes[: len(last_chars)] ^ last_chars)
        if n in NGRAM_LENGTHS:
            valid_starts = np.flatnonzero(
                part_ids[: len(last_chars)] == part_ids[n - 1 :]
            )
            rows.append(part_ids[valid_starts] // 2)
            columns.append(hashes[valid_starts] >> (64 - FEATURE_BITS))
    rows = np.concatenate(rows)
    columns = np.concatenate(columns)
    return SparseMatrix.of_counts(rows, columns, len(urls), FEATURE_BITS)
