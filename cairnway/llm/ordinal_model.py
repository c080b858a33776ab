"""Ordinal regression on hashed text features, with a cumulative logit link.

A single weight vector scores each text, and ordered thresholds divide the scores into grades: the
odds of a grade above k are ``exp(score - thresholds[k])`` (McCullagh, "Regression models for
ordinal data", 1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cairnway.llm.arrays import (
    SparseMatrix,
    TokenizedTexts,
    hash_strings,
    mixed,
    slice_by_bytes,
    sum_by_group,
)
from cairnway.llm.optimisers import minimise, sigmoid

FEATURE_BITS = 18


@dataclass(frozen=True)
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.Array, grades: np.ndarray, num_grades: int, penalty: float
    ) -> OrdinalModel:
        """Fit by penalised maximum likelihood on ``grades`` from 0 to ``num_grades - 1``.

        Adding one empty text per grade as a pseudo-observation keeps the thresholds finite and
        strictly ordered, even if a grade has no training examples.
        """
        batches = [*slice_by_bytes(texts), pa.array([""] * num_grades)]
        features = SparseMatrix.stacked([text_features(batch) for batch in batches])
        grades, num_features = (
            np.append(grades, np.arange(num_grades)),
            1 << FEATURE_BITS,
        )

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights = parameters[:num_features]
            thresholds = parameters[num_features:]
            if np.any(np.diff(thresholds) <= 0):
                return np.inf, parameters
            loss, grad_scores, grad_thresholds = _log_loss(
                features.times(weights), thresholds, grades
            )
            gradient = (
                features.transposed_times(grad_scores, num_features) + penalty * weights
            )
            return loss + penalty * weights @ weights / 2, np.append(
                gradient, grad_thresholds
            )

        cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
        initial_parameters = np.append(np.zeros(num_features), np.log(cdf / (1 - cdf)))
        fitted = minimise(objective, initial_parameters, steps=60)
        return cls(fitted[:num_features].astype(np.float32), fitted[num_features:])

    def tail_probabilities(self, texts: pa.Array) -> pa.Array:
        """Return ``[P(grade >= 1), P(grade >= 2), ...]`` for each text."""
        tail_probs = sigmoid(
            text_features(texts).times(self.weights)[:, None] - self.thresholds
        )
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(self.thresholds)
        return pa.ListArray.from_arrays(offsets, tail_probs.ravel())


def _log_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients w.r.t. the scores and thresholds."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = cutpoints[grades] - scores
    upper = cutpoints[grades + 1] - scores
    # Factor sigmoid(upper) - sigmoid(lower) into a product for numerical stability in the tails.
    gap_factor = -np.expm1(lower - upper)
    loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor))
    grad_log_gap = (1 - gap_factor) / gap_factor
    grad_lower = sigmoid(lower) + grad_log_gap
    grad_upper = -sigmoid(-upper) - grad_log_gap
    grad_cutpoints = sum_by_group(grades, grad_lower, len(cutpoints)) + sum_by_group(
        grades + 1, grad_upper, len(cutpoints)
    )
    return loss, -(grad_lower + grad_upper), grad_cutpoints[1:-1]


def text_features(texts: pa.Array) -> SparseMatrix:
    """Extract two hashed features per word: the lowercase unigram and the word shape.

    The shape encodes capitalisation, any trailing non-letter character, and whether the word
    repeats the previous one.
    """
    words = TokenizedTexts.of(texts)
    lowercase = pc.utf8_lower(words.vocabulary)
    last_chars = pc.utf8_slice_codeunits(lowercase, -1)
    suffixes = pc.if_else(
        pc.utf8_is_alpha(last_chars), "", last_chars
    ).dictionary_encode()
    shapes = hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
    for case_flag in (
        pc.utf8_is_upper(words.vocabulary),
        pc.equal(lowercase, words.vocabulary),
    ):
        shapes = mixed(shapes + case_flag.to_numpy(zero_copy_only=False))

    row_ids = words.owners()
    is_repeat = np.zeros(len(words.tokens), bool)
    is_repeat[1:] = (words.tokens[1:] == words.tokens[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    unigrams = hash_strings(lowercase) >> (64 - FEATURE_BITS)
    shapes = shapes >> (64 - FEATURE_BITS)
    columns = np.concatenate([unigrams[words.tokens], shapes[words.tokens] ^ is_repeat])
    return SparseMatrix.of_counts(
        np.tile(row_ids, 2), columns, len(texts), FEATURE_BITS
    )
