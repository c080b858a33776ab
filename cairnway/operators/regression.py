"""Least-squares regression, fitted in a single aggregation and applied as a column expression.

The sufficient statistics (sums of products) are additive across rows and folds. A single scan
therefore fits the models for all folds, whereas a general-purpose estimator scans once per fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A small L2 penalty on the standardised weights keeps the fit stable with collinear features.
RIDGE_PENALTY = 1e-6


def fit(df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Return a column predicting ``label`` from finite ``features``; null if no row is labelled."""
    return _prediction_expr(
        list(_moments(df, features, label, F.lit(0)).values()), features
    )


def cross_fit(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fold_key: Column,
    num_folds: int = 10,
) -> Column:
    """Like ``fit``, but predict out of fold. Rows with the same ``fold_key`` share a fold."""
    fold = F.pmod(F.xxhash64(fold_key), F.lit(num_folds))
    moments = _moments(df, features, label, fold)
    predictions = (
        _prediction_expr(
            [sums for fold_id, sums in sorted(moments.items()) if fold_id != holdout],
            features,
        )
        for holdout in range(num_folds)
    )
    return F.get(F.array(*predictions), fold.cast("int"))


def _moments(
    df: DataFrame, features: Sequence[str], label: str, fold: Column
) -> dict[int, np.ndarray]:
    """Compute each fold's Gram matrix of the constant term, the features and the label."""
    terms = ["1D", *(f"double(`{name}`)" for name in (*features, label))]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    by_fold = df.where(F.col(label).isNotNull()).groupBy(fold.alias("fold"))
    moments = {}
    for fold_id, values in by_fold.agg(F.expr(f"array({sums_sql})")).collect():
        upper = np.zeros((len(terms), len(terms)))
        upper[np.triu_indices(len(terms))] = values
        moments[fold_id] = upper + np.triu(upper, 1).T
    return moments


def _prediction_expr(moments: list[np.ndarray], features: Sequence[str]) -> Column:
    if not moments:
        return F.lit(None).cast("double")
    sums = sum(moments)
    means = sums[0, 1:] / sums[0, 0]
    covariance = sums[1:, 1:] / sums[0, 0] - np.outer(means, means)
    stddev = np.sqrt(np.maximum(np.diag(covariance)[:-1], 0.0))
    # Features that are constant up to floating-point error get zero weight.
    stddev[stddev <= 1e-6 * np.abs(means[:-1])] = np.inf
    correlation = covariance[:-1, :-1] / np.outer(
        stddev, stddev
    ) + RIDGE_PENALTY * np.eye(len(features))
    weights = np.linalg.solve(correlation, covariance[:-1, -1] / stddev) / stddev
    intercept = float(means[-1] - weights @ means[:-1])
    terms = (
        f"({weight!r}D) * `{name}`" for weight, name in zip(weights.tolist(), features)
    )
    return F.expr(" + ".join([f"({intercept!r}D)", *terms]))
