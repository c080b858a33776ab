"""Per-group minimum covariance determinant (MCD) estimation, without sampling.

A group's estimate is the mean and covariance of its most tightly clustered subset of points. It is
fitted with concentration steps (C-steps), each of which selects the points nearest to the previous
estimate (Rousseeuw and Van Driessen, 1999). The initial estimate uses medians and quartiles, and
ridge regularisation prevents near-constant features from making the covariance singular (Boudt,
Rousseeuw, Vanduffel and Verdonck, 2020).

Each C-step is one aggregation: points are summed into narrow distance buckets, which are then
accumulated, nearest first, up to the support fraction. A group's rows are never sorted or
collected, regardless of its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairnway.operators.joins import LookupTable, size_in_bytes
from cairnway.sources.scratch import checkpoint_and_measure

# Each distance bucket (shell) spans about 2% of the squared distance.
_SHELLS_PER_DOUBLING = 32
# Initial quantiles are computed on a grid this many times finer than the feature's resolution.
_GRID_PER_RESOLUTION = 8
_NORMAL_INTERQUARTILE_RANGE = 1.349
_REWEIGHTING_SHARE = 0.975


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the chi-square CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    powers = (shape + term for term in range(int(3 * x) + 60))
    return sum(
        math.exp(power * math.log(x) - x - math.lgamma(power + 1)) for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 3 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = chi_square_cdf(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


class RobustEstimates:
    """Reweighted MCD estimates for each ``cohort`` in ``df``. ``vector`` values must be finite.

    ``resolution`` is the minimum standard deviation assumed for each feature. ``support_fraction``
    is the fraction of each cohort used for the raw estimate. Iteration stops when no cohort's log
    determinant decreases by more than ``tolerance`` (usually a few steps), or after ``max_steps``.
    """

    def __init__(
        self,
        df: DataFrame,
        resolution: Sequence[float],
        support_fraction: float = 0.5,
        tolerance: float = 0.05,
        max_steps: int = 50,
    ):
        self._resolution = list(resolution)
        self._axes = range(len(resolution))
        df = df.select("cohort", "vector")
        self._adopt(self._start(df))
        for _ in range(max_steps):
            if self._adopt(self._concentrated(df, support_fraction)) <= tolerance:
                break
        self._adopt(self._reweighted(df))

    def measure(self, df: DataFrame) -> DataFrame:
        """Add ``cohort_size`` and the Mahalanobis ``squared_distance`` to ``df``."""
        return self._measured(df).select(*df.columns, "cohort_size", "squared_distance")

    def _measured(self, df: DataFrame) -> DataFrame:
        dim = len(self._axes)
        terms = (
            f"{1 if i == j else 2} * precision[{i * dim + j}]"
            f" * (vector[{i}] - centre[{i}]) * (vector[{j}] - centre[{j}])"
            for i, j in combinations_with_replacement(self._axes, 2)
        )
        squared_distance = F.expr(f"greatest(0D, {' + '.join(terms)})")
        return self._estimates.join(df).withColumn("squared_distance", squared_distance)

    def _adopt(self, fitted_df: DataFrame) -> float:
        """Invert and store new estimates, returning the largest decrease in log determinant."""
        df = fitted_df.withColumn(
            "swept", _sweep_matrix(F.col("scatter"), len(self._axes))
        ).select(
            "cohort",
            "cohort_size",
            "centre",
            F.transform("swept.matrix", lambda value: -value).alias("precision"),
            "swept.log_determinant",
            (F.col("previous") - F.col("swept.log_determinant")).alias("fall"),
        )
        metric_exprs = F.struct(size_in_bytes(df), F.max("fall"))
        df, metrics = checkpoint_and_measure(df, metric_exprs)
        size_bytes, max_decrease = metrics or (0, None)
        self._estimates = LookupTable(df, ["cohort"], size_bytes)
        return max_decrease or 0.0

    def _start(self, df: DataFrame) -> DataFrame:
        def quartiles_expr(axis: int) -> Column:
            step = self._resolution[axis] / _GRID_PER_RESOLUTION
            quantised = F.rint(F.col("vector")[axis] / step) * step
            return F.percentile(quantised, [0.25, 0.5, 0.75]).alias(f"quartiles_{axis}")

        def variance_sql(axis: int) -> str:
            stddev = f"(quartiles_{axis}[2] - quartiles_{axis}[0]) / {_NORMAL_INTERQUARTILE_RANGE}D"
            return f"pow({stddev}, 2) + {self._resolution[axis] ** 2}D"

        diagonal = (
            variance_sql(i) if i == j else "0D"
            for i, j in product(self._axes, repeat=2)
        )
        return (
            df.groupBy("cohort")
            .agg(F.count("*").alias("cohort_size"), *map(quartiles_expr, self._axes))
            .selectExpr(
                "cohort",
                "cohort_size",
                f"array({', '.join(f'quartiles_{axis}[1]' for axis in self._axes)}) AS centre",
                f"array({', '.join(diagonal)}) AS scatter",
                "CAST(NULL AS double) AS previous",
            )
        )

    def _concentrated(self, df: DataFrame, fraction: float) -> DataFrame:
        # The initial estimate is not a subset covariance, so never converge on the first step.
        previous = F.when(F.col("fall").isNull(), math.inf).otherwise(
            F.col("log_determinant")
        )
        bucket = F.floor(
            F.log2(F.col("squared_distance") + 1e-3) * _SHELLS_PER_DOUBLING
        )
        buckets_df = (
            self._measured(df)
            .groupBy(
                "cohort",
                "cohort_size",
                previous.alias("previous"),
                bucket.alias("shell"),
            )
            .agg(
                *(
                    F.expr(f"sum({expr}) AS {name}")
                    for name, expr in self._moments().items()
                )
            )
        )
        window = Window.partitionBy("cohort").orderBy("shell")
        remaining = (
            F.ceil(F.col("cohort_size") * fraction)
            - F.sum("n").over(window)
            + F.col("n")
        )
        bucket_weight = F.least(
            F.lit(1.0), F.greatest(F.lit(0.0), remaining / F.col("n"))
        )
        moments_df = (
            buckets_df.withColumn("taken", bucket_weight)
            .groupBy("cohort", "cohort_size", "previous")
            .agg(
                *(F.expr(f"sum(taken * {name}) AS {name}") for name in self._moments())
            )
        )
        return self._estimated(moments_df, fraction)

    def _reweighted(self, df: DataFrame) -> DataFrame:
        threshold = chi_square_quantile(_REWEIGHTING_SHARE, len(self._axes))
        moments_df = (
            self._measured(df)
            .where(F.col("squared_distance") <= threshold)
            .groupBy(
                "cohort", "cohort_size", F.col("log_determinant").alias("previous")
            )
            .agg(
                *(
                    F.expr(f"sum({expr}) AS {name}")
                    for name, expr in self._moments().items()
                )
            )
        )
        return self._estimated(moments_df, _REWEIGHTING_SHARE)

    def _moments(self) -> dict[str, str]:
        pairs = combinations_with_replacement(self._axes, 2)
        return (
            {"n": "1D"}
            | {f"sum_{i}": f"vector[{i}]" for i in self._axes}
            | {f"sum_{i}_{j}": f"vector[{i}] * vector[{j}]" for i, j in pairs}
        )

    def _estimated(self, moments_df: DataFrame, fraction: float) -> DataFrame:
        """Compute the mean and covariance of the nearest ``fraction`` of points.

        A consistency correction scales the covariance to match the full normal population.
        """
        dim = len(self._axes)
        correction = fraction / chi_square_cdf(
            chi_square_quantile(fraction, dim), dim + 2
        )

        def covariance_sql(i: int, j: int) -> str:
            covariance = (
                f"sum_{min(i, j)}_{max(i, j)} / n - sum_{i} * sum_{j} / (n * n)"
            )
            return f"{correction}D * ({covariance}) + {self._resolution[i] ** 2 if i == j else 0}D"

        entries = (covariance_sql(i, j) for i, j in product(self._axes, repeat=2))
        return moments_df.selectExpr(
            "cohort",
            "cohort_size",
            f"array({', '.join(f'sum_{axis} / n' for axis in self._axes)}) AS centre",
            f"array({', '.join(entries)}) AS scatter",
            "previous",
        )


def _sweep_matrix(matrix: Column, dim: int) -> Column:
    """Return the negated inverse and log determinant of a flattened positive definite matrix."""

    def sweep(state: Column, axis: Column) -> Column:
        values = state["matrix"]
        pivot = values[axis * (dim + 1)]

        def update(value: Column, index: Column) -> Column:
            row = (index / dim).cast("int")
            column = index % dim
            cross_term = values[row * dim + axis] * values[axis * dim + column]
            return (
                F.when((row == axis) & (column == axis), -1 / pivot)
                .when((row == axis) | (column == axis), value / pivot)
                .otherwise(value - cross_term / pivot)
            )

        return build_state(
            F.transform(values, update), state["log_determinant"] + F.log(pivot)
        )

    def build_state(values: Column, log_determinant: Column) -> Column:
        return F.struct(
            values.alias("matrix"), log_determinant.alias("log_determinant")
        )

    return F.aggregate(F.lit(list(range(dim))), build_state(matrix, F.lit(0.0)), sweep)
