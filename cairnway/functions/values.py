"""General-purpose column expressions for numeric values and structs."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A column, a column name or a numeric literal.
Value = Column | str | float


def to_column(value: Value) -> Column:
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def is_finite(value: Value) -> Column:
    """Return false for infinities and NaN (which Spark sorts above infinity), and null for null."""
    return F.abs(to_column(value)) < math.inf


def clamp(value: Value, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given bounds. ``value`` must not be null."""
    return F.least(F.greatest(to_column(value), F.lit(lower_bound)), F.lit(upper_bound))


def holds(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be safely negated."""
    return F.coalesce(condition, F.lit(False))


def once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Only one is allowed per ``select``.

    With a plain projection, every pushed-down filter and null check would re-evaluate it.
    """
    return F.explode(F.array(expr))


def expand_struct(struct: Column) -> Column:
    """Expand a struct into one column per field, evaluating it once per row like ``once``."""
    return F.inline(F.array(struct))


def min_struct(*columns: Column | str) -> Column:
    """Return the minimum struct of ``columns`` in each group, comparing fields in order."""
    return F.min(F.struct(*columns))


def max_struct(*columns: Column | str) -> Column:
    """Return the maximum struct of ``columns`` in each group, comparing fields in order.

    Unlike a ranking window, this is partially aggregated before the shuffle, so it tolerates skew.
    """
    return F.max(F.struct(*columns))
