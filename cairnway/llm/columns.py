"""Text and array column expressions shared by the operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\v\f\r"

# Words are delimited by ASCII whitespace. Terms contain only letters and digits.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def null_to_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def terms(text: Column) -> Column:
    """Extract the lowercased terms from ``text``."""
    return matches(F.lower(text), TERM_PATTERN)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an integer array's prefix sums. Stride doubling takes O(n log n), not O(n^2)."""

    def scan_step(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - stride), x)
        )

    def inclusive_scan(values: Column) -> Column:
        steps = index_range(F.ceil(F.log2(F.size(values) + 1)).cast("int"))
        return F.aggregate(
            F.transform(steps, lambda s: F.pow(2, s).cast("int")), values, scan_step
        )

    return once(numbers, inclusive_scan)
