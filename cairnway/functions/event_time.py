"""Event-time arithmetic based on the UTC epoch, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cairnway.functions.values import Value, to_column

MICROS_PER_SECOND = 1_000_000
HOUR_S = 3_600
DAY_S = 86_400

# Aggregation window duration and allowed lateness (watermark delay).
WINDOW_S = 30
LATENESS_S = 5


def period_index(timestamp: Value, period_s: Column | int) -> Column:
    """Return the index of the epoch-aligned, end-exclusive period containing ``timestamp``."""
    micros = F.unix_micros(to_column(timestamp))
    period_micros = to_column(period_s).cast("long") * MICROS_PER_SECOND
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def start_of_period(index: Value, period_s: Column | int) -> Column:
    return F.timestamp_seconds(to_column(index).cast("long") * period_s)


def period_start(timestamp: Value, period_s: Column | int) -> Column:
    """Return the start of the epoch-aligned period containing ``timestamp``."""
    return start_of_period(period_index(timestamp, period_s), period_s)


def utc_date(timestamp: Value) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY_S).cast("int"))


def add_seconds(timestamp: Value, seconds: int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(to_column(timestamp)) + seconds * MICROS_PER_SECOND
    )


def seconds_between(start: Value, end: Value) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (
        F.unix_micros(to_column(end)) - F.unix_micros(to_column(start))
    ) / MICROS_PER_SECOND
