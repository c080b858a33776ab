"""Audit and backfill late readings that arrive after their window has closed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    LATENESS_S,
    WINDOW_S,
    period_index,
    period_start,
    add_seconds,
    utc_date,
)
from cairnway.operators.joins import lookup_join
from cairnway.operators.sequences import order_within_keys
from cairnway.plans.speed.windows import compute_window_statistics
from cairnway.sources.scratch import checkpoint, materialize_and_measure
from cairnway.sources.stored import StoredTable, compute_content_tag

LATENESS_THRESHOLDS_S = (0, 5, 30, 300, 3_600, 86_400)


def audit_lateness_thresholds(
    readings: DataFrame, thresholds_s: Sequence[int] = LATENESS_THRESHOLDS_S
) -> DataFrame:
    """Count the readings a stream would drop, and the windows affected, per lateness threshold.

    A window closes when any reading arrives whose timestamp is at least the threshold past the
    window's end, and readings that arrive after that are dropped. Close times are derived from an
    aggregate with one row per second of event time, which avoids sorting readings by arrival time.
    """
    timestamped = readings.where(F.col("timestamp").isNotNull())
    exploded_thresholds = F.explode(F.lit(list(thresholds_s))).alias("allowance_s")
    arrivals_by_second = checkpoint(
        timestamped.groupBy(period_index("timestamp", 1).alias("second")).agg(
            F.min("received_at").alias("first_arrival"),
            F.max("received_at").alias("last_arrival"),
            F.count("*").alias("readings"),
        )
    )
    window = period_index("timestamp", WINDOW_S).alias("window")
    dropped = lookup_join(
        timestamped.select("reading_id", "vehicle", "received_at", window),
        _windows_closed_early(arrivals_by_second.select("*", exploded_thresholds)),
        ["window"],
        where=F.col("received_at") > F.col("closed_at"),
    )
    dropped_counts = (
        dropped.groupBy("allowance_s", "window", "vehicle")
        .count()
        .groupBy("allowance_s")
        .agg(F.sum("count").alias("dropped"), F.count("*").alias("windows_affected"))
    )
    totals = arrivals_by_second.agg(F.sum("readings").alias("readings")).select(
        exploded_thresholds, "readings"
    )
    return totals.join(dropped_counts, "allowance_s", "left").fillna(0)


def _windows_closed_early(arrivals_by_second: DataFrame) -> DataFrame:
    """Return the windows whose ``closed_at`` precedes their last arrival, per threshold."""
    second = F.col("second")
    close_triggers = arrivals_by_second.select(
        "allowance_s",
        (F.floor((second - F.col("allowance_s")) / WINDOW_S) - 1).alias("window"),
        "first_arrival",
    )
    last_arrivals = arrivals_by_second.select(
        "allowance_s", F.floor(second / WINDOW_S).alias("window"), "last_arrival"
    )
    windows = (
        close_triggers.unionByName(last_arrivals, allowMissingColumns=True)
        .groupBy("allowance_s", (-F.col("window")).alias("age"))
        .agg(
            F.min("first_arrival").alias("closed_at"),
            F.max("last_arrival").alias("last_arrival"),
        )
    )
    # A watermark advance that closes a window also closes all earlier windows.
    return (
        order_within_keys(checkpoint(windows), ["allowance_s"], ["age"])
        .running_minima(closed_at=F.col("closed_at"))
        .rows.where(F.col("closed_at") < F.col("last_arrival"))
        .select("allowance_s", (-F.col("age")).alias("window"), "closed_at")
    )


def find_windows_with_dropped_events(
    events: DataFrame, stream_output: DataFrame, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Return the closed windows whose streaming event count is lower than the batch count.

    ``stream_output`` is what the stream emitted, and ``events`` is its complete input.
    """
    windows = compute_window_statistics(
        events, F.max(F.unix_micros("timestamp")).alias("latest")
    )
    windows, max_event_time_us = materialize_and_measure(windows, F.max("latest"))
    closed_windows = windows.where(
        F.unix_micros(add_seconds("window_end", lateness_s)) <= max_event_time_us
    )
    stream_counts = stream_output.selectExpr(
        "window_start", "vehicle", "event_count AS counted"
    )
    stream_total = F.zeroifnull(F.sum("counted"))
    return (
        closed_windows.unionByName(stream_counts, allowMissingColumns=True)
        .groupBy("window_start", "vehicle")
        .agg(
            stream_total.alias("counted"),
            (F.sum("event_count") - stream_total).alias("lost"),
        )
        .where(F.col("lost") > 0)
    )


class WindowStore:
    """Persisted window statistics that can be updated incrementally with late readings.

    Each window stores separate ``on_time`` and ``late`` totals, and each load adds to them. Loads
    must not overlap. They are idempotent: a load with the same ``load_id`` as an earlier one, or
    with no id and the same readings, is a no-op.
    """

    _TOTALS = "struct<events: long, speeds: long, speed_sum: double>"
    _FIELDS = ("events", "speeds", "speed_sum")
    _KEY = ["day", "window_start", "vehicle"]
    SCHEMA = f"window_start timestamp, vehicle string, on_time {_TOTALS}, late {_TOTALS}, day date"

    def __init__(
        self, spark: SparkSession, location: str, lateness_s: int = LATENESS_S
    ):
        self.table = StoredTable(spark, location, self.SCHEMA, "day")
        deadline = add_seconds(
            period_start("timestamp", WINDOW_S), WINDOW_S + lateness_s
        )
        self._is_late = F.col("received_at") >= deadline

    def store_on_time(self, readings: DataFrame, load_id: str | None = None) -> None:
        """Upsert window totals with the on-time readings from a new batch."""
        self._add(readings.where(~self._is_late), "on_time", load_id)

    def repair(self, readings: DataFrame, load_id: str | None = None) -> None:
        """Upsert window totals with the late readings from a new batch."""
        self._add(readings.where(self._is_late), "late", load_id)

    def statistics(self) -> DataFrame:
        """Return the current ``event_count`` and ``avg_speed`` for each window."""
        count, mean = _count_and_mean("on_time", "late")
        return self.table.read().select(
            "window_start",
            "vehicle",
            count.alias("event_count"),
            mean.alias("avg_speed"),
        )

    def corrections(self) -> DataFrame:
        """Return old and new statistics for windows updated or inserted by late readings."""
        old_count, old_mean = _count_and_mean("on_time")
        new_count, new_mean = _count_and_mean("on_time", "late")
        repaired = self.table.read().where(F.col("late").isNotNull())
        return repaired.select(
            "window_start",
            "vehicle",
            old_count.alias("old_count"),
            old_mean.alias("old_avg_speed"),
            new_count.alias("new_count"),
            new_mean.alias("new_avg_speed"),
        )

    def _add(
        self, readings: DataFrame, totals_column: str, load_id: str | None
    ) -> None:
        def merge_totals(column: str) -> Column:
            sums = [F.sum(f"{column}.{field}").alias(field) for field in self._FIELDS]
            return F.when(F.count(column) > 0, F.struct(*sums)).alias(column)

        window_columns = {
            "day": utc_date("timestamp"),
            "window_start": period_start("timestamp", WINDOW_S),
        }
        windowed = readings.withColumns(window_columns)
        row_totals = F.struct(
            F.lit(1), F.isnotnull("speed").cast("int"), F.coalesce("speed", F.lit(0.0))
        )
        self.table.recover()
        windows = (
            self.table.read(
                self.table.partitions_of(windowed) if self.table.exists() else ()
            )
            .unionByName(
                windowed.select(
                    *self._KEY, row_totals.cast(self._TOTALS).alias(totals_column)
                ),
                True,
            )
            .groupBy(*self._KEY)
            .agg(merge_totals("on_time"), merge_totals("late"))
        )
        self.table.replace(
            windows, f"{load_id or compute_content_tag(readings)}.{totals_column}"
        )


def _count_and_mean(*totals_columns: str) -> tuple[Column, Column]:
    def sum_field(field: str) -> Column:
        return sum(
            F.coalesce(f"{column}.{field}", F.lit(0)) for column in totals_columns
        )

    return sum_field("events"), F.try_divide(
        sum_field("speed_sum"), sum_field("speeds")
    )
