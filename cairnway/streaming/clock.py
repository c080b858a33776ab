"""Event-time offset that keeps every event ahead of a stream's initial watermark."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    DAY_S,
    MICROS_PER_SECOND,
    WINDOW_S,
    add_seconds,
)

# The calendar repeats after this long, so dates in a stream's progress reports stay readable.
_TEN_THOUSAND_YEARS_S = 3_652_425 * DAY_S


@dataclass(frozen=True)
class EventTimeShift:
    """Shifts event time 10,000 years forward for stateful operators, and back in the results.

    Spark's watermark starts at 1970, so it would immediately drop events from an unset clock.
    The offset is a multiple of ``step_s``, which keeps windows of that step aligned to the epoch.
    """

    lateness_s: int
    step_s: int = WINDOW_S

    @property
    def _lead_s(self) -> int:
        return _TEN_THOUSAND_YEARS_S // self.step_s * self.step_s

    def watching(self, events: DataFrame) -> DataFrame:
        """Shift ``timestamp`` forward and apply a watermark to it.

        Timestamps that could overflow when shifted (after the year 270,000)
        are set to null.
        """
        in_range = (
            F.unix_micros("timestamp") < 2**63 - 2 * self._lead_s * MICROS_PER_SECOND
        )
        shifted_time = F.when(in_range, add_seconds("timestamp", self._lead_s))
        shifted_events = events.withColumn("timestamp", shifted_time)
        return shifted_events.withWatermark("timestamp", f"{self.lateness_s} seconds")

    def restored(self, df: DataFrame, *time_cols: str) -> DataFrame:
        return df.withColumns(
            {name: add_seconds(name, -self._lead_s) for name in time_cols}
        )
