"""Approximate active vehicle counts, from hourly sketches that roll up to any longer period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.event_time import DAY_S, HOUR_S, period_start, utc_date
from cairnway.functions.telemetry import has_vehicle_and_timestamp
from cairnway.sources.scratch import ScratchTable
from cairnway.sources.stored import StoredTable, compute_content_tag

# A HyperLogLog sketch of 2**14 registers uses at most 16 KB, with a relative error of about 0.8%.
SKETCH_BITS = 14


class ActivitySummaries:
    """A stored table with a distinct-vehicle sketch and a reading count per UTC hour."""

    SCHEMA = "hour_start timestamp, readings long, sketch binary, day date"

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(spark, location, self.SCHEMA, "day")

    def summarise(self, readings: DataFrame, batch_name: str | None = None) -> None:
        """Merge newly received readings into the hourly summaries by event time.

        Loads must not overlap. A load is a no-op if it repeats an earlier ``batch_name`` or, when
        unnamed, the same readings.
        """
        # Hash the vehicle name because sketches ignore empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64("vehicle"), SKETCH_BITS)
        hourly = (
            readings.where(has_vehicle_and_timestamp())
            .groupBy(period_start("timestamp", HOUR_S).alias("hour_start"))
            .agg(F.count("*").alias("readings"), sketch.alias("sketch"))
        )
        self.table.recover()
        with ScratchTable(hourly.withColumn("day", utc_date("hour_start"))) as incoming:
            merged = (
                incoming.unionByName(
                    self.table.read(self.table.partitions_of(incoming))
                )
                .groupBy("day", "hour_start")
                .agg(
                    F.sum("readings").alias("readings"),
                    F.hll_union_agg("sketch").alias("sketch"),
                )
            )
            self.table.replace(merged, batch_name or compute_content_tag(readings))

    def active_vehicles(self) -> DataFrame:
        """Return exact ``readings`` and estimated ``vehicles`` per hour, per day and overall."""
        hourly = self.table.read()
        metrics = (
            F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("vehicles"),
        )

        def label_grain(grain: str, start: Column, aggregated: DataFrame) -> DataFrame:
            return aggregated.select(
                F.lit(grain).alias("grain"),
                start.alias("period_start"),
                "readings",
                "vehicles",
            )

        def aggregate_by(grain: str, period_s: int) -> DataFrame:
            periods = hourly.groupBy(
                period_start("hour_start", period_s).alias("start")
            )
            return label_grain(grain, F.col("start"), periods.agg(*metrics))

        overall = label_grain(
            "all", F.lit(None).cast("timestamp"), hourly.agg(*metrics)
        )
        return (
            aggregate_by("hour", HOUR_S)
            .union(aggregate_by("day", DAY_S))
            .union(overall)
        )
