"""Deduplicate readings by vehicle and timestamp. Devices resend them, sometimes with corrections.

The most recently received version is kept, with ties broken by the highest id.
Readings without a vehicle or a timestamp are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.event_time import utc_date
from cairnway.functions.telemetry import has_vehicle_and_timestamp
from cairnway.functions.values import min_struct, max_struct
from cairnway.operators.joins import LookupTable, size_in_bytes
from cairnway.schemas import GPS_EVENT_SCHEMA, READING_SCHEMA, extend_schema
from cairnway.sources.scratch import checkpoint_and_measure
from cairnway.sources.stored import StoredTable

# The timestamp comes first because it is more selective, which makes sorting by the key cheaper.
_KEY = ("timestamp", "vehicle")
_MEASUREMENT_COLUMNS = ("latitude", "longitude", "speed", "heading")
_VERSION_COLUMNS = ("received_at", "reading_id", *_MEASUREMENT_COLUMNS)


def deduplicate(readings: DataFrame) -> DataFrame:
    """Return the latest reading per key, with a ``copies`` count and a ``conflicting`` flag."""
    return (
        readings.where(has_vehicle_and_timestamp())
        .groupBy(*_KEY)
        .agg(
            max_struct(*_VERSION_COLUMNS).alias("winner"),
            F.count("*").alias("copies"),
            (
                min_struct(*_MEASUREMENT_COLUMNS) != max_struct(*_MEASUREMENT_COLUMNS)
            ).alias("conflicting"),
        )
        .select("*", "winner.*")
        .select("reading_id", *GPS_EVENT_SCHEMA.names, "copies", "conflicting")
    )


class Archive:
    """A stored table of deduplicated readings, partitioned by UTC event date."""

    SCHEMA = "event_date date, first_load date, last_load date"

    def __init__(self, spark: SparkSession, location: str):
        self.table = StoredTable(
            spark, location, extend_schema(READING_SCHEMA, self.SCHEMA), "event_date"
        )

    def load(self, readings: DataFrame) -> None:
        """Upsert newly received readings, reading and rewriting only the affected partitions.

        Loads are idempotent and can be retried after an interruption.
        """
        self.table.recover()
        received_on = utc_date("received_at")
        incoming = readings.where(has_vehicle_and_timestamp()).select(
            *READING_SCHEMA.names,
            utc_date("timestamp").alias("event_date"),
            received_on.alias("first_load"),
            received_on.alias("last_load"),
        )
        updated = (
            self._with_stored(incoming)
            if self.table.exists()
            else _merge_versions(incoming)
        )
        self.table.replace(updated)

    def _with_stored(self, incoming: DataFrame) -> DataFrame:
        """Merge incoming rows with the stored rows of the affected date partitions."""
        date = utc_date("timestamp").cast("string")
        keys = (
            incoming.where(date.isin(*self.table.partitions())).select(*_KEY).distinct()
        )
        metrics = F.struct(size_in_bytes(keys), F.collect_set(date))
        keys, (size, dates) = checkpoint_and_measure(keys, metrics)
        upsert_keys = LookupTable(keys, _KEY, size)
        stored = self.table.read(dates)
        if not upsert_keys.is_broadcast:
            return _merge_versions(incoming.unionByName(stored))
        # When the late keys fit in a broadcast, unaffected stored rows can skip the sort by key.
        merged = _merge_versions(
            incoming.unionByName(upsert_keys.join(stored, "left_semi"))
        )
        return merged.unionByName(upsert_keys.join(stored, "left_anti"))

    def read(self) -> DataFrame:
        """Return the archived readings, with the first and last dates each was received."""
        return self.table.read().drop("received_at")


def _merge_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy(*_KEY)
        .agg(
            max_struct(*_VERSION_COLUMNS).alias("winner"),
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        .select(*_KEY, "winner.*", "first_load", "last_load")
        .withColumn("event_date", utc_date("timestamp"))
    )
