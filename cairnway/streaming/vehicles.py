"""Per-vehicle state tables, updated incrementally from the GPS stream.

Each micro-batch runs as a batch job against the persisted state, rather than through a per-vehicle
stateful function, so a hot vehicle key is still distributed across many tasks. Every write carries
the batch tag, which makes replaying a batch after a failure idempotent.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.geo import ROW_POSITION
from cairnway.functions.payloads import decode_gps
from cairnway.functions.telemetry import is_valid_fix
from cairnway.functions.values import holds, max_struct
from cairnway.operators.joins import LookupTable
from cairnway.operators.proximity import Fence
from cairnway.operators.sequences import order_within_keys
from cairnway.schemas import GPS_EVENT_SCHEMA, extend_schema
from cairnway.sources.scratch import ScratchTable
from cairnway.sources.stored import StoredTable
from cairnway.streaming import outputs
from cairnway.streaming.runs import Branch
from cairnway.streaming.state import KeyedState

_EVENT_ORDER = ("timestamp", "message_id")


def _fixes(messages: DataFrame) -> DataFrame:
    return decode_gps(messages, "message_id").where(is_valid_fix())


class LatestPositions:
    """Track each vehicle's latest fix and event count in ``table``. Late fixes only add to the count."""

    def __init__(self, spark: SparkSession, location: str):
        schema = extend_schema(GPS_EVENT_SCHEMA, "message_id long, event_count long")
        self.table = KeyedState(spark, location, schema, ["vehicle"], self._merge)

    def branch(self, messages: DataFrame) -> Branch:
        return Branch(
            "latest_positions", _fixes(messages), outputs.foreach_batch_sink(self.apply)
        )

    def apply(self, fixes: DataFrame, batch_tag: str) -> None:
        with ScratchTable(
            self._merge(fixes.withColumn("event_count", F.lit(1)))
        ) as latest_fixes:
            self.table.upsert(latest_fixes, batch_tag)

    @staticmethod
    def _merge(fixes: DataFrame) -> DataFrame:
        merged = fixes.groupBy("vehicle").agg(
            max_struct(*_EVENT_ORDER, *ROW_POSITION, "speed", "heading").alias(
                "newest"
            ),
            F.sum("event_count").alias("event_count"),
        )
        return merged.select("*", "newest.*").select(
            *GPS_EVENT_SCHEMA.names, "message_id", "event_count"
        )


class GeofenceAlerts:
    """Log geofence crossings in ``transitions`` and track inside/outside state in ``sides``.

    Vehicles start outside the geofence. Fixes at or before a vehicle's latest timestamp from earlier
    batches are ignored, so its alerts alternate between enter and exit and are never retracted.
    """

    def __init__(self, spark: SparkSession, location: str):
        event_ddl = "message_id long, vehicle string, timestamp timestamp"
        alert_ddl = f"{event_ddl}, transition string"
        state_ddl = f"{event_ddl}, inside boolean"
        self.transitions = StoredTable(spark, f"{location}/transitions", alert_ddl)
        self.sides = KeyedState(
            spark, f"{location}/sides", state_ddl, ["vehicle"], self._merge
        )

    def branch(self, messages: DataFrame, fence: Fence) -> Branch:
        fixes = _fixes(messages).select("vehicle", *_EVENT_ORDER, *ROW_POSITION)
        return Branch(
            "fence_alerts",
            fixes,
            outputs.foreach_batch_sink(partial(self.apply, fence)),
        )

    def apply(self, fence: Fence, fixes: DataFrame, batch_tag: str) -> None:
        with ScratchTable(
            fence.flag(fixes, "inside").drop(*ROW_POSITION)
        ) as flagged_fixes:
            current_state = self.sides.near(flagged_fixes)
            new_fixes = _filter_new_fixes(flagged_fixes, current_state)
            # Write the alerts first: they cannot be recomputed once the state has been updated.
            self.transitions.append(_detect_transitions(new_fixes), batch_tag)
            self.sides.upsert(new_fixes, batch_tag, current_state)

    @staticmethod
    def _merge(fixes: DataFrame) -> DataFrame:
        latest = fixes.groupBy("vehicle").agg(
            max_struct(*_EVENT_ORDER, "inside").alias("newest")
        )
        return latest.select("vehicle", "newest.*")


def _filter_new_fixes(fixes: DataFrame, state: DataFrame) -> DataFrame:
    """Drop fixes no newer than their vehicle's stored state, and add that state as ``was_inside``."""
    prior_state = state.selectExpr(
        "vehicle", "timestamp AS known_until", "inside AS was_inside"
    )
    return (
        LookupTable(prior_state, ["vehicle"])
        .join(fixes, "left")
        .where(~holds(F.col("timestamp") <= F.col("known_until")))
        .drop("known_until")
    )


def _detect_transitions(fixes: DataFrame) -> DataFrame:
    previously_inside = F.coalesce("previous.inside", "was_inside", F.lit(False))
    return (
        order_within_keys(fixes, ["vehicle"], _EVENT_ORDER)
        .rows.where(F.col("inside") != previously_inside)
        .withColumn("transition", F.when(F.col("inside"), "enter").otherwise("exit"))
    )
