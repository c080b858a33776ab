"""Alerts for vehicles near a hut that was not enabled at the time, from the GPS and hut topics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.geo import ROW_POSITION, as_point
from cairnway.functions.payloads import NULL_PLACEHOLDER, decode_gps, decode_huts
from cairnway.functions.telemetry import is_valid_fix
from cairnway.operators.joins import lookup_join
from cairnway.operators.proximity import Fence
from cairnway.operators.sequences import order_within_keys
from cairnway.plans.huts.catalogue import ENABLED, HUT_KEY
from cairnway.plans.huts.geography import located
from cairnway.sources.scratch import ScratchTable, checkpoint
from cairnway.sources.stored import StoredTable
from cairnway.streaming import outputs
from cairnway.streaming.huts import STATUS_MESSAGE_SCHEMA
from cairnway.streaming.runs import Branch
from cairnway.streaming.state import BucketedLog

NEAR_HUT_M = 100.0


class DisabledHutAlerts:
    """Maintains an ``alerts`` table and a log of the hut ``statuses`` received so far.

    Each event is checked against the hut's latest status as of its event time or arrival time,
    whichever is earlier, falling back to the catalogue. The full status history is retained to
    handle late events. A single query reads both topics, so they are consumed to the same point.
    """

    ALERTS = """
        message_id long, hut_id long, vehicle string, timestamp timestamp, status_message_id long
    """

    def __init__(self, spark: SparkSession, location: str):
        self.alerts = StoredTable(spark, f"{location}/alerts", self.ALERTS)
        self.statuses = BucketedLog(
            spark, f"{location}/status_log", STATUS_MESSAGE_SCHEMA, HUT_KEY
        )

    def branch(
        self,
        gps_messages: DataFrame,
        hut_messages: DataFrame,
        huts: DataFrame,
        radius_m: float = NEAR_HUT_M,
    ) -> Branch:
        key_cols = (
            F.coalesce(name, F.lit(NULL_PLACEHOLDER)).alias(name) for name in HUT_KEY
        )
        hut_points = located(huts, "status", *HUT_KEY).select(
            "hut_id", "status", *key_cols, *as_point()
        )
        geofence = Fence(checkpoint(hut_points), radius_m)
        events = decode_gps(gps_messages, "message_id", "received_at").where(
            is_valid_fix()
        )
        combined = events.drop("speed", "heading").unionByName(
            decode_huts(hut_messages), True
        )
        return Branch(
            "disabled_hut_alerts",
            combined,
            outputs.foreach_batch_sink(partial(self.apply, geofence)),
        )

    def apply(self, geofence: Fence, combined: DataFrame, tag: str) -> None:
        with ScratchTable(combined) as batch:
            self.statuses.append(batch.where(F.isnull("vehicle")), tag)
            events = batch.select(
                "message_id", "received_at", "vehicle", "timestamp", *ROW_POSITION
            )
            with ScratchTable(geofence.pairs(events)) as visits:
                visited_keys = visits.select(*HUT_KEY).distinct()
                statuses = lookup_join(
                    self.statuses.near(visits), visited_keys, HUT_KEY, "left_semi"
                )
                self.alerts.append(_find_disabled_hut_visits(visits, statuses), tag)


def _find_disabled_hut_visits(visits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return visits to huts that were not enabled at the time.

    This is an as-of join: union statuses and visits, order them per hut, then forward-fill.
    """
    status_rows = statuses.select(
        *HUT_KEY,
        "message_id",
        F.col("received_at").alias("as_of"),
        F.lit(False).alias("is_visit"),
        F.lit(0).alias("hut_id"),
        F.struct("message_id", "status").alias("news"),
    )
    visit_rows = visits.select(
        *HUT_KEY,
        *("message_id", "hut_id", "vehicle", "timestamp", "status"),
        F.least("timestamp", "received_at").alias("as_of"),
        F.lit(True).alias("is_visit"),
    )
    order_cols = ["as_of", "is_visit", "message_id", "hut_id"]
    return (
        order_within_keys(
            visit_rows.unionByName(status_rows, True), HUT_KEY, order_cols
        )
        .last_known(known=F.col("news"))
        .rows.where(
            F.col("is_visit")
            & ~F.coalesce("known.status", "status").eqNullSafe(ENABLED)
        )
        .withColumn("status_message_id", F.col("known.message_id"))
    )
