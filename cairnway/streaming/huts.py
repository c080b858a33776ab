"""Streaming jobs on the hut topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.payloads import cast_messages_to_string, decode_huts
from cairnway.functions.values import max_struct
from cairnway.operators.joins import LookupTable
from cairnway.plans.huts.catalogue import ENABLED, HUT_KEY
from cairnway.sources.scratch import ScratchTable
from cairnway.sources.stored import StoredTable
from cairnway.streaming import outputs
from cairnway.streaming.outputs import Sink
from cairnway.streaming.runs import Branch
from cairnway.streaming.state import KeyedState

STATUS_MESSAGE_SCHEMA = """
    system string, name string, state string, received_at timestamp, message_id long, status string
"""

_MESSAGE_COLUMNS = ("received_at", "message_id", "status")


def tail(messages: DataFrame, sink: Sink) -> Branch:
    """Stream each message's key and value as strings, without splitting or trimming."""
    return Branch("tail", cast_messages_to_string(messages), sink)


class LiveReport:
    """Maintains hut ``counts`` per state and the underlying table of current ``statuses``.

    A hut's status comes from its latest message, so the counts are unaffected by publisher reruns
    or read order. Each micro-batch updates the counts incrementally for the huts it contains, and
    touches only their status buckets.
    """

    COUNTS = "state string, huts long, enabled_huts long"

    def __init__(self, spark: SparkSession, location: str):
        self.statuses = KeyedState(
            spark,
            f"{location}/statuses",
            STATUS_MESSAGE_SCHEMA,
            HUT_KEY,
            _get_latest_statuses,
        )
        self.counts = StoredTable(spark, f"{location}/counts", self.COUNTS)

    def branch(self, messages: DataFrame) -> Branch:
        return Branch(
            "live_report", decode_huts(messages), outputs.foreach_batch_sink(self.apply)
        )

    def apply(self, huts: DataFrame, tag: str) -> None:
        self.counts.recover()
        with ScratchTable(_get_latest_statuses(huts)) as updates:
            existing = self.statuses.near(updates)
            updated_keys = LookupTable(updates.select(*HUT_KEY), HUT_KEY)
            deltas = _compute_count_deltas(
                updated_keys.join(existing, "left_semi"), updates
            )
            counts = deltas.unionByName(self.counts.read()).groupBy("state")
            totals = (F.sum(name).alias(name) for name in ("huts", "enabled_huts"))
            # Write the counts first: the deltas cannot be recomputed after the status upsert.
            self.counts.replace(counts.agg(*totals), tag)
            self.statuses.upsert(updates, tag, existing)


def _get_latest_statuses(huts: DataFrame) -> DataFrame:
    latest = huts.groupBy(*HUT_KEY).agg(max_struct(*_MESSAGE_COLUMNS).alias("latest"))
    return latest.select(*HUT_KEY, "latest.*")


def _compute_count_deltas(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the per-state change in ``huts`` and ``enabled_huts`` from applying ``updates``."""
    message = F.struct(*_MESSAGE_COLUMNS)
    return (
        existing.withColumn("known", message)
        .unionByName(updates, allowMissingColumns=True)
        .groupBy(*HUT_KEY)
        .agg(
            F.max("known")["status"].alias("before"),
            F.max(message)["status"].alias("after"),
        )
        .groupBy("state")
        .agg(
            F.count_if(F.isnull("before")).alias("huts"),
            F.count_if(F.col("after") == ENABLED).alias("after"),
            F.count_if(F.col("before") == ENABLED).alias("before"),
        )
        .select(
            "state", "huts", (F.col("after") - F.col("before")).alias("enabled_huts")
        )
    )
