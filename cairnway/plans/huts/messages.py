"""Publish huts to a topic and read back the topic's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.payloads import (
    SEPARATOR,
    decode_huts,
    hut_payload,
    to_keyless_messages,
)
from cairnway.operators.sequences import order_within_keys
from cairnway.plans.huts import deliveries
from cairnway.plans.huts.catalogue import HUT_KEY, filter_by_states, deduplicate_by_id
from cairnway.schemas import ENVELOPE_SCHEMA
from cairnway.sources.scratch import materialize
from cairnway.sources.topics import HUT_TOPIC, Topic

# The state whose huts are published by default.
PUBLISHED_STATE = "New Mexico"


def build_envelopes(
    huts: DataFrame, *extra_columns: str, topic: str = HUT_TOPIC
) -> DataFrame:
    """Return ``extra_columns`` and each hut's message, with no key or headers and partition 0."""
    values = {"value": hut_payload(), "topic": F.lit(topic), "partition": F.lit(0)}
    fields = (
        values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name)
        for f in ENVELOPE_SCHEMA
    )
    return huts.select(*extra_columns, *fields)


def publish_state(huts: DataFrame, topic: Topic, state: str = PUBLISHED_STATE) -> None:
    """Publish one message per hut in a state, enabled or not. Rerunning publishes duplicates."""
    topic.publish(build_envelopes(filter_by_states(huts, state), topic=topic.name))


def publish_changes(stored: DataFrame, records: DataFrame, topic: Topic) -> DataFrame:
    """Publish and return only the delivered huts that are new or changed status."""
    changes = materialize(deliveries.detect_changes(stored, records))
    topic.publish(to_keyless_messages(changes, F.col("value")))
    return changes


def reconcile(
    huts: DataFrame, messages: DataFrame, state: str = PUBLISHED_STATE
) -> DataFrame:
    """Compare the expected messages for a state's huts with the messages in the topic.

    A value is ``unpublished`` if only the catalogue has it, ``stale`` if only the topic has it,
    ``repeated`` if the topic has it more often, and otherwise ``published``.
    """
    expected = deduplicate_by_id(
        filter_by_states(huts, state), hut_payload().alias("value")
    )
    received = messages.select(
        F.col("value").cast("string"), "message_id", "received_at"
    )
    received = received.where(F.col("value").endswith(SEPARATOR + state))
    catalogue_count = F.count("hut_id")
    topic_count = F.count("message_id")
    verdict = (
        F.when(topic_count == 0, "unpublished")
        .when(catalogue_count == 0, "stale")
        .when(topic_count > catalogue_count, "repeated")
        .otherwise("published")
    )
    return (
        expected.unionByName(received, allowMissingColumns=True)
        .groupBy("value")
        .agg(
            catalogue_count.alias("catalog_count"),
            topic_count.alias("topic_count"),
            verdict.alias("verdict"),
            F.max("received_at").alias("last_received"),
        )
    )


def build_status_history(messages: DataFrame) -> DataFrame:
    """Build each hut's SCD Type 2 status history, with versions numbered in arrival order."""
    runs = order_within_keys(
        decode_huts(messages), HUT_KEY, ["received_at", "message_id"]
    ).runs(
        "version",
        continues=F.col("status") == F.col("previous.status"),
        status=(F.min, "status"),
        began=(F.min, "received_at"),
        messages=(F.sum, 1),
    )
    # Each run is also grouped with the previous version to supply its valid_to. This avoids a
    # window, so a hut whose status flaps constantly is spread across all tasks.
    is_own_version = F.col("back") == 0
    return (
        runs.withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy(
            *HUT_KEY, (F.col("version") - F.col("back")).cast("int").alias("version")
        )
        .agg(
            F.max(F.when(is_own_version, F.col("status"))).alias("status"),
            F.max(F.when(is_own_version, F.col("began"))).alias("valid_from"),
            F.max(F.when(~is_own_version, F.col("began"))).alias("valid_to"),
            F.max(F.when(is_own_version, F.col("messages"))).alias("messages"),
        )
        .where(F.col("version") > 0)
    )
