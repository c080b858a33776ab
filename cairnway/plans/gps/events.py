"""Convert GPS readings to published events and monitor feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import (
    HOUR_S,
    LATENESS_S,
    period_start,
    seconds_between,
)
from cairnway.functions.payloads import (
    GPS_JSON_FIELDS,
    cast_messages_to_string,
    decode_gps,
    gps_payload,
    is_unreadable,
    to_keyless_messages,
)
from cairnway.functions.telemetry import round_to_published_precision
from cairnway.functions.values import expand_struct


def normalise(readings: DataFrame) -> DataFrame:
    """Wrap headings and round measurements to their published precision."""
    return readings.withColumns(round_to_published_precision())


def as_messages(readings: DataFrame) -> DataFrame:
    """Serialise each reading as a normalised JSON message. Supports batch and streaming input."""
    return to_keyless_messages(normalise(readings), gps_payload())


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Return messages as strings alongside their parsed fields. The timestamp is left unparsed."""
    fields = expand_struct(F.from_json("value", GPS_JSON_FIELDS))
    return (
        cast_messages_to_string(messages)
        .select("*", fields)
        .withColumnRenamed("timestamp", "timestamp_text")
    )


def feed_health(messages: DataFrame, allowed_delay_s: float = LATENESS_S) -> DataFrame:
    """Summarise volume, parse failures, vehicles and delay per topic partition and arrival hour.

    Delay is arrival time minus event time, so a fast device clock can make it negative.
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)).alias("size")
    delay = seconds_between("timestamp", "received_at")
    return (
        decode_gps(messages, "topic_partition", "received_at", size)
        .groupBy(
            "topic_partition", period_start("received_at", HOUR_S).alias("hour_start")
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum("size").alias("value_bytes"),
            F.count_if(is_unreadable()).alias("unreadable"),
            F.count_distinct("vehicle").alias("vehicles"),
            F.count_if(delay > allowed_delay_s).alias("delayed"),
            F.max(delay).alias("max_delay_s"),
        )
    )
