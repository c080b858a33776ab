"""Append-mode streaming jobs on the GPS topic.

Windows and sessions close by event time, once the maximum timestamp across all vehicles passes
their end by the allowed lateness. Each is then emitted once, its state is evicted, and late events
for it are dropped. The final windows and sessions of a bounded input never close.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairnway.functions.event_time import HOUR_S, LATENESS_S, WINDOW_S, utc_date
from cairnway.functions.geo import ROW_POSITION, has_valid_coordinates
from cairnway.functions.payloads import decode_gps, is_unreadable
from cairnway.functions.telemetry import has_vehicle_and_timestamp
from cairnway.functions.values import holds, is_finite
from cairnway.operators import kernels
from cairnway.operators.proximity import VariableRadiusIndex, Fence
from cairnway.plans.gps.events import as_messages
from cairnway.plans.speed.windows import compute_window_statistics
from cairnway.plans.tracks.episodes import MAX_TRIP_GAP_S
from cairnway.schemas import GPS_EVENT_SCHEMA
from cairnway.sources.topics import Topic
from cairnway.streaming import outputs
from cairnway.streaming.clock import EventTimeShift
from cairnway.streaming.outputs import Sink
from cairnway.streaming.runs import Branch

VALID = "ok"

SLIDING_WINDOW_S = 120

# Duplicates arriving more than this long after the event time are no longer detected.
DEDUP_RETENTION_S = 48 * HOUR_S


def publisher(readings: DataFrame, topic: Topic) -> Branch:
    """Normalise a stream of readings and publish them to the topic."""
    return Branch("publisher", as_messages(readings), topic.writer)


def build_subscriber_branches(
    messages: DataFrame,
    geofence: Fence,
    sink_factory: Callable[[str], Sink],
    window_s: int = WINDOW_S,
    lateness_s: int = LATENESS_S,
) -> list[Branch]:
    """Build the three main branches: ``raw`` events, ``nearby`` events and speed ``windows``."""
    streams = {
        "raw": decode_gps(messages),
        "nearby": filter_inside_geofence(messages, geofence),
        "windows": speed_windows(messages, window_s, lateness_s),
    }
    return [Branch(name, df, sink_factory(name)) for name, df in streams.items()]


def filter_inside_geofence(messages: DataFrame, geofence: Fence) -> DataFrame:
    """Return all events inside the geofence. This is stateless, so late events are included."""
    return geofence.inside(decode_gps(messages, "message_id")).drop("message_id")


def speed_windows(
    messages: DataFrame, window_s: int = WINDOW_S, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Compute each vehicle's event count and mean speed per closed tumbling window."""
    return _aggregate_watermarked_windows(
        decode_gps(messages), lateness_s, length_s=window_s
    )


def sliding_speed(
    messages: DataFrame,
    length_s: int = SLIDING_WINDOW_S,
    slide_s: int = WINDOW_S,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Compute the ``speed_windows`` statistics and maximum speed over sliding windows."""
    events = decode_gps(messages)
    max_speed = F.max("speed").alias("max_speed")
    return _aggregate_watermarked_windows(
        events, lateness_s, max_speed, length_s=length_s, slide_s=slide_s
    )


def fenced_windows(
    messages: DataFrame, geofence: Fence, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Compute the ``speed_windows`` statistics and count events in the geofence as ``near_count``.

    This consumes the publisher's output, so it parses NaN speeds as the publisher serialises them.
    """
    events = geofence.flag(
        decode_gps(messages, "message_id", non_finite=True), "inside"
    )
    near_count = F.count_if("inside").alias("near_count")
    return _aggregate_watermarked_windows(events, lateness_s, near_count)


def site_windows(
    messages: DataFrame, site_index: VariableRadiusIndex, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Compute the event count and mean speed per site and closed window.

    Events outside all sites still advance the watermark.
    """
    located_events = decode_gps(messages, "message_id").where(has_valid_coordinates())
    shift = EventTimeShift(lateness_s)
    events = shift.watching(
        located_events.select("message_id", *ROW_POSITION, "speed", "timestamp")
    )
    windows = compute_window_statistics(
        site_index.covering_groups(events), by="site_id"
    )
    windows = windows.select("site_id", "window_start", "event_count", "avg_speed")
    return shift.restored(windows, "window_start")


def deduplicate_events(
    messages: DataFrame, retention_s: int = DEDUP_RETENTION_S
) -> DataFrame:
    """Deduplicate events within ``retention_s`` of event time. Older events are dropped."""
    # State keys are compared by their bytes, so normalise -0.0 to 0.0 first.
    normalised_cols = {
        name: F.col(name) + 0.0 for name in (*ROW_POSITION, "speed", "heading")
    }
    events = (
        decode_gps(messages)
        .where(has_vehicle_and_timestamp())
        .withColumns(normalised_cols)
    )
    # Spark deduplicates streams only after the shuffle, where a burst of duplicates would skew
    # one task, so deduplicate map-side first.
    events = events.mapInArrow(kernels.drop_copies, GPS_EVENT_SCHEMA)
    shift = EventTimeShift(retention_s)
    return shift.restored(
        shift.watching(events).dropDuplicates(GPS_EVENT_SCHEMA.names), "timestamp"
    )


def sessions(
    messages: DataFrame,
    sink: Sink,
    gap_s: int = MAX_TRIP_GAP_S,
    lateness_s: int = LATENESS_S,
) -> Branch:
    """Sessionise events per vehicle, emitting a session once inactivity exceeds ``gap_s``."""
    shift = EventTimeShift(lateness_s)
    session_stats = (
        shift.watching(decode_gps(messages).where(has_vehicle_and_timestamp()))
        .groupBy("vehicle", F.session_window("timestamp", f"{gap_s} seconds"))
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("*").alias("event_count"),
            F.avg("speed").alias("avg_speed"),
        )
        .drop("session_window")
    )
    # Without this, all of a vehicle's events are shuffled to one task before they are merged.
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return Branch(
        "sessions",
        shift.restored(session_stats, "first_seen", "last_seen"),
        sink,
        local_merge_conf,
    )


def verdict() -> Column:
    """Return the first validation failure for a decoded event, or ``ok``."""
    return (
        F.when(is_unreadable(), "unreadable")
        .when(~holds(F.col("vehicle") != ""), "no_vehicle")
        .when(F.col("timestamp").isNull(), "no_timestamp")
        .when(~holds(has_valid_coordinates()), "bad_position")
        .when(~holds(is_finite("speed") & is_finite("heading")), "bad_motion")
        .otherwise(VALID)
    )


def build_ingest_branches(messages: DataFrame, location: str) -> list[Branch]:
    """Build branches that route each message to one of two tables under ``location``.

    ``valid`` holds events that pass validation, partitioned by UTC date. ``quarantine`` holds
    rejected messages with their failure reason and original bytes.
    """
    validated = decode_gps(messages, "message_id", "key", "value").withColumn(
        "verdict", verdict()
    )
    is_valid = F.col("verdict") == VALID
    valid = validated.where(is_valid).select(
        "message_id", *GPS_EVENT_SCHEMA.names, utc_date("timestamp").alias("event_date")
    )
    rejected = validated.where(~is_valid).select(
        "message_id", "verdict", "key", "value"
    )
    return [
        Branch("valid", valid, outputs.parquet(f"{location}/valid", "event_date")),
        Branch("quarantine", rejected, outputs.parquet(f"{location}/quarantine")),
    ]


def _aggregate_watermarked_windows(
    events: DataFrame,
    lateness_s: int,
    *extra_aggs: Column,
    length_s: int = WINDOW_S,
    slide_s: int | None = None,
) -> DataFrame:
    shift = EventTimeShift(lateness_s, slide_s or length_s)
    windows = compute_window_statistics(
        shift.watching(events), *extra_aggs, length_s=length_s, slide_s=slide_s
    )
    return shift.restored(windows, "window_start", "window_end")
