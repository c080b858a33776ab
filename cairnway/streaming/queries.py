"""Queries that replay streaming jobs over a directory of tables and return the stored output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairnway.functions.payloads import decode_gps
from cairnway.operators.proximity import Fence
from cairnway.plans.huts.messages import publish_state
from cairnway.plans.places.base import build_base_geofence
from cairnway.plans.places.sites import build_site_circles
from cairnway.plans.speed.lateness import find_windows_with_dropped_events
from cairnway.sources.tables import (
    read_delivered_huts,
    read_table_repartitioned,
    read_table,
)
from cairnway.streaming import gps, huts, vehicles
from cairnway.streaming.hut_alerts import DisabledHutAlerts
from cairnway.streaming.replay import Replay


def _load_base_geofence(spark: SparkSession, data_dir: str) -> Fence:
    return build_base_geofence(read_table(spark, data_dir, "base_points"))


def hut_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a subscriber on an empty hut topic, then deliver all retained messages to it."""
    replay = Replay(spark, data_dir, "hut_topic")
    tail = huts.tail(replay.subscribe(), replay.output("tail"))
    with replace(replay.run, until_caught_up=False).start([tail]) as query_group:
        replay.topic.restore(replay.retained)
        query_group.catch_up()
    return replay.result(tail)


def hut_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages a new subscriber gets from two publisher runs, one while it is stopped."""
    replay = Replay(spark, data_dir, "hut_topic")
    replay.topic.restore(replay.retained)
    delivered_huts = read_delivered_huts(spark, data_dir)
    tail = huts.tail(replay.subscribe(), replay.output("tail"))
    with replace(replay.run, until_caught_up=False).start([tail]) as query_group:
        publish_state(delivered_huts, replay.topic)
        query_group.catch_up()
    publish_state(delivered_huts, replay.topic)
    replay.play(huts.tail(replay.subscribe(), replay.output("tail")))
    return (
        replay.result(tail).groupBy("value").agg(F.count("*").alias("times_received"))
    )


def stream_hut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hut counts per state from the hut topic, over three deliveries with restarts."""
    replay = Replay(spark, data_dir, "hut_topic")
    report = huts.LiveReport(spark, replay.folder)
    replay.play(report.branch(replay.subscribe()), deliveries=replay.in_parts(3))
    return report.counts.read()


def gps_subscribe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three GPS subscriber branches and union their rows, labelled by ``branch``."""
    replay = Replay(spark, data_dir, "gps_topic")
    branches = gps.build_subscriber_branches(
        replay.all_at_once(), _load_base_geofence(spark, data_dir), replay.output
    )
    replay.play(*branches)
    raw, nearby, windows = (
        replay.result(branch).select(F.lit(branch.name).alias("branch"), "*")
        for branch in branches
    )
    windows = windows.withColumnRenamed("window_start", "timestamp").drop("window_end")
    return raw.union(nearby).unionByName(windows, allowMissingColumns=True)


def gps_feed_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded readings through publisher, topic and subscriber into speed windows."""
    replay = Replay(spark, data_dir, "gps_readings")
    windows = gps.fenced_windows(
        replay.subscribe(), _load_base_geofence(spark, data_dir)
    )
    replay.play(gps.publisher(replay.all_at_once(), replay.topic))
    return replay.record("fenced_windows", windows)


def stream_gps_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the GPS topic into a table, with a stop and restart halfway."""
    replay = Replay(spark, data_dir, "gps_topic")
    return replay.record("decoded", decode_gps(replay.subscribe()), replay.in_parts(2))


def stream_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events that fall inside the base geofence, with a stop and restart halfway."""
    replay = Replay(spark, data_dir, "gps_topic")
    matched_events = gps.filter_inside_geofence(
        replay.subscribe(), _load_base_geofence(spark, data_dir)
    )
    return replay.record("fence_hits", matched_events, replay.in_parts(2))


def stream_speed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-second speed statistics in daily runs, dropping late events for closed windows."""
    replay = Replay(spark, data_dir, "gps_topic")
    windows = gps.speed_windows(replay.subscribe())
    return replay.record("speed_windows", windows, replay.day_by_day())


def stream_late_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find speed windows with dropped late events by comparing the daily runs with a backfill."""
    events = decode_gps(read_table_repartitioned(spark, data_dir, "gps_topic"))
    return find_windows_with_dropped_events(
        events, stream_speed_windows(spark, data_dir)
    )


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's speed statistics over two-minute windows sliding every 30 seconds."""
    replay = Replay(spark, data_dir, "gps_topic")
    return replay.record("sliding_speed", gps.sliding_speed(replay.all_at_once()))


def stream_site_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count and mean speed per geofenced site in 30-second windows."""
    replay = Replay(spark, data_dir, "gps_topic")
    site_index = build_site_circles(read_table(spark, data_dir, "site_points"))
    return replay.record(
        "site_windows", gps.site_windows(replay.all_at_once(), site_index)
    )


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each vehicle's events into sessions with a five-minute inactivity gap."""
    replay = Replay(spark, data_dir, "gps_topic")
    sessions = gps.sessions(replay.all_at_once(), replay.output("sessions"))
    replay.play(sessions)
    return replay.result(sessions)


def stream_gps_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events redelivered within 48 hours, in daily runs."""
    replay = Replay(spark, data_dir, "gps_topic")
    return replay.record(
        "distinct", gps.deduplicate_events(replay.subscribe()), replay.day_by_day()
    )


def gps_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the GPS topic with a restart halfway, and return each message's validation result."""
    replay = Replay(spark, data_dir, "gps_topic")
    branches = gps.build_ingest_branches(replay.subscribe(), replay.folder)
    replay.play(*branches, deliveries=replay.in_parts(2))
    valid, quarantine = map(replay.result, branches)
    accepted = valid.withColumn("verdict", F.lit(gps.VALID))
    return accepted.unionByName(quarantine, allowMissingColumns=True).select(
        "message_id", "verdict", "event_date"
    )


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each vehicle's latest position, over three deliveries with restarts."""
    replay = Replay(spark, data_dir, "gps_topic")
    positions = vehicles.LatestPositions(spark, f"{replay.folder}/positions")
    replay.play(positions.branch(replay.subscribe()), deliveries=replay.in_parts(3))
    return positions.table.read()


def stream_fence_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every time a vehicle enters or exits the base geofence, in daily runs."""
    replay = Replay(spark, data_dir, "gps_topic")
    alerts = vehicles.GeofenceAlerts(spark, replay.folder)
    branch = alerts.branch(replay.subscribe(), _load_base_geofence(spark, data_dir))
    replay.play(branch, deliveries=replay.day_by_day())
    return alerts.transitions.read()


def stream_disabled_hut_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both topics daily, and log vehicles near a hut that was not enabled at the time."""
    gps_replay, hut_replay = (
        Replay(spark, data_dir, topic) for topic in ("gps_topic", "hut_topic")
    )
    job = DisabledHutAlerts(spark, gps_replay.folder)
    catalogue = read_table(spark, data_dir, "huts")
    branch = job.branch(gps_replay.subscribe(), hut_replay.subscribe(), catalogue)
    gps_replay.play_daily_with(hut_replay, branch)
    return job.alerts.read()
