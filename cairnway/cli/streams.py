"""Streaming commands. Each runs until it is stopped, and resumes from its checkpoint."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cairnway import schemas
from cairnway.cli import options
from cairnway.cli.options import (
    geofence_from_args,
    chosen_output,
    run_from_args,
    location,
    option,
    stream_output,
    subscribe,
)
from cairnway.functions.event_time import WINDOW_S
from cairnway.plans.places.sites import build_site_circles
from cairnway.plans.tracks.episodes import MAX_TRIP_GAP_S
from cairnway.sources.tables import read_parquet, stream_parquet
from cairnway.sources.topics import GPS_TOPIC, HUT_TOPIC
from cairnway.streaming import gps, hut_alerts, huts, vehicles
from cairnway.streaming.runs import Branch

commands = options.CommandRegistry()

_hut_topic_options = options.subscription_options(HUT_TOPIC)
_gps_topic_options = options.subscription_options(GPS_TOPIC)
_output_tables_option = location("--output", "where the job keeps its tables")


def _run_append_stream(args: Namespace, branch_name: str, df: DataFrame) -> None:
    run_from_args(args).execute(
        [Branch(branch_name, df, chosen_output(args, branch_name))]
    )


@commands.add(_hut_topic_options, stream_output)
def hut_subscribe(spark: SparkSession, args: Namespace) -> None:
    """Subscribe to the hut topic and emit each message's key and value as strings."""
    run_from_args(args).execute(
        [huts.tail(subscribe(spark, args), chosen_output(args, "tail"))]
    )


@commands.add(_hut_topic_options, _output_tables_option)
def hut_live_report(spark: SparkSession, args: Namespace) -> None:
    """Maintain per-state hut counts from the hut topic."""
    report = huts.LiveReport(spark, args.output)
    run_from_args(args).execute([report.branch(subscribe(spark, args))])


@commands.add(options.readings, options.topic(GPS_TOPIC), options.stream)
def gps_relay(spark: SparkSession, args: Namespace) -> None:
    """Publish readings to the GPS topic as new files arrive in a folder."""
    readings_df = stream_parquet(spark, args.readings, schemas.READING_SCHEMA)
    run_from_args(args).execute([gps.publisher(readings_df, args.topic)])


@commands.add(
    _gps_topic_options,
    options.fence,
    option("--window", "seconds in a window", WINDOW_S),
    options.lateness,
    stream_output,
)
def gps_subscribe(spark: SparkSession, args: Namespace) -> None:
    """Emit raw GPS events, events near the base and speed statistics as concurrent streams."""
    branches = gps.build_subscriber_branches(
        subscribe(spark, args),
        geofence_from_args(spark, args),
        partial(chosen_output, args),
        args.window,
        args.lateness,
    )
    run_from_args(args).execute(branches)


@commands.add(_gps_topic_options, _output_tables_option)
def gps_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest valid GPS events into a date-partitioned table and quarantine invalid messages."""
    run_from_args(args).execute(
        gps.build_ingest_branches(subscribe(spark, args), args.output)
    )


@commands.add(
    _gps_topic_options,
    option(
        "--memory",
        "seconds of event time for which events are remembered",
        gps.DEDUP_RETENTION_S,
    ),
    stream_output,
)
def gps_distinct(spark: SparkSession, args: Namespace) -> None:
    """Emit deduplicated events from the GPS topic."""
    _run_append_stream(
        args, "distinct", gps.deduplicate_events(subscribe(spark, args), args.memory)
    )


@commands.add(
    _gps_topic_options,
    option("--window", "seconds in a window", gps.SLIDING_WINDOW_S),
    option("--slide", "seconds from one window's start to the next", WINDOW_S),
    options.lateness,
    stream_output,
)
def gps_sliding_speed(spark: SparkSession, args: Namespace) -> None:
    """Emit each vehicle's speed statistics over sliding windows."""
    speed_stats_df = gps.sliding_speed(
        subscribe(spark, args), args.window, args.slide, args.lateness
    )
    _run_append_stream(args, "sliding_speed", speed_stats_df)


@commands.add(
    _gps_topic_options,
    location("--site-points", "a Parquet table of the sites' fence points"),
    options.lateness,
    stream_output,
)
def gps_site_windows(spark: SparkSession, args: Namespace) -> None:
    """Emit activity per geofenced site in 30-second windows."""
    sites = build_site_circles(
        read_parquet(spark, args.site_points, schemas.SITE_POINT_SCHEMA)
    )
    _run_append_stream(
        args,
        "site_windows",
        gps.site_windows(subscribe(spark, args), sites, args.lateness),
    )


@commands.add(
    _gps_topic_options,
    option("--pause", "seconds of silence that end a session", MAX_TRIP_GAP_S),
    options.lateness,
    stream_output,
)
def gps_sessions(spark: SparkSession, args: Namespace) -> None:
    """Emit each vehicle session once an inactivity gap closes it."""
    sink = chosen_output(args, "sessions")
    sessions_branch = gps.sessions(
        subscribe(spark, args), sink, args.pause, args.lateness
    )
    run_from_args(args).execute([sessions_branch])


@commands.add(_gps_topic_options, _output_tables_option)
def gps_positions(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each vehicle's latest position."""
    positions = vehicles.LatestPositions(spark, args.output)
    run_from_args(args).execute([positions.branch(subscribe(spark, args))])


@commands.add(_gps_topic_options, options.fence, _output_tables_option)
def gps_fence_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record an alert whenever a vehicle enters or exits the base geofence."""
    alerts = vehicles.GeofenceAlerts(spark, args.output)
    run_from_args(args).execute(
        [alerts.branch(subscribe(spark, args), geofence_from_args(spark, args))]
    )


@commands.add(
    _gps_topic_options,
    option("--hut-topic", "the topic of hut statuses", HUT_TOPIC),
    location("--huts", "a Parquet table of stored huts"),
    option("--radius", "metres around each hut", hut_alerts.NEAR_HUT_M),
    _output_tables_option,
)
def gps_hut_alerts(spark: SparkSession, args: Namespace) -> None:
    """Record every GPS event near a hut that was not enabled at event time."""
    hut_topic = replace(args.topic, name=args.hut_topic)
    statuses_df = hut_topic.subscribe(spark, args.checkpoint, args.start)
    catalogue_df = read_parquet(spark, args.huts, schemas.STORED_HUT_SCHEMA)
    job = hut_alerts.DisabledHutAlerts(spark, args.output)
    run_from_args(args).execute(
        [job.branch(subscribe(spark, args), statuses_df, catalogue_df, args.radius)]
    )
