"""Batch commands for recorded GPS readings."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from cairnway.cli import options
from cairnway.cli.options import geofence_from_args, readings_from_args, location
from cairnway.plans.gps import activity, archive, events
from cairnway.plans.places import daily
from cairnway.plans.speed.lateness import WindowStore
from cairnway.sources.topics import GPS_TOPIC

commands = options.CommandRegistry()

_table = location("--table", "where the table is kept")


def _add_load_name_argument(parser: ArgumentParser) -> None:
    options.readings(parser)
    parser.add_argument(
        "--name", help="what this load is known by on a rerun (default: its rows)"
    )


@commands.add(options.readings, options.topic(GPS_TOPIC))
def gps_publish(spark: SparkSession, args: Namespace) -> None:
    """Normalise readings and publish them to a topic as JSON."""
    args.topic.publish(events.as_messages(readings_from_args(spark, args)))


@commands.add(options.readings, _table)
def gps_archive(spark: SparkSession, args: Namespace) -> None:
    """Upsert new readings into the archive by event date."""
    archive.Archive(spark, args.table).load(readings_from_args(spark, args))


@commands.add(_add_load_name_argument, _table)
def gps_activity(spark: SparkSession, args: Namespace) -> None:
    """Merge new readings into the hourly active-vehicle sketches."""
    activity.ActivitySummaries(spark, args.table).summarise(
        readings_from_args(spark, args), args.name
    )


@commands.add(options.readings, options.fence, _table)
def daily_summary(spark: SparkSession, args: Namespace) -> None:
    """Recompute the daily fleet summary for the dates affected by new readings."""
    summaries = daily.DailySummaries(spark, args.table)
    summaries.load(readings_from_args(spark, args), geofence_from_args(spark, args))


@commands.add(_add_load_name_argument, _table, options.lateness)
def windows_store(spark: SparkSession, args: Namespace) -> None:
    """Add new on-time readings to the 30-second speed statistics."""
    store = WindowStore(spark, args.table, args.lateness)
    store.store_on_time(readings_from_args(spark, args), args.name)


@commands.add(_add_load_name_argument, _table, options.lateness)
def windows_repair(spark: SparkSession, args: Namespace) -> None:
    """Update stored speed statistics with late-arriving readings."""
    WindowStore(spark, args.table, args.lateness).repair(
        readings_from_args(spark, args), args.name
    )
