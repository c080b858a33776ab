"""Entry points that run the GPS data jobs against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.functions.payloads import decode_gps
from cairnway.plans.gps import activity, archive, events, quality
from cairnway.sources.scratch import create_scratch_folder
from cairnway.sources.tables import (
    split_by_day_received,
    read_table_repartitioned,
    read_table,
)
from cairnway.sources.topics import GPS_TOPIC, create_scratch_topic


def gps_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise every reading to its published range and precision."""
    return events.normalise(read_table(spark, data_dir, "gps_readings")).drop(
        "received_at"
    )


def gps_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading to an empty topic as JSON, and return the topic's contents."""
    topic = create_scratch_topic(spark, GPS_TOPIC)
    topic.publish(
        events.as_messages(read_table_repartitioned(spark, data_dir, "gps_readings"))
    )
    return events.inspect_messages(topic.read(spark))


def gps_json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all retained GPS messages into typed events, as a backfill."""
    return decode_gps(
        read_table_repartitioned(spark, data_dir, "gps_topic"), "message_id"
    )


def gps_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics for the GPS topic, by partition and hour."""
    return events.feed_health(read_table_repartitioned(spark, data_dir, "gps_topic"))


def gps_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last received version of each reading and flag conflicting duplicates."""
    return archive.deduplicate(read_table(spark, data_dir, "gps_readings"))


def gps_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the readings into an empty archive in daily batches, by arrival date."""
    gps_archive = archive.Archive(spark, create_scratch_folder(spark, "archive"))
    for readings in split_by_day_received(read_table(spark, data_dir, "gps_readings")):
        gps_archive.load(readings)
    return gps_archive.read()


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store hourly vehicle sketches, and estimate active vehicles per hour, per day and overall."""
    summaries = activity.ActivitySummaries(
        spark, create_scratch_folder(spark, "activity")
    )
    summaries.summarise(read_table(spark, data_dir, "gps_readings"), "all")
    return summaries.active_vehicles()


def vehicle_device_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vehicle's incomplete, invalid, early and late readings to find faulty devices."""
    return quality.device_faults(read_table(spark, data_dir, "gps_readings"))


def vehicle_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicle names that are variants of a more frequent name."""
    return quality.find_vehicle_name_variants(
        read_table(spark, data_dir, "gps_readings")
    )
