"""Hut queries over the tables in a data directory. Writes and publishes go to scratch folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairnway.functions.payloads import cast_messages_to_string
from cairnway.plans.huts import catalogue, deliveries, gain, geography, messages
from cairnway.sources import hut_csv
from cairnway.sources.scratch import checkpoint, create_scratch_folder
from cairnway.sources.tables import (
    read_delivered_huts,
    read_delivered_records,
    read_table,
)
from cairnway.sources.topics import HUT_TOPIC, create_scratch_topic


def hut_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and log delivered hut counts: total, enabled, and enabled per report state."""
    counts = checkpoint(catalogue.build_report(read_delivered_huts(spark, data_dir)))
    catalogue.log_report_counts(counts)
    return counts


def hut_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered CSV files into the hut schema, one row per record."""
    return read_delivered_huts(spark, data_dir)


def hut_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one state's delivered huts to an empty topic and return the topic's messages."""
    topic = create_scratch_topic(spark, HUT_TOPIC)
    messages.publish_state(read_delivered_huts(spark, data_dir), topic)
    return cast_messages_to_string(topic.read(spark))


def huts_enabled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled catalogue huts across all states."""
    return catalogue.enabled(read_table(spark, data_dir, "huts"))


def huts_in_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue huts in the published state, regardless of status."""
    return catalogue.filter_by_states(
        read_table(spark, data_dir, "huts"), messages.PUBLISHED_STATE
    )


def huts_enabled_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enabled catalogue huts in the report states."""
    return catalogue.filter_by_states(
        huts_enabled(spark, data_dir), *catalogue.REPORT_STATES
    )


def hut_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count catalogue rows for enabled huts in each report state."""
    return catalogue.state_counts(read_table(spark, data_dir, "huts"))


def hut_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message envelope for each catalogue hut without publishing it."""
    return messages.build_envelopes(read_table(spark, data_dir, "huts"), "hut_id")


def hut_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid delivered records, quarantine invalid ones, and count both per file."""
    validation = deliveries.ValidationResult(
        spark, create_scratch_folder(spark, "intake"), file_id_type="long"
    )
    validation.load(read_delivered_records(spark, data_dir), "uploads")
    return validation.account()


def hut_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivered record for each hut into the catalogue."""
    target = deliveries.Catalogue(spark, create_scratch_folder(spark, "catalogue"))
    records = read_delivered_records(spark, data_dir)
    target.upsert(records, "uploads", initial=read_table(spark, data_dir, "huts"))
    return target.huts.read()


def hut_change_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the delivered huts that are new or changed status, and return the changes."""
    return messages.publish_changes(
        read_table(spark, data_dir, "huts"),
        read_delivered_records(spark, data_dir),
        create_scratch_topic(spark, HUT_TOPIC),
    )


def hut_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated catalogue to CSV and read it back to demonstrate the round trip."""
    location = create_scratch_folder(spark, "export")
    hut_csv.export_huts(read_table(spark, data_dir, "huts").distinct(), location)
    return hut_csv.read_huts(spark, location)


def hut_capacity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hut and bed counts by state and operator, with subtotals."""
    return catalogue.compute_capacity_rollup(read_table(spark, data_dir, "huts"))


def hut_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values for each catalogue field by state."""
    return catalogue.compute_field_completeness(read_table(spark, data_dir, "huts"))


def hut_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate listings: pairs within 100 m that share a normalised name."""
    return geography.find_duplicate_listings(read_table(spark, data_dir, "huts"))


def hut_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to three nearest enabled neighbours within 2 km of each hut."""
    return geography.find_nearest_neighbours(read_table(spark, data_dir, "huts"))


def hut_shortest_approach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each enabled hut's shortest distance from the road, allowing paths via other huts."""
    return geography.compute_shortest_approach(read_table(spark, data_dir, "huts"))


def hut_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hut topic against the catalogue for the published state."""
    return messages.reconcile(
        read_table(spark, data_dir, "huts"), read_table(spark, data_dir, "hut_topic")
    )


def hut_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each hut's status history, with validity intervals, from the hut topic."""
    return messages.build_status_history(read_table(spark, data_dir, "hut_topic"))


def hut_gain_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each hut's elevation gain from its mileage and elevation."""
    return gain.estimate_gain(read_table(spark, data_dir, "huts"))
