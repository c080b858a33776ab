"""Batch commands for the hut catalogue."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from cairnway.cli import options
from cairnway.cli.options import location, option
from cairnway.plans.huts import catalogue, deliveries, messages
from cairnway.schemas import STORED_HUT_SCHEMA
from cairnway.sources import hut_csv
from cairnway.sources.tables import read_parquet
from cairnway.sources.topics import HUT_TOPIC

commands = options.CommandRegistry()


def _add_states_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--states", nargs="+", default=catalogue.REPORT_STATES, metavar="STATE"
    )


def _add_delivery_arguments(parser: ArgumentParser) -> None:
    options.csv_files(parser)
    parser.add_argument(
        "--name", required=True, help="what this delivery is known by on a rerun"
    )


def _add_stored_huts_arguments(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--catalogue", metavar="URI", help="a catalogue that hut-upsert keeps"
    )
    source_group.add_argument(
        "--huts", metavar="URI", help="a Parquet table of stored huts"
    )


def _read_stored_huts(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.huts:
        return read_parquet(spark, args.huts, STORED_HUT_SCHEMA)
    return deliveries.Catalogue(spark, args.catalogue).huts.read()


def _read_csv_huts(spark: SparkSession, args: Namespace) -> DataFrame:
    return hut_csv.read_huts(spark, args.files, options.dialect_from_args(args))


def _read_csv_records(spark: SparkSession, args: Namespace) -> DataFrame:
    return hut_csv.read_records(spark, args.files, options.dialect_from_args(args))


@commands.add(options.csv_files, _add_states_argument)
def hut_report(spark: SparkSession, args: Namespace) -> None:
    """Log hut counts from the CSV files: total, enabled, and enabled per state."""
    catalogue.log_report_counts(
        catalogue.build_report(_read_csv_huts(spark, args), args.states)
    )


@commands.add(
    options.csv_files,
    option("--state", "the state whose huts are sent", messages.PUBLISHED_STATE),
    options.topic(HUT_TOPIC),
)
def hut_publish(spark: SparkSession, args: Namespace) -> None:
    """Publish one state's huts from the CSV files to a topic."""
    messages.publish_state(_read_csv_huts(spark, args), args.topic, args.state)


@commands.add(options.csv_files, _add_stored_huts_arguments, options.topic(HUT_TOPIC))
def hut_publish_changes(spark: SparkSession, args: Namespace) -> None:
    """Publish only the huts in the CSV files that are new or have changed status."""
    messages.publish_changes(
        _read_stored_huts(spark, args), _read_csv_records(spark, args), args.topic
    )


@commands.add(
    _add_delivery_arguments,
    location("--output", "holds the tables accepted and quarantine"),
)
def hut_intake(spark: SparkSession, args: Namespace) -> None:
    """Validate the CSV files, load valid records and quarantine invalid ones."""
    deliveries.ValidationResult(spark, args.output).load(
        _read_csv_records(spark, args), args.name
    )


@commands.add(
    _add_delivery_arguments,
    location("--catalogue", "where the catalogue is kept"),
    location(
        "--initial", "a Parquet table of huts to begin an empty catalogue with", False
    ),
)
def hut_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert CSV records into the catalogue, keeping the latest record for each hut."""
    initial_df = (
        read_parquet(spark, args.initial, STORED_HUT_SCHEMA) if args.initial else None
    )
    deliveries.Catalogue(spark, args.catalogue).upsert(
        _read_csv_records(spark, args), args.name, initial_df
    )


@commands.add(
    _add_stored_huts_arguments,
    location("--output", "where the export replaces the last one"),
)
def hut_export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored huts as CSV files that the other hut commands can read."""
    hut_csv.export_huts(_read_stored_huts(spark, args).distinct(), args.output)
