"""Commands that print or export the result of a named query or a job's output table."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cairnway.cli import options
from cairnway.cli.options import location, option
from cairnway.plans.gps.activity import ActivitySummaries
from cairnway.plans.gps.archive import Archive
from cairnway.plans.huts.deliveries import Catalogue, ValidationResult
from cairnway.plans.places.daily import DailySummaries
from cairnway.plans.speed.lateness import WindowStore
from cairnway.registry import get_all_queries
from cairnway.streaming.hut_alerts import DisabledHutAlerts
from cairnway.streaming.huts import LiveReport
from cairnway.streaming.vehicles import GeofenceAlerts, LatestPositions

commands = options.CommandRegistry()

# Readers for the job output tables. Each takes the location that was passed to the job.
TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "accepted-huts": lambda spark, uri: ValidationResult(spark, uri).accepted.read(),
    "quarantined-huts": lambda spark, uri: ValidationResult(
        spark, uri
    ).quarantine.read(),
    "catalogue": lambda spark, uri: Catalogue(spark, uri).huts.read(),
    "set-aside-huts": lambda spark, uri: Catalogue(spark, uri).set_aside.read(),
    "hut-counts": lambda spark, uri: LiveReport(spark, uri).counts.read(),
    "archive": lambda spark, uri: Archive(spark, uri).read(),
    "activity": lambda spark, uri: ActivitySummaries(spark, uri).active_vehicles(),
    "daily-summary": lambda spark, uri: DailySummaries(spark, uri).table.read(),
    "windows": lambda spark, uri: WindowStore(spark, uri).statistics(),
    "positions": lambda spark, uri: LatestPositions(spark, uri).table.read(),
    "fence-alerts": lambda spark, uri: GeofenceAlerts(spark, uri).transitions.read(),
    "hut-alerts": lambda spark, uri: DisabledHutAlerts(spark, uri).alerts.read(),
}


def _add_query_name_argument(parser: ArgumentParser) -> None:
    queries = get_all_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name:<26}{inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )


def _add_table_kind_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "kind", choices=TABLE_READERS, metavar="KIND", help=", ".join(TABLE_READERS)
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    location(
        "--output", "a new Parquet table for the result, instead of printing", False
    )(parser)
    option("--show", "how many rows to print", 20)(parser)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


@commands.add(
    _add_query_name_argument,
    location("--tables", "the folder of input tables"),
    _add_output_arguments,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(get_all_queries()[args.name](spark, args.tables), args)


@commands.add(
    _add_table_kind_argument,
    location("--table", "the location that its job uses"),
    _add_output_arguments,
)
def read(spark: SparkSession, args: Namespace) -> None:
    """Print or export the current rows of a job's output table."""
    _write_or_show(TABLE_READERS[args.kind](spark, args.table), args)
