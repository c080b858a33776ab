"""Command registration and shared CLI options."""

from __future__ import annotations

import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cairnway import schemas
from cairnway.functions.event_time import LATENESS_S
from cairnway.operators.proximity import DEFAULT_RADIUS_M, Fence
from cairnway.plans.places.base import build_base_geofence
from cairnway.sources.hut_csv import CsvDialect
from cairnway.sources.scratch import create_scratch_folder
from cairnway.sources.tables import read_parquet
from cairnway.sources.topics import EARLIEST, LATEST, Topic, open_topic
from cairnway.streaming import outputs
from cairnway.streaming.runs import Run

BROKER_ENV_VAR = "KAFKA_BROKER"

Job = Callable[[SparkSession, Namespace], None]
ArgumentAdder = Callable[[ArgumentParser], object]


@dataclass(frozen=True)
class Command:
    name: str
    run: Job
    options: tuple[ArgumentAdder, ...]


class CommandRegistry(list[Command]):
    def add(self, *options: ArgumentAdder) -> Callable[[Job], Job]:
        """Register the decorated function as a command named after it, with the given options."""

        def register(job: Job) -> Job:
            self.append(Command(job.__name__.replace("_", "-"), job, options))
            return job

        return register


def option(flag: str, help_text: str, default: float | str) -> ArgumentAdder:
    """Define an option whose type is inferred from its default value."""
    kwargs = {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default: {default})",
    }
    return lambda parser: parser.add_argument(flag, **kwargs)


def location(flag: str, help_text: str, required: bool = True) -> ArgumentAdder:
    """Define an option that accepts a path or a Hadoop URI."""
    return lambda parser: parser.add_argument(
        flag, required=required, metavar="URI", help=help_text
    )


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_KWARGS = {
    "type": _pair,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}


def session(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("Spark")
    group.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    group.add_argument("--conf", **_KEY_VALUE_KWARGS, help="a Spark setting")
    group.add_argument(
        "--s3a",
        **_KEY_VALUE_KWARGS,
        help="an option for s3a:// locations, such as endpoint",
    )
    group.add_argument(
        "--aws-default-credentials",
        action="store_true",
        help="sign s3a:// requests with the AWS SDK's default credential chain",
    )


def topic(default_name: str) -> ArgumentAdder:
    def add_arguments(parser: ArgumentParser) -> None:
        group = parser.add_argument_group("topic")
        group.add_argument(
            "--topic", dest="topic_name", default=default_name, metavar="NAME"
        )
        group.add_argument(
            "--broker", help=f"Kafka servers (default: ${BROKER_ENV_VAR})"
        )
        group.add_argument(
            "--kafka-option",
            **_KEY_VALUE_KWARGS,
            help="an option for the Kafka connector",
        )
        group.add_argument(
            "--topic-folder", metavar="URI", help="keep topics here, not on Kafka"
        )

    return add_arguments


def topic_from_args(args: Namespace) -> Topic:
    return open_topic(
        args.topic_name,
        broker=args.broker or os.environ.get(BROKER_ENV_VAR),
        root=args.topic_folder,
        options=dict(args.kafka_option),
    )


def csv_files(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("hut files")
    group.add_argument(
        "--files", required=True, metavar="URI", help="a CSV file or a folder"
    )
    group.add_argument(
        "--escape", default=CsvDialect.escape, help="what precedes a quoted quote"
    )
    group.add_argument(
        "--single-line",
        action="store_true",
        help="no field holds a line break, so that one file can be read by many tasks",
    )


def dialect_from_args(args: Namespace) -> CsvDialect:
    return CsvDialect(escape=args.escape, multi_line=not args.single_line)


readings = location("--readings", "a Parquet table of GPS readings")


def readings_from_args(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.readings, schemas.READING_SCHEMA)


def fence(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--base-points", metavar="URI", help="a Parquet table of the base's points"
    )
    source_group.add_argument(
        "--point",
        nargs=2,
        type=float,
        action="append",
        metavar=("LAT", "LON"),
        help="one of the base's points; may be repeated",
    )
    option("--radius", "metres around each point", DEFAULT_RADIUS_M)(parser)


def geofence_from_args(spark: SparkSession, args: Namespace) -> Fence:
    if args.point:
        points_df = spark.createDataFrame(
            args.point, "base_lat double, base_lon double"
        )
    else:
        points_df = read_parquet(spark, args.base_points, schemas.BASE_POINT_SCHEMA)
    return build_base_geofence(points_df, args.radius)


lateness = option(
    "--lateness", "seconds that a window waits for late events", LATENESS_S
)


def stream(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        metavar="URI",
        help="the saved position (default: within --output, or else kept for this run only)",
    )
    group.add_argument(
        "--until-caught-up",
        action="store_true",
        help="stop when all present input is processed",
    )
    group.add_argument(
        "--interval", default=Run.interval, help="the time between micro-batches"
    )
    group.add_argument("--state-partitions", type=int, help="fixed by the first start")


def default_checkpoint(spark: SparkSession, args: Namespace) -> str:
    """Return a checkpoint path under ``--output``, or a scratch folder if there is no output.

    Persisted output must reuse its checkpoint: a new one would skip or duplicate batches.
    """
    output_path = getattr(args, "output", None)
    return (
        f"{output_path}/_checkpoint"
        if output_path
        else create_scratch_folder(spark, "checkpoint")
    )


def run_from_args(args: Namespace) -> Run:
    return Run(
        args.checkpoint, args.until_caught_up, args.interval, args.state_partitions
    )


def subscription_options(default_name: str) -> ArgumentAdder:
    def add_arguments(parser: ArgumentParser) -> None:
        topic(default_name)(parser)
        stream(parser)
        parser.add_argument(
            "--start",
            choices=[LATEST, EARLIEST],
            default=LATEST,
            help="where to begin if no position is saved (default: latest)",
        )

    return add_arguments


def subscribe(spark: SparkSession, args: Namespace) -> DataFrame:
    return args.topic.subscribe(spark, args.checkpoint, args.start)


def stream_output(parser: ArgumentParser) -> None:
    location("--output", "append Parquet tables here, instead of printing", False)(
        parser
    )
    parser.add_argument(
        "--show", type=int, help="print only so many rows of each micro-batch"
    )


def chosen_output(args: Namespace, branch: str) -> outputs.Sink:
    return (
        outputs.parquet(f"{args.output}/{branch}")
        if args.output
        else outputs.console_sink(args.show)
    )
