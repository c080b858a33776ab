"""Command-line interface for running jobs and named queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from cairnway.cli import gps, huts, options, streams, tables
from cairnway.session import build_session, build_object_store_settings

COMMANDS = [*huts.commands, *gps.commands, *streams.commands, *tables.commands]


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse CLI arguments, failing before Spark starts if a topic has no broker or folder."""
    parser = ArgumentParser(
        prog="cairnway", description="Spark jobs for huts and a vehicle fleet."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = inspect.getdoc(command.run)
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for add_arguments in (*command.options, options.session):
            add_arguments(subparser)
    args = parser.parse_args(argv)
    if "topic_name" in args:
        try:
            args.topic = options.topic_from_args(args)
        except ValueError as exc:
            parser.error(
                f"{exc}: give --broker, {options.BROKER_ENV_VAR} or --topic-folder"
            )
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cairnway").setLevel(logging.INFO)
    settings = {
        **build_object_store_settings(
            dict(args.s3a), default_credentials=args.aws_default_credentials
        ),
        **dict(args.conf),
    }
    spark = build_session(args.command, master=args.master, settings=settings)
    if "checkpoint" in args and not args.checkpoint:
        args.checkpoint = options.default_checkpoint(spark, args)
    args.run(spark, args)
