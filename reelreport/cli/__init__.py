"""Command-line interface that exposes each job as a subcommand for manual or scheduled runs."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from reelreport.cli import analyses, report, streams
from reelreport.cli.options import OPTIONS, Command
from reelreport.session import build_session

COMMANDS = [
    member
    for module in (report, streams, analyses)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelreport").setLevel(logging.INFO)

    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="reelreport", description="Rental reporting on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job, options, choices in COMMANDS:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help="%(choices)s"
            )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser
