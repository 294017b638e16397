"""Shared CLI options and the decorator used to declare commands."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from reelreport.analysis.popularity import DEFAULT_TOP_N
from reelreport.sources.dumps import read_dumps
from reelreport.sources.tables import Sources

Job = Callable[[SparkSession, Namespace], DataFrame | None]

SOURCE_READERS = {
    "parquet": Sources.from_parquet,
    "csv": read_dumps,
    "catalog": Sources.from_catalog,
}


def _parse_run_date(text: str) -> date:
    """Parse the run date. "today" is resolved once at startup, so it is stable across midnight."""
    return date.today() if text == "today" else date.fromisoformat(text)


OPTIONS = {
    "--report": dict(required=True, help="folder of the stored report"),
    "--archive": dict(required=True, help="folder of the archive"),
    "--tables": dict(required=True, help="folder in which the job keeps its tables"),
    "--model": dict(required=True, help="folder of the saved model"),
    "--sources": dict(
        required=True, help="folder, or catalog namespace, of the source tables"
    ),
    "--format": dict(
        choices=SOURCE_READERS, default="parquet", help="how the sources are kept"
    ),
    "--input": dict(
        required=True, help="Parquet file or folder with the incoming rows"
    ),
    "--payments": dict(required=True, help="folder in which payment files arrive"),
    "--output": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--show": dict(type=int, default=50, help="rows to show (default: %(default)s)"),
    "--as-of": dict(
        type=_parse_run_date, default="today", help="the run date (default: today)"
    ),
    "--run-id": dict(
        help="names this run, so that a restart can reuse its finished steps"
    ),
    "--closed-before": dict(
        type=date.fromisoformat, help="leave earlier quarters as they are"
    ),
    "--rentals": dict(help="take the rentals from this archive, kept by merge-rentals"),
    "--namespace": dict(
        default="default", help="catalog namespace (default: %(default)s)"
    ),
    "--free-beyond": dict(
        type=int,
        metavar="VERSIONS",
        help="remove this run's files that only older versions need",
    ),
    "--effective-at": dict(
        type=datetime.fromisoformat,
        help="keep feed changes committed from this time on",
    ),
    "--every": dict(help="keep running at this interval, such as '1 minute'"),
    "--where": dict(required=True, help="SQL condition on the detail columns"),
    "--set": dict(
        required=True, action="append", metavar="COLUMN=SQL", help="may be repeated"
    ),
    "--quarter": dict(
        type=date.fromisoformat, help="rebuild just the quarter of this date"
    ),
    "--count": dict(
        type=int, default=DEFAULT_TOP_N, help="films to list (default: %(default)s)"
    ),
    "--keep-versions": dict(type=int, default=10, help="default: %(default)s"),
    "--older-than-days": dict(type=float, default=7, help="default: %(default)s"),
    "earlier_date": dict(type=date.fromisoformat),
    "later_date": dict(type=date.fromisoformat),
    "film_id": dict(type=int),
    "statement": dict(),
    "folder": dict(),
}
WINDOW_OPTIONS = ("earlier_date", "later_date")
SOURCE_OPTIONS = ("--sources", "--format")
OUTPUT_OPTIONS = ("--output", "--show")


class Command(NamedTuple):
    """A CLI command: its name, job and ``OPTIONS`` keys. The job's docstring is the help text.

    If ``choices`` is set, the first argument is a positional ``name`` restricted to those values.
    """

    name: str
    job: Job
    options: Sequence[str]
    choices: Sequence[str]


def command(
    name: str, *options: str, choices: Iterable[str] = ()
) -> Callable[[Job], Command]:
    return lambda job: Command(name, job, options, sorted(choices))


def read_sources(spark: SparkSession, args: Namespace) -> Sources:
    return SOURCE_READERS[args.format](spark, args.sources)
