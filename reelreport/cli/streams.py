"""Commands that stream Parquet files from an input folder.

Without ``--every``, they process the files added since their last run and then stop.
"""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelreport.cli.options import (
    OUTPUT_OPTIONS,
    SOURCE_OPTIONS,
    WINDOW_OPTIONS,
    command,
    read_sources,
)
from reelreport.functions.periods import ReportWindow
from reelreport.plans.report import Report
from reelreport.plans.tables import Layout
from reelreport.schemas import INPUT_SCHEMAS
from reelreport.sources.store import TableStore
from reelreport.streaming import alerts, demand, edits, extract, hits
from reelreport.streaming.replay import read_parquet_stream
from reelreport.streaming.runner import StreamOptions

STREAM_OPTIONS = ("--input", "--every", "--free-beyond")


@command("follow-changes", "--report", *STREAM_OPTIONS)
def _stream_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge detail changes into the report as they arrive."""
    report = Report(spark, args.report)
    changes = _read_input_stream(spark, args.input, "detail_change")
    edits.follow_changes(
        report, changes, _build_stream_options(args)
    ).awaitTermination()


@command("follow-entries", "--report", *STREAM_OPTIONS)
def _stream_entries(spark: SparkSession, args: Namespace) -> None:
    """Validate and load manual entries as they arrive."""
    report = Report(spark, args.report)
    entries = _read_input_stream(spark, args.input, "detail_entry")
    edits.take_in_entries(
        report, entries, _build_stream_options(args)
    ).awaitTermination()


@command(
    "follow-rentals",
    *WINDOW_OPTIONS,
    "--report",
    *SOURCE_OPTIONS,
    *STREAM_OPTIONS,
    "--payments",
)
def _stream_rentals(spark: SparkSession, args: Namespace) -> None:
    """Build a new report from rentals and payments as they arrive."""
    sources = read_sources(spark, args)
    window = ReportWindow(args.earlier_date, args.later_date)
    streams = replace(
        sources,
        rental=_read_input_stream(spark, args.input, "rental"),
        payment=_read_input_stream(spark, args.payments, "payment"),
    )
    report = Report(spark, args.report)
    layout = Layout.sized_for(sources.rental)
    query = extract.extract_continuously(
        report, streams, window, _build_stream_options(args), layout
    )
    query.awaitTermination()


@command("track-demand", "--tables", *SOURCE_OPTIONS, *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def _track_demand(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each store's trailing 90-day returns as rentals arrive."""
    store = TableStore(spark, args.tables)
    streams = replace(
        read_sources(spark, args),
        rental=_read_input_stream(spark, args.input, "rental"),
    )
    demand.track_rolling_demand(
        store, streams, _build_stream_options(args)
    ).awaitTermination()
    return store.latest().read(demand.ROLLING_DEMAND)


@command("track-hits", "--tables", *SOURCE_OPTIONS, *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def _track_hits(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect each store's hit films as rentals arrive."""
    store = TableStore(spark, args.tables)
    inventory = read_sources(spark, args).inventory
    rentals = _read_input_stream(spark, args.input, "rental")
    hits.track_hit_films(
        store, rentals, inventory, _build_stream_options(args)
    ).awaitTermination()
    return hits.read_hit_films(store.latest())


@command("watch-overdue", "--tables", *SOURCE_OPTIONS, *STREAM_OPTIONS, *OUTPUT_OPTIONS)
def _watch_overdue(spark: SparkSession, args: Namespace) -> DataFrame:
    """Open and close overdue alerts as checkout and return events arrive."""
    store = TableStore(spark, args.tables)
    sources = read_sources(spark, args)
    events = read_parquet_stream(spark, args.input, alerts.EVENT_SCHEMA)
    alerts.watch_for_overdue(
        store, sources, events, _build_stream_options(args)
    ).awaitTermination()
    return alerts.read_alerts(store.latest())


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.every, keep_versions=args.free_beyond)


def _read_input_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return read_parquet_stream(spark, folder, INPUT_SCHEMAS[table])
