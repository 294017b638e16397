"""Commands for loading, editing, querying and maintaining the stored report."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reelreport.cli.options import (
    OUTPUT_OPTIONS,
    SOURCE_OPTIONS,
    WINDOW_OPTIONS,
    command,
    read_sources,
)
from reelreport.functions.periods import ReportWindow
from reelreport.plans.rental_archive import read_archived_rentals, merge_export
from reelreport.plans.report import Report
from reelreport.schemas import DETAIL_COLUMNS, INPUT_SCHEMAS
from reelreport.sources.housekeeping import find_unused_folders
from reelreport.sources.store import TableStore

RELOAD_OPTIONS = (
    "--report",
    *SOURCE_OPTIONS,
    "--rentals",
    "--run-id",
    "--effective-at",
)


@command("refresh", *WINDOW_OPTIONS, *RELOAD_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both report tables for the returns between two dates."""
    _reload(spark, args, ReportWindow(args.earlier_date, args.later_date))


@command("rolling-refresh", "--as-of", *RELOAD_OPTIONS)
def _rolling_refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both report tables for the 90 days up to the run date."""
    _reload(spark, args, ReportWindow.trailing(args.as_of))


@command("advance", "--report", *SOURCE_OPTIONS, "--rentals", "--as-of")
def _advance(spark: SparkSession, args: Namespace) -> None:
    """Incrementally advance the 90-day report to the run date without reloading retained days."""
    sources = _read_window_sources(spark, args, ReportWindow.trailing(args.as_of))
    Report(spark, args.report).advance(sources, args.as_of)


@command("merge-rentals", "--archive", "--input")
def _merge_rentals(spark: SparkSession, args: Namespace) -> None:
    """Merge an export of the rental table into an archive partitioned by return date."""
    export_df = _read_input(spark, args, "rental")
    TableStore(spark, args.archive).publish("merge rentals", merge_export, export_df)


@command("merge-payments", "--report", *SOURCE_OPTIONS, "--input")
def _merge_payments(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving payments that were posted after the report was loaded."""
    payments = _read_input(spark, args, "payment")
    Report(spark, args.report).merge_payments(read_sources(spark, args), payments)


@command("apply-changes", "--report", "--input")
def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of inserts, updates and deletes into the report."""
    Report(spark, args.report).apply_changes(_read_input(spark, args, "detail_change"))


@command("load-entries", "--report", "--input", *OUTPUT_OPTIONS)
def _load_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load manual entries into the report and list the quarantined fields."""
    entries = _read_input(spark, args, "detail_entry")
    return Report(spark, args.report).load_entries(entries).refused_fields()


@command("insert", "statement", "--report")
def _insert(spark: SparkSession, args: Namespace) -> None:
    """Insert the rows of a VALUES or SELECT statement, with the 13 detail columns in order."""
    Report(spark, args.report).insert(spark.sql(args.statement).toDF(*DETAIL_COLUMNS))


@command("update", "--report", "--set", "--where")
def _update(spark: SparkSession, args: Namespace) -> None:
    """Update the detail rows that match a condition."""
    pairs = (assignment.split("=", 1) for assignment in args.set)
    Report(spark, args.report).update(
        args.where, {name.strip(): sql for name, sql in pairs}
    )


@command("delete", "--report", "--where")
def _delete(spark: SparkSession, args: Namespace) -> None:
    """Delete the detail rows that match a condition."""
    Report(spark, args.report).delete(args.where)


@command("refresh-film", "film_id", "--report")
def _refresh_film(spark: SparkSession, args: Namespace) -> None:
    """Recompute the summary rows for one film, or for all films if film_id is -1."""
    Report(spark, args.report).refresh_film(args.film_id)


@command("repair", "--report", *OUTPUT_OPTIONS)
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile the summary with the detail table, then fix and list any discrepancies."""
    return Report(spark, args.report).repair()


@command("create", "--report")
def _create(spark: SparkSession, args: Namespace) -> None:
    """Create both report tables if they do not exist."""
    Report(spark, args.report).create()


@command("truncate", "--report")
def _truncate(spark: SparkSession, args: Namespace) -> None:
    """Truncate both report tables."""
    Report(spark, args.report).truncate()


@command("drop", "--report")
def _drop(spark: SparkSession, args: Namespace) -> None:
    """Drop both report tables."""
    Report(spark, args.report).drop()


@command("compact", "--report")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all edits into the report tables so that reads perform as after a full load."""
    Report(spark, args.report).compact()


@command("unused", "--report", "--keep-versions", "--older-than-days")
def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that are not referenced by any recent version."""
    min_age = timedelta(days=args.older_than_days)
    for folder in find_unused_folders(
        TableStore(spark, args.report), args.keep_versions, min_age
    ):
        print(folder)


@command("top", "--report", "--count", *OUTPUT_OPTIONS)
def _top(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most-rented films."""
    return Report(spark, args.report).read().top_films(args.count)


@command("lookup", "film_id", "--report", *OUTPUT_OPTIONS)
def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """List one film's detail rows."""
    return Report(spark, args.report).read().film_detail(args.film_id)


@command("register-sql", "--report", "--namespace")
def _register_sql(spark: SparkSession, args: Namespace) -> None:
    """Register the report's tables and SQL function in the catalog and keep them up to date."""
    Report(spark, args.report).register_sql(args.namespace)


@command("sql", "statement", "--report", *OUTPUT_OPTIONS)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the views quarterly_detailed_report and quarterly_summary_report."""
    Report(spark, args.report).read().register_sql()
    return spark.sql(args.statement)


def _reload(spark: SparkSession, args: Namespace, window: ReportWindow) -> None:
    report = Report(spark, args.report)
    sources = _read_window_sources(spark, args, window)
    report.refresh(sources, window, run_id=args.run_id, effective_at=args.effective_at)


def _read_window_sources(
    spark: SparkSession, args: Namespace, window: ReportWindow
) -> Sources:
    sources = read_sources(spark, args)
    if not args.rentals:
        return sources
    archive = TableStore(spark, args.rentals).latest()
    return replace(sources, rental=read_archived_rentals(archive, window))


def _read_input(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(args.input)
