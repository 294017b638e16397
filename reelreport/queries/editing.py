"""Queries that edit the stored detail, maintain the summary and inspect the changes."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.operators import changes, conform, history
from reelreport.plans.archive import FILM_HISTORY, record_film_history
from reelreport.plans.edits import QUARANTINE, quarantine_refused
from reelreport.plans.report import Report
from reelreport.plans.upkeep import ALL_FILMS
from reelreport.queries.season import (
    REPORT_DATE,
    SAMPLE_FILM_ID,
    SUMMER,
    read_change_feed,
    new_store,
    summer_detail,
    summer_report,
    read_manual_entries,
)
from reelreport.session import run_concurrently
from reelreport.sources.scratch import materialize, new_scratch_path
from reelreport.sources.tables import Sources


def detail_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid manual entries, cast to the detail schema."""
    return conform.get_valid_entries(read_manual_entries(spark, data_dir))


def detail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid entries and return each rejected field with its reason."""
    entries = read_manual_entries(spark, data_dir)
    snapshot = new_store(spark).publish("quarantine", quarantine_refused, entries)
    return conform.refused_fields(snapshot.read(QUARANTINE))


def manual_entry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after loading the valid manual entries into the detail."""
    return (
        summer_report(spark, data_dir)
        .load_entries(read_manual_entries(spark, data_dir))
        .summary()
    )


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films whose summary rows are invalidated by the change feed."""
    return changes.affected_films(read_change_feed(spark, data_dir))


def detail_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored detail after merging the change feed into it."""
    report = summer_report(spark, data_dir, defer_summary=True)
    return report.apply_changes(
        read_change_feed(spark, data_dir), defer_summary=True
    ).detail()


def summary_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after merging the change feed into the report."""
    return (
        summer_report(spark, data_dir)
        .apply_changes(read_change_feed(spark, data_dir))
        .summary()
    )


def change_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after applying only the feed's inserts."""
    return _summary_after_op(spark, data_dir, "INSERT")


def change_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after applying only the feed's updates."""
    return _summary_after_op(spark, data_dir, "UPDATE")


def change_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after applying only the feed's deletes."""
    return _summary_after_op(spark, data_dir, "DELETE")


def summary_refresh_film(
    spark: SparkSession, data_dir: str, film_id: int | None = SAMPLE_FILM_ID
) -> DataFrame:
    """Merge the feed into the detail only, then refresh one film's summary rows."""
    report = summer_report(spark, data_dir)
    report.apply_changes(read_change_feed(spark, data_dir), defer_summary=True)
    return report.refresh_film(film_id).summary()


def summary_refresh_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the detail only, then rebuild the entire stale summary."""
    return summary_refresh_film(spark, data_dir, ALL_FILMS)


def detail_bulk_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after waiving the surcharge on every on-time return."""
    is_surcharged_on_time = (
        "amount_paid > rental_rate AND days_rented <= rental_duration"
    )
    report = summer_report(spark, data_dir)
    return report.update(
        is_surcharged_on_time, {"amount_paid": "rental_rate"}
    ).summary()


def detail_bulk_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored summary after deleting void payments and refunds."""
    return summer_report(spark, data_dir).delete("amount_paid <= 0").summary()


def summary_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary rows that the feed adds, removes or updates, for downstream consumers."""
    report = summer_report(spark, data_dir)
    initial_version = report.read()
    return report.apply_changes(
        read_change_feed(spark, data_dir)
    ).summary_changes_since(initial_version)


def summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each film's metrics for every day on which it was edited, and read them back."""
    detail = materialize(summer_detail(spark, data_dir), "detail")
    feed = read_change_feed(spark, data_dir)
    return (
        new_store(spark)
        .publish("history", record_film_history, detail, feed)
        .read(FILM_HISTORY)
    )


def unmatched_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates and deletes with no matching row: a sign of a lost change or a wrong feed."""
    return changes.unmatched_changes(
        summer_detail(spark, data_dir), read_change_feed(spark, data_dir)
    )


def change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each change back through earlier edits of the same row to the first one."""
    return history.build_change_lineage(read_change_feed(spark, data_dir))


def concurrent_report_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh, the change feed and the entry load concurrently, and audit every version.

    The versions cover every state a reader could have observed. Returns one row per version: the
    job that published it, the number of detail rows it added or removed, and the number of summary
    groups inconsistent with the detail. The result does not depend on commit order.
    """
    sources = Sources.from_parquet(spark, data_dir)
    path = new_scratch_path(spark, "report")
    reader = Report(spark, path)
    empty_version = reader.create()
    reader.refresh(sources, SUMMER)
    run_concurrently(
        spark,
        lambda: Report(spark, path).rolling_refresh(sources, REPORT_DATE),
        lambda: Report(spark, path).apply_changes(read_change_feed(spark, data_dir)),
        lambda: Report(spark, path).load_entries(read_manual_entries(spark, data_dir)),
    )
    versions = map(reader.read, range(empty_version.number, reader.read().number + 1))
    return reduce(
        DataFrame.union, (later.audit(earlier) for earlier, later in pairwise(versions))
    )


def _summary_after_op(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    feed = read_change_feed(spark, data_dir).filter(F.col("op") == op)
    return summer_report(spark, data_dir).apply_changes(feed).summary()
