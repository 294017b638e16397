"""Streaming jobs that apply the CDC feed and manual entries to the stored report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelreport.plans.edits import (
    QUARANTINE,
    apply_changes,
    create_quarantine,
    load_entries,
)
from reelreport.plans.report import Report
from reelreport.plans.tables import LOADED_ENTRIES
from reelreport.plans.top_list import with_top_films_refresh
from reelreport.sources.store import Snapshot
from reelreport.streaming.runner import StreamOptions, publish_stream


def follow_changes(
    report: Report, changes: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Merge a stream of detail changes into the report and keep the summary up to date.

    Tolerates late, out-of-order and duplicate changes, as well as a concurrent full refresh.
    """
    return publish_stream(
        changes, report.store, "changes", with_top_films_refresh(apply_changes), options
    )


def take_in_entries(
    report: Report, entries: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Ingest a stream of manual entries into the detail table, quarantining invalid ones."""
    report.create()
    report.store.publish("create quarantine", create_quarantine)
    return publish_stream(
        entries, report.store, "entries", with_top_films_refresh(load_entries), options
    )


def read_entry_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return whether each entry was accepted, with the invalid field names for rejected ones."""
    accepted = snapshot.read(LOADED_ENTRIES)
    rejected = snapshot.read(QUARANTINE).selectExpr(
        "entry_id", "false AS accepted", "array_join(faults.field, ',') AS bad_fields"
    )
    return accepted.selectExpr("entry_id", "true AS accepted").unionByName(
        rejected, allowMissingColumns=True
    )
