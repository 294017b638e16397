"""The report's storage layout, and functions to create, truncate, drop and read its tables.

Edits are merge-on-read, so an edit writes only its own rows, however many its film has. It appends
signed row deltas to DETAIL_EDITS and their totals to SUMMARY_DELTAS, and readers apply these to
BASE_DETAIL and SUMMARY. ``folding`` later compacts them, after which reads are plain scans again.

The tables are partitioned by film id bucket, so work on a few films touches few partitions.
"""

from __future__ import annotations

import math
from collections.abc import Container
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from reelreport.functions.periods import ReportWindow
from reelreport.operators.changes import apply_deltas, rows_to_deltas
from reelreport.operators.extract import DETAIL_WITH_LINEAGE
from reelreport.operators.joins import split_by_candidate_match
from reelreport.operators.sizes import estimate_size_bytes
from reelreport.operators.summary import TOTAL_COLUMNS, merge_totals, with_measures
from reelreport.schemas import (
    BIGINT,
    DETAIL,
    DETAIL_COLUMNS,
    SUMMARY_KEYS,
    TIMESTAMP_NTZ,
    build_schema,
    get_column_types,
)
from reelreport.schemas import SUMMARY as SUMMARY_SCHEMA
from reelreport.sources.store import MissingTable, Snapshot, Table

# Tables that readers query.
BASE_DETAIL = "detail"
DETAIL_EDITS = "detail_edits"
SUMMARY = "summary"
SUMMARY_DELTAS = "summary_differences"

# Writer-only state: source rows replaced by compacted edits, feed removals with no matching row
# yet, and the applied feed deltas and loaded entry ids, which prevent applying either twice.
DISPLACED_ROWS = "displaced_rows"
PENDING_REMOVALS = "waiting_removals"
CHANGE_LOG = "applied_changes"
LOADED_ENTRIES = "loaded_entries"

EDIT_TRACKING_TABLES = (
    DETAIL_EDITS,
    DISPLACED_ROWS,
    PENDING_REMOVALS,
    CHANGE_LOG,
    LOADED_ENTRIES,
)
REPORT_TABLES = (BASE_DETAIL, SUMMARY, SUMMARY_DELTAS, *EDIT_TRACKING_TABLES)
SORT_COLUMNS = ["film_id", "rental_id"]

# Metadata published with the tables:
#   layout         the partition Layout
#   window         the date range that the detail was extracted for
#   edits_from     the commit time before which feed changes are discarded
#   streamed       the detail is being populated from rental and payment streams
#   summary_stale  the detail has changed without a corresponding summary update
REPORT_METADATA_KEYS = ("layout", "window", "edits_from", "streamed", "summary_stale")

INPUT_BYTES_PER_BUCKET = 1 << 30
FEW_FILM_BUCKETS = 3
MAX_FILM_BUCKETS = 1021

# Rows created by edits have no return date, so they get a sentinel period before all others.
EDITS_PERIOD = -(10**9)


@dataclass(frozen=True)
class Layout:
    """Partition granularity of the tables. Affects performance only, never results."""

    film_buckets: int = FEW_FILM_BUCKETS
    period_days: int = 30

    @classmethod
    def sized_for(cls, df: DataFrame) -> Layout:
        """Choose a layout from the estimated size of ``df``, the report's main input."""
        num_buckets = math.ceil(estimate_size_bytes(df) / INPUT_BYTES_PER_BUCKET)
        if num_buckets <= FEW_FILM_BUCKETS:
            return cls()
        return cls(film_buckets=min(num_buckets, MAX_FILM_BUCKETS), period_days=7)

    @property
    def bucket_sql(self) -> str:
        return f"pmod(coalesce(film_id, 0), {self.film_buckets})"

    @property
    def period_sql(self) -> str:
        return f"nvl(floor(unix_date(date(return_date)) / {self.period_days}), {EDITS_PERIOD})"

    def bucket_of(self, film_id: int | None) -> int:
        return (film_id or 0) % self.film_buckets

    def period_of(self, day: date) -> int:
        return (day - date(1970, 1, 1)).days // self.period_days


def create_report(snapshot: Snapshot, layout: Layout) -> Snapshot:
    """Create the report's tables, empty, if they don't exist."""
    if SUMMARY in snapshot:
        return snapshot
    by_film = {"film_bucket": layout.bucket_sql}
    by_return_and_film = {"return_period": layout.period_sql, **by_film}
    by_removal = {"removes_from": f"IF(copies < 0, {layout.bucket_sql}, -1)"}
    clustered = layout.film_buckets > FEW_FILM_BUCKETS

    delta_types = {**get_column_types(DETAIL), "copies": BIGINT}
    total_types = dict.fromkeys(TOTAL_COLUMNS, BIGINT)
    change_log_schema = build_schema(
        **delta_types, change_id=BIGINT, changed_at=TIMESTAMP_NTZ
    )
    summary_schema = build_schema(**get_column_types(SUMMARY_SCHEMA), **total_types)
    summary_delta_schema = build_schema(
        **{key: summary_schema[key].dataType for key in SUMMARY_KEYS}, **total_types
    )
    detail_table = Table(
        DETAIL_WITH_LINEAGE, by_return_and_film, SORT_COLUMNS, clustered
    )
    edits_table = Table(
        build_schema(**delta_types, waiting=BIGINT), by_film, SORT_COLUMNS, clustered
    )
    new_tables = {
        BASE_DETAIL: detail_table,
        DISPLACED_ROWS: detail_table,
        DETAIL_EDITS: edits_table,
        PENDING_REMOVALS: edits_table,
        CHANGE_LOG: Table(change_log_schema, by_removal, ["change_id"], clustered),
        LOADED_ENTRIES: Table(build_schema(entry_id=BIGINT), sort_by=["entry_id"]),
        SUMMARY: Table(summary_schema, by_film, ["film_id"], clustered),
        SUMMARY_DELTAS: Table(summary_delta_schema, by_film, ["film_id"], clustered),
    }
    return replace(snapshot, tables={**snapshot.tables, **new_tables}).noting(
        layout=asdict(layout)
    )


def drop_report(snapshot: Snapshot) -> Snapshot:
    """Drop the report's tables if they exist."""
    return snapshot.drop(*REPORT_TABLES).noting(**dict.fromkeys(REPORT_METADATA_KEYS))


def truncate_report(snapshot: Snapshot) -> Snapshot:
    """Truncate the detail and summary tables, preserving their schemas."""
    if SUMMARY not in snapshot:
        return snapshot
    return create_report(drop_report(snapshot), get_layout(snapshot))


def get_layout(snapshot: Snapshot) -> Layout:
    if SUMMARY not in snapshot:
        raise MissingTable(f"there is no report in {snapshot.store.folder.path}")
    return Layout(**snapshot.notes["layout"])


def get_film_buckets(snapshot: Snapshot, df: DataFrame) -> set[int]:
    """Return the distinct film buckets that the rows of ``df`` map to."""
    buckets = df.selectExpr(get_layout(snapshot).bucket_sql).distinct()
    return {bucket for (bucket,) in buckets.collect()}


def get_window(snapshot: Snapshot) -> ReportWindow:
    """Return the window that the stored detail covers, or an empty one if it was never loaded."""
    dates = snapshot.notes.get("window")
    return (
        ReportWindow(*map(date.fromisoformat, dates))
        if dates
        else ReportWindow(None, None)
    )


def with_window(snapshot: Snapshot, window: ReportWindow) -> Snapshot:
    """Record the window that the stored detail covers."""
    dates = (
        None if window.is_empty else [str(window.earlier_date), str(window.later_date)]
    )
    return snapshot.noting(window=dates)


def read_detail(snapshot: Snapshot, **partitions: Container[int]) -> DataFrame:
    """Read the 13-column detail with all edits applied."""
    base_df = snapshot.read(BASE_DETAIL, **partitions).select(*DETAIL_COLUMNS)
    if not snapshot.parts(DETAIL_EDITS, **partitions):
        return base_df
    return apply_deltas(base_df, snapshot.read(DETAIL_EDITS, **partitions))


def read_detail_deltas(snapshot: Snapshot, **partitions: Container[int]) -> DataFrame:
    """Read the detail as signed deltas, which can be aggregated without applying the edits."""
    base_deltas = rows_to_deltas(snapshot.read(BASE_DETAIL, **partitions))
    if not snapshot.parts(DETAIL_EDITS, **partitions):
        return base_deltas
    return base_deltas.union(snapshot.read(DETAIL_EDITS, **partitions).drop("waiting"))


def read_extracted(snapshot: Snapshot) -> DataFrame:
    """Read the unedited rows extracted from the sources, with payment id and return date."""
    unedited = snapshot.truncate(BASE_DETAIL, return_period={EDITS_PERIOD})
    return unedited.adding(BASE_DETAIL, snapshot.parts(DISPLACED_ROWS)).read(
        BASE_DETAIL
    )


def read_totals(snapshot: Snapshot, **partitions: Container[int]) -> DataFrame:
    """Read the summary with its unrounded totals, re-aggregating only the films with deltas."""
    base_df = snapshot.read(SUMMARY, **partitions)
    if not snapshot.parts(SUMMARY_DELTAS, **partitions):
        return base_df
    deltas = snapshot.read(SUMMARY_DELTAS, **partitions)
    affected_df, unaffected_df = split_by_candidate_match(base_df, deltas, ["film_id"])
    merged_df = merge_totals(affected_df, deltas).filter("detail_rows > 0")
    return unaffected_df.unionByName(with_measures(merged_df))


def read_summary(snapshot: Snapshot) -> DataFrame:
    """Read the 9-column summary."""
    return read_totals(snapshot).select(SUMMARY_SCHEMA.names)


def read_changed_summaries(earlier: Snapshot, later: Snapshot) -> list[DataFrame]:
    """Read both versions' summaries, skipping unchanged films if only deltas were appended."""
    summaries = [read_summary(earlier), read_summary(later)]
    new_deltas = read_appended(earlier, later, SUMMARY_DELTAS, SUMMARY)
    if new_deltas is None:
        return summaries
    return [
        split_by_candidate_match(df, new_deltas, ["film_id"])[0] for df in summaries
    ]


def read_appended(
    earlier: Snapshot, later: Snapshot, delta_table: str, base_table: str
) -> DataFrame | None:
    """Return the rows appended to ``delta_table``, or None if either table changed otherwise."""
    added = later.added_since(earlier, delta_table)
    expected = earlier.adding(delta_table, added.parts(delta_table))
    is_append_only = all(
        expected.table(name) == later.table(name) for name in (base_table, delta_table)
    )
    return added.read(delta_table) if is_append_only else None
