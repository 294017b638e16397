"""Compact detail edits and summary deltas into the base tables without changing query results.

Readers broadcast the pending deltas. A write that pushes them over the broadcast limit therefore
compacts them immediately, so that no read has to shuffle a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.operators.changes import (
    rows_to_deltas,
    consolidate_deltas,
    explode_copies,
)
from reelreport.operators.joins import can_broadcast_fingerprints, split_by_fingerprint
from reelreport.plans.tables import (
    SUMMARY_DELTAS,
    DISPLACED_ROWS,
    DETAIL_EDITS,
    BASE_DETAIL,
    SUMMARY,
    PENDING_REMOVALS,
    get_film_buckets,
    read_totals,
)
from reelreport.schemas import DETAIL_COLUMNS
from reelreport.sources.housekeeping import MAX_FOLDERS, compact
from reelreport.sources.store import Snapshot


def compact_report(snapshot: Snapshot, max_folders: int = MAX_FOLDERS) -> Snapshot:
    """Compact all pending deltas, and merge the small files left by repeated appends."""
    if SUMMARY in snapshot:
        snapshot = snapshot.side_by_side(fold_edits, fold_differences)
    return compact(snapshot, max_folders)


def compact_if_needed(snapshot: Snapshot) -> Snapshot:
    """Compact the detail edits or summary deltas if they are too large for readers to broadcast."""
    if snapshot.parts(DETAIL_EDITS) and not can_broadcast_fingerprints(
        snapshot.read(DETAIL_EDITS)
    ):
        snapshot = fold_edits(snapshot)
    if snapshot.parts(SUMMARY_DELTAS) and not can_broadcast_fingerprints(
        snapshot.read(SUMMARY_DELTAS)
    ):
        snapshot = fold_differences(snapshot)
    return snapshot


def fold_differences(snapshot: Snapshot) -> Snapshot:
    """Rewrite the summary buckets that have pending deltas."""
    buckets = snapshot.partition_values(SUMMARY_DELTAS, "film_bucket")
    if not buckets:
        return snapshot
    totals = read_totals(snapshot, film_bucket=buckets)
    return snapshot.overwrite(SUMMARY, totals, film_bucket=buckets).truncate(
        SUMMARY_DELTAS
    )


def fold_edits(snapshot: Snapshot) -> Snapshot:
    """Rewrite the detail buckets that edits removed rows from, and append the inserted rows.

    Source rows that may match a removal are saved to ``DISPLACED_ROWS``, so that advancing the
    window can restore them. Their remaining copies are stored as if an edit had inserted them.
    """
    if not snapshot.parts(DETAIL_EDITS):
        return snapshot
    edits = snapshot.read(DETAIL_EDITS)
    removals = edits.filter("copies < 0")
    buckets = get_film_buckets(snapshot, removals)
    base_rows = snapshot.read(BASE_DETAIL, film_bucket=buckets)
    candidate_rows, unaffected_rows = split_by_fingerprint(
        base_rows, removals, DETAIL_COLUMNS
    )
    merged_rows = explode_copies(
        consolidate_deltas(rows_to_deltas(candidate_rows).union(edits.drop("waiting")))
    )
    compacted_rows = unaffected_rows.unionByName(merged_rows, allowMissingColumns=True)
    return snapshot.side_by_side(
        lambda current: current.overwrite(
            BASE_DETAIL, compacted_rows, film_bucket=buckets
        ).truncate(DETAIL_EDITS),
        lambda current: current.append(
            DISPLACED_ROWS, candidate_rows.filter("return_date IS NOT NULL")
        ),
        lambda current: current.overwrite(
            PENDING_REMOVALS,
            _get_pending_removals(edits.union(current.read(PENDING_REMOVALS))),
        ),
    )


def _get_pending_removals(edits: DataFrame) -> DataFrame:
    grouped_edits = edits.filter("waiting != 0").groupBy(*DETAIL_COLUMNS)
    net_removals = grouped_edits.agg(
        F.expr("0L AS copies"), F.sum("waiting").alias("waiting")
    )
    return net_removals.filter("waiting > 0")
