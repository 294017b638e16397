"""Edit the stored detail by statement, change feed or manual entry, keeping the summary in sync."""

from __future__ import annotations

from collections.abc import Container, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.functions.periods import timestamp_ntz_literal
from reelreport.operators.changes import (
    rows_to_deltas,
    compute_effective_deltas,
    changes_to_deduplicated_deltas,
    consolidate_deltas,
    build_update_deltas,
)
from reelreport.operators.conform import (
    REJECTED_ENTRY_SCHEMA,
    get_valid_entries,
    cast_to_column_type,
    conform_rows,
    get_rejected_entries,
)
from reelreport.operators.joins import exclude_known_keys, split_by_candidate_match
from reelreport.operators.pruning import prune_by_id_ranges
from reelreport.plans.folding import compact_if_needed
from reelreport.plans.tables import (
    CHANGE_LOG,
    DETAIL_EDITS,
    LOADED_ENTRIES,
    SORT_COLUMNS,
    BASE_DETAIL,
    PENDING_REMOVALS,
    read_appended,
    read_detail,
)
from reelreport.plans.upkeep import apply_deltas_to_summary
from reelreport.schemas import DETAIL_COLUMNS
from reelreport.sources.store import Snapshot, Table

QUARANTINE = "quarantine"


def insert_rows(snapshot: Snapshot, rows: DataFrame) -> Snapshot:
    """Insert detail rows. A value that doesn't fit its column type fails the whole insert."""
    return record_deltas(snapshot, rows_to_deltas(conform_rows(rows)))


class EditStatement:
    """A step that updates or deletes the rows matching ``condition``. Use one instance per publish.

    ``assignments`` maps column names to Columns or SQL expressions. Pass None to delete the rows.

    After a commit conflict it retries incrementally, at a cost proportional to the concurrent edits
    rather than the table size. Deltas are additive, so those already written are kept and corrected
    by running the statement on the concurrent deltas. It recomputes from scratch only if a
    concurrent commit rewrote the detail, or if the statement is nondeterministic.
    """

    def __init__(
        self, condition: Column | str, assignments: Mapping[str, Column | str] | None
    ):
        self._condition = condition
        self._assignments = assignments
        self._seen: Snapshot | None = None
        self._batches: list[DataFrame] = []

    def __call__(self, snapshot: Snapshot) -> Snapshot:
        concurrent_deltas = None
        if self._seen is not None and _is_deterministic(self._batches[0]):
            concurrent_deltas = read_appended(
                self._seen, snapshot, DETAIL_EDITS, BASE_DETAIL
            )
        if concurrent_deltas is None:
            self._batches = [
                self._edit(
                    rows_to_deltas(read_detail(snapshot).filter(self._condition))
                )
            ]
        else:
            self._batches.append(
                self._edit(
                    consolidate_deltas(concurrent_deltas).filter(self._condition)
                )
            )
        self._seen = snapshot
        return record_deltas(snapshot, *self._batches)

    def _edit(self, matched_deltas: DataFrame) -> DataFrame:
        if self._assignments is None:
            return consolidate_deltas(
                matched_deltas.withColumn("copies", -F.col("copies"))
            )
        new_values = {
            name: cast_to_column_type(
                name, F.expr(value) if isinstance(value, str) else value
            )
            for name, value in self._assignments.items()
        }
        return consolidate_deltas(build_update_deltas(matched_deltas, new_values))


def apply_changes(
    snapshot: Snapshot, changes: DataFrame, defer_summary: bool = False
) -> Snapshot:
    """Merge a change feed batch idempotently: changes that were already merged are ignored."""
    if "edits_from" in snapshot.notes:
        changes = changes.filter(
            F.col("changed_at") >= timestamp_ntz_literal(snapshot.notes["edits_from"])
        )
    return merge_change_feed(
        snapshot, changes_to_deduplicated_deltas(changes), defer_summary
    )


def merge_change_feed(
    snapshot: Snapshot, deltas: DataFrame, defer_summary: bool = False
) -> Snapshot:
    """Append a feed's deltas to the change log, and apply those that were not already logged.

    The log is written first and read back, so the deltas are computed once, even across commit
    retries. Its partition values identify the buckets that the batch removes rows from. Only those
    buckets are read, pruned to the film and rental ids of the removed rows.
    """
    logged = snapshot.append(CHANGE_LOG, deltas)
    batch = logged.added_since(snapshot, CHANGE_LOG)
    deltas = batch.read(CHANGE_LOG)
    buckets = batch.partition_values(CHANGE_LOG, "removes_from")
    base_rows = _find_candidate_rows(
        snapshot, BASE_DETAIL, deltas.filter("copies < 0"), film_bucket=buckets
    )
    edits = _find_candidate_rows(
        snapshot.adding(DETAIL_EDITS, snapshot.parts(PENDING_REMOVALS)),
        DETAIL_EDITS,
        deltas,
    )
    current_state = edits.unionByName(
        rows_to_deltas(base_rows), allowMissingColumns=True
    )

    new_deltas = exclude_known_keys(deltas, snapshot.read(CHANGE_LOG), "change_id")
    edited = record_deltas(
        logged,
        compute_effective_deltas(current_state, new_deltas),
        defer_summary=defer_summary,
    )
    return snapshot if edited == logged and new_deltas.isEmpty() else edited


def load_entries(snapshot: Snapshot, entries: DataFrame) -> Snapshot:
    """Load valid manual entries into the detail and quarantine the rest, once per ``entry_id``."""
    new_entries = exclude_known_keys(entries, snapshot.read(LOADED_ENTRIES), "entry_id")
    valid_entries = get_valid_entries(new_entries).distinct()
    return snapshot.side_by_side(
        lambda current: record_deltas(current, rows_to_deltas(valid_entries)),
        lambda current: current.append(LOADED_ENTRIES, valid_entries),
        lambda current: quarantine_refused(current, entries),
    )


def create_quarantine(snapshot: Snapshot) -> Snapshot:
    """Create the table of rejected entries if it doesn't exist. It is preserved across refreshes."""
    return snapshot.create(QUARANTINE, Table(REJECTED_ENTRY_SCHEMA))


def quarantine_refused(snapshot: Snapshot, entries: DataFrame) -> Snapshot:
    """Quarantine invalid entries with their raw values and validation errors for staff to correct."""
    snapshot = create_quarantine(snapshot)
    new_entries = exclude_known_keys(entries, snapshot.read(QUARANTINE), "entry_id")
    return snapshot.append(QUARANTINE, get_rejected_entries(new_entries).distinct())


def record_deltas(
    snapshot: Snapshot, *batches: DataFrame, defer_summary: bool = False
) -> Snapshot:
    """Append deltas to the detail and update the summary, unless ``defer_summary`` is set.

    The summary step reads the written deltas back, so they are computed once. Each batch is written
    and aggregated separately, so a retry with an extra batch can reuse the earlier writes.
    """
    edited = snapshot
    for deltas in batches:
        pending_removals = F.col("waiting") if "waiting" in deltas.columns else F.lit(0)
        edited = edited.append(
            DETAIL_EDITS, deltas.withColumn("waiting", pending_removals)
        )
    if edited == snapshot:
        return snapshot
    if defer_summary:
        return compact_if_needed(edited.noting(summary_stale=True))
    new_parts = edited.added_since(snapshot, DETAIL_EDITS).parts(DETAIL_EDITS)
    return apply_deltas_to_summary(
        edited,
        *(
            edited.holding(DETAIL_EDITS, [part]).read(DETAIL_EDITS)
            for part in new_parts
        ),
    )


def _is_deterministic(rows: DataFrame) -> bool:
    return rows._jdf.queryExecution().analyzed().deterministic()


def _find_candidate_rows(
    snapshot: Snapshot, table: str, deltas: DataFrame, **partitions: Container[int]
) -> DataFrame:
    """Return the table's rows that match a row in ``deltas``, possibly with false positives."""
    df = snapshot.read(table, **partitions)
    if not snapshot.parts(table, **partitions):
        return df
    return split_by_candidate_match(
        prune_by_id_ranges(df, deltas, SORT_COLUMNS), deltas, DETAIL_COLUMNS
    )[0]
