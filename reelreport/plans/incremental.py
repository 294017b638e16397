"""Incrementally load new source rows into the stored report without a full refresh."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.periods import ReportWindow, timestamp_ntz_literal
from reelreport.operators.changes import rows_to_deltas
from reelreport.operators.extract import (
    filter_returned_rentals,
    extract_detail_with_lineage,
    extract_window_with_lineage,
)
from reelreport.operators.joins import exclude_known_keys
from reelreport.plans.tables import (
    DISPLACED_ROWS,
    DETAIL_EDITS,
    EDITS_PERIOD,
    BASE_DETAIL,
    EDIT_TRACKING_TABLES,
    with_window,
    get_layout,
    read_extracted,
    get_window,
)
from reelreport.plans.upkeep import apply_deltas_to_summary
from reelreport.schemas import DETAIL_COLUMNS
from reelreport.sources.scratch import materialize
from reelreport.sources.store import Snapshot
from reelreport.sources.tables import Sources


def append_extracted(snapshot: Snapshot, detail_with_lineage: DataFrame) -> Snapshot:
    """Append rows from ``extract_detail_with_lineage`` and upsert their films into the summary."""
    appended = snapshot.append(BASE_DETAIL, detail_with_lineage)
    if appended == snapshot:
        return snapshot
    return apply_deltas_to_summary(
        appended,
        rows_to_deltas(appended.added_since(snapshot, BASE_DETAIL).read(BASE_DETAIL)),
    )


def merge_payments(
    snapshot: Snapshot, sources: Sources, payments: DataFrame
) -> Snapshot:
    """Append detail rows for payments posted after the load, deduplicated by ``payment_id``."""
    if snapshot.notes.get("streamed"):
        raise ValueError(
            "this report takes its payments from a stream; send these there too"
        )
    payments = payments.select("payment_id", "rental_id", "amount")
    new_payments = exclude_known_keys(payments, read_extracted(snapshot), "payment_id")
    sources = replace(
        sources,
        payment=materialize(new_payments.dropDuplicates(["payment_id"]), "fresh"),
    )
    return append_extracted(
        snapshot, extract_window_with_lineage(sources, get_window(snapshot))
    )


def advance_window(
    snapshot: Snapshot, sources: Sources, window: ReportWindow
) -> Snapshot:
    """Advance the report to a later window: expire earlier returns and extract the new ones.

    Expired period partitions are dropped, and only the one containing the new start date is
    rewritten. As in a full refresh, edits are discarded. Days covered by both windows are not
    re-read from the sources, so late-arriving payments for them need ``merge_payments``.
    """
    old_window = get_window(snapshot)
    if window == old_window:
        return snapshot
    if old_window.is_empty or window.is_empty:
        raise ValueError(
            "only a loaded report can advance, and only to a window that isn't empty"
        )
    if (
        window.earlier_date < old_window.earlier_date
        or window.later_date < old_window.later_date
    ):
        raise ValueError(
            f"cannot advance from {old_window} back to {window}; run a full refresh"
        )

    restored = snapshot.adding(BASE_DETAIL, snapshot.parts(DISPLACED_ROWS))
    restored = reduce(Snapshot.truncate, EDIT_TRACKING_TABLES, restored)
    first_period = get_layout(snapshot).period_of(window.earlier_date)
    expiring_periods = range(EDITS_PERIOD, first_period + 1)
    is_retained = F.coalesce(
        F.col("return_date") >= timestamp_ntz_literal(window.earlier_date), F.lit(False)
    )
    retained_rows = restored.read(BASE_DETAIL, return_period={first_period}).filter(
        is_retained
    )
    trimmed = restored.overwrite(
        BASE_DETAIL, retained_rows, return_period=expiring_periods
    )

    incremental_window = ReportWindow(
        max(old_window.later_date, window.earlier_date), window.later_date
    )
    new_rentals = filter_returned_rentals(sources.rental, incremental_window).filter(
        ~old_window.holds("return_date")
    )
    # Materialize the few new rentals so the optimizer doesn't estimate them at the full table's size.
    appended = trimmed.append(
        BASE_DETAIL,
        extract_detail_with_lineage(sources, materialize(new_rentals, "returns")),
    )

    deltas = (
        rows_to_deltas(appended.added_since(trimmed, BASE_DETAIL).read(BASE_DETAIL)),
        rows_to_deltas(snapshot.read(DISPLACED_ROWS)),
        rows_to_deltas(
            restored.read(BASE_DETAIL, return_period=expiring_periods).filter(
                ~is_retained
            ),
            copies=-1,
        ),
        snapshot.read(DETAIL_EDITS).selectExpr(*DETAIL_COLUMNS, "-copies AS copies"),
    )
    return with_window(
        apply_deltas_to_summary(appended, reduce(DataFrame.union, deltas)), window
    )
