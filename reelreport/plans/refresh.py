"""Full refresh: stage both report tables alongside the live ones, then swap them in atomically."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from reelreport.functions.periods import ReportWindow, timestamp_ntz_literal
from reelreport.operators.extract import extract_window_with_lineage
from reelreport.plans.edits import merge_change_feed
from reelreport.plans.tables import (
    CHANGE_LOG,
    REPORT_TABLES,
    BASE_DETAIL,
    Layout,
    with_window,
    create_report,
    drop_report,
)
from reelreport.sources.store import Snapshot, TableStore
from reelreport.sources.tables import Sources

STAGED_DETAIL = "staged_detail"


def stage_detail(
    store: TableStore,
    sources: Sources,
    window: ReportWindow,
    run_id: str | None = None,
    layout: Layout | None = None,
) -> Snapshot:
    """Stage the window's detail in a draft report with an empty summary, not yet visible to readers.

    This is the expensive half of a refresh. With a ``run_id`` the result is checkpointed, and a
    restart with the same id and window reuses the staged detail instead of extracting it again.
    """
    empty_report = create_report(
        Snapshot(store), layout or Layout.sized_for(sources.rental)
    )
    draft = with_window(empty_report, window).noting(summary_stale=True)
    checkpoint = {"run_id": run_id, **draft.notes}
    live = store.latest()
    if live.notes.get("staged") == checkpoint:
        return draft.put(BASE_DETAIL, live.table(STAGED_DETAIL))

    draft = draft.append(BASE_DETAIL, extract_window_with_lineage(sources, window))
    if run_id is not None:
        detail_table = draft.table(BASE_DETAIL)
        store.publish(
            "stage detail",
            lambda current: current.put(STAGED_DETAIL, detail_table).noting(
                staged=checkpoint
            ),
        )
    return draft


def swap_in(
    live: Snapshot, draft: Snapshot, effective_at: datetime | None = None
) -> Snapshot:
    """Replace the live report with a finished draft, discarding the live report's edits.

    ``effective_at`` is the refresh's position in the change feed's commit order. Changes at or after
    that time are replayed on the new report. Earlier ones are dropped, even if they arrive late.
    """
    swapped = drop_report(live).drop(STAGED_DETAIL).noting(staged=None, **draft.notes)
    for name in REPORT_TABLES:
        swapped = swapped.put(name, draft.table(name))
    if effective_at is None:
        return swapped

    swapped = swapped.noting(edits_from=str(effective_at))
    if CHANGE_LOG not in live or not live.parts(CHANGE_LOG):
        return swapped
    deltas_to_replay = live.read(CHANGE_LOG).filter(
        F.col("changed_at") >= timestamp_ntz_literal(effective_at)
    )
    return merge_change_feed(swapped, deltas_to_replay.distinct())
