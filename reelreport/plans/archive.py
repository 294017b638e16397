"""Tables retained across report windows: quarterly summaries, film history and audience sketches."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.analysis.estimates import build_audience_sketches
from reelreport.operators.extract import (
    is_partitioned_by_day,
    extract_detail_with_lineage,
)
from reelreport.operators.history import build_film_history
from reelreport.operators.summary import summarize_by_quarter
from reelreport.sources.store import Snapshot, Table, TableStore
from reelreport.sources.tables import Sources

QUARTERLY_SUMMARY = "quarterly_summary"
FILM_HISTORY = "film_history"
AUDIENCE_SKETCHES = "audience_sketches"


def quarter_number(day: date) -> int:
    """Return the partition value for a date's quarter, e.g. 20053 for Q3 2005."""
    return day.year * 10 + (day.month + 2) // 3


def rebuild_quarters(
    snapshot: Snapshot, sources: Sources, quarters: Collection[int]
) -> Snapshot:
    """Overwrite only the summary partitions for ``quarters``, given as ``quarter_number`` values."""
    rentals = sources.rental.filter(
        F.expr(_return_quarter_sql(sources)).isin(*quarters)
    )
    summaries = summarize_by_quarter(extract_detail_with_lineage(sources, rentals))
    snapshot = snapshot.create(QUARTERLY_SUMMARY, _build_quarterly_table(summaries))
    return snapshot.overwrite(QUARTERLY_SUMMARY, summaries, quarter=quarters)


def backfill_quarters(
    store: TableStore,
    sources: Sources,
    quarters_per_step: int = 8,
    *,
    run_id: str | None = None,
    closed_before: date | None = None,
) -> DataFrame:
    """Rebuild the summary of every quarter from the sources, and return all stored summaries.

    Late-arriving payments can change any quarter, so only the caller knows which ones are final.
    Quarters before the one containing ``closed_before`` are left unchanged.

    Each step scans the sources once and is committed separately. Rerunning an interrupted backfill
    with the same ``run_id`` resumes after its last completed step. Larger steps mean fewer scans
    but more work to redo after a failure.
    """
    live = store.latest()
    return_quarters = sources.rental.selectExpr(
        f"{_return_quarter_sql(sources)} AS quarter"
    ).dropna()
    target_quarters = {row.quarter for row in return_quarters.distinct().collect()}
    if QUARTERLY_SUMMARY in live:
        target_quarters |= live.partition_values(QUARTERLY_SUMMARY, "quarter")
    if closed_before:
        target_quarters = {
            quarter
            for quarter in target_quarters
            if quarter >= quarter_number(closed_before)
        }
    checkpoint_run_id, next_quarter = live.notes.get("backfill", (None, None))
    if run_id is not None and run_id == checkpoint_run_id:
        target_quarters = {
            quarter for quarter in target_quarters if quarter >= next_quarter
        }

    def rebuild_and_checkpoint(
        snapshot: Snapshot, quarters: list[int], remaining: list[int]
    ) -> Snapshot:
        checkpoint = [run_id, remaining[0]] if remaining else None
        return rebuild_quarters(snapshot, sources, quarters).noting(backfill=checkpoint)

    remaining = sorted(target_quarters)
    while remaining or QUARTERLY_SUMMARY not in live:
        step_quarters, remaining = (
            remaining[:quarters_per_step],
            remaining[quarters_per_step:],
        )
        live = store.publish(
            "backfill", rebuild_and_checkpoint, step_quarters, remaining
        )
    return live.read(QUARTERLY_SUMMARY)


def record_film_history(
    snapshot: Snapshot, detail: DataFrame, changes: DataFrame
) -> Snapshot:
    """Rebuild the film history table from a loaded detail and the changes made to it."""
    history = build_film_history(detail, changes)
    table = Table(history.schema, sort_by=["film_id", "valid_from"])
    return snapshot.put(FILM_HISTORY, table).append(FILM_HISTORY, history)


def record_audiences(
    snapshot: Snapshot, rental: DataFrame, inventory: DataFrame
) -> Snapshot:
    """Write audience sketches, overwriting only the quarter partitions that ``rental`` covers."""
    sketches = build_audience_sketches(rental, inventory)
    snapshot = snapshot.create(AUDIENCE_SKETCHES, _build_quarterly_table(sketches))
    return snapshot.overwrite_partitions(AUDIENCE_SKETCHES, sketches)


def _quarter_number_sql(date_sql: str) -> str:
    return f"year({date_sql}) * 10 + quarter({date_sql})"


def _return_quarter_sql(sources: Sources) -> str:
    is_partitioned = is_partitioned_by_day(sources.rental)
    return _quarter_number_sql("return_day" if is_partitioned else "date(return_date)")


def _build_quarterly_table(df: DataFrame) -> Table:
    return Table(
        df.schema, {"quarter": _quarter_number_sql("quarter_start")}, ["film_id"]
    )
