"""Summary maintenance: keep the stored summary consistent with the stored detail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.operators.joins import join_null_safe
from reelreport.operators.summary import (
    TOTAL_COLUMNS,
    find_differing_groups,
    total_moves,
    compute_totals_delta,
    with_measures,
)
from reelreport.plans.folding import compact_if_needed
from reelreport.plans.tables import (
    SUMMARY_DELTAS,
    SUMMARY,
    get_film_buckets,
    get_layout,
    read_detail_deltas,
    read_totals,
)
from reelreport.schemas import SUMMARY_KEYS, SUMMARY_MEASURES
from reelreport.sources.store import Snapshot

ALL_FILMS = -1


def rebuild_summary(snapshot: Snapshot) -> Snapshot:
    """Rebuild the entire summary from the stored detail."""
    rebuilt = with_measures(_recompute_totals(snapshot))
    return (
        snapshot.overwrite(SUMMARY, rebuilt)
        .truncate(SUMMARY_DELTAS)
        .noting(summary_stale=None)
    )


def refresh_film(snapshot: Snapshot, film_id: int | None) -> Snapshot:
    """Recompute the summary rows of a single film, or of every film for ``ALL_FILMS``."""
    if film_id == ALL_FILMS:
        return rebuild_summary(snapshot)
    buckets = {get_layout(snapshot).bucket_of(film_id)}
    film_filter = F.col("film_id").eqNullSafe(film_id)
    stale_totals = read_totals(snapshot, film_bucket=buckets).filter(film_filter)
    detail_deltas = read_detail_deltas(snapshot, film_bucket=buckets).filter(
        film_filter
    )
    return _adjust_summary(snapshot, compute_totals_delta(detail_deltas, stale_totals))


def refresh_films(snapshot: Snapshot, films: DataFrame) -> Snapshot:
    """Recompute the summary rows of every ``film_id`` in ``films``, which may be of any size.

    The semi join runs after aggregation, so a hot film's detail rows never skew a shuffle join.
    When ``films`` is small enough to broadcast, Spark pushes the join down to the scan.
    """
    buckets = get_film_buckets(snapshot, films)
    summary_deltas = compute_totals_delta(
        read_detail_deltas(snapshot, film_bucket=buckets),
        read_totals(snapshot, film_bucket=buckets),
    )
    film_ids = films.select("film_id").distinct()
    return _adjust_summary(
        snapshot, join_null_safe(summary_deltas, film_ids, ["film_id"], "semi")
    )


def apply_deltas_to_summary(snapshot: Snapshot, *batches: DataFrame) -> Snapshot:
    """Incrementally update the summary for ``batches`` of deltas just applied to the detail.

    Only the deltas are aggregated and only their films are written. Neither table is read unless
    the summary is stale, in which case those films are recomputed.
    """
    if snapshot.notes.get("summary_stale"):
        return refresh_films(snapshot, reduce(DataFrame.union, batches))
    return _adjust_summary(snapshot, *map(total_moves, batches))


def repair_summary(snapshot: Snapshot) -> Snapshot:
    """Correct every stored summary row that is inconsistent with the stored detail.

    The unrounded totals are compared too, since an error in one would surface after a later edit.
    """
    expected = with_measures(_recompute_totals(snapshot))
    mismatched = find_differing_groups(
        read_totals(snapshot), expected, (*SUMMARY_MEASURES, *TOTAL_COLUMNS)
    )
    delta_exprs = (
        f"nvl(new.{name}, 0) - nvl(old.{name}, 0) AS {name}" for name in TOTAL_COLUMNS
    )
    return _adjust_summary(
        snapshot, mismatched.selectExpr(*SUMMARY_KEYS, *delta_exprs)
    ).noting(summary_stale=None)


def describe_drift(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the groups that are missing, extra or stale in ``stored`` relative to ``expected``."""
    return find_differing_groups(stored, expected).selectExpr(
        *SUMMARY_KEYS,
        "CASE WHEN old IS NULL THEN 'missing' WHEN new IS NULL THEN 'extra'"
        " ELSE 'stale' END AS problem",
        "old.times_rented AS stored_times_rented",
        "new.times_rented AS true_times_rented",
    )


def _recompute_totals(snapshot: Snapshot) -> DataFrame:
    return total_moves(read_detail_deltas(snapshot)).filter("detail_rows > 0")


def _adjust_summary(snapshot: Snapshot, *batches: DataFrame) -> Snapshot:
    for summary_deltas in batches:
        snapshot = snapshot.append(SUMMARY_DELTAS, summary_deltas)
    return compact_if_needed(snapshot)
