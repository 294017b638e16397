"""A materialized list of the most-rented films, refreshed whenever the summary changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.analysis.popularity import top_films
from reelreport.operators.sizes import is_broadcastable
from reelreport.plans.tables import SUMMARY_DELTAS, SUMMARY, read_summary
from reelreport.sources.store import Snapshot, Step, Table

TOP_FILMS = "top_films"


def keep_top_list(snapshot: Snapshot, count: int) -> Snapshot:
    """Start maintaining a materialized list of the top ``count`` films."""
    if snapshot.notes.get("top_count") == count:
        return snapshot
    return _refresh_top_films(snapshot.noting(top_count=count))


def with_top_films_refresh(step: Step) -> Step:
    """Wrap a step to also refresh the top films list, if it is enabled and the summary changed."""

    def wrapper(snapshot: Snapshot, *args: object) -> Snapshot:
        result = step(snapshot, *args)
        summary_tables = (SUMMARY, SUMMARY_DELTAS)
        changed = any(
            result.tables.get(name) != snapshot.tables.get(name)
            for name in summary_tables
        )
        return (
            _refresh_top_films(result)
            if changed and "top_count" in result.notes
            else result
        )

    return wrapper


def _refresh_top_films(snapshot: Snapshot) -> Snapshot:
    if SUMMARY not in snapshot:
        return snapshot.drop(TOP_FILMS)
    count = snapshot.notes["top_count"]
    top_df = top_films(_get_top_film_candidates(snapshot, count), count)
    return snapshot.put(TOP_FILMS, Table(top_df.schema)).append(TOP_FILMS, top_df)


def _get_top_film_candidates(snapshot: Snapshot, count: int) -> DataFrame:
    """Return the summary rows that could rank in the top ``count``.

    Usually enough rows still meet the previous list's minimum rental count, and Parquet statistics
    skip almost all the rest. If counts have dropped and too few rows do, any film may qualify,
    even an unchanged one, so fall back to the full summary.
    """
    summary = read_summary(snapshot)
    if TOP_FILMS not in snapshot or is_broadcastable(summary):
        return summary
    (threshold,) = snapshot.read(TOP_FILMS).agg(F.min("times_rented")).first()
    candidates = summary.filter(F.col("times_rented") >= threshold)
    return candidates if candidates.count() >= count else summary
