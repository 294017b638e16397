"""The summary report: each film's popularity, rental duration and late returns.

The five published measures are rounded and not additive. They are derived from six additive
totals, so a change to the detail is applied to the summary as a delta of those totals, without
rescanning the film's other rows (the counting method of Gupta, Mumick and Subrahmanian,
"Maintaining Views Incrementally", SIGMOD 1993).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.lateness import days_overdue, is_overpaid
from reelreport.functions.periods import truncate_to_quarter
from reelreport.schemas import SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_MEASURES

TOTAL_COLUMNS = (
    "detail_rows",
    "late_rows",
    "days_count",
    "days_sum",
    "overrun_count",
    "overrun_sum",
)


def _rounded_mean_sql(total: str, count: str) -> str:
    return f"IF({count} > 0, 2 * {total} DIV {count} - {total} DIV {count}, NULL)"


# Rows with a null film_id are included in the totals, but don't count as rentals.
_TIMES_RENTED_SQL = "IF(film_id IS NULL, 0, detail_rows)"
MEASURES_SQL = (
    f"{_TIMES_RENTED_SQL} AS times_rented",
    "late_rows AS times_returned_late",
    f"{_rounded_mean_sql('days_sum', 'days_count')}::DECIMAL(10, 0) AS average_days_rented",
    f"nvl({_rounded_mean_sql('overrun_sum', 'overrun_count')}, 0)::DECIMAL(10, 0)"
    " AS average_days_returned_late",
    f"(nvl({_rounded_mean_sql('10000 * late_rows', _TIMES_RENTED_SQL)}, 0) * 0.01)::DECIMAL(5, 2)"
    " AS percentage_returned_late",
)


def aggregate_totals(detail: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the additive totals, grouped by the ``within`` columns and the summary keys."""
    keys = (*within, *SUMMARY_KEYS)
    return _sum_totals(detail.select(*keys, *_build_total_exprs(F.expr("1L"))), keys)


def total_moves(moves: DataFrame) -> DataFrame:
    """Aggregate row deltas into totals, weighting each row by ``copies`` (negative for removals)."""
    return _sum_totals(
        moves.select(*SUMMARY_KEYS, *_build_total_exprs(F.col("copies"))), SUMMARY_KEYS
    )


def merge_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Sum two sets of totals by summary group."""
    columns = (*SUMMARY_KEYS, *TOTAL_COLUMNS)
    return _sum_totals(
        totals.select(*columns).union(other_totals.select(*columns)), SUMMARY_KEYS
    )


def compute_totals_delta(moves: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the totals of ``moves`` minus ``totals``, by summary group."""
    contributions = moves.select(*SUMMARY_KEYS, *_build_total_exprs(F.col("copies")))
    negated_totals = totals.selectExpr(
        *SUMMARY_KEYS, *(f"-{name}" for name in TOTAL_COLUMNS)
    )
    return _sum_totals(contributions.union(negated_totals), SUMMARY_KEYS)


def with_measures(totals: DataFrame) -> DataFrame:
    """Add the five measures, each rounded once from the exact quotient."""
    return totals.selectExpr("*", *MEASURES_SQL)


def summarize(detail: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``detail`` into the nine summary columns, additionally grouped by ``within``."""
    return with_measures(aggregate_totals(detail, within)).select(
        *within, *SUMMARY_COLUMNS
    )


def summarize_by_quarter(detail_with_lineage: DataFrame) -> DataFrame:
    """Summarize each calendar quarter of ``return_date``, keyed by ``quarter_start``."""
    detail_with_quarter = detail_with_lineage.withColumn(
        "quarter_start", truncate_to_quarter("return_date")
    )
    return summarize(detail_with_quarter, within=["quarter_start"])


def find_differing_groups(
    old: DataFrame, new: DataFrame, compare_columns: Sequence[str] = SUMMARY_MEASURES
) -> DataFrame:
    """Return the groups in which two summaries differ on ``compare_columns``.

    The values are returned in the structs ``old`` and ``new``; the side missing a group is null.
    """

    def prepare_join_side(summary: DataFrame, name: str) -> DataFrame:
        return summary.select(
            *SUMMARY_KEYS, F.struct(*compare_columns).alias(name)
        ).alias(f"{name}_side")

    join_condition = " AND ".join(
        f"old_side.{key} <=> new_side.{key}" for key in SUMMARY_KEYS
    )
    key_exprs = (
        f"coalesce(old_side.{key}, new_side.{key}) AS {key}" for key in SUMMARY_KEYS
    )
    return (
        prepare_join_side(old, "old")
        .join(prepare_join_side(new, "new"), F.expr(join_condition), "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(*key_exprs, "old", "new")
    )


def diff_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and altered summary rows, with their old and new measures."""
    return find_differing_groups(old, new).selectExpr(
        *SUMMARY_KEYS,
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'"
        " ELSE 'altered' END AS change",
        *(f"old.{name} AS old_{name}" for name in SUMMARY_MEASURES),
        *(f"new.{name} AS new_{name}" for name in SUMMARY_MEASURES),
    )


def _build_total_exprs(copies: Column) -> list[Column]:
    """Build expressions for a detail row's contribution to each total, weighted by ``copies``."""
    is_late = is_overpaid()
    days_rented = F.col("days_rented")
    zero = F.lit(0)
    overrun = F.when(is_late, days_overdue())
    contributions = {
        "detail_rows": copies,
        "late_rows": F.when(is_late, copies),
        "days_count": F.when(days_rented.isNotNull(), copies),
        "days_sum": days_rented * copies,
        "overrun_count": F.when(overrun.isNotNull(), copies),
        "overrun_sum": overrun * copies,
    }
    return [F.coalesce(contributions[name], zero).alias(name) for name in TOTAL_COLUMNS]


def _sum_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in TOTAL_COLUMNS)
    )
