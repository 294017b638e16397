"""Apply inserts, updates and deletes to a table with no primary key and possible duplicate rows.

Every change is converted to *deltas*: full detail rows with a signed ``copies`` count, +1 for an
added row and -1 for a removed one. A row's multiplicity is the sum of its counts, floored at zero.
Addition is order-independent, so a change feed may arrive in any order and in any batches. A
removal that arrives before its row stays pending until the change that adds the row arrives.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.operators.joins import split_by_candidate_match
from reelreport.operators.sizes import shuffle_partitions
from reelreport.schemas import DETAIL_COLUMNS

ADDS_ROW_CONDITION = "op IN ('INSERT', 'UPDATE')"
REMOVES_ROW_CONDITION = "op IN ('UPDATE', 'DELETE')"

# Maximum number of copies exploded from a single row. Larger counts are split into chunks.
MAX_COPIES_PER_CHUNK = 100_000


def changes_to_deltas(changes: DataFrame) -> DataFrame:
    """Convert changes to deltas with ``change_id`` and ``changed_at``, ignoring unknown ops."""
    old_columns, new_columns = (
        [f"{prefix}_{name}" for name in DETAIL_COLUMNS] for prefix in ("old", "new")
    )
    stacked_df = changes.selectExpr(
        "change_id",
        "changed_at",
        "op",
        _build_delta_stack_expr(old_columns, new_columns),
    )
    return stacked_df.filter(
        f"IF(copies > 0, {ADDS_ROW_CONDITION}, {REMOVES_ROW_CONDITION})"
    ).drop("op")


def changes_to_deduplicated_deltas(changes: DataFrame) -> DataFrame:
    """Return ``changes_to_deltas`` with redelivered changes deduplicated."""
    return changes_to_deltas(changes).distinct()


def get_affected_row_deltas(detail: DataFrame, changes: DataFrame) -> DataFrame:
    """Return +1 deltas for the detail rows a feed may affect, possibly with false positives."""
    affected_df, _ = split_by_candidate_match(
        detail, changes_to_deltas(changes), DETAIL_COLUMNS
    )
    return rows_to_deltas(affected_df)


def rows_to_deltas(df: DataFrame, copies: int = 1) -> DataFrame:
    """Return deltas that add each row of ``df``, or remove it if ``copies=-1``."""
    return df.selectExpr(*DETAIL_COLUMNS, f"{copies}L AS copies")


def build_update_deltas(df: DataFrame, assignments: Mapping[str, Column]) -> DataFrame:
    """Return deltas that replace each row of ``df`` with its updated version.

    Assignments are evaluated against the old values. A row that is already a delta is replaced
    ``copies`` times.
    """
    copies_sql = "copies" if "copies" in df.columns else "1L"
    assigned_df = df.withColumns(
        {f"new_{name}": value for name, value in assignments.items()}
    )
    new_columns = [
        f"new_{name}" if name in assignments else name for name in DETAIL_COLUMNS
    ]
    return assigned_df.selectExpr(
        _build_delta_stack_expr(list(DETAIL_COLUMNS), new_columns, copies_sql)
    )


def consolidate_deltas(deltas: DataFrame) -> DataFrame:
    """Sum the deltas for each distinct row, dropping those that net to zero."""
    return (
        deltas.groupBy(*DETAIL_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .filter("copies != 0")
    )


def apply_deltas(detail: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas to the detail. Only detail rows that may match a removal are aggregated."""
    deltas = deltas.select(*DETAIL_COLUMNS, "copies")
    candidates_df, unaffected_df = split_by_candidate_match(
        detail, deltas.filter("copies < 0"), DETAIL_COLUMNS
    )
    merged_df = explode_copies(
        consolidate_deltas(rows_to_deltas(candidates_df).unionByName(deltas))
    )
    return unaffected_df.select(*DETAIL_COLUMNS).unionByName(merged_df)


def explode_copies(counts_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times. Large counts are first split into chunks across tasks."""
    chunks_df = (
        counts_df.filter(f"copies > {MAX_COPIES_PER_CHUNK}")
        .withColumn(
            "done",
            F.expr(f"explode(sequence(0L, copies - 1, {MAX_COPIES_PER_CHUNK}L))"),
        )
        .repartition(shuffle_partitions(counts_df), "done", *DETAIL_COLUMNS)
        .selectExpr(
            *DETAIL_COLUMNS, f"least(copies - done, {MAX_COPIES_PER_CHUNK}) AS copies"
        )
    )
    return (
        counts_df.filter(f"copies BETWEEN 1 AND {MAX_COPIES_PER_CHUNK}")
        .unionByName(chunks_df)
        .withColumn("copy", F.expr("explode(sequence(1L, copies))"))
        .select(*DETAIL_COLUMNS)
    )


def compute_effective_deltas(state_df: DataFrame, feed_deltas: DataFrame) -> DataFrame:
    """Return a feed's effective change to each row's ``copies`` and ``waiting`` counts.

    ``state_df`` must sum to the current ``copies`` of each row the feed removes, and to the pending
    removals (``waiting``) of each row it adds. An unmatched removal stays pending and cancels the
    next identical row added by the feed. It never cancels rows added in any other way.
    """
    incoming_df = feed_deltas.selectExpr(*DETAIL_COLUMNS, "copies AS moved")
    sum_exprs = (
        F.expr(f"nvl(sum({name}), 0) AS {name}")
        for name in ("copies", "waiting", "moved")
    )
    effective_sql = (
        "IF(moved > 0, greatest(moved - waiting, 0), greatest(moved, -copies))"
    )
    return (
        state_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy(*DETAIL_COLUMNS)
        .agg(*sum_exprs)
        .filter("moved != 0")
        .selectExpr(
            *DETAIL_COLUMNS,
            f"{effective_sql} AS copies",
            f"{effective_sql} - moved AS waiting",
        )
    )


def affected_films(changes: DataFrame) -> DataFrame:
    """Return each film whose summary a feed invalidates, with the number of changes affecting it.

    An update that changes ``film_id`` affects both films. A null ``film_id`` is its own group.
    """
    stack_sql = f"stack(2, {REMOVES_ROW_CONDITION}, old_film_id, {ADDS_ROW_CONDITION}, new_film_id) AS (touched, film_id)"
    return (
        changes.selectExpr("change_id", stack_sql)
        .filter("touched")
        .groupBy("film_id")
        .agg(F.count_distinct("change_id").alias("changes"))
    )


def unmatched_changes(detail: DataFrame, changes: DataFrame) -> DataFrame:
    """Return rows with more removals than there are copies in the detail and feed combined."""
    return (
        changes_to_deduplicated_deltas(changes)
        .unionByName(get_affected_row_deltas(detail, changes), allowMissingColumns=True)
        .groupBy(*DETAIL_COLUMNS)
        .agg(
            F.expr("min(change_id) FILTER (WHERE copies < 0) AS first_change_id"),
            F.expr("count_if(copies < 0) AS removals"),
            F.expr("count_if(copies > 0) AS available"),
        )
        .filter("removals > available")
        .select("first_change_id", "rental_id", "film_id", "removals", "available")
    )


def _build_delta_stack_expr(
    old_columns: list[str], new_columns: list[str], copies_sql: str = "1L"
) -> str:
    return (
        f"stack(2, {', '.join(old_columns)}, -{copies_sql}, {', '.join(new_columns)}, {copies_sql})"
        f" AS ({', '.join(DETAIL_COLUMNS)}, copies)"
    )
