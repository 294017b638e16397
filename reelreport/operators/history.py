"""Derive daily per-film history and per-change lineage from a change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.functions.lateness import is_late
from reelreport.operators.changes import (
    rows_to_deltas,
    changes_to_deduplicated_deltas,
    get_affected_row_deltas,
)
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.operators.ordering import assign_range_blocks
from reelreport.schemas import DETAIL_COLUMNS
from reelreport.sources.scratch import materialize


def build_film_history(detail: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each film's row and late-row counts, versioned by change date.

    The initial load is the version with a null ``valid_from``. Instead of replaying the feed for
    each day, this computes a running count per changed row and converts it to daily deltas per
    film. Both windows have at most one row per day in each partition. ``detail`` is read twice, so
    pass a materialized DataFrame.
    """
    deltas = changes_to_deduplicated_deltas(changes).selectExpr(
        *DETAIL_COLUMNS, "copies", "date(changed_at) AS day"
    )
    running_count = F.sum("copies").over(
        Window.partitionBy(*DETAIL_COLUMNS).orderBy("day")
    )
    daily_deltas = (
        deltas.unionByName(
            get_affected_row_deltas(detail, changes), allowMissingColumns=True
        )
        .groupBy(*DETAIL_COLUMNS, "day")
        .agg(F.sum("copies").alias("copies"))
        .withColumn("held", running_count)
        .filter("day IS NOT NULL")
        .selectExpr(
            *DETAIL_COLUMNS,
            "day",
            "greatest(held, 0) - greatest(held - copies, 0) AS copies",
        )
    )
    film_window = Window.partitionBy("film_id").orderBy("day")
    return (
        daily_deltas.unionByName(rows_to_deltas(detail), allowMissingColumns=True)
        .groupBy("film_id", "day")
        .agg(
            F.sum("copies").alias("gained"),
            F.sum(F.col("copies") * is_late().cast("int")).alias("gained_late"),
        )
        .select(
            "film_id",
            F.col("day").alias("valid_from"),
            F.lead("day").over(film_window).alias("valid_to"),
            F.sum("gained").over(film_window).alias("detail_rows"),
            F.sum("gained_late").over(film_window).alias("late_rows"),
        )
    )


def build_change_lineage(changes: DataFrame) -> DataFrame:
    """Return each change's predecessor, the first change in its chain, and its depth in the chain.

    Chains are resolved by pointer jumping. Each pass doubles the distance an unresolved change
    points back, so a chain of n changes takes about log2(n) passes over a shrinking set of rows.
    """
    unresolved_df = materialize(
        _find_predecessors(changes).selectExpr(
            "*",
            "coalesce(previous_change_id, change_id) AS ancestor",
            "IF(previous_change_id IS NULL, 0L, 1L) AS depth",
            "previous_change_id IS NULL AS done",
        ),
        "lineage",
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        resolved_dfs.append(unresolved_df.filter("done"))
        unresolved_df = unresolved_df.filter("NOT done")
        lineage_df = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df)
        if unresolved_df.isEmpty():
            return lineage_df.selectExpr(
                "change_id",
                "previous_change_id",
                "ancestor AS first_change_id",
                "depth",
            )
        unresolved_df = materialize(
            _advance_ancestor_pointers(unresolved_df, lineage_df), "lineage"
        )


def _find_predecessors(changes: DataFrame) -> DataFrame:
    """For each change, find the latest earlier change that produced the row it removes, if any.

    This is an as-of join keyed on the row image. One image can have any number of changes, so its
    deltas are split into range blocks, and the last producer from earlier blocks is carried
    forward into each block.
    """
    row_image = F.struct(*DETAIL_COLUMNS)
    deltas = changes_to_deduplicated_deltas(changes).select(
        F.xxhash64(row_image).alias("digest"),
        row_image.alias("image"),
        "change_id",
        "copies",
    )
    blocks_df = materialize(
        assign_range_blocks(deltas, ["digest", "change_id"]), "lineage-blocks"
    )
    blocks_df = blocks_df.withColumn(
        "producer", F.expr("IF(copies > 0, change_id, NULL)")
    )

    preceding_blocks_window = (
        Window.partitionBy("digest", "image")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_digests_df = blocks_df.groupBy("block").agg(
        F.max("digest").alias("digest")
    )
    carryover_df = (
        blocks_df.join(F.broadcast(boundary_digests_df), "digest", "semi")
        .groupBy("digest", "image", "block")
        .agg(F.max("producer").alias("producer"))
        .withColumn("producer", F.max("producer").over(preceding_blocks_window))
        .filter("producer IS NOT NULL")
    )
    # Carryover rows have a null change_id and sort first. A change's removal precedes its addition.
    block_window = Window.partitionBy("digest", "image", "block").orderBy(
        "change_id", "copies"
    )
    return (
        blocks_df.unionByName(carryover_df, allowMissingColumns=True)
        .withColumn("producer", F.max("producer").over(block_window))
        .filter("change_id IS NOT NULL")
        .groupBy("change_id")
        .agg(F.expr("max(producer) FILTER (WHERE copies < 0) AS previous_change_id"))
    )


def _advance_ancestor_pointers(
    unresolved_df: DataFrame, lineage_df: DataFrame
) -> DataFrame:
    """Point each unresolved change at its ancestor's ancestor."""
    ancestors_df = lineage_df.selectExpr(
        "change_id AS ancestor",
        "ancestor AS further",
        "depth AS distance",
        "done AS is_first",
    )
    joined_df = join_lookups(
        unresolved_df, Lookup(ancestors_df, "ancestor"), spread_by="change_id"
    )
    return joined_df.selectExpr(
        "change_id",
        "previous_change_id",
        "further AS ancestor",
        "depth + distance AS depth",
        "is_first AS done",
    )
