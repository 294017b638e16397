"""Top-N queries and row numbering that never send a whole table or group through a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelreport.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the first ``n`` rows with their ``position``. Each task emits only its local top N."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_rows_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``.

    Spark also applies a row number limit before the shuffle (WindowGroupLimit), so a large group
    shuffles at most ``n`` rows per task.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def assign_range_blocks(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows into blocks of similar size, numbered in sort order by ``block``.

    A running aggregate can then be computed within each block and carried across the few blocks.
    A skewed group spans as many blocks as it needs.
    """
    return df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())


def add_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Add a consecutive ``position`` starting at 1. ``order_by`` must not have ties.

    The sorted blocks are materialized so that counting and numbering see the same boundaries.
    """
    blocks = materialize(
        assign_range_blocks(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("serial", F.monotonically_increasing_id()),
        "numbered",
    )
    cumulative_rows = F.sum("block_rows").over(Window.orderBy("block"))
    block_offsets = (
        blocks.groupBy("block")
        .agg(F.count("*").alias("block_rows"), F.max("serial").alias("last_serial"))
        .select("block", (cumulative_rows - F.col("last_serial")).alias("shift"))
    )
    return blocks.join(F.broadcast(block_offsets), "block").select(
        F.expr("serial + shift AS position"), *df.columns
    )
