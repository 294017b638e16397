"""Data skipping: read only the parts of a large table that the other side of a join can match."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.operators.sizes import is_broadcastable

MAX_ROWS = 5_000
MAX_RANGES = 48

Range = tuple[int, int]


def prune_by_id_ranges(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter a large table to the id ranges that ``other_df`` covers in each of ``columns``.

    The pushed-down filter lets Parquet skip whole files and pages of a sorted table. It uses
    ranges because Parquet evaluates a long IN list only by its minimum and maximum. An outlier id
    gets its own range. Nulls and some other non-matching rows remain, so this is only a prefilter
    for the actual join.
    """
    if is_broadcastable(df):
        return df
    head_rows = other_df.select(*columns).take(MAX_ROWS + 1)
    for column in columns:
        if len(head_rows) <= MAX_ROWS:
            id_ranges = [
                (value, value) for value in {row[column] for row in head_rows} - {None}
            ]
        else:
            id_ranges = _collect_id_ranges(other_df, column)
        merged_ranges = merge_ranges(sorted(id_ranges), MAX_RANGES)
        predicates = [
            f"{column} >= {low:d} AND {column} <= {high:d}"
            for low, high in merged_ranges
        ]
        df = df.filter(" OR ".join([f"{column} IS NULL", *predicates]))
    return df


def merge_ranges(ranges: Sequence[Range], max_ranges: int) -> list[Range]:
    """Merge sorted ranges into at most ``max_ranges`` covering ranges, split at the widest gaps."""
    if not ranges:
        return []
    gaps = ((left[1], right[0]) for left, right in pairwise(ranges))
    widest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    )
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _collect_id_ranges(df: DataFrame, column: str) -> list[Range]:
    """Collect the min and max of each group of ids with the same sign, length and leading digits.

    A single pass closely approximates the ids at any scale, in under 40,000 rows.
    """
    id_string = F.col(column).cast("string")
    prefix_groups = df.filter(F.isnotnull(column)).groupBy(
        F.length(id_string), id_string.substr(1, 3)
    )
    return [
        row[2:] for row in prefix_groups.agg(F.min(column), F.max(column)).collect()
    ]
