"""Skew-resistant joins for data in which one key holds a large share of the rows.

All untagged copies of a popular film share one shelf code, so that code, its film and its store
are hot keys. The lookup tables grow with the business, so none of them can always be broadcast.
While a table is under the session's broadcast threshold, Spark broadcasts it and skew is harmless.
Above the threshold, hot keys are detected in a sample and only those keys are salted.

AQE skew join handling remains as a fallback. It is not enough on its own, because it skips a join
whose partitioning is reused by the next join or aggregation, as is the case for the film joins.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence, Set
from functools import partial
from itertools import compress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.operators.pruning import prune_by_id_ranges
from reelreport.operators.sizes import (
    estimate_size_bytes,
    is_broadcastable,
    shuffle_partitions,
)
from reelreport.session import run_concurrently
from reelreport.sources.scratch import materialize

SAMPLE_BYTES = 2 << 20
MAX_FINGERPRINTS = 2_000_000

# Salt buckets are sized so that this many of them fill an average shuffle partition.
SALTS_PER_PARTITION = 16

# Maps each hot value of a join key to its number of salts.
SaltCounts = Mapping[int, int]


class Lookup(NamedTuple):
    """A lookup table with few rows per join ``key`` value. ``how`` is inner, left, semi or anti."""

    table: DataFrame
    key: str
    how: str = "inner"


def join_lookups(
    df: DataFrame, *lookups: Lookup, spread_by: str, keys_as_in: DataFrame | None = None
) -> DataFrame:
    """Join ``df`` to each lookup in order. A join key may come from an earlier lookup.

    Hot keys are salted by hashing ``spread_by``, which should be a high-cardinality column.
    They are detected in a sample of ``df``, or of ``keys_as_in`` if that is cheaper to read.
    Size estimates and samples only affect partitioning: the result always matches plain joins.
    """
    is_large = [not is_broadcastable(lookup.table) for lookup in lookups]
    if not any(is_large):
        return _join_salted(df, lookups, {}, spread_by)
    if not is_broadcastable(df):
        shuffled_keys = {lookup.key for lookup in compress(lookups, is_large)}
        hot_keys = _find_hot_keys(keys_as_in or df, lookups, shuffled_keys)
        return _join_salted(df, lookups, hot_keys, spread_by)

    # Broadcast a small batch to each large table in turn, so the table is scanned but not shuffled.
    table, key, how = lookups[0]
    table = prune_by_id_ranges(table, df, [key])
    if is_large[0] and how != "inner":
        table = table.join(df.select(key), key, "semi")
    df = df.join(table, key, how)
    df = materialize(df, "batch") if any(is_large[1:]) else df
    return join_lookups(df, *lookups[1:], spread_by=spread_by)


def _join_salted(
    df: DataFrame,
    lookups: Sequence[Lookup],
    hot_keys: Mapping[str, SaltCounts],
    spread_by: str,
) -> DataFrame:
    """Join ``df`` to each lookup, salting the hot keys.

    The salt is deterministic, so a retried task sends each row to the same partition. Lookups on
    the same key share a salt column, and therefore one shuffle. Null keys preserved by a left join
    match nothing, so they are always salted.
    """
    salt_columns: list[str] = []
    for table, key, how in lookups:
        keeps_nulls = how == "left" and key in hot_keys
        if not (hot_keys.get(key) or keeps_nulls) or is_broadcastable(table):
            df = df.join(table, key, how)
            continue
        num_salts = _salt_count_column(key, hot_keys[key])
        salt_column = f"salt_of_{key}"
        if salt_column not in salt_columns:
            salt_columns.append(salt_column)
            max_salts = SALTS_PER_PARTITION * shuffle_partitions(df)
            salt = F.pmod(
                F.hash(spread_by), F.when(F.isnull(key), max_salts).otherwise(num_salts)
            )
            df = df.withColumn(salt_column, F.coalesce(salt, F.lit(0)))
        table = table.withColumn(
            salt_column, F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        df = df.join(table, [key, salt_column], how)
    return df.drop(*salt_columns) if salt_columns else df


def _salt_count_column(key: str, salt_counts: SaltCounts) -> Column:
    """Return the number of salts for each row's key, which is 1 unless the key is hot."""
    if not salt_counts:
        return F.lit(1)
    salts_by_value = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    salts_by_value = salts_by_value.cast("map<bigint, int>")
    return F.when(F.col(key).isin(*salt_counts), salts_by_value[F.col(key)]).otherwise(
        1
    )


def _find_hot_keys(
    df: DataFrame, lookups: Sequence[Lookup], keys: Set[str]
) -> dict[str, SaltCounts]:
    """Find the hot values of each of ``keys`` by running a sample through the same joins.

    The sample is pre-aggregated to counts per key, so its own joins are not skewed.
    """
    fraction = min(1.0, SAMPLE_BYTES / max(1, estimate_size_bytes(df)))
    sample = df.sample(fraction, seed=0).withColumn("sampled", F.lit(1))
    samples: dict[str, DataFrame] = {}
    for index, (table, key, how) in enumerate(lookups):
        remaining_keys = {lookup.key for lookup in lookups[index:]}
        if key in keys - samples.keys():
            if len(samples) + 1 < len(keys):
                group_columns = [
                    column for column in sample.columns if column in remaining_keys
                ]
                sample = sample.groupBy(group_columns).agg(
                    F.sum("sampled").alias("sampled")
                )
                # After a join, Spark only sees that the sample is still small if it is materialized.
                sample = (
                    sample
                    if is_broadcastable(sample)
                    else materialize(sample, "sample")
                )
            samples[key] = sample
        provides_join_key = remaining_keys.intersection(table.columns) != {key}
        if how == "inner" or provides_join_key:
            sample = sample.join(table, key)
    count_jobs = (
        partial(_compute_salt_counts, sample, key) for key, sample in samples.items()
    )
    return dict(zip(samples, run_concurrently(df.sparkSession, *count_jobs)))


def _compute_salt_counts(sample: DataFrame, key: str) -> SaltCounts:
    """Return salt counts for values that would fill over half a shuffle partition, hottest first."""
    counts = (
        sample.filter(F.isnotnull(key)).rollup(key).agg(F.sum("sampled").alias("n"))
    )
    max_hot_values = 2 * shuffle_partitions(sample)
    top_counts = counts.orderBy(F.desc("n"), F.asc_nulls_first(key)).take(
        1 + max_hot_values
    )
    if not top_counts:
        return {}
    total, *value_counts = top_counts
    rows_per_partition = total.n / shuffle_partitions(sample)
    hot_rows = (row for row in value_counts if row.n > max(1, rows_per_partition / 2))
    return {
        row[key]: math.ceil(SALTS_PER_PARTITION * row.n / rows_per_partition)
        for row in hot_rows
    }


def can_broadcast_fingerprints(df: DataFrame) -> bool:
    """Return whether an 8-byte fingerprint of every row can be broadcast."""
    return is_broadcastable(df) or df.count() <= MAX_FINGERPRINTS


def split_by_candidate_match(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``other_df`` on ``columns`` and rows that cannot.

    This lets an aggregation avoid shuffling most of a large table. Rows are matched against
    broadcast fingerprints. If ``other_df`` is too large for that, every row is a candidate. Callers
    must therefore compare the columns themselves, which also makes hash collisions harmless.
    """
    if not can_broadcast_fingerprints(other_df):
        return df, df.filter("false")
    return _split_by_join(df, other_df, columns, "broadcast")


def split_by_fingerprint(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Like ``split_by_candidate_match``, but shuffle to stay selective if ``other_df`` is large."""
    return _split_by_join(
        df,
        other_df,
        columns,
        "broadcast" if can_broadcast_fingerprints(other_df) else "merge",
    )


def _split_by_join(
    df: DataFrame, other_df: DataFrame, columns: Sequence[str], strategy: str
) -> tuple[DataFrame, DataFrame]:
    types = dict(df.dtypes)
    casts_sql = ", ".join(
        f"try_cast({column} AS {types[column]})" for column in columns
    )
    fingerprints = other_df.selectExpr(
        f"xxhash64({casts_sql}) AS known_fingerprint"
    ).hint(strategy)
    join_condition = F.expr(f"xxhash64({', '.join(columns)}) = known_fingerprint")
    return df.join(fingerprints, join_condition, "semi"), df.join(
        fingerprints, join_condition, "anti"
    )


def prefilter_by_batch_keys(
    history: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Prefilter a large history table to the rows whose key may occur in ``batch``, before a join.

    Files that contain none of the batch's keys are skipped. If the batch is small, the remaining
    rows are also semi-joined to its keys, which scans the history without shuffling it.
    """
    if is_broadcastable(history):
        return history
    batch_keys = batch.select(key)
    history = prune_by_id_ranges(history, batch_keys, [key])
    return (
        history.join(batch_keys, key, "semi")
        if is_broadcastable(batch_keys)
        else history
    )


def exclude_known_keys(df: DataFrame, known_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is not in ``known_df``, which may be a large history table."""
    return df.join(prefilter_by_batch_keys(known_df.select(key), df, key), key, "anti")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )
