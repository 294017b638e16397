"""Track each store's most rented films (heavy hitters) from a rental stream, with bounded state.

Each store keeps a Misra-Gries summary of at most ``counters`` films, regardless of catalogue size.
Counts are underestimated by less than 1/counters of the store's rentals. Summaries can be merged in
any order without loosening this error bound (Agarwal et al., "Mergeable Summaries", PODS 2012).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelreport.operators.sizes import shuffle_partitions
from reelreport.schemas import BIGINT, build_schema
from reelreport.sources.store import Snapshot, Table, TableStore
from reelreport.streaming.runner import StreamOptions, publish_stream

HIT_COUNTERS = "hit_counters"
MIN_HIT_SHARE = 0.002
NUM_COUNTERS = 2_500
MAX_SHARDS = 1_000

# Summing ``seen`` for a store gives its exact rental count.
_TABLE = Table(
    build_schema(store_id=BIGINT, film_id=BIGINT, rentals=BIGINT, seen=BIGINT)
)


def track_hit_films(
    store: TableStore,
    rentals: DataFrame,
    inventory: DataFrame,
    options: StreamOptions = StreamOptions(),
    counters: int = NUM_COUNTERS,
) -> StreamingQuery:
    """Incrementally update each store's counters from a stream of rentals."""

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        batch_counts = (
            batch_df.groupBy("inventory_id")
            .count()
            .join(inventory.filter("film_id IS NOT NULL"), "inventory_id")
            .selectExpr("store_id", "film_id", "count AS rentals", "count AS seen")
        )
        merged = merge_counters(
            snapshot.read(HIT_COUNTERS).unionByName(batch_counts), counters
        )
        min_counters = min(counters, snapshot.notes.get("counters", counters))
        return snapshot.overwrite(HIT_COUNTERS, merged).noting(counters=min_counters)

    store.publish("create", Snapshot.create, HIT_COUNTERS, _TABLE)
    return publish_stream(rentals, store, "hits", merge_batch, options)


def merge_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Reduce film counts to at most ``counters`` per store, sharding first to mitigate skew."""
    film_counts = counts.groupBy("store_id", "film_id").agg(
        F.sum("rentals").alias("rentals"), F.sum("seen").alias("seen")
    )
    shard = F.pmod(
        F.xxhash64("film_id"), F.lit(min(shuffle_partitions(counts), MAX_SHARDS))
    )
    return _prune_counters(
        _prune_counters(film_counts, ["store_id", shard], counters),
        ["store_id"],
        counters,
    )


def read_hit_films(snapshot: Snapshot, min_share: float = MIN_HIT_SHARE) -> DataFrame:
    """Return every film with at least ``min_share`` of its store's rentals.

    The result may include false positives just below the threshold.
    """
    max_error = 1 / snapshot.notes.get("counters", NUM_COUNTERS)
    if min_share <= max_error:
        raise ValueError(f"the counters only resolve shares above {max_error}")
    store_rentals = F.sum("seen").over(Window.partitionBy("store_id"))
    return (
        snapshot.read(HIT_COUNTERS)
        .withColumn("store_rentals", store_rentals)
        .filter(F.col("rentals") >= (min_share - max_error) * F.col("store_rentals"))
        .selectExpr(
            "store_id", "film_id", "rentals AS estimated_rentals", "store_rentals"
        )
    )


def _prune_counters(
    counts: DataFrame, group_cols: Sequence[Column | str], counters: int
) -> DataFrame:
    """Subtract each group's ``counters + 1``-th largest count and drop non-positive counts.

    The top-ranked row is always kept and holds the group's total ``seen``.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc("rentals"), "film_id")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        counts.withColumns(
            {
                "place": F.row_number().over(rank_window),
                "dropped": F.nth_value("rentals", counters + 1).over(full_window),
                "all_seen": F.sum("seen").over(full_window),
            }
        )
        .filter("place = 1 OR rentals > coalesce(dropped, 0)")
        .selectExpr(
            "store_id",
            "film_id",
            "rentals - coalesce(dropped, 0) AS rentals",
            "IF(place = 1, all_seen, 0) AS seen",
        )
    )
