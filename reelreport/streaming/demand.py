"""Rolling 90-day return counts per store and date, computed from a stream of rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from reelreport.functions.days import interval_to_rounded_days, rental_interval
from reelreport.functions.lateness import exceeds_rental_duration
from reelreport.functions.periods import TRAILING_DAYS, trailing_as_of_bounds
from reelreport.operators.extract import build_inventory_lookup, build_film_lookup
from reelreport.operators.joins import join_lookups
from reelreport.schemas import BIGINT, build_schema
from reelreport.sources.store import Snapshot, Table, TableStore
from reelreport.sources.tables import Sources
from reelreport.streaming.runner import StreamOptions, publish_stream

ROLLING_DEMAND = "rolling_demand"

_TABLE = Table(
    build_schema(
        as_of=DateType(), store_id=BIGINT, returned=BIGINT, kept_too_long=BIGINT
    ),
    partition_by={"quarter": "year(as_of) * 10 + quarter(as_of)"},
    sort_by=["as_of", "store_id"],
)


def compute_rolling_demand(
    sources: Sources, rentals: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Count total and late returns in the trailing window for each store and ``as_of`` date.

    Rentals are pre-aggregated by store and day, so only the counts are exploded over the window.
    """
    first_date, last_date = trailing_as_of_bounds("return_date", days)
    returns = rentals.filter("return_date IS NOT NULL").select(
        "rental_id",
        "inventory_id",
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        interval_to_rounded_days(rental_interval()).alias("days_rented"),
    )
    lookups = build_inventory_lookup(sources.inventory), build_film_lookup(
        sources.film, "rental_duration"
    )
    daily_counts = (
        join_lookups(returns, *lookups, spread_by="rental_id")
        .groupBy("store_id", "first_date", "last_date")
        .agg(
            F.count("*").alias("returned"),
            F.count_if(exceeds_rental_duration()).alias("kept_too_long"),
        )
    )
    epoch_days = F.explode(
        F.sequence(F.unix_date("first_date"), F.unix_date("last_date"))
    )
    exploded = daily_counts.withColumn("day", epoch_days).withColumn(
        "as_of", F.date_from_unix_date("day")
    )
    return _sum_counts(exploded)


def track_rolling_demand(
    store: TableStore, sources: Sources, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Incrementally update ``ROLLING_DEMAND``. ``sources.rental`` must be a streaming DataFrame.

    Each micro-batch updates every window it falls in, however old. Only the affected quarter
    partitions are rewritten.
    """

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        appended = snapshot.append(
            ROLLING_DEMAND, compute_rolling_demand(sources, batch_df)
        )
        delta = appended.added_since(snapshot, ROLLING_DEMAND)
        changed_quarters = delta.partition_values(ROLLING_DEMAND, "quarter")
        quarters_to_merge = changed_quarters & snapshot.partition_values(
            ROLLING_DEMAND, "quarter"
        )
        if not quarters_to_merge:
            return appended
        merged = _sum_counts(appended.read(ROLLING_DEMAND, quarter=quarters_to_merge))
        return appended.overwrite(ROLLING_DEMAND, merged, quarter=quarters_to_merge)

    store.publish("create", Snapshot.create, ROLLING_DEMAND, _TABLE)
    return publish_stream(sources.rental, store, "demand", merge_batch, options)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("as_of", "store_id").agg(
        F.sum("returned").alias("returned"),
        F.sum("kept_too_long").alias("kept_too_long"),
    )
