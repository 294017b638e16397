"""Overdue rental alerts from a stream of checkout and return events.

A state table holds the tracked rentals, partitioned by a monotonically increasing status. Each
micro-batch looks up only the rentals that it references or that become due, and appends their new
status, so long-overdue rentals add no per-batch cost. Compaction drops superseded rows and removes
rentals that were returned on time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType

from reelreport.functions.days import due_at
from reelreport.operators.extract import build_inventory_lookup
from reelreport.operators.joins import Lookup, join_lookups, exclude_known_keys
from reelreport.operators.pruning import prune_by_id_ranges
from reelreport.operators.sizes import is_broadcastable
from reelreport.schemas import BIGINT, INT, TEXT, TIMESTAMP_NTZ, build_schema
from reelreport.sources.housekeeping import compact
from reelreport.sources.scratch import materialize
from reelreport.sources.store import Snapshot, Table, TableStore
from reelreport.sources.tables import Sources
from reelreport.streaming.runner import StreamOptions, publish_stream

EVENT_SCHEMA = build_schema(
    rental_id=BIGINT, inventory_id=BIGINT, kind=TEXT, event_time=TIMESTAMP_NTZ
)

TRACKED_RENTALS = "watched_rentals"
PENDING, OPEN, CLOSED, ON_TIME = range(4)

_STATE_COLUMN_TYPES = {
    "film_id": BIGINT,
    "store_id": BIGINT,
    "due_at": TIMESTAMP_NTZ,
    "closed_at": TIMESTAMP_NTZ,
    "checked_out": BooleanType(),
}
_TABLE = Table(
    build_schema(
        rental_id=BIGINT, **_STATE_COLUMN_TYPES, status=INT, due_day=DateType()
    ),
    partition_by={"stage": "status"},
    sort_by=["rental_id"],
)


def build_rental_events(rental_df: DataFrame) -> DataFrame:
    """Unpivot a rental table into checkout and return events."""
    unpivot_sql = (
        "stack(2, 'checkout', rental_date, 'return', return_date) AS (kind, event_time)"
    )
    return (
        rental_df.selectExpr("*", unpivot_sql)
        .filter("event_time IS NOT NULL")
        .select(EVENT_SCHEMA.names)
    )


def watch_for_overdue(
    store: TableStore,
    sources: Sources,
    events: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Open an alert once the latest event time passes a rental's due time; close it on return."""

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        return _merge_events(snapshot, sources, batch_df)

    store.publish("create", Snapshot.create, TRACKED_RENTALS, _TABLE)
    return publish_stream(
        events, store, "overdue", merge_batch, options, tidy=_drop_superseded
    )


def read_alerts(snapshot: Snapshot) -> DataFrame:
    """Return all open and closed alerts. ``closed_at`` is null until the rental is returned."""
    alerts = _read_rentals_with_status(snapshot, OPEN).union(
        snapshot.read(TRACKED_RENTALS, stage={CLOSED})
    )
    return alerts.select("rental_id", "film_id", "store_id", "due_at", "closed_at")


def _merge_events(snapshot: Snapshot, sources: Sources, events: DataFrame) -> Snapshot:
    """Merge events into the state table. A return stays pending until its checkout arrives."""
    previous_max_time = F.lit(snapshot.notes.get("clock")).cast(TIMESTAMP_NTZ)
    (max_event_time,) = events.agg(
        F.greatest(F.max("event_time"), previous_max_time).cast(TEXT)
    ).first()

    checkouts = join_lookups(
        events.filter("kind = 'checkout'").withColumnRenamed(
            "event_time", "rental_date"
        ),
        build_inventory_lookup(sources.inventory, "left"),
        Lookup(sources.film.select("film_id", "rental_duration"), "film_id", "left"),
        spread_by="rental_id",
    ).select(
        "rental_id",
        "film_id",
        "store_id",
        due_at().alias("due_at"),
        F.expr("true AS checked_out"),
    )
    returns = events.filter("kind = 'return'").selectExpr(
        "rental_id", "event_time AS closed_at"
    )
    status = (
        F.when(
            F.expr("checked_out AND closed_at IS NOT NULL"),
            F.when(F.expr("closed_at > due_at"), CLOSED).otherwise(ON_TIME),
        )
        .when(F.col("due_at") < F.lit(max_event_time).cast(TIMESTAMP_NTZ), OPEN)
        .otherwise(PENDING)
    )
    pending = snapshot.read(TRACKED_RENTALS, stage={PENDING})
    newly_due = pending.filter(
        _is_due_between(snapshot.notes.get("clock"), max_event_time)
    )
    affected_ids = events.select("rental_id").union(newly_due.select("rental_id"))
    state_updates = (
        _read_existing_state(snapshot, affected_ids)
        .unionByName(checkouts, allowMissingColumns=True)
        .unionByName(returns, allowMissingColumns=True)
        .groupBy("rental_id")
        .agg(
            *(F.max(name).alias(name) for name in _STATE_COLUMN_TYPES),
            F.max("status").alias("old_status"),
        )
        .withColumns({"status": status, "due_day": F.col("due_at").cast("date")})
        .filter(f"status != nvl(old_status, {ON_TIME})")
    )
    return snapshot.append(TRACKED_RENTALS, state_updates).noting(clock=max_event_time)


def _is_due_between(start: str | None, end: str | None) -> Column:
    """Filter on ``due_at``, and also on ``due_day`` as Parquet can skip files only by the date."""
    start, end = (F.lit(bound).cast(TIMESTAMP_NTZ) for bound in (start, end))
    date_filter = F.col("due_day").between(start.cast("date"), end.cast("date"))
    return date_filter & F.col("due_at").between(start, end)


def _read_existing_state(snapshot: Snapshot, rental_ids: DataFrame) -> DataFrame:
    state_df = snapshot.read(TRACKED_RENTALS)
    if not is_broadcastable(state_df):
        rental_ids = materialize(rental_ids, "touched-rentals")
    return prune_by_id_ranges(state_df, rental_ids, ["rental_id"]).join(
        rental_ids, "rental_id", "semi"
    )


def _read_rentals_with_status(snapshot: Snapshot, status: int) -> DataFrame:
    """Return the rentals whose latest status is ``status``."""
    superseding = snapshot.read(TRACKED_RENTALS, stage=range(status + 1, ON_TIME + 1))
    return exclude_known_keys(
        snapshot.read(TRACKED_RENTALS, stage={status}), superseding, "rental_id"
    )


def _drop_superseded(snapshot: Snapshot) -> Snapshot:
    active = _read_rentals_with_status(snapshot, PENDING).union(
        _read_rentals_with_status(snapshot, OPEN)
    )
    return compact(
        snapshot.overwrite(TRACKED_RENTALS, active, stage={PENDING, OPEN, ON_TIME})
    )
