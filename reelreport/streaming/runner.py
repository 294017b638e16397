"""Exactly-once publishing of micro-batches.

The jobs keep their state in the published tables, not in Spark's state store. State and results
are therefore committed together and can be queried like any table. Every join in a batch can also
use adaptive query execution and hot-key salting, which stateful streaming operators cannot.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from reelreport.sources.housekeeping import compact, vacuum_superseded_folders
from reelreport.sources.scratch import temporary_scratch
from reelreport.sources.store import Snapshot, Step, TableStore

MergeFn = Callable[[Snapshot, DataFrame], Snapshot]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, callback and table maintenance options for a stream.

    ``every`` is a trigger interval such as '1 minute'. If unset, the stream processes the available
    data and stops. ``after_batch`` is called with the batch ID and snapshot after each publish.
    Every batch writes small files, which are compacted every ``batches_per_compaction`` batches. If
    ``keep_versions`` is set, the stream then vacuums its own files that only older versions need.
    """

    every: str | None = None
    after_batch: Callable[[int, Snapshot], None] | None = None
    batches_per_compaction: int = 32
    keep_versions: int | None = None


def publish_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    merge_fn: MergeFn,
    options: StreamOptions,
    tidy: Step = compact,
) -> StreamingQuery:
    """Publish ``merge_fn(snapshot, batch_df)`` per batch, resuming from the checkpoint of ``name``.

    Spark replays a batch if it fails before checkpointing. The batch ID is committed together with
    the results, so a replayed batch is detected and skipped. ``tidy`` is the step that compacts the
    tables.
    """

    def merge_if_new(
        snapshot: Snapshot, batch_df: DataFrame, progress_key: str, batch_id: int
    ) -> Snapshot:
        if snapshot.notes.get(progress_key, -1) >= batch_id:
            return snapshot
        return merge_fn(snapshot, batch_df).noting(**{progress_key: batch_id})

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with temporary_scratch(store.spark):
            published = store.publish(
                name, merge_if_new, batch_df, f"{name} {query_id}", batch_id
            )
        if options.after_batch:
            options.after_batch(batch_id, published)
        if (batch_id + 1) % options.batches_per_compaction == 0:
            with temporary_scratch(store.spark):
                store.publish("compact", tidy)
            if options.keep_versions:
                vacuum_superseded_folders(store, options.keep_versions)

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", store.folder.path_of(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
