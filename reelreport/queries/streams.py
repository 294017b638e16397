"""Streaming queries, each fed by a full table replay and restarted between batches."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelreport.plans.tables import Layout
from reelreport.queries.season import (
    CUTOVER_TIME,
    SUMMER,
    new_report,
    new_store,
    summer_report_and_feed,
    read_manual_entries,
)
from reelreport.schemas import DETAIL_COLUMNS
from reelreport.session import run_concurrently
from reelreport.sources.tables import Sources
from reelreport.streaming import alerts, demand, edits, hits
from reelreport.streaming.extract import extract_continuously
from reelreport.streaming.replay import Replay, run_replays


def stream_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change feed out of order and return the resulting summary table."""
    report, change_replay = summer_report_and_feed(spark, data_dir)
    run_replays(
        partial(edits.follow_changes, report, change_replay.stream), change_replay
    )
    return report.read().summary()


def stream_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most-rented films from the change stream and return the final list."""
    report, change_replay = summer_report_and_feed(spark, data_dir)
    report.keep_top_list()
    run_replays(
        partial(edits.follow_changes, report, change_replay.stream), change_replay
    )
    return report.read().top_films()


def stream_refresh_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh partway through the change stream and return the final summary table."""
    report, change_replay = summer_report_and_feed(spark, data_dir)
    start_query = partial(edits.follow_changes, report, change_replay.stream)
    run_replays(start_query, change_replay, deliveries=[0])
    report.refresh(
        Sources.from_parquet(spark, data_dir), SUMMER, effective_at=CUTOVER_TIME
    )
    run_replays(start_query, change_replay, deliveries=[1, 2])
    return report.read().summary()


def stream_detail_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the detail table, with payment IDs, from out-of-order rental and payment streams."""
    sources = Sources.from_parquet(spark, data_dir)
    report = new_report(spark)
    rental_replay, payment_replay = run_concurrently(
        spark,
        partial(Replay.shuffled, sources.rental, "rental_id"),
        partial(Replay.shuffled, sources.payment, "payment_id"),
    )
    stream_sources = replace(
        sources, rental=rental_replay.stream, payment=payment_replay.stream
    )
    layout = Layout.sized_for(sources.rental)
    run_replays(
        partial(extract_continuously, report, stream_sources, SUMMER, layout=layout),
        rental_replay,
        payment_replay,
    )
    return report.read().extracted().select(*DETAIL_COLUMNS, "payment_id")


def stream_entry_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of manual entries and return whether each was loaded or quarantined."""
    report = new_report(spark)
    entries_df = read_manual_entries(spark, data_dir)
    report.create(Layout.sized_for(entries_df))
    entry_replay = Replay.shuffled(entries_df, "entry_id")
    run_replays(
        partial(edits.take_in_entries, report, entry_replay.stream), entry_replay
    )
    return edits.read_entry_outcomes(report.store.latest())


def stream_rolling_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed returns and overdue rentals per store over sliding 90-day windows."""
    sources = Sources.from_parquet(spark, data_dir)
    store = new_store(spark)
    rental_replay = Replay.shuffled(sources.rental, "rental_id")
    stream_sources = replace(sources, rental=rental_replay.stream)
    run_replays(
        partial(demand.track_rolling_demand, store, stream_sources), rental_replay
    )
    return store.latest().read(demand.ROLLING_DEMAND)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all checkout and return events and return the open and closed overdue alerts."""
    sources = Sources.from_parquet(spark, data_dir)
    store = new_store(spark)
    event_replay = Replay.in_time_order(
        alerts.build_rental_events(sources.rental), "event_time"
    )
    run_replays(
        partial(alerts.watch_for_overdue, store, sources, event_replay.stream),
        event_replay,
    )
    return alerts.read_alerts(store.latest())


def approx_hit_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's heavy-hitter films from a rental stream with a fixed number of counters."""
    sources = Sources.from_parquet(spark, data_dir)
    store = new_store(spark)
    rental_replay = Replay.shuffled(sources.rental, "rental_id")
    run_replays(
        partial(hits.track_hit_films, store, rental_replay.stream, sources.inventory),
        rental_replay,
    )
    return hits.read_hit_films(store.latest())
