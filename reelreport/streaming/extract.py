"""Build the report incrementally by joining streams of rentals and payments.

A payment may arrive before its rental or months after it, and none may be dropped, so a watermark
cannot bound the join state. Instead, state is stored in two compressed Parquet tables: seen rentals
and payments that arrived before their rental. Each micro-batch only appends to them and reads only
the ID ranges it references. Matched payments are dropped during compaction.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import extract_window_with_lineage
from reelreport.operators.joins import Lookup, join_lookups, prefilter_by_batch_keys
from reelreport.operators.pruning import prune_by_id_ranges
from reelreport.plans.incremental import append_extracted
from reelreport.plans.report import Report
from reelreport.plans.tables import Layout, with_window, create_report, get_window
from reelreport.plans.top_list import with_top_films_refresh
from reelreport.schemas import AMOUNT, BIGINT, TIMESTAMP_NTZ, build_schema
from reelreport.session import run_concurrently
from reelreport.sources.housekeeping import compact
from reelreport.sources.scratch import materialize
from reelreport.sources.store import Snapshot, Table
from reelreport.sources.tables import Sources
from reelreport.streaming.runner import StreamOptions, publish_stream

SEEN_RENTALS = "rentals_seen"
PENDING_PAYMENTS = "payments_waiting"

_RENTAL_SCHEMA = build_schema(
    rental_id=BIGINT,
    inventory_id=BIGINT,
    rental_date=TIMESTAMP_NTZ,
    return_date=TIMESTAMP_NTZ,
)
_PAYMENT_SCHEMA = build_schema(payment_id=BIGINT, rental_id=BIGINT, amount=AMOUNT)


def extract_continuously(
    report: Report,
    sources: Sources,
    window: ReportWindow,
    options: StreamOptions = StreamOptions(),
    layout: Layout = Layout(),
) -> StreamingQuery:
    """Populate a new report from the ``sources.rental`` and ``sources.payment`` streams.

    Once a payment and its rental have both arrived, the detail rows are written and the film's
    summary is updated.
    """
    report.store.publish("prepare extract", _initialize_tables, window, layout)
    events = sources.rental.select(
        F.struct(*_RENTAL_SCHEMA.names).alias("rental")
    ).unionByName(
        sources.payment.select(F.struct(*_PAYMENT_SCHEMA.names).alias("payment")),
        allowMissingColumns=True,
    )

    def merge_batch(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        if not snapshot.notes.get("streamed") or get_window(snapshot) != window:
            raise ValueError(
                "another job has reloaded this report; the streams would repeat rows"
            )
        return _match_payments(snapshot, batch_df, sources)

    merge_batch = with_top_films_refresh(merge_batch)
    return publish_stream(
        events,
        report.store,
        "extract",
        merge_batch,
        options,
        tidy=_drop_matched_payments,
    )


def read_pending_payments(snapshot: Snapshot) -> DataFrame:
    """Return the payments whose rental has not arrived yet."""
    payments = snapshot.read(PENDING_PAYMENTS)
    rentals = prefilter_by_batch_keys(
        snapshot.read(SEEN_RENTALS), payments, "rental_id"
    )
    return _join_on_rental_id(payments, rentals, "anti")


def _initialize_tables(
    snapshot: Snapshot, window: ReportWindow, layout: Layout
) -> Snapshot:
    if SEEN_RENTALS in snapshot:
        return snapshot
    if not get_window(snapshot).is_empty:
        raise ValueError(
            "this report is already loaded; the streams would repeat its rows"
        )
    return (
        with_window(create_report(snapshot, layout), window)
        .create(SEEN_RENTALS, Table(_RENTAL_SCHEMA, sort_by=["rental_id"]))
        .create(PENDING_PAYMENTS, Table(_PAYMENT_SCHEMA))
        .noting(streamed=True)
    )


def _match_payments(
    snapshot: Snapshot, batch_df: DataFrame, sources: Sources
) -> Snapshot:
    """Append newly matched payments to the report and buffer new unmatched ones as pending.

    Each rental arrives once, so pending payments can only match new rentals, and earlier rentals
    only new payments. Rentals outside the window keep just their ID, so that their payments do not
    stay pending.
    """
    window = get_window(snapshot)
    in_window = window.holds("rental.return_date")
    value_cols = (
        F.when(in_window, batch_df.rental[name]).alias(name)
        for name in _RENTAL_SCHEMA.names[1:]
    )
    batch_rentals = batch_df.select("rental.rental_id", *value_cols).filter(
        "rental_id IS NOT NULL"
    )
    updated, new_payments = run_concurrently(
        snapshot.store.spark,
        partial(snapshot.append, SEEN_RENTALS, batch_rentals),
        partial(
            materialize,
            batch_df.select("payment.*").filter("rental_id IS NOT NULL"),
            "payments",
        ),
    )
    new_rentals = updated.added_since(snapshot, SEEN_RENTALS).read(SEEN_RENTALS)
    seen_rentals = prefilter_by_batch_keys(
        snapshot.read(SEEN_RENTALS), new_payments, "rental_id"
    )
    pending_payments = prune_by_id_ranges(
        snapshot.read(PENDING_PAYMENTS), new_rentals, ["rental_id"]
    )

    rentals = new_rentals.unionByName(seen_rentals)
    payments = new_payments.unionByName(
        _join_on_rental_id(pending_payments, new_rentals, "semi")
    )
    detail_df = extract_window_with_lineage(
        replace(sources, rental=rentals, payment=payments), window
    )
    return updated.side_by_side(
        lambda current: append_extracted(current, detail_df),
        lambda current: current.append(
            PENDING_PAYMENTS, _join_on_rental_id(new_payments, rentals, "anti")
        ),
    )


def _join_on_rental_id(payments: DataFrame, rentals: DataFrame, how: str) -> DataFrame:
    rental_lookup = Lookup(rentals.select("rental_id"), "rental_id", how)
    return join_lookups(payments, rental_lookup, spread_by="payment_id")


def _drop_matched_payments(snapshot: Snapshot) -> Snapshot:
    return compact(
        snapshot.overwrite(PENDING_PAYMENTS, read_pending_payments(snapshot))
    )
