"""Revenue per store, computed from payments because the detail duplicates them per genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.functions.lateness import is_overpaid, surcharge
from reelreport.functions.numbers import sum_amounts
from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import (
    build_inventory_lookup,
    build_film_lookup,
    count_genre_links,
    get_candidate_payments,
    filter_returned_rentals,
)
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.sources.tables import Sources


def store_revenue(sources: Sources, window: ReportWindow) -> DataFrame:
    """Compute each store's revenue, surcharges and rank from the payments in the detail report."""
    payments = _get_payments_for_returns(
        sources,
        window,
        build_inventory_lookup(sources.inventory),
        build_film_lookup(sources.film, "rental_rate"),
        Lookup(count_genre_links(sources), "film_id"),
    )
    store_totals = payments.groupBy("store_id").agg(
        F.count("*").alias("payments"),
        F.count_distinct("rental_id").alias("rentals"),
        sum_amounts("amount_paid").alias("revenue"),
        sum_amounts(F.when(is_overpaid(), surcharge())).alias("surcharges"),
    )
    # The unpartitioned window is safe: its input is one row per store at any payment volume.
    return store_totals.withColumn(
        "revenue_rank", F.rank().over(Window.orderBy(F.desc("revenue")))
    )


def revenue_reconciliation(sources: Sources, window: ReportWindow) -> DataFrame:
    """Reconcile each store's received payments with the detail report's total.

    A payment appears in the detail once per genre link of its film, so the link count explains any
    difference: with no links the payment is omitted, and each link after the first duplicates it.
    """
    payments = _get_payments_for_returns(
        sources,
        window,
        build_inventory_lookup(sources.inventory, "left"),
        Lookup(count_genre_links(sources), "film_id", "left"),
    )
    return payments.groupBy("store_id").agg(
        sum_amounts("amount_paid").alias("received"),
        sum_amounts(F.expr("IF(links IS NULL, amount_paid, NULL)")).alias("omitted"),
        sum_amounts(F.expr("amount_paid * (links - 1)")).alias("repeated"),
        sum_amounts(F.expr("amount_paid * links")).alias("reported"),
    )


def _get_payments_for_returns(
    sources: Sources, window: ReportWindow, *lookups: Lookup
) -> DataFrame:
    rentals = filter_returned_rentals(sources.rental, window).select(
        "rental_id", "inventory_id"
    )
    payments = get_candidate_payments(sources, rentals)
    return join_lookups(
        payments, Lookup(rentals, "rental_id"), *lookups, spread_by="payment_id"
    )
