"""Demand metrics by film attribute, by store and at rental granularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.lateness import is_overpaid
from reelreport.functions.numbers import sum_amounts
from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import (
    build_inventory_lookup,
    extract_detail,
    get_candidate_payments,
    filter_returned_rentals,
)
from reelreport.operators.joins import join_lookups
from reelreport.sources.tables import Sources

DEMAND_ATTRIBUTES = ("rental_rate", "rating", "genre_name", "length")


def unpivot_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Unpivot the attribute columns into ``attribute`` and ``value``, casting values to string."""
    stringified = df.withColumns(
        {name: F.col(name).cast("string") for name in attributes}
    )
    id_cols = [name for name in df.columns if name not in attributes]
    return stringified.unpivot(id_cols, list(attributes), "attribute", "value")


def demand_by_attribute(
    detail: DataFrame, attributes: Sequence[str] = DEMAND_ATTRIBUTES
) -> DataFrame:
    """Count detail rows and distinct films for each value of each attribute in a single pass."""
    film_counts = detail.groupBy("film_id", *attributes).count()
    return (
        unpivot_attributes(film_counts, attributes)
        .groupBy("attribute", "value")
        .agg(
            F.sum("count").alias("times_rented"),
            F.count_distinct("film_id").alias("films"),
        )
        .withColumn("rented_per_film", F.try_divide("times_rented", "films"))
    )


def store_genre_rating_totals(sources: Sources, window: ReportWindow) -> DataFrame:
    """Count rows, late rows and distinct rentals for every grouping set of store, genre and rating.

    A cube with a distinct count would shuffle each row eight times. An extracted rental has one
    store and one rating, so distinct counts are additive across those dimensions. Rentals are
    counted only twice, with and without genre, and the other subtotals roll up that small result.
    """
    detail = extract_detail(sources, window)
    store = "store_id"
    genre = "genre_name"
    rating = "rating"
    base_grouping_sets = [[store, rating, genre], [store, rating]]
    base_counts = detail.groupingSets(base_grouping_sets, store, rating, genre).agg(
        (F.grouping(genre) == 0).alias("by_genre"),
        F.count("*").alias("times_rented"),
        F.count_if(is_overpaid()).alias("times_returned_late"),
        F.count_distinct("rental_id").alias("rentals"),
    )
    metric_cols = ("times_rented", "times_returned_late", "rentals")
    grouping_sets = [
        ["by_genre", genre, *dims] for dims in ([], [store], [rating], [store, rating])
    ]
    return (
        base_counts.groupingSets(grouping_sets, "by_genre", genre, store, rating)
        .agg(
            (F.grouping(store) == 0).alias("by_store"),
            (F.grouping(rating) == 0).alias("by_rating"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .select("by_store", "by_genre", "by_rating", store, genre, rating, *metric_cols)
    )


def film_summary_per_rental(sources: Sources, window: ReportWindow) -> DataFrame:
    """Aggregate rentals, late returns and revenue per film, without payment or genre join fan-out.

    A rental counts as late here when its total payments exceed the rental rate.
    """
    rentals = filter_returned_rentals(sources.rental, window).select(
        "rental_id", "inventory_id"
    )
    payments = get_candidate_payments(sources, rentals)
    payment_totals = payments.groupBy("rental_id").agg(
        sum_amounts("amount_paid").alias("total")
    )
    return (
        join_lookups(
            rentals, build_inventory_lookup(sources.inventory), spread_by="rental_id"
        )
        .join(payment_totals, "rental_id", "left")
        .groupBy("film_id", "total")
        .agg(F.count("*").alias("alike"))
        .join(sources.film, "film_id")
        .groupBy("film_id", "title")
        .agg(
            F.sum("alike").alias("rentals"),
            F.expr("sum(IF(total IS NULL, alike, 0)) AS unpaid_rentals"),
            F.expr(
                "sum(IF(coalesce(total, 0) > rental_rate, alike, 0)) AS late_rentals"
            ),
            sum_amounts(F.expr("total * alike")).alias("revenue"),
        )
    )
