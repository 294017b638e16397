"""Extract the detail report: paid rentals returned in a window, with store, film and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.days import (
    cast_days_rented,
    interval_to_rounded_days,
    rental_interval,
)
from reelreport.functions.periods import ReportWindow
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.operators.pruning import prune_by_id_ranges
from reelreport.operators.sizes import is_broadcastable
from reelreport.schemas import (
    BIGINT,
    DETAIL,
    DETAIL_COLUMNS,
    TIMESTAMP_NTZ,
    build_schema,
    get_column_types,
)
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources

# The detail schema plus two lineage columns from the source, used to locate rows later.
DETAIL_WITH_LINEAGE = build_schema(
    **get_column_types(DETAIL), payment_id=BIGINT, return_date=TIMESTAMP_NTZ
)

_FILM_COLUMNS = (
    "title",
    "release_year",
    "length",
    "rating",
    "rental_rate",
    "rental_duration",
)


def is_partitioned_by_day(rental: DataFrame) -> bool:
    """Return whether the table has the ``return_day`` partition column (date of ``return_date``).

    Tables with years of history should have it, because Spark cannot push TIMESTAMP_NTZ range
    filters down to Parquet.
    """
    return "return_day" in rental.columns


def filter_returned_rentals(rental: DataFrame, window: ReportWindow) -> DataFrame:
    """Filter to rentals returned within the window."""
    if is_partitioned_by_day(rental):
        rental = rental.filter(
            F.col("return_day").between(window.earlier_date, window.later_date)
        )
    return rental.filter(window.holds("return_date"))


def get_candidate_payments(sources: Sources, rentals: DataFrame) -> DataFrame:
    """Return the payments that may match ``rentals``, with ``amount`` renamed to ``amount_paid``.

    Computing the rental id ranges costs a scan, so pruning is only worthwhile for a long,
    partitioned history.
    """
    if is_partitioned_by_day(sources.rental):
        return prune_by_id_ranges(_select_payments(sources), rentals, ["rental_id"])
    return _select_payments(sources)


def build_film_catalog(sources: Sources) -> DataFrame:
    """Return one row per link between a film and a known genre."""
    film_genres_df = join_lookups(
        sources.film_category,
        build_film_lookup(sources.film, *_FILM_COLUMNS),
        Lookup(_select_genres(sources), "category_id"),
        spread_by="film_id",
    )
    return film_genres_df.select("film_id", *_FILM_COLUMNS, "category_id", "genre_name")


def count_genre_links(sources: Sources) -> DataFrame:
    """Count each known film's ``links`` to known genres, which is its detail rows per payment."""
    genre_lookup = Lookup(_select_genres(sources), "category_id", "semi")
    return (
        join_lookups(sources.film_category, genre_lookup, spread_by="film_id")
        .groupBy("film_id")
        .agg(F.count("*").alias("links"))
        .join(sources.film, "film_id", "semi")
    )


def build_inventory_lookup(inventory: DataFrame, how: str = "inner") -> Lookup:
    """Build a lookup that adds ``film_id`` and ``store_id`` by ``inventory_id``."""
    return Lookup(
        inventory.select("inventory_id", "film_id", "store_id"), "inventory_id", how
    )


def build_film_lookup(film: DataFrame, *columns: str) -> Lookup:
    """Build a lookup that adds the given film columns and drops rows with no matching film."""
    return Lookup(film.select("film_id", *columns), "film_id")


def extract_detail_with_lineage(sources: Sources, rentals: DataFrame) -> DataFrame:
    """Return detail rows for ``rentals``, plus ``payment_id``, ``return_date``, ``rental_date``.

    All joins are inner, so a rental yields one row per payment and genre link, and none if it
    lacks either. Film text columns are joined last, so earlier shuffles carry only ids and numbers
    and the output is clustered by film, as the summary aggregation needs.

    Rentals and payments are each scanned once. For large tables, the selected rentals are
    materialized first, then used to prune payments before the shuffle and to detect hot keys.
    """
    rentals = rentals.select(
        "rental_id",
        "inventory_id",
        "rental_date",
        "return_date",
        interval_to_rounded_days(rental_interval()).alias("days"),
    )
    payments = _select_payments(sources)
    lookups = (
        build_inventory_lookup(sources.inventory),
        build_film_lookup(sources.film, *_FILM_COLUMNS),
        Lookup(sources.film_category.select("film_id", "category_id"), "film_id"),
        Lookup(_select_genres(sources), "category_id"),
    )
    if is_broadcastable(payments):
        if is_broadcastable(rentals):
            # Broadcasting one side would run all downstream work in the one task scanning the other.
            payments = payments.hint("shuffle_hash")
        rental_lookup = Lookup(rentals, "rental_id")
        joined_df = join_lookups(
            payments, rental_lookup, *lookups, spread_by="payment_id"
        )
    else:
        rentals = (
            rentals if is_broadcastable(rentals) else materialize(rentals, "rentals")
        )
        paid_rentals_df = prune_by_id_ranges(payments, rentals, ["rental_id"]).join(
            rentals, "rental_id"
        )
        joined_df = join_lookups(
            paid_rentals_df, *lookups, spread_by="payment_id", keys_as_in=rentals
        )
    return joined_df.withColumn("days_rented", cast_days_rented(F.col("days"))).select(
        *DETAIL_WITH_LINEAGE.names, "rental_date"
    )


def extract_window_with_lineage(sources: Sources, window: ReportWindow) -> DataFrame:
    """Run ``extract_detail_with_lineage`` on the rentals returned in a window."""
    return extract_detail_with_lineage(
        sources, filter_returned_rentals(sources.rental, window)
    )


def extract_detail(sources: Sources, window: ReportWindow) -> DataFrame:
    """Return the 13 columns of the detail report for a window."""
    return extract_window_with_lineage(sources, window).select(*DETAIL_COLUMNS)


def _select_payments(sources: Sources) -> DataFrame:
    return sources.payment.selectExpr(
        "payment_id", "rental_id", "amount AS amount_paid"
    )


def _select_genres(sources: Sources) -> DataFrame:
    return sources.category.selectExpr("category_id", "name AS genre_name")
