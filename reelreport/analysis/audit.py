"""Data quality checks for source issues that make inner joins silently drop or duplicate rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import (
    count_genre_links,
    get_candidate_payments,
    filter_returned_rentals,
)
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.schemas import RATINGS
from reelreport.sources.tables import Sources

# Each check is (name, column counting the rows checked, SQL expression for violations per key).
_FILM_CHECKS = (
    ("film_category.unknown_film", "links", "IF(films = 0, links, 0)"),
    ("film_category.unknown_category", "links", "links - known_links"),
    ("film_category.repeated", "links", "links - pairs"),
    ("inventory.unknown_film", "copies", "IF(films = 0, copies, 0)"),
    ("film.no_category", "films", "IF(known_links = 0, films, 0)"),
    ("film.bad_rating", "films", "bad_ratings"),
)
_INVENTORY_CHECKS = (
    ("rental.unknown_inventory", "rentals", "IF(copies = 0, rentals, 0)"),
)
_RENTAL_CHECKS = (
    ("payment.unknown_rental", "payments", "IF(rentals = 0, payments, 0)"),
    ("rental.unpaid", "rentals", "IF(payments = 0, rentals, 0)"),
    ("rental.bad_dates", "rentals", "bad_dates"),
)


def audit_sources(sources: Sources) -> DataFrame:
    """Return one row per check, with the number of rows checked and violations found.

    Large tables that share a key are unioned and aggregated by that key instead of joined. This
    finds orphaned keys on both sides in one pass and pre-aggregates hot keys before the shuffle.
    """
    genres = sources.category.selectExpr("category_id", "1 AS known")
    links = sources.film_category.groupBy("film_id", "category_id").agg(
        F.count("*").alias("links")
    )
    links = join_lookups(
        links, Lookup(genres, "category_id", "left"), spread_by="film_id"
    )
    film_counts = _sum_by_key(
        "film_id",
        sources.film.selectExpr(
            "film_id", "1 AS films", f"IF(rating NOT IN {RATINGS}, 1, 0) AS bad_ratings"
        ),
        links.selectExpr(
            "film_id", "links", "1 AS pairs", "links * known AS known_links"
        ),
        sources.inventory.selectExpr("film_id", "1 AS copies"),
    )
    inventory_counts = _sum_by_key(
        "inventory_id",
        sources.inventory.selectExpr("inventory_id", "1 AS copies"),
        sources.rental.selectExpr("inventory_id", "1 AS rentals"),
    )
    rental_counts = _sum_by_key(
        "rental_id",
        sources.rental.selectExpr(
            "rental_id",
            "1 AS rentals",
            "IF(rental_date IS NULL OR rental_date > return_date, 1, 0) AS bad_dates",
        ),
        sources.payment.selectExpr("rental_id", "1 AS payments"),
    )
    return (
        _run_checks(film_counts, _FILM_CHECKS)
        .union(_run_checks(inventory_counts, _INVENTORY_CHECKS))
        .union(_run_checks(rental_counts, _RENTAL_CHECKS))
    )


def extract_exclusions(sources: Sources, window: ReportWindow) -> DataFrame:
    """Return the window's rentals that have no detail row, each with the first join it fails."""
    inventory = sources.inventory.selectExpr(
        "inventory_id", "film_id", "store_id", "true AS stocked"
    )
    films = sources.film.selectExpr("film_id", "true AS listed")
    returned_rentals = filter_returned_rentals(sources.rental, window).select(
        "rental_id", "inventory_id"
    )
    enriched_rentals = join_lookups(
        returned_rentals,
        Lookup(inventory, "inventory_id", "left"),
        Lookup(films, "film_id", "left"),
        Lookup(count_genre_links(sources), "film_id", "left"),
        spread_by="rental_id",
    )
    payments = get_candidate_payments(sources, returned_rentals)
    paid_rentals = (
        payments.select("rental_id").distinct().withColumn("paid", F.lit(True))
    )
    reason = (
        F.when(F.isnull("stocked"), "no_copy")
        .when(F.isnull("listed"), "no_film")
        .when(F.isnull("links"), "no_genre")
        .when(F.isnull("paid"), "unpaid")
    )
    return (
        enriched_rentals.join(paid_rentals, "rental_id", "left")
        .select("rental_id", reason.alias("reason"), "film_id", "store_id")
        .filter("reason IS NOT NULL")
    )


def _sum_by_key(key: str, *tables: DataFrame) -> DataFrame:
    """Union the tables and sum every other column by ``key``, treating missing values as 0."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    count_cols = (name for name in unioned.columns if name != key)
    return unioned.groupBy(key).agg(
        *(F.expr(f"sum(coalesce({c}, 0)) AS {c}") for c in count_cols)
    )


def _run_checks(
    counts: DataFrame, checks: tuple[tuple[str, str, str], ...]
) -> DataFrame:
    check_structs = ", ".join(
        f"struct('{name}' AS check_name, coalesce(sum({count_col}), 0) AS rows_checked,"
        f" coalesce(sum({violations_expr}), 0) AS violations)"
        for name, count_col, violations_expr in checks
    )
    return counts.selectExpr(f"array({check_structs}) AS results").select(
        F.inline("results")
    )
