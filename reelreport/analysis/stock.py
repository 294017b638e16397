"""Inventory utilization: idle films, peak concurrent rentals and overdue rentals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.functions.days import due_at, interval_to_rounded_days
from reelreport.functions.periods import ReportWindow, timestamp_ntz_literal
from reelreport.operators.extract import build_inventory_lookup, build_film_lookup
from reelreport.operators.joins import join_lookups
from reelreport.operators.ordering import assign_range_blocks
from reelreport.sources.tables import Sources


def idle_films(sources: Sources, window: ReportWindow) -> DataFrame:
    """Find films with no returns in the window, with their copy count and last prior return."""
    is_before_window = F.col("return_date") < timestamp_ntz_literal(window.earlier_date)
    last_return_per_copy = (
        sources.rental.filter(is_before_window | window.holds())
        .groupBy("inventory_id")
        .agg(F.max("return_date").alias("return_date"))
    )
    film_stats = (
        sources.inventory.join(last_return_per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.count("*").alias("copies"), F.max("return_date").alias("return_date"))
    )
    return (
        sources.film.join(film_stats, "film_id", "left")
        .filter(F.isnull("return_date") | is_before_window)
        .selectExpr("film_id", "title", "copies", "return_date AS last_return")
        .fillna(0, "copies")
    )


def peak_copies_out(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each stocked film's peak concurrent rentals and when that peak was first reached.

    This is a running sum over checkout and return events. A popular film has too many events for
    one task, so they are range-partitioned into blocks, each with a local peak and a net change.
    The film's peak is the highest local peak after adding the preceding blocks' net changes.
    """
    rentals = rental.filter(
        "rental_date IS NOT NULL AND (return_date IS NULL OR return_date > rental_date)"
    ).select("rental_id", "inventory_id", "rental_date", "return_date")
    inventory = inventory.filter("film_id IS NOT NULL")
    events = (
        join_lookups(rentals, build_inventory_lookup(inventory), spread_by="rental_id")
        .selectExpr("*", "stack(2, rental_date, 1, return_date, -1) AS (moment, step)")
        .filter("moment IS NOT NULL")
    )
    # Sort returns before checkouts at the same timestamp to avoid false peaks at block boundaries.
    sort_cols = ["film_id", "moment", "step", "rental_id"]
    block_window = (
        Window.partitionBy("film_id", "block")
        .orderBy("moment", "step")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    film_window = Window.partitionBy("film_id").orderBy("block")
    earliest_peak = F.expr("min(struct(-out AS lack, moment)) AS peak")
    peaks = (
        assign_range_blocks(events.select(sort_cols), sort_cols)
        .withColumn("out", F.sum("step").over(block_window))
        .groupBy("film_id", "block")
        .agg(F.sum("step").alias("net"), earliest_peak)
        .withColumn("out", F.sum("net").over(film_window) - F.expr("net + peak.lack"))
        .select("film_id", "out", "peak.moment")
        .groupBy("film_id")
        .agg(earliest_peak)
    )
    copy_counts = inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    return copy_counts.join(peaks, "film_id", "left").selectExpr(
        "film_id",
        "copies",
        "coalesce(-peak.lack, 0) AS peak_out",
        "peak.moment AS peak_at",
    )


def overdue_rentals(sources: Sources, as_of: date | datetime) -> DataFrame:
    """Return the rentals that were still open and past due at ``as_of``."""
    as_of_ts = timestamp_ntz_literal(as_of)
    open_rentals = sources.rental.filter(
        (F.col("rental_date") <= as_of_ts)
        & (F.isnull("return_date") | (F.col("return_date") > as_of_ts))
    )
    rentals = join_lookups(
        open_rentals,
        build_inventory_lookup(sources.inventory),
        build_film_lookup(sources.film, "rental_duration"),
        spread_by="rental_id",
    )
    return (
        rentals.select(
            "rental_id", "film_id", "store_id", "customer_id", due_at().alias("due_at")
        )
        .filter(F.col("due_at") < as_of_ts)
        .withColumn(
            "days_overdue",
            interval_to_rounded_days(as_of_ts - F.col("due_at")).cast("int"),
        )
    )
