"""Film popularity rankings: overall and by genre, store, quarter and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelreport.functions.periods import (
    TRAILING_DAYS,
    ReportWindow,
    trailing_as_of_bounds,
)
from reelreport.operators.extract import extract_window_with_lineage
from reelreport.operators.joins import join_null_safe
from reelreport.operators.ordering import (
    top_n_rows,
    top_n_rows_per_group,
    add_row_numbers,
)
from reelreport.schemas import SUMMARY_KEYS
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources

DEFAULT_TOP_N = 10

_BUCKET_DAYS = 16


def popularity_order(keys: Sequence[str] = SUMMARY_KEYS) -> list[Column]:
    """Return the sort order for all rankings, with ``keys`` as deterministic tie-breakers."""
    return [F.desc("times_rented"), *(F.asc_nulls_last(key) for key in keys)]


def top_films(summary: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the most-rented summary rows with their ``position``."""
    return top_n_rows(summary, popularity_order(), count)


def rank_by_popularity(summary: DataFrame) -> DataFrame:
    """Add a ``position`` column that numbers the summary rows in popularity order."""
    return add_row_numbers(summary, popularity_order())


def rank_summary(summary: DataFrame) -> DataFrame:
    """Return each row's position, rank (shared by ties) and running total of rentals.

    Rank and running total are derived from a table with one row per distinct count. That table is
    always small: k distinct counts require at least k(k-1)/2 rentals, so a trillion rentals
    produce fewer than 1.5 million rows.
    """
    ranked = rank_by_popularity(summary.select(*SUMMARY_KEYS, "times_rented"))
    cumulative_window = Window.orderBy(F.desc("times_rented"))
    tie_groups = (
        ranked.groupBy("times_rented")
        .agg(F.count("*").alias("tied"))
        .withColumn("last_position", F.sum("tied").over(cumulative_window))
        .withColumn(
            "last_running", F.sum(F.expr("tied * times_rented")).over(cumulative_window)
        )
    )
    return ranked.join(F.broadcast(tie_groups), "times_rented").selectExpr(
        *ranked.columns,
        "last_position - tied + 1 AS popularity_rank",
        "last_running - (last_position - position) * times_rented AS running_rented",
    )


def top_films_by_genre(summary: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each genre's most-rented films with their share of the genre's rentals."""
    genre_totals = summary.groupBy("genre_name").agg(
        F.sum("times_rented").alias("genre_rented")
    )
    top_n = top_n_rows_per_group(summary, ["genre_name"], popularity_order(), count)
    return join_null_safe(top_n, genre_totals, ["genre_name"]).selectExpr(
        "genre_name",
        "position",
        "film_id",
        "title",
        "times_rented",
        "percentage_returned_late",
        "try_divide(times_rented, genre_rented) AS genre_share",
    )


def top_films_by_store(detail: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each store's most-rented films with their chain-wide position."""
    store_counts = materialize(
        detail.groupBy("store_id", *SUMMARY_KEYS).agg(
            F.count("*").alias("times_rented")
        ),
        "store-films",
    )
    chain_counts = store_counts.groupBy(*SUMMARY_KEYS).agg(
        F.sum("times_rented").alias("times_rented")
    )
    chain_ranks = rank_by_popularity(chain_counts).selectExpr(
        *SUMMARY_KEYS, "position AS chain_position"
    )
    top_n = top_n_rows_per_group(store_counts, ["store_id"], popularity_order(), count)
    return join_null_safe(top_n, chain_ranks, SUMMARY_KEYS).select(
        "store_id",
        "position",
        "film_id",
        "genre_name",
        "title",
        "times_rented",
        "chain_position",
    )


def quarterly_top_films(summaries: DataFrame, count: int = DEFAULT_TOP_N) -> DataFrame:
    """Return each quarter's top films with their prior-quarter position, even outside the top N.

    ``summaries`` contains summary rows with a ``quarter_start`` column. Row numbers are assigned
    in one global sort, then offset so that each quarter starts at 1.
    """
    film_counts = summaries.select("quarter_start", *SUMMARY_KEYS, "times_rented")
    numbered = add_row_numbers(film_counts, ["quarter_start", *popularity_order()])
    quarter_offsets = numbered.groupBy("quarter_start").agg(
        F.min("position").alias("first")
    )
    ranked = numbered.join(F.broadcast(quarter_offsets), "quarter_start").withColumn(
        "position", F.expr("position - first + 1")
    )
    previous = ranked.selectExpr(
        "add_months(quarter_start, 3) AS quarter_start",
        "film_id",
        "genre_name",
        "position AS previous_position",
        "times_rented AS previous_times_rented",
    )
    top_n = ranked.filter(F.col("position") <= count)
    join_keys = ["quarter_start", "film_id", "genre_name"]
    # Prefilter with a broadcast semi join, as the top N has at most ``count`` rows per quarter.
    previous = join_null_safe(
        previous, F.broadcast(top_n.select(join_keys)), join_keys, "semi"
    )
    return join_null_safe(top_n, previous, join_keys, "left").selectExpr(
        "quarter_start",
        "CAST(position AS INT) AS position",
        "film_id",
        "genre_name",
        "title",
        "times_rented",
        "previous_position",
        "previous_times_rented",
    )


def daily_top_films(
    sources: Sources,
    first_day: date,
    last_day: date,
    days: int = TRAILING_DAYS,
    count: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return the trailing-window top films for each date from ``first_day`` to ``last_day``.

    Exploding each return to its 90 dates would multiply the data by 90. Instead, each film's count
    is represented as date intervals over which it is constant. Among films with the same interval,
    only the top ``count`` can qualify on any of its dates. Only those are exploded to daily rows,
    so their number is bounded by the date range rather than the data volume. Splitting intervals
    at fixed bucket boundaries first makes more of them identical.
    """
    sort_order = popularity_order(["film_id", "genre_name"])
    bucket_expr = (
        f"explode(sequence(since DIV {_BUCKET_DAYS}, until DIV {_BUCKET_DAYS}))"
    )
    intervals = (
        _build_count_intervals(sources, first_day, last_day, days)
        .withColumn("stretch", F.expr(bucket_expr))
        .withColumn("since", F.expr(f"greatest(since, stretch * {_BUCKET_DAYS})"))
        .withColumn(
            "until", F.expr(f"least(until, (stretch + 1) * {_BUCKET_DAYS} - 1)")
        )
    )
    candidates = top_n_rows_per_group(
        intervals, ["since", "until"], sort_order, count
    ).withColumn("day", F.explode(F.sequence("since", "until")))
    return (
        top_n_rows_per_group(candidates, ["day"], sort_order, count)
        .hint("broadcast")  # At most ``count`` rows per requested date.
        .join(sources.film.select("film_id", "title"), "film_id")
        .withColumn("as_of", F.date_add(F.lit(first_day), F.col("day").cast("int")))
        .select("as_of", "position", "film_id", "genre_name", "title", "times_rented")
    )


def _build_count_intervals(
    sources: Sources, first_day: date, last_day: date, days: int
) -> DataFrame:
    """Return the intervals over which each film's trailing rental count is constant.

    ``since`` and ``until`` are inclusive day offsets from ``first_day``.
    """
    detail = extract_window_with_lineage(
        sources, ReportWindow(first_day - timedelta(days=days), last_day)
    )
    first_as_of, last_as_of = trailing_as_of_bounds("return_date", days)
    max_offset = (last_day - first_day).days
    film_window = Window.partitionBy("film_id", "genre_name").orderBy("since")
    cumulative_window = film_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        detail.groupBy(
            "film_id",
            "genre_name",
            F.datediff(first_as_of, F.lit(first_day)).alias("enters"),
            F.datediff(last_as_of, F.lit(first_day)).alias("last_in"),
        )
        .agg(F.count("*").alias("n"))
        .selectExpr(
            "*", "stack(2, greatest(enters, 0), n, last_in + 1, -n) AS (since, step)"
        )
        .filter(F.col("since") <= max_offset)
        .select(
            "film_id",
            "genre_name",
            "since",
            (F.lead("since", default=max_offset + 1).over(film_window) - 1).alias(
                "until"
            ),
            F.sum("step").over(cumulative_window).alias("times_rented"),
        )
        .filter("times_rented > 0 AND since <= until")
    )
