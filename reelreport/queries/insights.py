"""Popularity, demand, lateness, revenue and data quality queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelreport.analysis import audit, demand, lateness, popularity, revenue, stock
from reelreport.operators.extract import extract_detail_with_lineage
from reelreport.operators.summary import summarize_by_quarter
from reelreport.queries.season import REPORT_DATE, SUMMER, summer_detail, summer_summary
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources


def summary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all summary rows by popularity, with a running total of rentals."""
    return popularity.rank_summary(summer_summary(spark, data_dir))


def top_films_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rented films per genre."""
    return popularity.top_films_by_genre(
        materialize(summer_summary(spark, data_dir), "summary")
    )


def top_films_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rented films per store, with their chain-wide rank."""
    return popularity.top_films_by_store(summer_detail(spark, data_dir))


def quarterly_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rented films per calendar quarter, with their previous quarter's rank."""
    sources = Sources.from_parquet(spark, data_dir)
    returned_df = sources.rental.filter("return_date IS NOT NULL")
    return popularity.quarterly_top_films(
        summarize_by_quarter(extract_detail_with_lineage(sources, returned_df))
    )


def daily_rolling_top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-rented films in the trailing 90-day window for each day of the year."""
    year = REPORT_DATE.year
    sources = Sources.from_parquet(spark, data_dir)
    return popularity.daily_top_films(sources, date(year, 1, 1), date(year, 12, 31))


def demand_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by rental rate, rating, genre and film length."""
    return demand.demand_by_attribute(summer_detail(spark, data_dir))


def store_genre_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and late returns over a cube of store, genre and rating."""
    return demand.store_genre_rating_totals(
        Sources.from_parquet(spark, data_dir), SUMMER
    )


def film_summary_per_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize film popularity and lateness, counting each rental once."""
    return demand.film_summary_per_rental(Sources.from_parquet(spark, data_dir), SUMMER)


def idle_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return films with no returns in the window, which never appear in the summary."""
    return stock.idle_films(Sources.from_parquet(spark, data_dir), SUMMER)


def peak_copies_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's peak number of concurrent rentals and its inventory count."""
    sources = Sources.from_parquet(spark, data_dir)
    return stock.peak_copies_out(sources.rental, sources.inventory)


def overdue_rentals(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return open rentals overdue at ``as_of``, which the report's late-return metrics exclude."""
    return stock.overdue_rentals(Sources.from_parquet(spark, data_dir), as_of)


def late_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every detail row with its late flag and days overdue."""
    return lateness.add_late_flags(summer_detail(spark, data_dir))


def late_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows counted as late, with the surcharge paid and days overdue."""
    return lateness.late_returns(summer_detail(spark, data_dir))


def late_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the payment-based and duration-based lateness rules per store."""
    return lateness.late_rule_agreement(summer_detail(spark, data_dir))


def late_attribute_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of lateness with store, genre, rating, rate and rental duration."""
    return lateness.late_attribute_association(summer_detail(spark, data_dir))


def late_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between film popularity and late returns."""
    return lateness.late_correlation(summer_summary(spark, data_dir))


def late_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate popularity and lateness per genre, using Spearman ranks to limit outlier impact."""
    return lateness.late_rank_correlation(summer_summary(spark, data_dir))


def late_rate_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late-return rate per popularity decile, from most to least rented."""
    return lateness.late_rate_by_popularity(summer_summary(spark, data_dir))


def store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by revenue in the window, with the amount that came from surcharges."""
    return revenue.store_revenue(Sources.from_parquet(spark, data_dir), SUMMER)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments received against the detail report's total for each store."""
    return revenue.revenue_reconciliation(Sources.from_parquet(spark, data_dir), SUMMER)


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ten data quality checks for source issues that drop, duplicate or corrupt report rows."""
    return audit.audit_sources(Sources.from_parquet(spark, data_dir))


def extract_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rentals returned in the window but excluded from the detail report, with the reason."""
    return audit.extract_exclusions(Sources.from_parquet(spark, data_dir), SUMMER)
