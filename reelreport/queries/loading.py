"""Queries that extract, load and read the report."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.functions import days
from reelreport.functions.numbers import sum_amounts
from reelreport.functions.periods import ReportWindow, timestamp_ntz_literal
from reelreport.operators import extract
from reelreport.operators.joins import join_null_safe
from reelreport.plans.archive import backfill_quarters
from reelreport.plans.refresh import stage_detail
from reelreport.plans.report import Report, ReportVersion
from reelreport.queries.season import (
    REPORT_DATE,
    SAMPLE_FILM_ID,
    SPRING,
    SUMMER,
    new_report,
    new_store,
    summer_report,
)
from reelreport.schemas import SUMMARY_KEYS, SUMMARY_MEASURES
from reelreport.sources.dumps import read_dumps, write_dumps
from reelreport.sources.scratch import new_scratch_path
from reelreport.sources.tables import Sources, read_table


def days_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental's duration as day, hour and minute fields and as rounded days."""
    interval = days.rental_interval()
    return read_table(spark, data_dir, "rental").select(
        "rental_id",
        days.extract_interval_field(interval, "DAY").alias("span_days"),
        days.extract_interval_field(interval, "HOUR").alias("span_hours"),
        days.extract_interval_field(interval, "MINUTE").alias("span_minutes"),
        days.days_rented(interval).alias("days_rented"),
    )


def days_elapsed_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of rental durations using the ``rented_days_elapsed`` SQL function."""
    days.register_days_rented(spark)
    return spark.sql(
        """
        SELECT days_rented, count(*) AS rentals
        FROM (SELECT rented_days_elapsed(return_date - rental_date) AS days_rented FROM {rental})
        GROUP BY days_rented
        """,
        rental=read_table(spark, data_dir, "rental"),
    )


def return_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the rentals returned in the report window, before any join can drop them."""
    return extract.filter_returned_rentals(
        read_table(spark, data_dir, "rental"), SUMMER
    )


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the films eligible for the report, one row per film-category mapping."""
    return extract.build_film_catalog(Sources.from_parquet(spark, data_dir))


def detail_extract(
    spark: SparkSession, data_dir: str, window: ReportWindow = SUMMER
) -> DataFrame:
    """Extract paid rentals returned in the window, with store, film, genre, amount and days rented."""
    return extract.extract_detail(Sources.from_parquet(spark, data_dir), window)


def quarterly_refresh(
    spark: SparkSession,
    data_dir: str,
    earlier_date: date | None = SUMMER.earlier_date,
    later_date: date | None = SUMMER.later_date,
) -> DataFrame:
    """Rebuild the detail and summary tables for a window and return the summary."""
    window = ReportWindow(earlier_date, later_date)
    return (
        new_report(spark)
        .refresh(Sources.from_parquet(spark, data_dir), window)
        .summary()
    )


def rolling_refresh(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the scheduled refresh for the 90 days up to ``as_of`` and return the summary."""
    return (
        new_report(spark)
        .rolling_refresh(Sources.from_parquet(spark, data_dir), as_of)
        .summary()
    )


def film_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the detail table, then rebuild and return the full summary table."""
    return (
        summer_report(spark, data_dir, defer_summary=True).rebuild_summary().summary()
    )


def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarter's ten most-rented films from the summary table."""
    return summer_report(spark, data_dir).read().top_films()


def film_lookup(
    spark: SparkSession, data_dir: str, film_id: int = SAMPLE_FILM_ID
) -> DataFrame:
    """Return the detail table rows for one film."""
    return (
        summer_report(spark, data_dir, defer_summary=True).read().film_detail(film_id)
    )


def source_dump_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six source tables as CSV, refresh from the dumps, and return the summary."""
    dump_dir = new_scratch_path(spark, "dumps")
    write_dumps(Sources.from_parquet(spark, data_dir), dump_dir)
    return new_report(spark).refresh(read_dumps(spark, dump_dir), SUMMER).summary()


def quarterly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary for every calendar quarter and return the stored results."""
    return backfill_quarters(new_store(spark), Sources.from_parquet(spark, data_dir))


def table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table existence and row counts after drop, create, load, create, truncate and drop."""
    report = new_report(spark)
    versions = (
        report.drop(),
        report.create(),
        report.refresh(Sources.from_parquet(spark, data_dir), SUMMER),
        report.create(),
        report.truncate(),
        report.drop(),
    )
    size_dfs = (
        version.table_sizes().select(F.lit(step).alias("step"), "*")
        for step, version in enumerate(versions, start=1)
    )
    return reduce(DataFrame.unionByName, size_dfs)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals readers see before a refresh, once interrupted, and after restart.

    The refresh is interrupted between the detail load and the summary load.
    """
    sources = Sources.from_parquet(spark, data_dir)
    path = new_scratch_path(spark, "report")
    reader = Report(spark, path)

    Report(spark, path).refresh(sources, SPRING)
    before_df = _compute_control_totals("before", reader.read())
    stage_detail(Report(spark, path).store, sources, SUMMER, run_id="summer")
    stopped_df = _compute_control_totals("stopped", reader.read())
    Report(spark, path).refresh(sources, SUMMER, run_id="summer")
    return before_df.union(stopped_df).union(
        _compute_control_totals("restarted", reader.read())
    )


def rolling_refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the 90-day report by a week; return per-group removed and added counts and measures."""
    sources = Sources.from_parquet(spark, data_dir)
    report = new_report(spark)
    old_version = report.rolling_refresh(sources, REPORT_DATE)
    new_version = report.advance(sources, REPORT_DATE + timedelta(days=7))

    removed_df = old_version.extracted(unshared_with=new_version).filter(
        ~new_version.window.holds()
    )
    added_df = new_version.extracted(unshared_with=old_version).filter(
        ~old_version.window.holds()
    )
    change_counts_df = (
        removed_df.selectExpr(*SUMMARY_KEYS, "1 AS went", "0 AS came")
        .union(added_df.selectExpr(*SUMMARY_KEYS, "0", "1"))
        .union(new_version.summary().selectExpr(*SUMMARY_KEYS, "0", "0"))
        .groupBy(*SUMMARY_KEYS)
        .agg(F.sum("went").alias("rows_removed"), F.sum("came").alias("rows_added"))
    )
    return join_null_safe(
        change_counts_df, new_version.summary(), SUMMARY_KEYS, "left"
    ).select(*change_counts_df.columns, *SUMMARY_MEASURES)


def late_payment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments posted by the report date, then merge late-arriving ones and count merged rows."""
    sources = Sources.from_parquet(spark, data_dir)
    report = new_report(spark)
    is_late_arriving = F.coalesce(
        F.col("payment_date") > timestamp_ntz_literal(REPORT_DATE), F.lit(False)
    )
    loaded_version = report.refresh(
        replace(sources, payment=sources.payment.filter(~is_late_arriving)), SUMMER
    )
    merged_version = report.merge_payments(
        sources, sources.payment.filter(is_late_arriving)
    )

    added_df = merged_version.extracted(unshared_with=loaded_version)
    counts_df = added_df.groupBy(*SUMMARY_KEYS).agg(F.count("*").alias("rows_merged"))
    return join_null_safe(
        merged_version.summary(), counts_df, SUMMARY_KEYS, "left"
    ).fillna(0, "rows_merged")


def _compute_control_totals(stage: str, version: ReportVersion) -> DataFrame:
    detail_df = version.detail().selectExpr("true AS in_detail", "amount_paid")
    summary_df = version.summary().selectExpr("false AS in_detail", "times_rented")
    return detail_df.unionByName(summary_df, allowMissingColumns=True).agg(
        F.lit(stage).alias("stage"),
        F.expr("count_if(in_detail) AS detail_rows"),
        F.expr("count_if(NOT in_detail) AS summary_rows"),
        sum_amounts("amount_paid").alias("amount_paid"),
        F.expr("coalesce(sum(times_rented), 0) AS times_rented"),
    )
