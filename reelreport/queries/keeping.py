"""Report maintenance queries: window advances, compaction, SQL access and rental archiving."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.functions.numbers import sum_amounts
from reelreport.functions.periods import timestamp_ntz_literal
from reelreport.operators.changes import rows_to_deltas
from reelreport.operators.joins import join_null_safe
from reelreport.plans.rental_archive import read_merge_outcomes, merge_export
from reelreport.plans.report import ReportVersion
from reelreport.queries.season import (
    CUTOVER_TIME,
    NEXT_REPORT_DATE,
    REPORT_DATE,
    read_change_feed,
    new_report,
    new_store,
    summer_report,
    read_manual_entries,
)
from reelreport.schemas import DETAIL_COLUMNS, SUMMARY_KEYS
from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources, read_table


def advance_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance a manually edited 90-day report by a week; return per-group row diffs and measures."""
    sources = Sources.from_parquet(spark, data_dir)
    report = new_report(spark)
    report.rolling_refresh(sources, REPORT_DATE)
    report.apply_changes(read_change_feed(spark, data_dir))
    edited_version = report.load_entries(read_manual_entries(spark, data_dir))
    advanced_version = report.advance(sources, REPORT_DATE + timedelta(days=7))
    change_counts_df = (
        rows_to_deltas(advanced_version.detail())
        .union(rows_to_deltas(edited_version.detail(), copies=-1))
        .groupBy(*DETAIL_COLUMNS)
        .agg(F.sum("copies").alias("gained"))
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.expr("sum(greatest(-gained, 0)) AS rows_lost"),
            F.expr("sum(greatest(gained, 0)) AS rows_gained"),
        )
    )
    return join_null_safe(
        change_counts_df, advanced_version.summary(), SUMMARY_KEYS, "left"
    )


def report_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-film totals after post-cutover changes, after compaction, and after the full feed.

    Files superseded by the compactions are vacuumed at the end.
    """
    report = summer_report(spark, data_dir)
    changes_df = read_change_feed(spark, data_dir)
    post_cutover_df = changes_df.filter(
        F.col("changed_at") >= timestamp_ntz_literal(CUTOVER_TIME)
    )
    in_first_batch = F.col("changed_at") < timestamp_ntz_literal(
        CUTOVER_TIME + timedelta(days=21)
    )
    report.apply_changes(post_cutover_df.filter(in_first_batch))
    edited_df = _compute_film_totals(
        "edited", report.apply_changes(post_cutover_df.filter(~in_first_batch))
    )
    totals_df = materialize(
        edited_df.union(_compute_film_totals("compacted", report.compact())),
        "film-totals",
    )

    report.apply_changes(changes_df)
    final_version = report.compact()
    report.free(keep_versions=1)
    return totals_df.union(_compute_film_totals("final", final_version))


def report_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the report via SQL from a second session after a load, edits and a refresh."""
    report = summer_report(spark, data_dir)
    reader_session = spark.newSession()
    rental_df = read_table(reader_session, data_dir, "rental")
    report.register_sql()
    loaded_df = _read_summary_via_sql("loaded", rental_df)
    report.apply_changes(read_change_feed(spark, data_dir))
    edited_df = _read_summary_via_sql("edited", rental_df)
    report.rolling_refresh(Sources.from_parquet(spark, data_dir), NEXT_REPORT_DATE)
    return loaded_df.union(edited_df).union(
        _read_summary_via_sql("refreshed", rental_df)
    )


def rental_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rentals as of the report date, upsert current data, and return each row's outcome."""
    rental_df = read_table(spark, data_dir, "rental")
    store = new_store(spark)
    cutoff = timestamp_ntz_literal(REPORT_DATE)
    rental_date = F.col("rental_date")
    return_date = F.col("return_date")
    snapshot_df = rental_df.filter(
        rental_date.isNull() | (rental_date <= cutoff)
    ).withColumn("return_date", F.when(return_date <= cutoff, return_date))
    store.publish("merge rentals", merge_export, snapshot_df)
    return read_merge_outcomes(store.publish("merge rentals", merge_export, rental_df))


def _compute_film_totals(stage: str, version: ReportVersion) -> DataFrame:
    detail_df = version.detail().selectExpr(
        "film_id", "true AS in_detail", "amount_paid"
    )
    summary_df = version.summary().selectExpr(
        "film_id", "false AS in_detail", "times_returned_late"
    )
    return (
        detail_df.unionByName(summary_df, allowMissingColumns=True)
        .groupBy(F.lit(stage).alias("stage"), "film_id")
        .agg(
            F.expr("count_if(in_detail) AS detail_rows"),
            F.expr("count_if(NOT in_detail) AS summary_rows"),
            sum_amounts("amount_paid").alias("amount_paid"),
            F.expr("nvl(sum(times_returned_late), 0) AS times_returned_late"),
        )
    )


def _read_summary_via_sql(stage: str, rental: DataFrame) -> DataFrame:
    """Read the summary in the session of ``rental``, with per-group detail row counts.

    ``days_altered`` counts the rows whose ``days_rented`` differs from the source rental.
    """
    keys = ", ".join(SUMMARY_KEYS)
    return rental.sparkSession.sql(
        f"""
        SELECT '{stage}' AS stage, summary.*, detail_rows, days_altered
        FROM quarterly_summary_report AS summary
        LEFT JOIN (
            SELECT {keys}, count(*) AS detail_rows,
                count(rental.rental_id) FILTER (
                    WHERE days_rented IS DISTINCT FROM rental.days
                ) AS days_altered
            FROM quarterly_detailed_report AS detail
            LEFT JOIN (
                SELECT rental_id, rented_days_elapsed(return_date - rental_date) AS days
                FROM {{rental}}
            ) AS rental ON detail.rental_id = rental.rental_id
            GROUP BY {keys}
        ) AS counted ON {" AND ".join(f"summary.{key} <=> counted.{key}" for key in SUMMARY_KEYS)}
        """,
        rental=rental,
    )
