"""CLI commands that analyse the stored report or the source tables."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.analysis import audit, demand, lateness, popularity, revenue, stock
from reelreport.cli.options import (
    OUTPUT_OPTIONS,
    SOURCE_OPTIONS,
    WINDOW_OPTIONS,
    command,
    read_sources,
)
from reelreport.functions.periods import (
    ReportWindow,
    add_quarters,
    timestamp_ntz_literal,
)
from reelreport.models import demand_factors, forecast, late_odds, late_risk, segments
from reelreport.plans.archive import backfill_quarters, quarter_number, rebuild_quarters
from reelreport.plans.report import Report
from reelreport.queries import editing, estimating, insights, keeping, loading, streams
from reelreport.sources.dumps import write_dumps
from reelreport.sources.store import TableStore

SUMMARY_ANALYSES = {
    "summary_ranking": popularity.rank_summary,
    "top_films_by_genre": popularity.top_films_by_genre,
    "late_correlation": lateness.late_correlation,
    "late_rank_correlation": lateness.late_rank_correlation,
    "late_rate_by_popularity": lateness.late_rate_by_popularity,
    "late_odds_by_popularity": late_odds.fit_late_odds,
    "film_segments": segments.segment_films,
}
DETAIL_ANALYSES = {
    "top_films_by_store": popularity.top_films_by_store,
    "demand_by_attribute": demand.demand_by_attribute,
    "late_returns": lateness.late_returns,
    "late_rule_agreement": lateness.late_rule_agreement,
    "late_attribute_association": lateness.late_attribute_association,
}
WINDOW_ANALYSES = {
    "store_revenue": revenue.store_revenue,
    "revenue_reconciliation": revenue.revenue_reconciliation,
    "extract_exclusions": audit.extract_exclusions,
    "film_summary_per_rental": demand.film_summary_per_rental,
    "store_genre_rating_totals": demand.store_genre_rating_totals,
    "idle_films": stock.idle_films,
    "demand_factors": demand_factors.fit_demand_factors,
}
NAMED_QUERIES = {
    name: function
    for module in (loading, editing, keeping, insights, estimating, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@command(
    "analyse", "--report", *OUTPUT_OPTIONS, choices=SUMMARY_ANALYSES | DETAIL_ANALYSES
)
def _analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis of the stored report."""
    version = Report(spark, args.report).read()
    if args.name in SUMMARY_ANALYSES:
        return SUMMARY_ANALYSES[args.name](version.summary())
    return DETAIL_ANALYSES[args.name](version.detail())


@command(
    "analyse-window",
    *WINDOW_OPTIONS,
    *SOURCE_OPTIONS,
    *OUTPUT_OPTIONS,
    choices=WINDOW_ANALYSES,
)
def _analyse_window(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an analysis of the source tables for the returns between two dates."""
    window = ReportWindow(args.earlier_date, args.later_date)
    return WINDOW_ANALYSES[args.name](read_sources(spark, args), window)


@command("audit", *SOURCE_OPTIONS, *OUTPUT_OPTIONS)
def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Check the source tables for data quality issues that would distort the report."""
    return audit.audit_sources(read_sources(spark, args))


@command("overdue", *SOURCE_OPTIONS, "--as-of", *OUTPUT_OPTIONS)
def _overdue(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the rentals that are overdue at the start of the run date."""
    return stock.overdue_rentals(read_sources(spark, args), args.as_of)


@command("forecast", *SOURCE_OPTIONS, "--as-of", *OUTPUT_OPTIONS)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast each film's rental share for the run date's quarter from previous quarters."""
    return forecast.forecast_shares(
        read_sources(spark, args), add_quarters(args.as_of, 0)
    )


@command("train-late-risk", "--model", *SOURCE_OPTIONS, "--as-of")
def _train_late_risk(spark: SparkSession, args: Namespace) -> None:
    """Train the late-return model on rentals that ended before the run date."""
    late_risk.train_late_risk(read_sources(spark, args), args.as_of, args.model)


@command("score-late-risk", "--model", *SOURCE_OPTIONS, "--as-of", *OUTPUT_OPTIONS)
def _score_late_risk(spark: SparkSession, args: Namespace) -> DataFrame:
    """Predict the late-return probability of each rental starting on or after the run date."""
    sources = read_sources(spark, args)
    rentals = sources.rental.filter(
        F.col("rental_date") >= timestamp_ntz_literal(args.as_of)
    )
    return late_risk.score_late_risk(
        late_risk.enrich_checkouts(sources, rentals), args.model
    )


@command(
    "backfill", "--archive", *SOURCE_OPTIONS, "--quarter", "--run-id", "--closed-before"
)
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the stored summary of each calendar quarter."""
    store = TableStore(spark, args.archive)
    sources = read_sources(spark, args)
    if args.quarter:
        store.publish(
            "rebuild quarter", rebuild_quarters, sources, [quarter_number(args.quarter)]
        )
    else:
        backfill_quarters(
            store, sources, run_id=args.run_id, closed_before=args.closed_before
        )


@command("export", "folder", *SOURCE_OPTIONS)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the source tables as CSV dumps to a new folder."""
    write_dumps(read_sources(spark, args), args.folder)


@command("query", "--sources", *OUTPUT_OPTIONS, choices=NAMED_QUERIES)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on a folder of Parquet tables."""
    return NAMED_QUERIES[args.name](spark, args.sources)
