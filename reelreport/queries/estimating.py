"""Queries for sketch-based estimates, fitted models and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.analysis.estimates import (
    estimate_film_audience,
    estimate_duration_percentiles,
)
from reelreport.functions.periods import add_quarters, timestamp_ntz_literal
from reelreport.models import late_risk
from reelreport.models.demand_factors import fit_demand_factors
from reelreport.models.forecast import forecast_shares
from reelreport.models.late_odds import fit_late_odds
from reelreport.models.segments import segment_films
from reelreport.models.store_effects import adjusted_days_by_store
from reelreport.operators.extract import extract_window_with_lineage
from reelreport.plans.archive import AUDIENCE_SKETCHES, record_audiences
from reelreport.queries.season import REPORT_DATE, SUMMER, new_store, summer_summary
from reelreport.sources.scratch import materialize, new_scratch_path
from reelreport.sources.tables import Sources


def approx_film_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each film's distinct customers, per quarter and overall, from stored sketches."""
    sources = Sources.from_parquet(spark, data_dir)
    snapshot = new_store(spark).publish(
        "sketch", record_audiences, sources.rental, sources.inventory
    )
    return estimate_film_audience(snapshot.read(AUDIENCE_SKETCHES))


def approx_time_kept_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of actual rental duration for each genre."""
    return estimate_duration_percentiles(
        extract_window_with_lineage(Sources.from_parquet(spark, data_dir), SUMMER)
    )


def store_adjusted_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days rented for each store, adjusted for its film mix."""
    sources = Sources.from_parquet(spark, data_dir)
    return adjusted_days_by_store(sources.rental, sources.inventory)


def late_odds_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the log odds of a late return by film popularity and allowed rental duration."""
    return fit_late_odds(summer_summary(spark, data_dir))


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how rate, rating, length and age each affect demand, controlling for the others."""
    return fit_demand_factors(Sources.from_parquet(spark, data_dir), SUMMER)


def late_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the rentals before the report date, save the model, and score the rest."""
    sources = Sources.from_parquet(spark, data_dir)
    path = new_scratch_path(spark, "late-risk")
    late_risk.train_late_risk(sources, REPORT_DATE, path)
    holdout_rentals = sources.rental.filter(
        F.col("rental_date") >= timestamp_ntz_literal(REPORT_DATE)
    )
    scored = late_risk.score_late_risk(
        late_risk.enrich_checkouts(sources, holdout_rentals), path
    )
    labelled = late_risk.add_late_label(scored, sources.payment)
    return labelled.select("rental_id", "late", "probability")


def next_quarter_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's forecast and actual rental share for the quarter after the report date."""
    return forecast_shares(
        Sources.from_parquet(spark, data_dir), add_quarters(REPORT_DATE, 1)
    )


def film_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster films into five segments by popularity, days rented and late returns."""
    return segment_films(materialize(summer_summary(spark, data_dir), "summary"))
