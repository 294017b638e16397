"""Approximate distinct counts and percentiles, computed from small mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.days import rental_interval, interval_to_seconds
from reelreport.functions.periods import truncate_to_quarter
from reelreport.operators.extract import build_inventory_lookup
from reelreport.operators.joins import join_lookups

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
AUDIENCE_PRECISION = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000
PERCENTILES = (50, 90, 99)


def build_audience_sketches(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the exact rental count and an HLL sketch of customers per film and return quarter."""
    rentals = rental.filter("return_date IS NOT NULL").select(
        "rental_id",
        "inventory_id",
        "customer_id",
        truncate_to_quarter("return_date").alias("quarter_start"),
    )
    inventory_lookup = build_inventory_lookup(inventory.filter("film_id IS NOT NULL"))
    return (
        join_lookups(rentals, inventory_lookup, spread_by="rental_id")
        .groupBy("film_id", "quarter_start")
        .agg(
            F.count("*").alias("rentals"),
            F.hll_sketch_agg("customer_id", AUDIENCE_PRECISION).alias("audience"),
        )
    )


def estimate_film_audience(sketches: DataFrame) -> DataFrame:
    """Estimate distinct renters per film and quarter, plus a per-film total with a null quarter."""
    film, quarter = "film_id", "quarter_start"
    return sketches.groupingSets([[film, quarter], [film]], film, quarter).agg(
        F.sum("rentals").alias("rentals"),
        F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("renters"),
    )


def estimate_duration_percentiles(detail_with_lineage: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of actual rental duration per genre, in seconds."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    estimates = F.percentile_approx(
        interval_to_seconds(rental_interval()), quantiles, PERCENTILE_ACCURACY
    )
    return (
        detail_with_lineage.filter("rental_date IS NOT NULL")
        .groupBy("genre_name")
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr(
            "genre_name",
            "n",
            *(f"estimates[{i}] AS p{p}_seconds" for i, p in enumerate(PERCENTILES)),
        )
    )
