"""Estimate mean days rented per store, adjusted for each store's film mix.

The model is ``days = film effect + store effect``. Given the store effects, each film effect is a
simple mean, which leaves a linear system in the store effects only. Building its matrix would
require every pair of stores per film. The conjugate gradient method only needs matrix-vector
products, each of which is one pass over the (film, store) totals.

The solver starts from the unadjusted store means and is preconditioned by the rental counts. Each
iteration therefore preserves the rental-weighted mean of every connected component of stores.
This fixes each component's free constant without having to compute the components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.functions.days import interval_to_fractional_days, rental_interval
from reelreport.operators.extract import build_inventory_lookup
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.operators.sizes import is_broadcastable
from reelreport.sources.scratch import materialize

# Convergence threshold for the stores' mean residuals, relative to their mean days.
TOLERANCE = 1e-11
MAX_STEPS = 1_000


def adjusted_days_by_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each store's rental count, raw ``mean_days`` and film-adjusted ``adjusted_days``."""
    totals_df = materialize(
        _aggregate_by_film_and_store(rental, inventory), "film-stores"
    )
    if is_broadcastable(totals_df):
        return _solve_conjugate_gradient(totals_df)
    # Partition by film so that no iteration shuffles the totals. Lost partitions reload from disk.
    cached_df = (
        totals_df.repartition("film_id").sortWithinPartitions("film_id").persist()
    )
    try:
        return _solve_conjugate_gradient(cached_df)
    finally:
        cached_df.unpersist()


def _solve_conjugate_gradient(totals_df: DataFrame) -> DataFrame:
    """Solve for the store effects. Vectors are columns of a DataFrame with one row per store."""
    means_df = totals_df.groupBy("store_id").agg(
        F.sum("n").alias("rentals"), F.expr("sum(days) / sum(n) AS mean_days")
    )
    stores_df = materialize(means_df, "store-effects")
    stores_df = materialize(
        _add_store_excess(
            totals_df, stores_df, "mean_days", "days - n * mean_days"
        ).selectExpr(
            *means_df.columns,
            "mean_days AS adjusted_days",
            "excess AS residual",
            "excess / rentals AS direction",
        ),
        "store-effects",
    )
    for _ in range(MAX_STEPS):
        matvec_df = materialize(
            _add_store_excess(totals_df, stores_df, "direction", "n * direction"),
            "step",
        )
        sums = matvec_df.selectExpr(
            "sum(rentals * (1 + mean_days * mean_days)) AS scale",
            "sum(residual * residual / rentals) AS misfit",
            "sum(direction * excess) AS curvature",
            "sum(residual * excess / rentals) AS overlap",
            "sum(excess * excess / rentals) AS push",
        ).first()
        if (
            not sums.scale
            or sums.misfit <= sums.scale * TOLERANCE**2
            or sums.curvature <= 0
        ):
            return stores_df.select(*means_df.columns, "adjusted_days")
        alpha = sums.misfit / sums.curvature
        beta = (alpha * sums.push - sums.overlap) / sums.curvature
        residual = F.col("residual") - alpha * F.col("excess")
        stores_df = matvec_df.select(
            *means_df.columns,
            (F.col("adjusted_days") + alpha * F.col("direction")).alias(
                "adjusted_days"
            ),
            residual.alias("residual"),
            (residual / F.col("rentals") + beta * F.col("direction")).alias(
                "direction"
            ),
        )
    raise RuntimeError(f"the store effects did not settle in {MAX_STEPS} steps")


def _aggregate_by_film_and_store(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    days = interval_to_fractional_days(rental_interval()).alias("days")
    rentals_df = rental.select("rental_id", "inventory_id", days).filter(
        "days IS NOT NULL"
    )
    inventory_lookup = build_inventory_lookup(
        inventory.filter("film_id IS NOT NULL AND store_id IS NOT NULL")
    )
    return (
        join_lookups(rentals_df, inventory_lookup, spread_by="rental_id")
        .groupBy("film_id", "store_id")
        .agg(F.count("*").alias("n"), F.sum("days").alias("days"))
    )


def _add_store_excess(
    totals_df: DataFrame, stores_df: DataFrame, column: str, total_sql: str
) -> DataFrame:
    """Add ``excess``: each store's total minus its rental-weighted share of its films' totals.

    ``total_sql`` is a SQL expression over a ``totals_df`` row and its store's ``column``.
    ``totals_df`` has one row per (film, store).
    """
    joined_df = join_lookups(
        totals_df,
        Lookup(stores_df.select("store_id", column), "store_id"),
        spread_by="film_id",
    ).withColumn("total", F.expr(total_sql))
    film_window = Window.partitionBy("film_id")
    rental_share = F.col("n") / F.sum("n").over(film_window)
    excess_df = (
        joined_df.withColumn(
            "excess", F.col("total") - rental_share * F.sum("total").over(film_window)
        )
        .groupBy("store_id")
        .agg(F.sum("excess").alias("excess"))
    )
    return stores_df.join(excess_df, "store_id")
