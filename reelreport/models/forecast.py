"""Forecast each film's share of next quarter's rentals.

Most films are rented only a few times a quarter, so last quarter's share is largely noise. The
model pools all of a film's past quarters with exponential ``decay`` and shrinks sparse histories
toward an inventory-based estimate, weighted as ``prior`` rentals. Both hyperparameters are tuned by
backtesting: forecasting the last quarter that has rentals from the quarters before it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelreport.sources.scratch import materialize
from reelreport.sources.tables import Sources


class ForecastParams(NamedTuple):
    decay: float
    prior: float


DECAY_FACTORS = (1.0, 0.7, 0.4)

# The first entry is the default when there is no past quarter to backtest on.
PARAM_GRID = [
    ForecastParams(decay, prior) for decay in DECAY_FACTORS for prior in (1, 0.25, 2, 4)
]


def forecast_shares(sources: Sources, quarter_start: date) -> DataFrame:
    """Return each film's ``predicted_share`` of a quarter's rentals, using only earlier rentals.

    ``actual_share`` is included for evaluating the forecast once that quarter has rentals.
    """
    films = materialize(_build_film_history(sources, quarter_start), "film-records")
    count_columns = (name for name in films.columns if name != "film_id")
    totals = films.selectExpr(
        *(f"nvl(sum({name}), 0) AS {name}" for name in count_columns)
    ).first()

    def share_of_total(name: str) -> Column:
        return F.col(name) / max(totals[name], 1)

    backtests = _predict_shares(films, totals, PARAM_GRID, with_latest=False)
    errors = films.agg(
        *(F.sum(F.abs(predicted - share_of_total("latest"))) for predicted in backtests)
    ).first()
    best_params, _ = min(zip(PARAM_GRID, errors), key=lambda trial: trial[1] or 0)
    (forecast,) = _predict_shares(films, totals, [best_params], with_latest=True)
    return films.select(
        "film_id",
        share_of_total("actual").alias("actual_share"),
        forecast.alias("predicted_share"),
    )


def _build_film_history(sources: Sources, quarter_start: date) -> DataFrame:
    """Return each film's ``copies`` and rental counts.

    ``actual`` covers the target quarter and ``latest`` the most recent earlier quarter with any
    rentals. ``older_n`` sums all quarters before that, weighted by the n-th decay factor.
    """
    quarter_index = quarter_start.year * 4 + (quarter_start.month + 2) // 3
    quarter_lag = F.expr(
        f"{quarter_index} - year(rental_date) * 4 - quarter(rental_date) AS back"
    )
    quarterly_counts = (
        sources.rental.groupBy("inventory_id", quarter_lag)
        .count()
        .join(sources.inventory, "inventory_id")
        .groupBy("film_id", "back")
        .agg(F.sum("count").alias("n"))
    )
    quarterly_counts = materialize(
        quarterly_counts.filter("back >= 0"), "film-quarters"
    )
    (latest_lag,) = (
        quarterly_counts.filter("back > 0").selectExpr("nvl(min(back), 1)").first()
    )
    decayed_sum_template = f"sum(n * pow({{}}, back - {latest_lag + 1})) FILTER (WHERE back > {latest_lag}) AS older_{{}}"
    rental_counts = quarterly_counts.groupBy("film_id").agg(
        F.expr("sum(n) FILTER (WHERE back = 0) AS actual"),
        F.expr(f"sum(n) FILTER (WHERE back = {latest_lag}) AS latest"),
        *(
            F.expr(decayed_sum_template.format(decay, i))
            for i, decay in enumerate(DECAY_FACTORS)
        ),
    )
    stock = sources.inventory.groupBy("film_id").agg(F.count("*").alias("copies"))
    films = sources.film.select("film_id")
    return (
        films.join(stock, "film_id", "left")
        .join(rental_counts, "film_id", "left")
        .fillna(0)
    )


def _predict_shares(
    films: DataFrame,
    totals: Row,
    candidates: Sequence[ForecastParams],
    with_latest: bool,
) -> list[Column]:
    """Return a predicted share per candidate, using the latest quarter only if ``with_latest``."""
    demands = [_expected_demand(totals, params, with_latest) for params in candidates]
    demand_totals = films.agg(*map(F.sum, demands)).first()
    return [demand / (total or 1) for demand, total in zip(demands, demand_totals)]


def _expected_demand(totals: Row, params: ForecastParams, with_latest: bool) -> Column:
    """Return a film's unnormalized expected demand."""
    older_column = f"older_{DECAY_FACTORS.index(params.decay)}"
    weights = (
        {"latest": 1, older_column: params.decay} if with_latest else {older_column: 1}
    )
    total_observed = sum(weight * totals[name] for name, weight in weights.items())
    if not total_observed:
        return F.col("copies") if totals.copies else F.lit(1)
    observed = sum(weight * F.col(name) for name, weight in weights.items())
    stock_estimate = F.col("copies") * (total_observed / totals.copies)
    shrinkage = params.prior / (params.prior + F.greatest(observed, stock_estimate))
    return observed + (stock_estimate - observed) * shrinkage
