"""Validate the fitted models against dense NumPy reference solutions and held-out data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelreport.models import late_risk
from reelreport.models.demand_factors import fit_demand_factors
from reelreport.models.forecast import forecast_shares
from reelreport.models.late_odds import fit_late_odds
from reelreport.models.segments import segment_films
from reelreport.models.separation import are_linearly_separable
from reelreport.models.store_effects import adjusted_days_by_store
from reelreport.queries import estimating
from reelreport.schemas import SOURCE_SCHEMAS, SUMMARY
from reelreport.session import create_small_df
from tests.events import PlanMetrics, event_log
from tests.tables import WINDOW


def create_summary_df(spark, films):
    """Create a summary DataFrame from one (times rented, times late, days allowed) tuple per film."""
    rows = [
        (
            film_id,
            None,
            None,
            days,
            rented,
            late,
            *map(Decimal, (days, 0, 100 * late // rented)),
        )
        for film_id, (rented, late, days) in enumerate(films)
    ]
    return create_small_df(spark, rows, SUMMARY)


def test_collinear_demand_factors_have_null_coefficients(sample_sources):
    film = sample_sources.film.withColumn(
        "length", F.expr("smallint(rental_rate * 100 + 7)")
    )
    estimates = fit_demand_factors(replace(sample_sources, film=film), WINDOW).collect()
    assert all(row.coefficient is None and row.films > 100 for row in estimates)


def assert_maximises_likelihood(estimates, films):
    rented, late, days = np.array(films, dtype=float).T
    design = np.column_stack([np.ones(len(films)), np.log(rented), days])
    p_late = np.exp(-np.logaddexp(0, -design @ [row.coefficient for row in estimates]))
    covariance = np.linalg.inv(design.T * (rented * p_late * (1 - p_late)) @ design)
    assert covariance @ design.T @ (late - rented * p_late) == pytest.approx(
        [0, 0, 0], abs=1e-9
    )
    std_errors = np.sqrt(np.diag(covariance))
    assert [row.std_error for row in estimates] == pytest.approx(std_errors, rel=1e-7)


def test_late_odds_fit_converges_near_separation(spark):
    films = [(10**6, 10**6 - 1, 3), (10**9, 1, 4), (2, 1, 4), (50, 0, 9), (70, 70, 1)]
    assert_maximises_likelihood(
        fit_late_odds(create_summary_df(spark, films)).collect(), films
    )


@pytest.mark.parametrize(
    "films",
    [
        pytest.param([(5, 2, 3), (9, 4, 3), (20, 3, 3)], id="one duration"),
        pytest.param([(2, 1, 1), (4, 1, 2), (8, 5, 3)], id="collinear"),
        pytest.param([(5, 0, 3), (9, 0, 5), (20, 0, 4)], id="never late"),
        pytest.param([(5, 5, 3), (9, 9, 3), (4, 0, 7), (20, 0, 5)], id="separated"),
        pytest.param([(5, 2, 3), (9, 4, 3), (20, 0, 5)], id="partly separated"),
        pytest.param(
            [(5, 2, 0), (9, 4, 0), (20, 0, 5)], id="partly separated along an axis"
        ),
    ],
)
def test_late_odds_are_null_without_unique_finite_mle(spark, films):
    assert {
        row[1:] for row in fit_late_odds(create_summary_df(spark, films)).collect()
    } == {(None, None)}


def test_linear_separability_matches_brute_force_search():
    rng = np.random.default_rng(0)
    directions = np.array(
        [(a, b) for a in range(-3, 4) for b in range(-3, 4) if a or b]
    ).T
    for _ in range(2000):
        points_a, points_b = (
            rng.integers(0, 4, (rng.integers(1, 5), 2)) for _ in range(2)
        )
        is_separable = (
            (points_a @ directions).min(0) >= (points_b @ directions).max(0)
        ).any()
        assert (
            are_linearly_separable([*map(tuple, points_a)], [*map(tuple, points_b)])
            == is_separable
        )


def fit_dense_store_effects(rentals):
    """Fit store effects to (film, store, days) rows, fixing each connected component's intercept."""
    films, stores, days = zip(*rentals)
    (_, film_idx), (store_ids, store_idx) = (
        np.unique(ids, return_inverse=True) for ids in (films, stores)
    )
    counts, sums = np.zeros((2, film_idx.max() + 1, len(store_ids)))
    np.add.at(counts, (film_idx, store_idx), 1)
    np.add.at(sums, (film_idx, store_idx), days)
    n = counts.sum(0)
    shares = counts / counts.sum(1, keepdims=True)
    normal_matrix = np.diag(n) - counts.T @ shares
    effects = np.linalg.lstsq(
        normal_matrix, sums.sum(0) - sums.sum(1) @ shares, rcond=1e-12
    )[0]
    connected = np.linalg.matrix_power(counts.T @ counts > 0, len(n))
    adjusted = effects + connected @ (sums.sum(0) - n * effects) / (connected @ n)
    return np.column_stack([store_ids, n, sums.sum(0) / n, adjusted])


def test_adjusted_days_match_dense_solution_for_disconnected_store_graph(spark):
    chain = [(film, store) for film in range(6) for store in (film, film + 1)]
    single_store_pairs = [(100, 0)] * 500
    pairs = [
        *chain,
        *chain[::3],
        *single_store_pairs,
        (20, 20),
        (20, 21),
        (21, 21),
        (30, 30),
        (31, 30),
    ]
    rentals = [
        (film, store, (i * 37 % 23 - 2) / 4) for i, (film, store) in enumerate(pairs)
    ]
    rented_at = datetime(2005, 1, 1)
    rental_rows = [
        (i, i, None, rented_at, rented_at + timedelta(days))
        for i, (*_, days) in enumerate(rentals)
    ]
    inventory_rows = [(i, *pair) for i, pair in enumerate(pairs)]
    estimates = adjusted_days_by_store(
        create_small_df(spark, rental_rows, SOURCE_SCHEMAS["rental"]),
        create_small_df(spark, inventory_rows, SOURCE_SCHEMAS["inventory"]),
    )
    *_, isolated_store = stores = sorted(estimates.collect())
    assert np.array(stores) == pytest.approx(fit_dense_store_effects(rentals), abs=1e-8)
    assert isolated_store.adjusted_days == pytest.approx(
        isolated_store.mean_days, abs=1e-12
    )


def test_late_risk_does_not_leak_post_cutoff_data(sample_sources, tmp_path):
    def train_and_score(sources, model_name):
        late_risk.train_late_risk(
            sources, WINDOW.later_date, str(tmp_path / model_name)
        )
        holdout = late_risk.enrich_checkouts(
            sources, sources.rental.filter(after_cutoff)
        )
        scored = late_risk.score_late_risk(holdout, str(tmp_path / model_name))
        return dict(scored.select("rental_id", "probability").collect())

    after_cutoff = "rental_date >= '2005-08-23'"
    rental = sample_sources.rental
    backdated = F.expr(f"IF({after_cutoff}, TIMESTAMP_NTZ '2005-01-01', return_date)")
    surcharges = rental.filter(after_cutoff).selectExpr("rental_id", "999.99 AS amount")
    modified_sources = replace(
        sample_sources,
        rental=rental.withColumn("return_date", backdated),
        payment=sample_sources.payment.unionByName(
            surcharges, allowMissingColumns=True
        ),
    )
    baseline = train_and_score(sample_sources, "a")
    assert train_and_score(modified_sources, "b") == pytest.approx(baseline, abs=1e-9)


def test_late_risk_does_not_overfit_single_rental_customers(sample_sources, tmp_path):
    rental = sample_sources.rental.withColumn("customer_id", F.col("rental_id"))
    sources = replace(sample_sources, rental=rental)
    late_risk.train_late_risk(sources, WINDOW.later_date, str(tmp_path))
    scored = late_risk.score_late_risk(
        late_risk.enrich_checkouts(sources, rental), str(tmp_path)
    )
    assert scored.filter("probability > 0.9").isEmpty()


def test_late_risk_shuffles_each_rental_once_per_key(cluster_like, tmp_path):
    num_rentals, start = 20_000, datetime(2005, 6, 1)
    rental_dates = [start + timedelta(days=n % 120) for n in range(num_rentals)]
    rows_by_table = {
        "film": [
            (n, None, None, None, None, None, Decimal(3), 3 + n % 4) for n in range(20)
        ],
        "inventory": [(n, n % 20, n % 3) for n in range(100)],
        "rental": [
            (n, n % 100, n % 97, ts, ts + timedelta(days=1))
            for n, ts in enumerate(rental_dates)
        ],
        "payment": [(n, n, Decimal(2 + n % 3), None) for n in range(num_rentals)],
    }
    for name, schema in SOURCE_SCHEMAS.items():
        df = create_small_df(cluster_like, rows_by_table.get(name, []), schema)
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with event_log(cluster_like, tmp_path):
        scored = estimating.late_return_model(cluster_like, str(tmp_path)).collect()
    assert len(scored) == sum(ts >= datetime(2005, 8, 23) for ts in rental_dates)
    # Rentals are shuffled by inventory_id, rental_id and three entity keys; payments are shuffled twice.
    assert 0 < PlanMetrics(tmp_path).shuffled_rows < 8 * num_rentals


def test_forecast_does_not_leak_target_quarter_data(sample_sources):
    def predict_shares(sources):
        return dict(
            forecast_shares(sources, date(2005, 10, 1)).drop("actual_share").collect()
        )

    past_rentals = sample_sources.rental.filter("rental_date < '2005-10-01'").drop(
        "return_date"
    )
    history_only_forecast = predict_shares(replace(sample_sources, rental=past_rentals))
    assert history_only_forecast == pytest.approx(predict_shares(sample_sources))


def test_forecast_falls_back_to_inventory_without_history(sample_sources):
    shares = forecast_shares(sample_sources, date(2005, 1, 1))
    assert shares.agg(F.sum("predicted_share")).first()[0] == pytest.approx(1)


def test_forecast_uses_history_regardless_of_age(sample_sources):
    past_sources = replace(
        sample_sources,
        rental=sample_sources.rental.filter("rental_date < '2005-10-01'"),
    )
    forecast_2005, forecast_2007 = (
        dict(
            forecast_shares(past_sources, date(year, 10, 1))
            .drop("actual_share")
            .collect()
        )
        for year in (2005, 2007)
    )
    assert forecast_2007 == pytest.approx(forecast_2005)


def test_segmentation_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("reelreport.models.segments.MAX_STEPS", 1)
    monkeypatch.setattr("reelreport.models.segments.MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="converged"):
        segment_films(
            create_summary_df(spark, [(rented, 0, 3) for rented in range(1, 60)])
        )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_low_cardinality_input_gets_one_segment_per_distinct_point(spark, distinct):
    films = [(1, 0, 3)] * 300 + [(rented, 0, 3) for rented in range(1, distinct + 1)]
    segments = segment_films(create_summary_df(spark, films)).collect()
    assert len({(films[row.film_id], row.segment) for row in segments}) == distinct
    assert len({row.segment for row in segments}) == distinct
