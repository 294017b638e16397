"""Estimate whether popular films are returned late more often, controlling for rental duration.

MLlib's generalised linear regression takes undamped steps and returns estimates even when no
maximum exists. This module runs Newton's method directly, with one Spark aggregation per step.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.models.separation import are_linearly_separable
from reelreport.session import create_small_df
from reelreport.sources.scratch import materialize

TERMS = ("intercept", "log_times_rented", "rental_duration")

# The fit converges within TOLERANCE standard errors of the maximum, or within STALL_TOLERANCE if
# rounding error prevents further progress.
TOLERANCE = 1e-8
STALL_TOLERANCE = 1e-4
MAX_STEPS = 300

_ROUNDING_TOLERANCE = 1e-12


class _Likelihood(NamedTuple):
    """The log likelihood, its gradient and the information matrix at given coefficients."""

    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_late_odds(summary: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic model and return its log-odds coefficients and standard errors.

    Each summary row represents ``times_rented`` trials. Rows with the same count and duration are
    aggregated first, which is lossless and reduces the data scanned in each iteration. All
    estimates are null if the likelihood has no unique finite maximum.
    """
    counts_df = materialize(
        summary.filter("rental_duration IS NOT NULL AND times_rented > 0")
        .groupBy("times_rented", "rental_duration")
        .agg(
            F.sum("times_returned_late").alias("late"),
            F.sum(F.expr("times_rented - times_returned_late")).alias("timely"),
        )
        .selectExpr(
            "late",
            "timely",
            "1D AS x0",
            "ln(times_rented) AS x1",
            "double(rental_duration) AS x2",
        ),
        "odds-cells",
    )
    estimates = (
        _fit_coefficients(counts_df)
        if _outcomes_overlap(counts_df)
        else [(None, None)] * len(TERMS)
    )
    return create_small_df(
        summary.sparkSession,
        [(term, *estimate) for term, estimate in zip(TERMS, estimates)],
        "term string, coefficient double, std_error double",
    )


def _outcomes_overlap(counts_df: DataFrame) -> bool:
    """Return whether the likelihood has a unique finite maximum.

    It has none if and only if late and on-time rentals are linearly separable in the two
    predictors, allowing points on the boundary (Albert and Anderson, Biometrika 1984). Only the
    minimum and maximum count per duration matter. Durations are smallints, so the collected
    result is bounded.
    """
    extremes = (
        counts_df.unpivot(["x1", "x2"], ["late", "timely"], "outcome", "rentals")
        .filter("rentals > 0")
        .groupBy("outcome", "x2")
        .agg(F.array(F.min("x1"), F.max("x1")).alias("ends"))
        .collect()
    )
    late_points, on_time_points = (
        [(x1, row.x2) for row in extremes if row.outcome == outcome for x1 in row.ends]
        for outcome in ("late", "timely")
    )
    return not are_linearly_separable(late_points, on_time_points)


def _fit_coefficients(counts_df: DataFrame) -> list[tuple[float, float]]:
    """Fit on centred predictors, so a dominant film causes no precision loss, then uncentre."""
    means = counts_df.selectExpr(
        *(
            f"sum((late + timely) * {x}) / sum(late + timely) AS {x}"
            for x in ("x1", "x2")
        )
    ).first()
    centred_df = counts_df.withColumns(
        {x: F.col(x) - mean for x, mean in means.asDict().items()}
    )
    coefficients, covariance = _maximise_likelihood(centred_df)
    back_transform = np.array([[1, -means.x1, -means.x2], [0, 1, 0], [0, 0, 1]])
    std_errors = np.sqrt(np.diag(back_transform @ covariance @ back_transform.T))
    return list(zip((back_transform @ coefficients).tolist(), std_errors.tolist()))


def _maximise_likelihood(counts_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal coefficients and their covariance, using trust-region Newton steps."""
    coefficients = np.zeros(len(TERMS))
    trust_radius = 4.0
    current = _evaluate_likelihood(counts_df, coefficients)
    decrement = np.inf
    for _ in range(MAX_STEPS):
        eigvals, eigvecs = np.linalg.eigh(current.information)
        rotated_grad = eigvecs.T @ current.gradient
        previous_decrement = decrement
        decrement = (
            np.sqrt(np.sum(rotated_grad**2 / eigvals)) if eigvals.min() > 0 else np.inf
        )
        if decrement <= TOLERANCE or previous_decrement <= decrement <= STALL_TOLERANCE:
            optimum = coefficients + eigvecs @ (rotated_grad / eigvals)
            return optimum, np.linalg.inv(
                _evaluate_likelihood(counts_df, optimum).information
            )
        step = eigvecs @ (
            rotated_grad
            / np.maximum(
                eigvals, np.abs(rotated_grad) / trust_radius + _ROUNDING_TOLERANCE**2
            )
        )
        candidate = _evaluate_likelihood(counts_df, coefficients + step)
        if candidate.value >= current.value - _ROUNDING_TOLERANCE * abs(current.value):
            coefficients = coefficients + step
            current = candidate
            trust_radius = max(trust_radius, 2 * np.linalg.norm(step))
        else:
            trust_radius = np.linalg.norm(step) / 4
    raise RuntimeError(f"the late odds did not settle in {MAX_STEPS} steps")


def _evaluate_likelihood(counts_df: DataFrame, coefficients: np.ndarray) -> _Likelihood:
    """Evaluate the likelihood in one pass, using log probabilities so that neither rounds to 0."""
    indices = range(len(coefficients))
    log_odds_sql = " + ".join(f"{float(coefficients[i])!r}D * x{i}" for i in indices)
    gradient_sql = ", ".join(f"sum(residual * x{i})" for i in indices)
    information_sql = ", ".join(
        f"sum(weight * x{i} * x{j})" for i in indices for j in indices
    )
    sums = (
        counts_df.selectExpr("*", f"{log_odds_sql} AS z")
        .selectExpr(
            "*",
            "least(z, 0) - log1p(exp(-abs(z))) AS log_p",
            "least(-z, 0) - log1p(exp(-abs(z))) AS log_q",
        )
        .selectExpr(
            "*",
            "late * exp(log_q) - timely * exp(log_p) AS residual",
            "(late + timely) * exp(log_p + log_q) AS weight",
        )
        .selectExpr(
            f"array(sum(late * log_p + timely * log_q), {gradient_sql}, {information_sql})"
        )
        .first()[0]
    )
    value, gradient, information = np.split(np.array(sums), [1, 1 + len(indices)])
    return _Likelihood(
        value[0], gradient, information.reshape(len(indices), len(indices))
    )
