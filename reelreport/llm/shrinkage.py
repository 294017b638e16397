"""Empirical Bayes shrinkage of per-group rates toward the rate of their parent group."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e6


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by ``mean`` and ``strength`` (alpha + beta, in documents)."""

    mean: float
    strength: float


def aggregate_group_stats(
    df: DataFrame, group_cols: Sequence[str], value: Column
) -> DataFrame:
    """Compute each group's count ``n``, sum ``total`` and sum of ``squares`` of values in [0, 1]."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.sum(value).alias("total"),
        F.sum(value * value).alias("squares"),
    )


def fit_prior(group_stats: DataFrame, within: Sequence[str] = ()) -> BetaPrior:
    """Fit a beta prior for the group rates to ``group_stats`` using the method of moments.

    The strength is the within-group variance divided by the variance of the true group rates, which
    is measured around the mean of each ``within`` parent group. If the groups differ by no more
    than sampling noise, or are too few or too small to tell, the strength is ``MAX_STRENGTH``.
    """
    parent_stats = group_stats.groupBy(*within).agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.expr("sum(squares - total * total / n) AS inside"),
        F.expr("sum(total * total / n) - pow(sum(total), 2) / sum(n) AS among"),
        F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS weight"),
    )
    moments = parent_stats.selectExpr(
        "try_divide(sum(total), sum(n)) AS mean",
        "try_divide(sum(inside), sum(n - groups)) AS noise",
        "sum(among) AS among",
        "sum(groups - 1) AS freedom",
        "sum(weight) AS weight",
    ).first()
    if (
        moments.noise is None
        or not moments.freedom
        or moments.among <= moments.freedom * moments.noise
    ):
        return BetaPrior(moments.mean or 0.0, MAX_STRENGTH)
    between_variance = (
        moments.among - moments.freedom * moments.noise
    ) / moments.weight
    return BetaPrior(
        moments.mean,
        min(max(moments.noise / between_variance, MIN_STRENGTH), MAX_STRENGTH),
    )


def posterior_rate(
    total: Column, n: Column, prior_mean: Column | float, strength: float
) -> Column:
    """Return a group's posterior mean rate, adding ``strength`` pseudo-counts at ``prior_mean``."""
    return (total + strength * prior_mean) / (n + strength)
