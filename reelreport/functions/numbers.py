"""Exact rounding with integer arithmetic.

Doubles round 23/160 incorrectly and decimal averages round twice; integers avoid both problems.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelreport.schemas import MONEY_TOTAL, PERCENTAGE


def divide_truncated(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def divide_rounded(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, half away from zero. ``divisor`` must be > 0."""
    return divide_truncated(dividend * 2, divisor) - divide_truncated(dividend, divisor)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to an integer, or null if ``count`` is 0."""
    return F.when(count > 0, divide_rounded(total, count))


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded to two decimals, or 0 if ``total`` is 0."""
    basis_points = F.coalesce(rounded_mean(part * 10_000, total), F.lit(0))
    return (basis_points.cast("decimal(18,0)") / 100).cast(PERCENTAGE)


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0.00 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Return a group's Pearson correlation, or null for a constant column, where ``corr`` fails."""
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(has_variance, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)))
