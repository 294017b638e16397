"""Ordinary least squares regression of film demand on rental rate, rating, length and age."""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.functions.periods import ReportWindow
from reelreport.operators.extract import filter_returned_rentals
from reelreport.schemas import RATINGS
from reelreport.session import create_small_df
from reelreport.sources.tables import Sources


def film_demand(sources: Sources, window: ReportWindow) -> DataFrame:
    """Return stocked films with complete features, plus ``demand``: ln(1 + returns in window)."""
    returns_per_copy = (
        filter_returned_rentals(sources.rental, window).groupBy("inventory_id").count()
    )
    demand_per_film = (
        sources.inventory.join(returns_per_copy, "inventory_id", "left")
        .groupBy("film_id")
        .agg(F.expr("log1p(coalesce(sum(count), 0)) AS demand"))
    )
    complete_films = sources.film.dropna(
        subset=["rental_rate", "length", "release_year"]
    )
    return complete_films.filter(F.col("rating").isin(*RATINGS)).join(
        demand_per_film, "film_id"
    )


def fit_demand_factors(sources: Sources, window: ReportWindow) -> DataFrame:
    """Fit the regression and return one coefficient per term, all null if no unique fit exists.

    G is the baseline rating, and age is measured as of the year in which the window ends. The
    normal equations are aggregated in one pass. All terms are exact numbers, so their products are
    summed as decimals and solved as fractions, which detects singularity without a tolerance.
    """
    terms = {
        "intercept": "1",
        "rental_rate": "rental_rate",
        "length": "length",
        "age": f"{window.later_date.year}L - release_year",
        **{rating: f"IF(rating = '{rating}', 1, 0)" for rating in RATINGS[1:]},
    }
    indices = range(len(terms))
    design_matrix = film_demand(sources, window).selectExpr(
        "demand",
        *(
            f"CAST({sql} AS DECIMAL(12,2)) AS x{i}"
            for i, sql in enumerate(terms.values())
        ),
    )
    sums = design_matrix.selectExpr(
        "count(*) AS films",
        *(
            f"sum(x{i} * x{j}) AS xx{i}_{j}"
            for i, j in combinations_with_replacement(indices, 2)
        ),
        *(f"sum(x{i} * demand) AS xy{i}" for i in indices),
    ).first()

    equations = [
        [f"xx{min(i, j)}_{max(i, j)}" for j in indices] + [f"xy{i}"] for i in indices
    ]
    solution = solve_normal_equations(
        [[Fraction(sums[name] or 0) for name in row] for row in equations]
    )
    coefficients = map(float, solution) if solution else [None] * len(terms)
    return create_small_df(
        sources.film.sparkSession,
        [
            (term, coefficient, sums.films)
            for term, coefficient in zip(terms, coefficients)
        ],
        "term string, coefficient double, films bigint",
    )


def solve_normal_equations(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve normal equations given as an augmented matrix, or return None if they are singular.

    The coefficient matrix is positive semidefinite, so a zero pivot implies singularity and no row
    swaps are needed.
    """
    for k in range(len(equations)):
        if equations[k][k] == 0:
            return None
        pivot_row = [value / equations[k][k] for value in equations[k]]
        equations = [
            [a - row[k] * b for a, b in zip(row, pivot_row)] for row in equations
        ]
        equations[k] = pivot_row
    return [row[-1] for row in equations]
