"""Late return flags and their association with rental attributes and film popularity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.analysis.demand import unpivot_attributes
from reelreport.analysis.popularity import rank_by_popularity
from reelreport.functions.lateness import (
    days_overdue,
    is_late,
    exceeds_rental_duration,
    is_overpaid,
    surcharge,
)
from reelreport.functions.numbers import safe_corr, divide_truncated
from reelreport.operators.joins import join_null_safe
from reelreport.schemas import SUMMARY_KEYS
from reelreport.sources.scratch import materialize

LATENESS_ATTRIBUTES = (
    "store_id",
    "genre_name",
    "rating",
    "rental_rate",
    "rental_duration",
)

_ID_COLUMNS = ("rental_id", "store_id", "category_id", "film_id")


def add_late_flags(detail: DataFrame) -> DataFrame:
    """Return each detail row's ids with the late flag and days overdue used by the summary."""
    return detail.select(
        *_ID_COLUMNS, is_late().alias("late"), days_overdue().alias("days_over")
    )


def late_returns(detail: DataFrame) -> DataFrame:
    """Return the late detail rows with their surcharge. ``days_over`` can be zero or negative."""
    return detail.filter(is_overpaid()).select(
        *_ID_COLUMNS, surcharge().alias("surcharge"), days_overdue().alias("days_over")
    )


def late_rule_agreement(detail: DataFrame) -> DataFrame:
    """Cross-tabulate the payment-based and duration-based late rules for each store."""
    flagged = detail.select(
        "store_id", is_overpaid().alias("paid"), exceeds_rental_duration().alias("kept")
    )
    return flagged.groupBy("store_id").agg(
        F.expr("count_if(paid AND kept) AS overpaid_and_overkept"),
        F.expr("count_if(paid AND NOT kept) AS overpaid_only"),
        F.expr("count_if(NOT paid AND kept) AS overkept_only"),
        F.expr("count_if(NOT paid AND NOT kept) AS neither"),
        F.expr("count_if(paid IS NULL OR kept IS NULL) AS unknown_rows"),
    )


def late_attribute_association(
    detail: DataFrame, attributes: Sequence[str] = LATENESS_ATTRIBUTES
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V between each attribute and lateness.

    With a binary outcome, a level's two cells sum to (late - expected)^2 / (rows * p * (1 - p)),
    where p is the overall late rate. This also accounts for empty cells.
    """
    counts = detail.groupBy(*attributes).agg(
        F.count("*").alias("n"), F.count_if(is_overpaid()).alias("late")
    )
    attribute_window = Window.partitionBy("attribute")
    statistics = (
        unpivot_attributes(counts, attributes)
        .groupBy("attribute", "value")
        .agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
        .withColumn(
            "p",
            F.sum("late").over(attribute_window) / F.sum("n").over(attribute_window),
        )
        .groupBy("attribute")
        .agg(
            F.count("*").alias("levels"),
            F.sum("n").alias("detail_rows"),
            F.expr(
                "IF(count(*) > 1, sum(try_divide(pow(late - n * p, 2), n * p * (1 - p))), NULL)"
            ).alias("chi_square"),
        )
    )
    attribute_names = F.explode(F.lit(list(attributes))).alias("attribute")
    return (
        detail.sparkSession.range(1, numPartitions=1)
        .select(attribute_names)
        .join(statistics, "attribute", "left")
        .selectExpr(
            "attribute",
            "coalesce(levels, 0) AS levels",
            "chi_square",
            "sqrt(chi_square / detail_rows) AS cramers_v",
        )
    )


def late_correlation(summary: DataFrame) -> DataFrame:
    """Compute the correlation of ``times_rented`` with the late count and the late percentage."""
    return summary.agg(
        F.count("*").alias("summary_rows"),
        safe_corr("times_rented", "times_returned_late").alias("corr_late_count"),
        safe_corr("times_rented", "percentage_returned_late").alias(
            "corr_late_percentage"
        ),
    )


def late_rank_correlation(summary: DataFrame) -> DataFrame:
    """Compute Spearman's correlation between popularity and late percentage within each genre.

    To avoid sorting the films, ranks are derived from counts of the few distinct values. Films
    with the same pair of values are aggregated into one weighted row.
    """
    x, y = "times_rented", "percentage_returned_late"
    pair_counts = materialize(
        summary.groupBy("genre_name", x, y).agg(F.count("*").alias("films")),
        "rank-cells",
    )
    ranked = join_null_safe(
        pair_counts, _compute_centred_ranks(pair_counts, x, "x"), ["genre_name", x]
    )
    ranked = join_null_safe(
        ranked, _compute_centred_ranks(pair_counts, y, "y"), ["genre_name", y]
    )
    coefficient = (
        "try_divide(sum(films * x * y), sqrt(sum(films * x * x) * sum(films * y * y)))"
    )
    return ranked.groupBy("genre_name").agg(
        F.sum("films").alias("films"), F.expr(coefficient).alias("rank_correlation")
    )


def late_rate_by_popularity(summary: DataFrame, bands: int = 10) -> DataFrame:
    """Compute the late rate in each of ``bands`` equal-sized buckets, most rented first."""
    ranked = rank_by_popularity(
        summary.select(*SUMMARY_KEYS, "times_rented", "times_returned_late")
    )
    row_count = ranked.agg(F.count("*")).scalar()
    band = 1 + divide_truncated((F.col("position") - 1) * bands, row_count)
    return (
        ranked.withColumn("band", band.cast("int"))
        .groupBy("band")
        .agg(
            F.count("*").alias("summary_rows"),
            F.min("times_rented").alias("least_rented"),
            F.max("times_rented").alias("most_rented"),
            F.sum("times_rented").alias("times_rented"),
            F.sum("times_returned_late").alias("times_returned_late"),
        )
        .withColumn("late_share", F.try_divide("times_returned_late", "times_rented"))
    )


def _compute_centred_ranks(
    pair_counts: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Return each value's average rank within its genre, minus the genre's mean rank."""
    genre_window = Window.partitionBy("genre_name")
    cumulative_count = F.sum("films").over(genre_window.orderBy(value_col))
    centred_rank = (
        cumulative_count - (F.col("films") + F.sum("films").over(genre_window)) / 2
    )
    value_counts = pair_counts.groupBy("genre_name", value_col).agg(
        F.sum("films").alias("films")
    )
    return value_counts.select("genre_name", value_col, centred_rank.alias(output_col))
