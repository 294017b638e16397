"""Tests for entry validation and type casting. All malformed values are synthetic."""

from __future__ import annotations
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelreport.operators import conform
from reelreport.schemas import ENTRY
from reelreport.session import create_small_df
from tests.tables import NULL_ROW, replace_fields

VALID_CASES = [
    ("rental_id", None, None),
    ("rental_id", "  +007 ", 7),
    ("rental_id", "-9223372036854775808", -(2**63)),
    ("rental_id", "0" * 500 + "9223372036854775807", 2**63 - 1),
    ("length", "-0", 0),
    ("length", "-32768", -32768),
    ("rental_rate", "3.", Decimal("3.00")),
    ("rental_rate", " +.75", Decimal("0.75")),
    ("rental_rate", "-1.005", Decimal("-1.01")),
    ("rental_rate", "-0.004", Decimal("0.00")),
    ("rental_rate", "99.994" + "9" * 500, Decimal("99.99")),
    ("rental_rate", "0." + "0" * 500 + "1", Decimal("0.00")),
    ("amount_paid", "0" * 500 + "999.99", Decimal("999.99")),
    ("amount_paid", "0" * 500, Decimal("0.00")),
    ("title", "", ""),
    ("title", " padded ", " padded "),
    ("title", "😀" * 255, "😀" * 255),
    ("rating", "PG-13", "PG-13"),
]
INVALID_CASES = [
    *(("film_id", text, "not_a_number") for text in ("", " ", "+", "+-1", "- 1")),
    *(("film_id", text, "not_a_number") for text in ("3.5", "3.", "1 2")),
    *(
        ("film_id", text, "not_a_number")
        for text in ("1\n", "\t1", "\u00a01", "２", "1e3", "1L")
    ),
    *(
        ("amount_paid", text, "not_a_number")
        for text in (".", "1,5", "1.2.3", "$1", "NaN", "1E1")
    ),
    ("film_id", "9223372036854775808", "out_of_range"),
    ("film_id", "9" * 5000, "out_of_range"),
    ("release_year", "2147483648", "out_of_range"),
    ("days_rented", "32768", "out_of_range"),
    ("rental_rate", "99.995", "out_of_range"),
    ("amount_paid", "-1000", "out_of_range"),
    ("amount_paid", "9" * 5000 + ".5", "out_of_range"),
    ("title", "x" * 255 + " ", "too_long"),
    ("genre_name", "e\u0301" * 13, "too_long"),
    *(("rating", text, "unknown_rating") for text in ("", "pg", "PG ", "X")),
]


def create_entries_df(spark, cases):
    rows = [
        (i, *replace_fields(NULL_ROW, **{field: text}))
        for i, (field, text, _) in enumerate(cases)
    ]
    return create_small_df(spark, rows, ENTRY).repartition(2)


def test_rejected_entry_keeps_raw_values_and_lists_errors_in_column_order(spark):
    entry = (
        1,
        *replace_fields(NULL_ROW, days_rented="x", store_id="north", title=" ok "),
    )
    (rejected,) = conform.get_rejected_entries(
        create_small_df(spark, [entry], ENTRY)
    ).collect()
    assert tuple(rejected)[:-1] == entry
    assert [error.field for error in rejected.faults] == ["store_id", "days_rented"]


@pytest.mark.parametrize(
    "column, sql, expected",
    [
        ("days_rented", "2.5", 3),
        ("days_rented", "-2.5", -3),
        ("amount_paid", "1.005", Decimal("1.01")),
        ("film_id", "'12'", 12),
        ("rating", "NULL", None),
    ],
)
def test_cast_rounds_values_to_column_type(spark, column, sql, expected):
    assert (
        spark.range(1)
        .select(conform.cast_to_column_type(column, F.expr(sql)))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize(
    "column, sql",
    [
        ("length", "40000"),
        ("rental_rate", "100"),
        ("rating", "'X'"),
        ("genre_name", "repeat('x', 26)"),
    ],
)
def test_cast_raises_on_invalid_values_with_ansi_disabled(cluster_like, column, sql):
    with pytest.raises(SparkRuntimeException, match=f"{column} cannot hold"):
        cluster_like.range(1).select(
            conform.cast_to_column_type(column, F.expr(sql))
        ).collect()
