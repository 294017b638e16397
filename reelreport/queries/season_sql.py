"""Shared DuckDB subqueries and expressions for the reference SQL.

The ``*_sql`` modules define each query's expected result, favoring clarity over performance.
They require the input tables to be registered as views of the same name.
"""

from __future__ import annotations

from reelreport.schemas import DETAIL_COLUMNS, SUMMARY_KEYS, SUMMARY_MEASURES

COLUMNS = ", ".join(DETAIL_COLUMNS)
KEYS = ", ".join(SUMMARY_KEYS)
MEASURES = ", ".join(SUMMARY_MEASURES)
MOST_RENTED_ORDER = "times_rented DESC, " + ", ".join(
    f"{key} NULLS LAST" for key in SUMMARY_KEYS
)

MICROS_RENTED = "(epoch_us(return_date) - epoch_us(rental_date))"


def rounded_div(dividend: str, divisor: str) -> str:
    """Return SQL for integer division, rounded half away from zero."""
    return f"(sign({dividend}) * ((2 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)))"


def returned_between(start_date: str, end_date: str) -> str:
    return f"return_date BETWEEN TIMESTAMP '{start_date}' AND TIMESTAMP '{end_date}'"


def null_safe_equal(
    columns: tuple[str, ...], left_prefix: str, right_prefix: str
) -> str:
    """Return a null-safe join condition on ``columns``, using prefixes such as 'a.' and 'b.'."""
    return " AND ".join(
        f"{left_prefix}{name} IS NOT DISTINCT FROM {right_prefix}{name}"
        for name in columns
    )


DAYS_RENTED = rounded_div(MICROS_RENTED, "86400000000") + "::SMALLINT"
IN_SUMMER = returned_between("2005-05-24", "2005-08-23")

ALL_RETURNS = f"""(
    SELECT *, name AS genre_name, amount AS amount_paid, {DAYS_RENTED} AS days_rented
    FROM payment
    JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    JOIN film USING (film_id)
    JOIN film_category USING (film_id)
    JOIN category USING (category_id)
    WHERE return_date IS NOT NULL
)"""
SUMMER_RETURNS = f"(FROM {ALL_RETURNS} WHERE {IN_SUMMER})"
DETAIL = f"(SELECT {COLUMNS} FROM {SUMMER_RETURNS})"


def summary_sql(detail: str, keys: str = KEYS) -> str:
    return f"""(
        SELECT {keys},
            count(film_id) AS times_rented,
            count(late) AS times_returned_late,
            {rounded_div("sum(days_rented)", "count(days_rented)")}::DECIMAL(10, 0)
                AS average_days_rented,
            coalesce({rounded_div("sum(overrun)", "count(overrun)")}, 0)::DECIMAL(10, 0)
                AS average_days_returned_late,
            (coalesce({rounded_div("10000 * count(late)", "count(film_id)")}, 0) * 0.01)::DECIMAL(5, 2)
                AS percentage_returned_late
        FROM (
            SELECT *, if(amount_paid > rental_rate, 1, NULL) AS late,
                late * (days_rented::INT - rental_duration) AS overrun
            FROM {detail}
        )
        GROUP BY {keys}
    )"""


SUMMARY = summary_sql(DETAIL)
QUARTERLY_SUMMARIES = summary_sql(
    f"(SELECT *, date_trunc('quarter', return_date)::DATE AS quarter_start FROM {ALL_RETURNS})",
    f"quarter_start, {KEYS}",
)


def _row_images_sql(prefix: str, op: str) -> str:
    columns = ", ".join(f"{prefix}_{name} AS {name}" for name in DETAIL_COLUMNS)
    return f"""(
        SELECT DISTINCT change_id, changed_at, op, {columns}
        FROM detail_change WHERE op IN ('UPDATE', '{op}')
    )"""


ADDED_ROWS = _row_images_sql("new", "INSERT")
REMOVED_ROWS = _row_images_sql("old", "DELETE")


def changed_detail_sql(condition: str = "true", detail: str = DETAIL) -> str:
    """Return SQL for the detail rows after applying the changes that match ``condition``."""
    return f"""(
        (FROM {detail} UNION ALL SELECT {COLUMNS} FROM {ADDED_ROWS} WHERE {condition})
        EXCEPT ALL SELECT {COLUMNS} FROM {REMOVED_ROWS} WHERE {condition}
    )"""


def top_ten_sql(summary: str) -> str:
    return f"""
        SELECT (row_number() OVER (ORDER BY {MOST_RENTED_ORDER}))::INT AS position, *
        FROM {summary} QUALIFY position <= 10
    """
