"""DuckDB reference SQL for the ``loading`` queries."""

from reelreport.queries.season_sql import (
    ALL_RETURNS,
    DAYS_RENTED,
    DETAIL,
    IN_SUMMER,
    KEYS,
    MEASURES,
    MICROS_RENTED,
    QUARTERLY_SUMMARIES,
    SUMMARY,
    SUMMER_RETURNS,
    returned_between,
    null_safe_equal,
    summary_sql,
    top_ten_sql,
)
from reelreport.schemas import SUMMARY_KEYS

_SPRING_RETURNS = (
    f"(FROM {ALL_RETURNS} WHERE {returned_between('2005-02-23', '2005-05-24')})"
)
_IN_TRAILING_WINDOW = returned_between("2005-05-25", "2005-08-23")
_IN_ADVANCED_WINDOW = returned_between("2005-06-01", "2005-08-30")

RENTAL_DURATIONS = f"""
    SELECT rental_id,
        (sign({MICROS_RENTED}) * (abs({MICROS_RENTED}) // 86400000000))::INT AS span_days,
        (sign({MICROS_RENTED}) * (abs({MICROS_RENTED}) // 3600000000 % 24))::INT AS span_hours,
        (sign({MICROS_RENTED}) * (abs({MICROS_RENTED}) // 60000000 % 60))::INT AS span_minutes,
        {DAYS_RENTED} AS days_rented
    FROM rental
"""

RENTALS_PER_LENGTH = f"""
    SELECT {DAYS_RENTED} AS days_rented, count(*) AS rentals FROM rental GROUP BY ALL
"""

SUMMER_RENTALS = f"SELECT * FROM rental WHERE {IN_SUMMER}"

FILMS_WITH_GENRES = """
    SELECT film_id, title, release_year, length, rating, rental_rate, rental_duration,
        category_id, name AS genre_name
    FROM film JOIN film_category USING (film_id) JOIN category USING (category_id)
"""

SUMMER_DETAIL = f"SELECT * FROM {DETAIL}"

SUMMER_SUMMARY = f"SELECT * FROM {SUMMARY}"

TRAILING_SUMMARY = "SELECT * FROM " + summary_sql(
    f"(FROM {ALL_RETURNS} WHERE {_IN_TRAILING_WINDOW})"
)

TOP_TEN_FILMS = top_ten_sql(SUMMARY)

SAMPLE_FILM_DETAIL = f"SELECT * FROM {DETAIL} WHERE film_id = 1000"

SUMMARY_PER_QUARTER = f"SELECT * FROM {QUARTERLY_SUMMARIES}"

TABLE_SIZES_PER_STEP = f"""
    SELECT step, report, step BETWEEN 2 AND 5 AS present,
        CASE WHEN step IN (2, 5) THEN 0 WHEN step IN (3, 4) THEN loaded END AS row_count
    FROM (
        SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS step
        FROM (
            SELECT 'detail' AS report, count(*) AS loaded FROM {DETAIL}
            UNION ALL SELECT 'summary', count(*) FROM {SUMMARY}
        )
    )
"""

CONTROL_TOTALS_PER_STAGE = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, count(*) AS detail_rows,
        (SELECT count(*) FROM {summary_sql(detail)}) AS summary_rows,
        coalesce(sum(amount_paid), 0)::DECIMAL(20, 2) AS amount_paid, count(*) AS times_rented
    FROM {detail}
    """
    for stage, detail in (
        ("before", _SPRING_RETURNS),
        ("stopped", _SPRING_RETURNS),
        ("restarted", DETAIL),
    )
)

SUMMARY_AFTER_WINDOW_ADVANCE = f"""
    SELECT traffic.*, {MEASURES}
    FROM (
        SELECT {KEYS},
            count(*) FILTER (NOT ({_IN_ADVANCED_WINDOW})) AS rows_removed,
            count(*) FILTER (NOT ({_IN_TRAILING_WINDOW})) AS rows_added
        FROM {ALL_RETURNS} WHERE {_IN_TRAILING_WINDOW} OR {_IN_ADVANCED_WINDOW} GROUP BY ALL
    ) AS traffic
    LEFT JOIN {summary_sql(f"(FROM {ALL_RETURNS} WHERE {_IN_ADVANCED_WINDOW})")} AS later
        ON {null_safe_equal(SUMMARY_KEYS, "traffic.", "later.")}
"""

SUMMARY_WITH_LATE_PAYMENTS = f"""
    SELECT whole.*, rows_merged
    FROM {SUMMARY} AS whole
    JOIN (
        SELECT {KEYS}, count(*) FILTER (payment_date > TIMESTAMP '2005-08-23') AS rows_merged
        FROM {SUMMER_RETURNS} GROUP BY ALL
    ) AS merged ON {null_safe_equal(SUMMARY_KEYS, "whole.", "merged.")}
"""
