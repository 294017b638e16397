"""DuckDB reference SQL for the ``insights`` queries."""

from reelreport.queries.season_sql import (
    ALL_RETURNS,
    DETAIL,
    IN_SUMMER,
    KEYS,
    MOST_RENTED_ORDER,
    QUARTERLY_SUMMARIES,
    SUMMARY,
    SUMMER_RETURNS,
    rounded_div,
    null_safe_equal,
)
from reelreport.schemas import RATINGS, SUMMARY_KEYS


def _money_sum_sql(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(20, 2)"


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


def _mean_rank_sql(column: str) -> str:
    return f"""rank() OVER (PARTITION BY genre_name ORDER BY {column})
        + (count(*) OVER (PARTITION BY genre_name, {column}) - 1) / 2"""


_FILMS_WITH_A_GENRE = (
    "(SELECT film_id FROM film_category JOIN category USING (category_id))"
)

RANKED_SUMMARY = f"""
    SELECT row_number() OVER by_popularity AS position, {KEYS}, times_rented,
        rank() OVER (ORDER BY times_rented DESC) AS popularity_rank,
        (sum(times_rented) OVER by_popularity)::BIGINT AS running_rented
    FROM {SUMMARY} WINDOW by_popularity AS (ORDER BY {MOST_RENTED_ORDER})
"""

TOP_TEN_PER_GENRE = f"""
    SELECT genre_name,
        (row_number() OVER (PARTITION BY genre_name ORDER BY {MOST_RENTED_ORDER}))::INT AS position,
        film_id, title, times_rented, percentage_returned_late,
        times_rented / sum(times_rented) OVER (PARTITION BY genre_name) AS genre_share
    FROM {SUMMARY} QUALIFY position <= 10
"""

TOP_TEN_PER_STORE = f"""
    WITH stores AS (
        SELECT *,
            (row_number() OVER (PARTITION BY store_id ORDER BY {MOST_RENTED_ORDER}))::INT AS position
        FROM (SELECT store_id, {KEYS}, count(*) AS times_rented FROM {DETAIL} GROUP BY ALL)
    ), overall AS (
        SELECT {KEYS}, row_number() OVER (ORDER BY {MOST_RENTED_ORDER}) AS chain_position FROM {SUMMARY}
    )
    SELECT store_id, position, stores.film_id, stores.genre_name, stores.title, times_rented,
        chain_position
    FROM stores JOIN overall ON {null_safe_equal(SUMMARY_KEYS, "stores.", "overall.")}
    WHERE position <= 10
"""

TOP_TEN_PER_QUARTER = f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY quarter_start ORDER BY {MOST_RENTED_ORDER}) AS position
        FROM {QUARTERLY_SUMMARIES}
    )
    SELECT a.quarter_start, a.position::INT AS position, a.film_id, a.genre_name, a.title,
        a.times_rented, b.position AS previous_position, b.times_rented AS previous_times_rented
    FROM placed AS a LEFT JOIN placed AS b
        ON b.quarter_start + INTERVAL 3 MONTH = a.quarter_start
        AND {null_safe_equal(("film_id", "genre_name"), "a.", "b.")}
    WHERE a.position <= 10
"""

TOP_TEN_PER_DAY = f"""
    SELECT as_of::DATE AS as_of,
        (row_number() OVER (PARTITION BY as_of ORDER BY {MOST_RENTED_ORDER}))::INT AS position,
        film_id, genre_name, title, times_rented
    FROM (
        SELECT as_of, {KEYS}, count(*) AS times_rented
        FROM generate_series(TIMESTAMP '2005-01-01', TIMESTAMP '2005-12-31', INTERVAL 1 DAY)
            AS calendar(as_of)
        JOIN {ALL_RETURNS} ON return_date BETWEEN as_of - INTERVAL 90 DAY AND as_of
        GROUP BY ALL
    ) QUALIFY position <= 10
"""

DEMAND_PER_ATTRIBUTE_VALUE = " UNION ALL ".join(f"""
    SELECT '{attribute}' AS attribute, {attribute}::VARCHAR AS value, count(*) AS times_rented,
        count(DISTINCT film_id) AS films, count(*) / count(DISTINCT film_id) AS rented_per_film
    FROM {DETAIL} GROUP BY {attribute}
    """ for attribute in ("rental_rate", "rating", "genre_name", "length"))

STORE_GENRE_RATING_CUBE = f"""
    SELECT grouping(store_id) = 0 AS by_store, grouping(genre_name) = 0 AS by_genre,
        grouping(rating) = 0 AS by_rating, store_id, genre_name, rating, count(*) AS times_rented,
        count(*) FILTER (amount_paid > rental_rate) AS times_returned_late,
        count(DISTINCT rental_id) AS rentals
    FROM {DETAIL} GROUP BY CUBE (store_id, genre_name, rating) HAVING count(*) > 0
"""

FILM_METRICS_PER_RENTAL = f"""
    SELECT film_id, title, count(*) AS rentals, count(*) FILTER (payments = 0) AS unpaid_rentals,
        count(*) FILTER (total > rental_rate) AS late_rentals, {_money_sum_sql("total")} AS revenue
    FROM (
        SELECT rental_id, film_id, title, rental_rate, count(payment_id) AS payments,
            {_money_sum_sql("amount")} AS total
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
        LEFT JOIN payment USING (rental_id)
        WHERE {IN_SUMMER} GROUP BY ALL
    ) GROUP BY ALL
"""

FILMS_WITHOUT_RETURNS = f"""
    SELECT film_id, title, count(DISTINCT inventory_id) AS copies,
        max(return_date) FILTER (return_date < TIMESTAMP '2005-05-24') AS last_return
    FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id)
    GROUP BY film_id, title HAVING count(*) FILTER ({IN_SUMMER}) = 0
"""

PEAK_RENTALS_PER_FILM = """
    WITH spells AS (
        FROM rental JOIN inventory USING (inventory_id)
        WHERE rental_date < coalesce(return_date, 'infinity')
    ), levels AS (
        SELECT film_id, moment, sum(step) OVER (PARTITION BY film_id ORDER BY moment) AS copies_out
        FROM (
            SELECT film_id, rental_date AS moment, 1 AS step FROM spells
            UNION ALL SELECT film_id, return_date, -1 FROM spells WHERE return_date IS NOT NULL
        )
    ), peaks AS (
        FROM levels
        QUALIFY row_number() OVER (PARTITION BY film_id ORDER BY copies_out DESC, moment) = 1
    )
    SELECT film_id, count(*) AS copies, coalesce(copies_out, 0)::BIGINT AS peak_out,
        moment AS peak_at
    FROM inventory LEFT JOIN peaks USING (film_id) WHERE film_id IS NOT NULL GROUP BY ALL
"""

OVERDUE_RENTALS = f"""
    SELECT rental_id, film_id, store_id, customer_id, due_at,
        {rounded_div("(epoch_us(as_of) - epoch_us(due_at))", "86400000000")}::INT AS days_overdue
    FROM (
        SELECT *, rental_date + to_days(rental_duration::INT) AS due_at,
            TIMESTAMP '2005-08-23' AS as_of
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    )
    WHERE rental_date <= as_of AND due_at < as_of AND (return_date IS NULL OR return_date > as_of)
"""

FLAGGED_ROWS = f"""
    SELECT rental_id, store_id, category_id, film_id,
        coalesce(amount_paid > rental_rate, false) AS late,
        days_rented::INT - rental_duration AS days_over
    FROM {DETAIL}
"""

LATE_ROWS = f"""
    SELECT rental_id, store_id, category_id, film_id,
        (amount_paid - rental_rate)::DECIMAL(6, 2) AS surcharge,
        days_rented::INT - rental_duration AS days_over
    FROM {DETAIL} WHERE amount_paid > rental_rate
"""

OVERPAID_VS_OVERDUE = f"""
    SELECT store_id,
        count(*) FILTER (cell = 3) AS overpaid_and_overkept,
        count(*) FILTER (cell = 2) AS overpaid_only,
        count(*) FILTER (cell = 1) AS overkept_only,
        count(*) FILTER (cell = 0) AS neither,
        count(*) FILTER (cell IS NULL) AS unknown_rows
    FROM (
        SELECT store_id,
            2 * (amount_paid > rental_rate)::INT + (days_rented > rental_duration)::INT AS cell
        FROM {DETAIL}
    ) GROUP BY ALL
"""

CHI_SQUARE_PER_ATTRIBUTE = " UNION ALL ".join(
    f"""
    SELECT '{attribute}' AS attribute, count(*) AS levels,
        if(levels > 1, sum(
            (late - n * p) ** 2 / nullif(n * p, 0)
            + (n - late - n * (1 - p)) ** 2 / nullif(n * (1 - p), 0)
        ), NULL) AS chi_square,
        sqrt(chi_square / sum(n)) AS cramers_v
    FROM (
        SELECT *, sum(late) OVER () / sum(n) OVER () AS p
        FROM (
            SELECT count(*) AS n, count(*) FILTER (amount_paid > rental_rate) AS late
            FROM {DETAIL} GROUP BY {attribute}
        )
    )
    """
    for attribute in (
        "store_id",
        "genre_name",
        "rating",
        "rental_rate",
        "rental_duration",
    )
)

POPULARITY_LATENESS_PEARSON = f"""
    SELECT count(*) AS summary_rows,
        {_pearson_sql("times_rented", "times_returned_late")} AS corr_late_count,
        {_pearson_sql("times_rented", "percentage_returned_late")} AS corr_late_percentage
    FROM {SUMMARY}
"""

POPULARITY_LATENESS_SPEARMAN = f"""
    SELECT genre_name, count(*) AS films, {_pearson_sql("x", "y")} AS rank_correlation
    FROM (
        SELECT genre_name, {_mean_rank_sql("times_rented")} AS x,
            {_mean_rank_sql("percentage_returned_late")} AS y
        FROM {SUMMARY}
    ) GROUP BY ALL
"""

LATE_SHARE_PER_DECILE = f"""
    SELECT band::INT AS band, count(*) AS summary_rows, min(rented) AS least_rented,
        max(rented) AS most_rented, sum(rented)::BIGINT AS times_rented,
        sum(late)::BIGINT AS times_returned_late, sum(late) / sum(rented) AS late_share
    FROM (
        SELECT times_rented AS rented, times_returned_late AS late,
            1 + 10 * (row_number() OVER (ORDER BY {MOST_RENTED_ORDER}) - 1) // count(*) OVER () AS band
        FROM {SUMMARY}
    ) GROUP BY band
"""

REVENUE_PER_STORE = f"""
    SELECT *, (rank() OVER (ORDER BY revenue DESC))::INT AS revenue_rank
    FROM (
        SELECT store_id, count(*) AS payments, count(DISTINCT rental_id) AS rentals,
            {_money_sum_sql("amount")} AS revenue,
            {_money_sum_sql("if(amount > rental_rate, amount - rental_rate, 0)")} AS surcharges
        FROM (
            SELECT DISTINCT payment_id, rental_id, store_id, amount, rental_rate
            FROM {SUMMER_RETURNS}
        ) GROUP BY ALL
    )
"""

RECEIVED_VS_REPORTED = f"""
    SELECT store_id, {_money_sum_sql("amount")} AS received,
        {_money_sum_sql("if(detail_rows IS NULL, amount, 0)")} AS omitted,
        {_money_sum_sql("amount * (detail_rows - 1)")} AS repeated, {_money_sum_sql("in_detail")} AS reported
    FROM payment JOIN rental USING (rental_id) LEFT JOIN inventory USING (inventory_id)
    LEFT JOIN (
        SELECT payment_id, count(*) AS detail_rows, sum(amount_paid) AS in_detail
        FROM {SUMMER_RETURNS} GROUP BY ALL
    ) USING (payment_id)
    WHERE {IN_SUMMER} GROUP BY ALL
"""

_VIOLATIONS = {
    "film_category.unknown_film": "FROM film_category ANTI JOIN film USING (film_id)",
    "film_category.unknown_category": "FROM film_category ANTI JOIN category USING (category_id)",
    "film_category.repeated": "FROM film_category EXCEPT ALL SELECT DISTINCT * FROM film_category",
    "inventory.unknown_film": "FROM inventory ANTI JOIN film USING (film_id)",
    "rental.unknown_inventory": "FROM rental ANTI JOIN inventory USING (inventory_id)",
    "rental.unpaid": "FROM rental ANTI JOIN payment USING (rental_id)",
    "rental.bad_dates": "FROM rental WHERE rental_date IS NULL OR rental_date > return_date",
    "payment.unknown_rental": "FROM payment ANTI JOIN rental USING (rental_id)",
    "film.no_category": f"FROM film ANTI JOIN {_FILMS_WITH_A_GENRE} USING (film_id)",
    "film.bad_rating": f"FROM film WHERE rating NOT IN {RATINGS}",
}

VIOLATIONS_PER_CHECK = " UNION ALL ".join(f"""
    SELECT '{check_name}' AS check_name,
        (SELECT count(*) FROM {check_name.partition(".")[0]}) AS rows_checked, count(*) AS violations
    FROM ({violations_sql})
    """ for check_name, violations_sql in _VIOLATIONS.items())

EXCLUDED_RENTALS = f"""
    SELECT rental_id,
        CASE WHEN inventory.inventory_id IS NULL THEN 'no_copy'
            WHEN film.film_id IS NULL THEN 'no_film'
            WHEN film.film_id NOT IN {_FILMS_WITH_A_GENRE} THEN 'no_genre'
            ELSE 'unpaid' END AS reason,
        inventory.film_id, store_id
    FROM rental ANTI JOIN {DETAIL} USING (rental_id)
    LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
    WHERE {IN_SUMMER}
"""
