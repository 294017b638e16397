"""DuckDB SQL for the ``streams`` results that have no equivalent batch query."""

from reelreport.queries.editing_sql import REJECTED_FIELDS
from reelreport.queries.season_sql import (
    COLUMNS,
    DAYS_RENTED,
    SUMMER_RETURNS,
    changed_detail_sql,
    summary_sql,
    top_ten_sql,
)
from reelreport.schemas import DETAIL_COLUMNS

TOP_TEN_AFTER_CHANGES = top_ten_sql(summary_sql(changed_detail_sql()))

SUMMARY_WITH_CHANGES_FROM_OCTOBER = "SELECT * FROM " + summary_sql(
    changed_detail_sql("changed_at >= TIMESTAMP '2005-10-01'")
)

DETAIL_WITH_PAYMENT_IDS = f"SELECT {COLUMNS}, payment_id FROM {SUMMER_RETURNS}"

OUTCOME_PER_ENTRY = f"""
    SELECT entry_id, count(field) = 0 AS accepted,
        string_agg(field, ',' ORDER BY list_position({list(DETAIL_COLUMNS)}, field)) AS bad_fields
    FROM detail_entry LEFT JOIN ({REJECTED_FIELDS}) USING (entry_id) GROUP BY entry_id
"""

TRAILING_RETURNS_PER_STORE = f"""
    SELECT as_of, store_id, count(*) AS returned,
        count(*) FILTER ({DAYS_RENTED} > rental_duration) AS kept_too_long
    FROM (
        SELECT store_id, rental_date, return_date, rental_duration,
            return_date::DATE + unnest(range(92))::INT AS as_of
        FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    )
    WHERE return_date BETWEEN (as_of - 90)::TIMESTAMP AND as_of::TIMESTAMP GROUP BY ALL
"""

FINAL_OVERDUE_ALERTS = """
    SELECT rental_id, film_id, store_id, rental_date + to_days(rental_duration::INT) AS due_at,
        return_date AS closed_at
    FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE due_at < (SELECT greatest(max(rental_date), max(return_date)) FROM rental)
        AND (return_date IS NULL OR return_date > due_at)
"""
