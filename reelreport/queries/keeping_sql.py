"""DuckDB reference SQL for the ``keeping`` queries."""

from reelreport.queries.editing_sql import ACCEPTED_ENTRIES
from reelreport.queries.season_sql import (
    ALL_RETURNS,
    COLUMNS,
    DAYS_RENTED,
    DETAIL,
    KEYS,
    MEASURES,
    changed_detail_sql,
    returned_between,
    null_safe_equal,
    summary_sql,
)
from reelreport.schemas import SUMMARY_KEYS


def _detail_between(start_date: str, end_date: str) -> str:
    return f"(SELECT {COLUMNS} FROM {ALL_RETURNS} WHERE {returned_between(start_date, end_date)})"


_CHANGED_FROM_OCTOBER = changed_detail_sql("changed_at >= TIMESTAMP '2005-10-01'")

EDITED_VS_ADVANCED = f"""
    WITH edited AS (
        FROM {changed_detail_sql(detail=_detail_between("2005-05-25", "2005-08-23"))}
        UNION ALL SELECT {COLUMNS} FROM ({ACCEPTED_ENTRIES})
    ), advanced AS {_detail_between("2005-06-01", "2005-08-30")}
    SELECT traffic.*, {MEASURES}
    FROM (
        SELECT {KEYS}, count(*) FILTER (fate = 'lost') AS rows_lost,
            count(*) FILTER (fate = 'gained') AS rows_gained
        FROM (
            SELECT *, 'lost' AS fate FROM (FROM edited EXCEPT ALL FROM advanced)
            UNION ALL SELECT *, 'gained' FROM (FROM advanced EXCEPT ALL FROM edited)
            UNION ALL SELECT *, 'there' FROM advanced
        ) GROUP BY ALL
    ) AS traffic
    LEFT JOIN {summary_sql("advanced")} AS later ON {null_safe_equal(SUMMARY_KEYS, "traffic.", "later.")}
"""

FILM_TOTALS_PER_STAGE = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, film_id, count(*) AS detail_rows,
        count(DISTINCT ({KEYS})) AS summary_rows,
        coalesce(sum(detail.amount_paid), 0)::DECIMAL(20, 2) AS amount_paid,
        count(*) FILTER (detail.amount_paid > rental_rate) AS times_returned_late
    FROM {detail} AS detail GROUP BY film_id
    """
    for stage, detail in {
        "edited": _CHANGED_FROM_OCTOBER,
        "compacted": _CHANGED_FROM_OCTOBER,
        "final": changed_detail_sql(),
    }.items()
)

CHECKED_SUMMARY_PER_STAGE = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, whole.*, detail_rows, days_altered
    FROM {summary_sql(detail)} AS whole
    JOIN (
        SELECT {KEYS}, count(*) AS detail_rows,
            count(rental.rental_id) FILTER (days_rented IS DISTINCT FROM {DAYS_RENTED})
                AS days_altered
        FROM {detail} LEFT JOIN rental USING (rental_id) GROUP BY ALL
    ) AS counted ON {null_safe_equal(SUMMARY_KEYS, "whole.", "counted.")}
    """
    for stage, detail in {
        "loaded": DETAIL,
        "edited": changed_detail_sql(),
        "refreshed": _detail_between("2005-08-23", "2005-11-21"),
    }.items()
)

RENTALS_WITH_OUTCOMES = """
    SELECT *, return_date::DATE AS return_day,
        CASE WHEN rental_date > TIMESTAMP '2005-08-23' THEN 'inserted'
            WHEN return_date > TIMESTAMP '2005-08-23' THEN 'updated'
            ELSE 'unchanged' END AS outcome
    FROM rental
"""
