"""DuckDB reference SQL for the queries in ``editing``."""

from reelreport.queries.season_sql import (
    ADDED_ROWS,
    COLUMNS,
    DETAIL,
    REMOVED_ROWS,
    SUMMARY,
    changed_detail_sql,
    null_safe_equal,
    summary_sql,
)
from reelreport.schemas import DETAIL as DETAIL_SCHEMA
from reelreport.schemas import (
    DETAIL_COLUMNS,
    RATINGS,
    SUMMARY_KEYS,
    SUMMARY_MEASURES,
    MAX_TEXT_LENGTHS,
)

_COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in DETAIL_SCHEMA}


def _rejection_reason_sql(name: str) -> str:
    if name in MAX_TEXT_LENGTHS:
        return f"if(length({name}) > {MAX_TEXT_LENGTHS[name]}, 'too_long', NULL)"
    if name == "rating":
        return f"if(rating NOT IN {RATINGS}, 'unknown_rating', NULL)"
    number_pattern = (
        r"(\d+\.?\d*|\.\d+)" if _COLUMN_TYPES[name].startswith("decimal") else r"\d+"
    )
    return f"""CASE
        WHEN {name} IS NULL THEN NULL
        WHEN NOT regexp_full_match({name}, ' *[+-]?{number_pattern} *') THEN 'not_a_number'
        WHEN try_cast(trim({name}) AS {_COLUMN_TYPES[name]}) IS NULL THEN 'out_of_range'
    END"""


REJECTED_FIELDS = " UNION ALL ".join(f"""
    SELECT entry_id, '{name}' AS field, {name} AS raw_value, {_rejection_reason_sql(name)} AS reason
    FROM detail_entry WHERE reason IS NOT NULL
    """ for name in DETAIL_COLUMNS)

ACCEPTED_ENTRIES = f"""
    SELECT entry_id,
        {", ".join(f"try_cast({name} AS {dtype}) AS {name}" for name, dtype in _COLUMN_TYPES.items())}
    FROM detail_entry ANTI JOIN ({REJECTED_FIELDS}) USING (entry_id)
"""

SUMMARY_WITH_ENTRIES = "SELECT * FROM " + summary_sql(
    f"(FROM {DETAIL} UNION ALL SELECT {COLUMNS} FROM ({ACCEPTED_ENTRIES}))"
)

CHANGES_PER_FILM = f"""
    SELECT film_id, count(DISTINCT change_id) AS changes
    FROM (FROM {ADDED_ROWS} UNION ALL FROM {REMOVED_ROWS}) GROUP BY ALL
"""

CHANGED_DETAIL = "SELECT * FROM " + changed_detail_sql()
CHANGED_SUMMARY = "SELECT * FROM " + summary_sql(changed_detail_sql())
SUMMARY_AFTER_INSERTS = "SELECT * FROM " + summary_sql(
    changed_detail_sql("op = 'INSERT'")
)
SUMMARY_AFTER_UPDATES = "SELECT * FROM " + summary_sql(
    changed_detail_sql("op = 'UPDATE'")
)
SUMMARY_AFTER_DELETES = "SELECT * FROM " + summary_sql(
    changed_detail_sql("op = 'DELETE'")
)

SUMMARY_AFTER_FILM_REFRESH = f"""
    SELECT * FROM {SUMMARY} WHERE film_id <> 1000
    UNION ALL SELECT * FROM ({CHANGED_SUMMARY}) WHERE film_id = 1000
"""

SUMMARY_AFTER_WAIVERS = "SELECT * FROM " + summary_sql(f"""(
    SELECT * REPLACE (
        if(amount_paid > rental_rate AND days_rented <= rental_duration, rental_rate, amount_paid)
        AS amount_paid
    ) FROM {DETAIL}
)""")

SUMMARY_WITHOUT_REFUNDS = "SELECT * FROM " + summary_sql(
    f"(FROM {DETAIL} WHERE amount_paid > 0 OR amount_paid IS NULL)"
)

SUMMARY_DIFFERENCES = f"""
    SELECT {", ".join(f"coalesce(a.{key}, b.{key}) AS {key}" for key in SUMMARY_KEYS)},
        CASE WHEN a.times_rented IS NULL THEN 'added' WHEN b.times_rented IS NULL THEN 'removed'
            ELSE 'altered' END AS change,
        {", ".join(f"a.{name} AS old_{name}" for name in SUMMARY_MEASURES)},
        {", ".join(f"b.{name} AS new_{name}" for name in SUMMARY_MEASURES)}
    FROM {SUMMARY} AS a FULL JOIN ({CHANGED_SUMMARY}) AS b ON {null_safe_equal(SUMMARY_KEYS, "a.", "b.")}
    WHERE NOT ({null_safe_equal(SUMMARY_MEASURES, "a.", "b.")})
"""

FILM_VERSIONS = f"""
    WITH moves AS (
        SELECT {COLUMNS}, NULL::DATE AS edited, 1 AS copies FROM {DETAIL}
        UNION ALL SELECT {COLUMNS}, changed_at::DATE, 1 FROM {ADDED_ROWS}
        UNION ALL SELECT {COLUMNS}, changed_at::DATE, -1 FROM {REMOVED_ROWS}
    ), versions AS (
        SELECT DISTINCT film_id AS film, edited AS valid_from FROM moves
    ), counted AS (
        SELECT {COLUMNS}, valid_from, greatest(sum(copies), 0) AS held
        FROM versions JOIN moves
            ON film IS NOT DISTINCT FROM film_id AND (edited IS NULL OR edited <= valid_from)
        GROUP BY ALL
    )
    SELECT film_id, valid_from,
        lead(valid_from) OVER (PARTITION BY film_id ORDER BY valid_from NULLS FIRST) AS valid_to,
        sum(held)::BIGINT AS detail_rows,
        sum(if(amount_paid > rental_rate, held, 0))::BIGINT AS late_rows
    FROM counted GROUP BY film_id, valid_from
"""

UNMATCHED_REMOVALS = f"""
    SELECT first_change_id, wanted.rental_id, wanted.film_id, removals,
        coalesce(supply, 0) AS available
    FROM (
        SELECT {COLUMNS}, min(change_id) AS first_change_id, count(*) AS removals
        FROM {REMOVED_ROWS} GROUP BY ALL
    ) AS wanted
    LEFT JOIN (
        SELECT {COLUMNS}, count(*) AS supply
        FROM (FROM {DETAIL} UNION ALL SELECT {COLUMNS} FROM {ADDED_ROWS}) GROUP BY ALL
    ) AS held ON {null_safe_equal(DETAIL_COLUMNS, "wanted.", "held.")}
    WHERE removals > coalesce(supply, 0)
"""

EDIT_CHAINS = f"""
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT later.change_id, max(earlier.change_id) AS previous_change_id
        FROM {REMOVED_ROWS} AS later LEFT JOIN {ADDED_ROWS} AS earlier
            ON earlier.change_id < later.change_id AND {null_safe_equal(DETAIL_COLUMNS, "later.", "earlier.")}
        GROUP BY ALL
        UNION ALL SELECT change_id, NULL FROM {ADDED_ROWS} WHERE op = 'INSERT'
    ), chains AS (
        SELECT *, change_id AS first_change_id, 0::BIGINT AS depth
        FROM links WHERE previous_change_id IS NULL
        UNION ALL
        SELECT links.*, first_change_id, depth + 1
        FROM links JOIN chains ON links.previous_change_id = chains.change_id
    )
    SELECT * FROM chains
"""
