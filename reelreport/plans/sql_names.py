"""Expose the report as SQL views to every session that shares the catalog.

Each table has a view in Spark's catalog, which the writer repoints on every publish. A persistent
view must be defined in SQL, so the queries here mirror ``read_detail`` and ``read_summary``. The
two views are not updated atomically; use ``Report.read`` for a consistent snapshot of both.
"""

from __future__ import annotations

from threading import Lock

from reelreport.functions.days import register_days_rented
from reelreport.operators.changes import MAX_COPIES_PER_CHUNK
from reelreport.operators.summary import MEASURES_SQL, TOTAL_COLUMNS
from reelreport.plans.tables import SUMMARY_DELTAS, DETAIL_EDITS, BASE_DETAIL, SUMMARY
from reelreport.schemas import DETAIL_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEYS
from reelreport.sources.store import Snapshot

DETAIL_VIEW = "quarterly_detailed_report"
SUMMARY_VIEW = "quarterly_summary_report"

_view_update_lock = Lock()


def register_sql_objects(snapshot: Snapshot) -> None:
    """Register both views and the days-rented function in the snapshot's ``sql_namespace``."""
    register_days_rented(snapshot.store.spark, snapshot.notes["sql_namespace"])
    _update_views(snapshot, take_over=True)


def renew_names(snapshot: Snapshot) -> None:
    """Point the views at the latest version, unless another report now owns them."""
    if "sql_namespace" in snapshot.notes:
        _update_views(snapshot, take_over=False)


def _update_views(snapshot: Snapshot, take_over: bool) -> None:
    spark = snapshot.store.spark
    owner = snapshot.store.folder.path
    with _view_update_lock:
        latest = snapshot.store.latest()
        for view, build_query in (
            (DETAIL_VIEW, _detail_sql),
            (SUMMARY_VIEW, _summary_sql),
        ):
            name = f"{latest.notes['sql_namespace']}.{view}"
            exists = spark.catalog.tableExists(name)
            if exists and spark.catalog.getTable(name).description == owner:
                alter_sql = (
                    f"ALTER VIEW {name} AS {build_query(latest)}"
                    if SUMMARY in latest
                    else None
                )
                spark.sql(alter_sql or f"DROP VIEW {name}")
            elif SUMMARY in latest and (take_over or not exists):
                comment = owner.replace("\\", "\\\\").replace("'", "\\'")
                spark.sql(
                    f"CREATE OR REPLACE VIEW {name} COMMENT '{comment}' AS {build_query(latest)}"
                )


def _detail_sql(snapshot: Snapshot) -> str:
    columns = ", ".join(DETAIL_COLUMNS)
    if not snapshot.parts(DETAIL_EDITS):
        return f"SELECT {columns} FROM ({snapshot.as_sql(BASE_DETAIL)})"
    num_partitions = snapshot.store.spark.conf.get("spark.sql.shuffle.partitions")
    return f"""
        WITH stored AS ({snapshot.as_sql(BASE_DETAIL)}), edits AS ({snapshot.as_sql(DETAIL_EDITS)}),
        removed AS (SELECT xxhash64({columns}) AS fingerprint FROM edits WHERE copies < 0),
        moves AS (
            SELECT /*+ BROADCAST(removed) */ {columns}, 1L AS copies
            FROM stored SEMI JOIN removed ON xxhash64({columns}) = fingerprint
            UNION ALL SELECT {columns}, copies FROM edits
        ),
        counted AS (SELECT {columns}, sum(copies) AS held FROM moves GROUP BY {columns}),
        runs AS (
            SELECT * FROM counted WHERE held BETWEEN 1 AND {MAX_COPIES_PER_CHUNK}
            UNION ALL
            SELECT /*+ REPARTITION({num_partitions}) */ {columns}, least(held - done, {MAX_COPIES_PER_CHUNK})
            FROM counted LATERAL VIEW explode(sequence(0L, held - 1, {MAX_COPIES_PER_CHUNK}L)) cut AS done
            WHERE held > {MAX_COPIES_PER_CHUNK}
        )
        SELECT /*+ BROADCAST(removed) */ {columns}
        FROM stored ANTI JOIN removed ON xxhash64({columns}) = fingerprint
        UNION ALL SELECT {columns} FROM runs LATERAL VIEW explode(sequence(1L, held)) repeats
    """


def _summary_sql(snapshot: Snapshot) -> str:
    columns = ", ".join(SUMMARY_COLUMNS)
    keys = ", ".join(SUMMARY_KEYS)
    if not snapshot.parts(SUMMARY_DELTAS):
        return f"SELECT {columns} FROM ({snapshot.as_sql(SUMMARY)})"
    return f"""
        WITH stored AS ({snapshot.as_sql(SUMMARY)}),
        differences AS ({snapshot.as_sql(SUMMARY_DELTAS)}),
        affected AS (SELECT film_id AS film FROM differences),
        totals AS (
            SELECT /*+ BROADCAST(affected) */ {keys}, {", ".join(TOTAL_COLUMNS)}
            FROM stored SEMI JOIN affected ON film_id <=> film
            UNION ALL SELECT * FROM differences
        )
        SELECT /*+ BROADCAST(affected) */ {columns}
        FROM stored ANTI JOIN affected ON film_id <=> film
        UNION ALL
        SELECT {keys}, {", ".join(MEASURES_SQL)} FROM (
            SELECT {keys}, {", ".join(f"sum({name}) AS {name}" for name in TOTAL_COLUMNS)}
            FROM totals GROUP BY {keys}
        ) WHERE detail_rows > 0
    """
