"""Rental archive, partitioned by return day so that a report reads only the days in its window."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType

from reelreport.functions.periods import ReportWindow
from reelreport.operators.joins import prefilter_by_batch_keys
from reelreport.schemas import INT, SOURCE_SCHEMAS, build_schema, get_column_types
from reelreport.sources.scratch import materialize
from reelreport.sources.store import Snapshot, Table

RENTALS = "rentals"
UNRETURNED_DAY_NUMBER = -(10**9)

_RENTAL_SCHEMA = SOURCE_SCHEMAS["rental"]
_DAY_NUMBER_SQL = f"nvl(unix_date(return_day), {UNRETURNED_DAY_NUMBER})"

# ``merge`` numbers the last merge that inserted or updated a row; ``was_new`` is true for an insert.
_TABLE = Table(
    build_schema(
        **get_column_types(_RENTAL_SCHEMA),
        return_day=DateType(),
        merge=INT,
        was_new=BooleanType(),
    ),
    partition_by={"day": _DAY_NUMBER_SQL},
    sort_by=["rental_id"],
    clustered=True,
)


def merge_export(snapshot: Snapshot, export: DataFrame) -> Snapshot:
    """Upsert the export's new and changed rentals into the archive by their unique ``rental_id``.

    Only partitions that held an updated rental are rewritten. Rows are appended to the others.
    """
    merge_number = snapshot.notes.get("merges", 0) + 1
    snapshot = snapshot.create(RENTALS, _TABLE).noting(merges=merge_number)
    export = export.select(_RENTAL_SCHEMA.names).to(_RENTAL_SCHEMA)
    row_sql = f"struct({', '.join(_RENTAL_SCHEMA.names)})"
    existing_rows = prefilter_by_batch_keys(
        snapshot.read(RENTALS), export, "rental_id"
    ).selectExpr(
        "rental_id", f"{row_sql} AS stored", f"{_DAY_NUMBER_SQL} AS stored_day"
    )
    upserts = export.join(existing_rows, "rental_id", "left").filter(
        f"{row_sql} IS DISTINCT FROM stored"
    )
    upserts = materialize(upserts.drop("stored"), "changed-rentals").withColumns(
        {
            "return_day": F.col("return_date").cast("date"),
            "merge": F.lit(merge_number),
            "was_new": F.isnull("stored_day"),
        }
    )

    affected_days = {
        day for (day,) in upserts.select("stored_day").dropna().distinct().collect()
    }
    unchanged_rows = snapshot.read(RENTALS, day=affected_days).join(
        upserts.filter("NOT was_new"), "rental_id", "anti"
    )
    return snapshot.overwrite(
        RENTALS,
        unchanged_rows.unionByName(upserts.drop("stored_day")),
        day=affected_days,
    )


def read_archived_rentals(snapshot: Snapshot, window: ReportWindow) -> DataFrame:
    """Read the rentals returned on the days of ``window``, for use as a report's ``rental`` source."""
    days = range(0)
    if not window.is_empty:
        start_offset, end_offset = (
            day - date(1970, 1, 1) for day in (window.earlier_date, window.later_date)
        )
        days = range(start_offset.days, end_offset.days + 1)
    return snapshot.read(RENTALS, day=days).select(*_RENTAL_SCHEMA.names, "return_day")


def read_merge_outcomes(snapshot: Snapshot) -> DataFrame:
    """Read all rentals with their ``return_day`` and their ``outcome`` in the latest merge."""
    return snapshot.read(RENTALS).selectExpr(
        *_RENTAL_SCHEMA.names,
        "return_day",
        f"CASE WHEN merge < {snapshot.notes['merges']} THEN 'unchanged'"
        " WHEN was_new THEN 'inserted' ELSE 'updated' END AS outcome",
    )
