"""Public API for the stored report: load, edit and read the detail and summary tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.analysis import popularity
from reelreport.functions.days import register_days_rented
from reelreport.functions.periods import ReportWindow
from reelreport.operators.conform import refused_fields
from reelreport.operators.summary import summarize, diff_summaries
from reelreport.plans import (
    edits,
    folding,
    incremental,
    refresh,
    sql_names,
    tables,
    top_list,
    upkeep,
)
from reelreport.plans.tables import Layout
from reelreport.session import create_small_df
from reelreport.sources import housekeeping
from reelreport.sources.store import Snapshot, Step, TableStore
from reelreport.sources.tables import Sources


@dataclass(frozen=True)
class ReportVersion:
    """An immutable snapshot of both report tables at one published version."""

    snapshot: Snapshot

    @property
    def number(self) -> int:
        return self.snapshot.version

    @property
    def exists(self) -> bool:
        return tables.SUMMARY in self.snapshot

    @property
    def window(self) -> ReportWindow:
        return tables.get_window(self.snapshot)

    def detail(self) -> DataFrame:
        return tables.read_detail(self.snapshot)

    def summary(self) -> DataFrame:
        return tables.read_summary(self.snapshot)

    def extracted(self, unshared_with: ReportVersion | None = None) -> DataFrame:
        """Return the unedited detail rows from the sources, with payment id and return date.

        If ``unshared_with`` is given, read only the files that are not part of that version.
        """
        snapshot = self.snapshot
        for name in (
            (tables.BASE_DETAIL, tables.DISPLACED_ROWS) if unshared_with else ()
        ):
            snapshot = snapshot.added_since(unshared_with.snapshot, name)
        return tables.read_extracted(snapshot)

    def top_films(self, count: int = popularity.DEFAULT_TOP_N) -> DataFrame:
        """Return the most-rented films with ``position``, from the stored list if long enough."""
        if count <= self.snapshot.notes.get("top_count", -1):
            return (
                self.snapshot.read(top_list.TOP_FILMS).orderBy("position").limit(count)
            )
        return popularity.top_films(self.summary(), count)

    def film_detail(self, film_id: int | None) -> DataFrame:
        """Return one film's detail rows, scanning only its bucket, which is sorted by film."""
        bucket = tables.get_layout(self.snapshot).bucket_of(film_id)
        bucket_df = tables.read_detail(self.snapshot, film_bucket={bucket})
        return bucket_df.filter(F.col("film_id").eqNullSafe(film_id))

    def table_sizes(self) -> DataFrame:
        """Return whether each of the two tables exists and, if so, its row count."""
        if not self.exists:
            rows = [(name, False, None) for name in ("detail", "summary")]
            schema = "report string, present boolean, row_count bigint"
            return create_small_df(self.snapshot.store.spark, rows, schema)
        size_exprs = ("true AS present", "count(*) AS row_count")
        detail_size = self.detail().selectExpr("'detail' AS report", *size_exprs)
        return detail_size.union(
            self.summary().selectExpr("'summary' AS report", *size_exprs)
        )

    def refused_fields(self) -> DataFrame:
        """Return the validation errors of the quarantined manual entries."""
        return refused_fields(self.snapshot.read(edits.QUARANTINE))

    def drift(self) -> DataFrame:
        """Return the summary groups that don't match the detail; empty if they are consistent."""
        return upkeep.describe_drift(self.summary(), summarize(self.detail()))

    def audit(self, previous: ReportVersion) -> DataFrame:
        """Return one row with this version's writer, rows written and drifted group count."""
        for name in (
            tables.CHANGE_LOG,
            tables.LOADED_ENTRIES,
            tables.DETAIL_EDITS,
            tables.BASE_DETAIL,
        ):
            added = self.snapshot.added_since(previous.snapshot, name)
            if added.parts(name):
                break
        written = added.read(name)
        written = written.selectExpr(
            "copies" if "copies" in written.columns else "1L AS copies"
        )
        audit_df = written.unionByName(
            self.drift().select("problem"), allowMissingColumns=True
        )
        return audit_df.agg(
            F.lit(self.snapshot.notes["action"]).alias("writer"),
            F.expr("coalesce(sum(abs(copies)), 0) AS rows_written"),
            F.count("problem").alias("drifted_groups"),
        )

    def summary_changes_since(self, earlier: ReportVersion) -> DataFrame:
        """Return the summary rows added, removed or updated since an earlier version."""
        return diff_summaries(
            *tables.read_changed_summaries(earlier.snapshot, self.snapshot)
        )

    def register_sql(self) -> None:
        """Register session-scoped views of this version and the days-rented function.

        Does not require write access.
        """
        self.detail().createOrReplaceTempView(sql_names.DETAIL_VIEW)
        self.summary().createOrReplaceTempView(sql_names.SUMMARY_VIEW)
        register_days_rented(self.snapshot.store.spark)


class Report:
    """The detail and summary tables under ``path``.

    Each write method updates both tables atomically and returns the version it published. Any
    number of processes may read and write concurrently.

    ``defer_summary`` skips summary maintenance: changes leave the summary stale, and a refresh
    leaves it empty. Use it for a series of bulk loads followed by a single ``rebuild_summary``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path, on_publish=sql_names.renew_names)

    def read(self, version: int | None = None) -> ReportVersion:
        """Return the given version, or the latest by default."""
        return ReportVersion(
            self.store.latest() if version is None else self.store.at(version)
        )

    def create(self, layout: Layout = Layout()) -> ReportVersion:
        """Create both tables, empty, if they don't exist."""
        return self._publish("create", tables.create_report, layout)

    def truncate(self) -> ReportVersion:
        """Truncate both tables, preserving their schemas."""
        return self._publish("truncate", tables.truncate_report)

    def drop(self) -> ReportVersion:
        """Drop both tables if they exist."""
        return self._publish("drop", tables.drop_report)

    def refresh(
        self,
        sources: Sources,
        window: ReportWindow,
        *,
        run_id: str | None = None,
        effective_at: datetime | None = None,
        layout: Layout | None = None,
        defer_summary: bool = False,
    ) -> ReportVersion:
        """Rebuild both tables for a window, creating them if needed. Earlier edits are discarded.

        A retry with the same ``run_id`` reuses any detail already staged. Feed changes committed
        at or after ``effective_at`` are preserved, and earlier ones are never reapplied.
        """
        staged = refresh.stage_detail(self.store, sources, window, run_id, layout)
        if not defer_summary:
            staged = upkeep.rebuild_summary(staged)
        return self._publish("refresh", refresh.swap_in, staged, effective_at)

    def rolling_refresh(
        self,
        sources: Sources,
        as_of: date | None = None,
        *,
        run_id: str | None = None,
        effective_at: datetime | None = None,
    ) -> ReportVersion:
        """Run the scheduled ``refresh`` for the 90 days up to ``as_of`` (default: today)."""
        window = ReportWindow.trailing(as_of)
        return self.refresh(sources, window, run_id=run_id, effective_at=effective_at)

    def advance(self, sources: Sources, as_of: date | None = None) -> ReportVersion:
        """Like ``rolling_refresh``, but process only the days entering or leaving the window.

        Late-arriving payments for days that remain in the window still need ``merge_payments``.
        """
        window = ReportWindow.trailing(as_of)
        return self._publish("advance", incremental.advance_window, sources, window)

    def merge_payments(self, sources: Sources, payments: DataFrame) -> ReportVersion:
        """Merge late-arriving payments, skipping any that are already in the report."""
        return self._publish(
            "merge payments", incremental.merge_payments, sources, payments
        )

    def insert(self, rows: DataFrame) -> ReportVersion:
        """Insert rows that have the 13 detail columns."""
        return self._publish("insert", edits.insert_rows, rows)

    def update(
        self, condition: Column | str, assignments: Mapping[str, Column | str]
    ) -> ReportVersion:
        """Update the detail rows that match a condition. Strings are SQL expressions."""
        return self._publish("update", edits.EditStatement(condition, assignments))

    def delete(self, condition: Column | str) -> ReportVersion:
        """Delete the detail rows that match a condition."""
        return self._publish("delete", edits.EditStatement(condition, None))

    def apply_changes(
        self, changes: DataFrame, *, defer_summary: bool = False
    ) -> ReportVersion:
        """Merge a change feed batch, applying each ``change_id`` only once."""
        return self._publish(
            "apply changes", edits.apply_changes, changes, defer_summary
        )

    def load_entries(self, entries: DataFrame) -> ReportVersion:
        """Load the valid manual entries and quarantine the rest."""
        return self._publish("load entries", edits.load_entries, entries)

    def rebuild_summary(self) -> ReportVersion:
        """Rebuild the entire summary from the stored detail."""
        return self._publish("rebuild summary", upkeep.rebuild_summary)

    def refresh_film(self, film_id: int | None) -> ReportVersion:
        """Recompute one film's summary rows; pass -1 for all films."""
        return self._publish("refresh film", upkeep.refresh_film, film_id)

    def refresh_films(self, films: DataFrame) -> ReportVersion:
        """Recompute the summary rows of each ``film_id`` in ``films``."""
        return self._publish("refresh films", upkeep.refresh_films, films)

    def repair(self) -> DataFrame:
        """Reconcile the summary with the detail and return the drift that was corrected."""
        checked_snapshots: list[Snapshot] = []

        def repair_latest(snapshot: Snapshot) -> Snapshot:
            checked_snapshots.append(snapshot)
            return upkeep.repair_summary(snapshot)

        repaired = self._publish("repair", repair_latest).snapshot
        return upkeep.describe_drift(
            *tables.read_changed_summaries(checked_snapshots[-1], repaired)
        )

    def keep_top_list(self, count: int = popularity.DEFAULT_TOP_N) -> ReportVersion:
        """Materialize the ``count`` most-rented films in this and every later version."""
        return self._publish("keep top list", top_list.keep_top_list, count)

    def compact(self, max_folders: int = housekeeping.MAX_FOLDERS) -> ReportVersion:
        """Compact all edits into the base tables so reads are plain scans. No rows change."""
        return self._publish("compact", folding.compact_report, max_folders)

    def free(self, keep_versions: int = 1) -> list[str]:
        """Vacuum folders written by this instance that the latest versions no longer reference."""
        return housekeeping.vacuum_superseded_folders(self.store, keep_versions)

    def register_sql(self, namespace: str = "default") -> None:
        """Register catalog views that track the latest version, and the days-rented function."""
        published = self.store.publish(
            "name", lambda snapshot: snapshot.noting(sql_namespace=namespace)
        )
        sql_names.register_sql_objects(published)

    def _publish(self, action: str, step: Step, *args: object) -> ReportVersion:
        return ReportVersion(
            self.store.publish(action, top_list.with_top_films_refresh(step), *args)
        )
