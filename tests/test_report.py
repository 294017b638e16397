from __future__ import annotations
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from reelreport import Layout, Report, ReportWindow
from reelreport.plans.refresh import stage_detail
from reelreport.plans.tables import SUMMARY_DELTAS, BASE_DETAIL, SUMMARY
from reelreport.queries.editing import concurrent_report_writers
from tests import model
from tests.tables import (
    NULL_ROW,
    SAMPLE_DETAIL,
    SAMPLE_SUMMARY,
    WINDOW,
    replace_fields,
    make_change_row,
    create_change_feed,
    create_sample_sources,
)

JULY_WINDOW = ReportWindow(date(2005, 7, 1), date(2005, 8, 1))
ALPHA, OMEGA = SAMPLE_DETAIL[0], SAMPLE_DETAIL[-1]


def test_update_with_invalid_value_leaves_report_unchanged(loaded):
    with pytest.raises(SparkRuntimeException, match="amount_paid cannot hold"):
        loaded.update("true", {"amount_paid": "amount_paid * 200"})
    assert loaded.read().number == 1


def test_noop_edits_do_not_publish_new_version(loaded):
    loaded.update("true", {"title": "title"})
    assert loaded.delete("amount_paid < 0").number == 1


def test_edit_keeps_base_tables_and_writes_summary_deltas_only_for_affected_film(
    loaded,
):
    before = loaded.read().snapshot
    after = loaded.delete("rental_id = 1").snapshot
    assert all(
        after.parts(name) == before.parts(name) for name in (BASE_DETAIL, SUMMARY)
    )
    assert Layout().bucket_of(1) == Layout().bucket_of(1000)
    assert [row.film_id for row in after.read(SUMMARY_DELTAS).collect()] == [1]


ROWS = st.sampled_from(
    [
        ALPHA,
        OMEGA,
        NULL_ROW,
        replace_fields(OMEGA, film_id=None),
        replace_fields(ALPHA, amount_paid=Decimal(9)),
    ]
)
CHANGES = st.tuples(st.sampled_from(["INSERT", "UPDATE", "DELETE"]), ROWS, ROWS)


def test_bucket_count_scales_with_rental_count_up_to_limit(spark):
    layouts = [
        Layout.sized_for(spark.range(num_rows)) for num_rows in (10**6, 10**10, 10**14)
    ]
    assert [layout.film_buckets for layout in layouts] == [3, 75, 1021]


def test_refresh_film_leaves_other_films_stale(spark, loaded):
    changes = make_change_row(1, "DELETE", OMEGA), make_change_row(
        2, "UPDATE", ALPHA, NULL_ROW
    )
    stale_version = loaded.apply_changes(
        create_change_feed(spark, *changes), defer_summary=True
    )

    def get_drift_by_film(version):
        return {row.film_id: row.problem for row in version.drift().collect()}

    assert stale_version.audit(loaded.read(1)).collect() == [("apply changes", 3, 3)]
    assert get_drift_by_film(stale_version) == {
        1000: "extra",
        1: "stale",
        None: "missing",
    }
    assert get_drift_by_film(loaded.refresh_film(1000)) == {1: "stale", None: "missing"}
    assert get_drift_by_film(loaded.refresh_film(None)) == {1: "stale"}
    assert get_drift_by_film(loaded.refresh_film(-1)) == {}


@pytest.mark.parametrize("film_id", [-5, 2**63 - 1, None])
def test_film_lookup_handles_edge_case_ids(loaded, film_id):
    updated = loaded.update("film_id = 1000", {"film_id": F.lit(film_id)})
    assert updated.film_detail(film_id).collect() == [
        replace_fields(OMEGA, film_id=film_id)
    ]
    assert updated.film_detail(1000).isEmpty()


@pytest.mark.parametrize("session", ["spark", "cluster_like"])
def test_materialized_top_list_stays_in_sync_after_writes(request, session, tmp_path):
    def get_top_film_ids(version):
        return [row.film_id for row in version.top_films(2).collect()]

    spark = request.getfixturevalue(session)
    report = Report(spark, str(tmp_path))
    report.refresh(create_sample_sources(spark), WINDOW)
    assert get_top_film_ids(report.keep_top_list(2)) == [1, 2]
    assert get_top_film_ids(report.delete("film_id IN (1, 2)")) == [3, 1000]
    assert get_top_film_ids(report.refresh(create_sample_sources(spark), WINDOW)) == [
        1,
        2,
    ]
    assert report.read().top_films(4).count() == 4
    assert get_top_film_ids(report.truncate()) == []


def test_register_sql_exposes_both_tables_and_days_function(spark, loaded):
    spark = spark.newSession()
    Report(spark, loaded.store.folder.path).read().register_sql()
    top_films_query = (
        "SELECT * FROM quarterly_summary_report ORDER BY times_rented DESC"
    )
    assert tuple(spark.sql(top_films_query).first()) == SAMPLE_SUMMARY[0]
    six_day_filter = "days_rented = rented_days_elapsed(INTERVAL 132 HOURS)"
    assert (
        spark.sql(
            f"SELECT * FROM quarterly_detailed_report WHERE {six_day_filter}"
        ).count()
        == 2
    )
