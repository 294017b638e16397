from __future__ import annotations
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import SparkRuntimeException

from reelreport import ReportWindow, Sources
from reelreport.analysis.audit import extract_exclusions
from reelreport.analysis.popularity import top_films
from reelreport.operators.extract import extract_detail, filter_returned_rentals
from reelreport.operators.summary import summarize
from reelreport.schemas import SUMMARY
from tests.events import PlanMetrics, event_log
from tests.tables import SAMPLE_SUMMARY, WINDOW, create_sample_sources


def test_sample_summary_matches_expected_schema_and_ranking(spark):
    summary = summarize(extract_detail(create_sample_sources(spark), WINDOW))
    assert summary.schema.simpleString() == SUMMARY.simpleString()
    expected = [
        (position, *row) for position, row in enumerate(SAMPLE_SUMMARY, start=1)
    ]
    assert top_films(summary).collect() == expected
    assert top_films(summary, 2).collect() == expected[:2]


@pytest.mark.parametrize(
    "dates",
    [
        (None, date(2005, 8, 23)),
        (date(2005, 5, 24), None),
        (date(2005, 8, 23), date(2005, 5, 24)),
    ],
)
def test_null_or_reversed_window_bounds_return_no_rows(spark, dates):
    assert extract_detail(create_sample_sources(spark), ReportWindow(*dates)).isEmpty()


def test_duration_overflow_raises_only_for_reported_rentals(spark):
    paid, unpaid = (f"{rental_id},10,1,1900-01-01,2005-06-01" for rental_id in (1, 9))
    assert (
        extract_detail(create_sample_sources(spark, rental=unpaid), WINDOW).collect()
        == []
    )
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        extract_detail(create_sample_sources(spark, rental=paid), WINDOW).collect()


def test_fact_tables_are_scanned_once_and_pruned_before_shuffle(
    cluster_like, data_root, tmp_path
):
    sources = Sources.from_parquet(cluster_like, f"{data_root}/sf0.01")
    with event_log(cluster_like, tmp_path):
        extract_detail(sources, WINDOW).write.format("noop").mode("append").save()
    metrics = PlanMetrics(tmp_path)
    payment_count = sources.payment.count()
    count_scanned_rows = partial(metrics.total, "number of output rows", "Scan")
    assert count_scanned_rows("/rental.parquet") == sources.rental.count()
    assert count_scanned_rows("/payment.parquet") == payment_count
    assert (
        0
        < metrics.total("shuffle records written", "Exchange", "/payment")
        < payment_count / 2
    )
