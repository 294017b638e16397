from __future__ import annotations

import pytest

from reelreport.analysis import lateness
from reelreport.schemas import DETAIL, SUMMARY
from reelreport.session import create_small_df
from tests.tables import SAMPLE_DETAIL, SAMPLE_SUMMARY, parse_rows


@pytest.mark.parametrize(
    "rows", [SAMPLE_SUMMARY[:1], SAMPLE_SUMMARY[1:4]], ids=["one row", "constant"]
)
def test_undefined_correlations_are_null(spark, rows):
    summary = create_small_df(spark, rows, SUMMARY)
    assert lateness.late_correlation(summary).collect() == [(len(rows), None, None)]
    by_genre = lateness.late_rank_correlation(summary).collect()
    assert {row.rank_correlation for row in by_genre} == {None}


def test_rank_correlation_averages_ties_and_is_robust_to_outliers(spark):
    summary_csv = """
        1,,,,1,0,,0,0
        2,,,,2,1,,0,50
        3,,,,2,2,,0,100
        4,,,,9000,4500,,0,50
    """
    (result,) = lateness.late_rank_correlation(
        create_small_df(spark, parse_rows(SUMMARY, summary_csv), SUMMARY)
    ).collect()
    # Rental count ranks are 1, 2.5, 2.5, 4; late rate ranks are 1, 2.5, 4, 2.5.
    assert result == (None, 4, pytest.approx(0.5))


def test_empty_popularity_bands_are_omitted(spark):
    bands = lateness.late_rate_by_popularity(
        create_small_df(spark, SAMPLE_SUMMARY, SUMMARY)
    ).collect()
    assert {row.band: row.late_share for row in bands} == {
        1: 1 / 3,
        3: 1,
        5: 1,
        7: 0,
        9: 1,
    }


@pytest.mark.parametrize(
    "rows, expected",
    [
        pytest.param(
            SAMPLE_DETAIL[3:9], (2, pytest.approx(6), pytest.approx(1)), id="fully tied"
        ),
        pytest.param(SAMPLE_DETAIL[:3], (1, None, None), id="one level"),
        pytest.param(
            [SAMPLE_DETAIL[1], SAMPLE_DETAIL[3]], (2, None, None), id="all late"
        ),
    ],
)
def test_association_between_rating_and_lateness(spark, rows, expected):
    association = lateness.late_attribute_association(
        create_small_df(spark, rows, DETAIL), ["rating"]
    )
    assert association.collect() == [("rating", *expected)]
