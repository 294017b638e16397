from __future__ import annotations
from datetime import date, datetime

from pyspark.sql import functions as F

from reelreport.operators import changes, history
from reelreport.schemas import DETAIL
from reelreport.session import create_small_df
from tests import model
from tests.tables import SAMPLE_DETAIL, make_change_row, create_change_feed

TIMELY, LATE = SAMPLE_DETAIL[:2]


def test_large_duplicate_group_is_spread_across_partitions(spark):
    num_copies = 10 * changes.MAX_COPIES_PER_CHUNK + 7
    df = create_small_df(spark, [TIMELY], DETAIL)
    result = changes.apply_deltas(df.limit(0), changes.rows_to_deltas(df, num_copies))
    partition_sizes = [
        row["count"] for row in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == num_copies
    assert max(partition_sizes) < num_copies / 2


def test_history_nets_early_delete_against_later_insert(spark):
    change_feed = create_change_feed(
        spark,
        make_change_row(1, "DELETE", LATE, at=datetime(2005, 9, 1)),
        make_change_row(2, "INSERT", new=LATE, at=datetime(2005, 9, 2, 23, 59)),
        make_change_row(3, "INSERT", new=LATE, at=datetime(2005, 9, 5)),
    )
    versions = history.build_film_history(
        create_small_df(spark, [TIMELY], DETAIL), change_feed
    )
    assert versions.orderBy("valid_from").collect() == [
        (1, None, date(2005, 9, 1), 1, 0),
        (1, date(2005, 9, 1), date(2005, 9, 2), 1, 0),
        (1, date(2005, 9, 2), date(2005, 9, 5), 1, 0),
        (1, date(2005, 9, 5), None, 2, 1),
    ]
