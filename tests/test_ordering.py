from __future__ import annotations

import random
from datetime import datetime

from reelreport.analysis.stock import peak_copies_out
from reelreport.operators import ordering
from reelreport.schemas import SOURCE_SCHEMAS
from reelreport.session import create_small_df


def test_hot_key_is_split_into_balanced_range_blocks(cluster_like):
    df = cluster_like.range(8000).selectExpr("0 AS film", "id")
    block_sizes = (
        ordering.assign_range_blocks(df, ["film", "id"])
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_sizes) == 4
    assert max(row["count"] for row in block_sizes) < 3000


def test_simultaneous_returns_and_checkouts_do_not_inflate_peak_across_blocks(
    cluster_like,
):
    start = datetime(2005, 1, 1)
    turnover_time = datetime(2005, 1, 2)
    checkouts = [(rental_id, 1, None, turnover_time, None) for rental_id in range(200)]
    returns = [
        (rental_id, 1, None, start, turnover_time) for rental_id in range(200, 400)
    ]
    peaks = peak_copies_out(
        create_small_df(cluster_like, checkouts + returns, SOURCE_SCHEMAS["rental"]),
        create_small_df(cluster_like, [(1, 1, 1)], SOURCE_SCHEMAS["inventory"]),
    )
    assert peaks.collect() == [(1, 1, 200, start)]
