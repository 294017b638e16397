from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reelreport.operators import joins, pruning
from reelreport.operators.extract import extract_detail
from reelreport.operators.joins import Lookup, join_lookups
from reelreport.operators.sizes import estimate_size_bytes, is_broadcastable
from reelreport.session import create_small_df

NUM_ROWS = 30_000


@pytest.fixture
def wide(cluster_like):
    session = cluster_like.newSession()
    for key, value in cluster_like.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def get_largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_salts_key_skewed_by_earlier_join(wide):
    rentals = wide.range(NUM_ROWS).selectExpr("id", "id % 3000 AS copy")
    copies = wide.range(3000).selectExpr("id AS copy", "IF(id % 3 = 0, 0, id) AS film")
    films = wide.range(3000).selectExpr("id AS film")
    joined = join_lookups(
        rentals, Lookup(copies, "copy"), Lookup(films, "film"), spread_by="id"
    )
    assert joined.count() == NUM_ROWS
    assert get_largest_partition_share(joined) < 0.13


def test_range_pruning_stays_selective_with_outlier_ids(wide):
    outliers = create_small_df(
        wide, [(-(2**63),), (7,), (None,), (2**63 - 1,)], "id bigint"
    )
    keys = wide.range(50_000, 50_001 + pruning.MAX_ROWS).union(outliers)
    assert (
        pruning.prune_by_id_ranges(wide.range(100_000), keys, ["id"]).count()
        == pruning.MAX_ROWS + 2
    )


def test_merge_ranges_preserves_largest_gaps():
    id_ranges = [(-9, -9), (1, 2), (4, 40), (50, 51)]
    assert pruning.merge_ranges(id_ranges, 3) == [(-9, -9), (1, 40), (50, 51)]
    assert pruning.merge_ranges(id_ranges, 9) == id_ranges
    assert pruning.merge_ranges([], 3) == []


def test_detects_over_1000_hot_keys_with_many_partitions(wide, monkeypatch):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda df: 20_000)
    sample = wide.range(1500).selectExpr("id AS key", "10 AS sampled")
    assert len(joins._compute_salt_counts(sample, "key")) == 1500
    assert joins._compute_salt_counts(sample.filter("false"), "key") == {}


def test_size_estimate_falls_back_to_row_count_without_statistics(spark):
    df = spark.createDataFrame([(1,), (2,)], "id bigint")
    assert not is_broadcastable(df)
    assert 0 < estimate_size_bytes(df) < 1000
