from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelreport.llm.mixing import mix_sources, explode_epochs
from reelreport.session import create_small_df
from tests.llm import brute_force
from tests.llm.samples import generate_text


def test_samples_each_source_up_to_its_budget_in_hash_order(cluster_like):
    doc_counts = {
        "huge": 900,
        "tiny": 4,
        "capped later": 80,
        "repeated": 150,
        "unwanted": 10,
    }
    weights = {"huge": 3, "tiny": 20, "capped later": 2, "repeated": 2}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [(n, generate_text(n % 17, n), source) for n, source in enumerate(sources)]
    mix_df = mix_sources(
        create_small_df(cluster_like, rows, "doc_id long, text string, source string"),
        create_small_df(
            cluster_like, list(weights.items()), "source string, weight long"
        ),
    )
    mix_rows = mix_df.orderBy(F.xxhash64(F.lit(0), "doc_id")).collect()
    sizes = {row.source: row.source_size for row in mix_rows}
    targets = {"unwanted": 0, **brute_force.capped_targets(sizes, weights)}
    assert targets["capped later"] == 3 * sizes["capped later"]

    running_totals = Counter()
    for row in mix_rows:
        assert row.target == pytest.approx(targets[row.source])
        epochs, remainder = divmod(int(row.target + 0.5), row.source_size)
        assert row.taken == epochs * row.size + min(
            max(remainder - running_totals[row.source], 0), row.size
        )
        running_totals[row.source] += row.size
    assert running_totals == sizes


def test_explode_epochs_emits_one_row_per_epoch_and_truncates_the_last(spark):
    mix_rows = [(" a\tb\n c ", 3, 5), ("d e", 2, 2), ("f", 1, 0), (None, 0, 0)]
    result_df = explode_epochs(
        create_small_df(spark, mix_rows, "text string, size long, taken long")
    )
    expected = [(" a\tb", 1, 2), (" a\tb\n c ", 0, 3), ("d e", 0, 2)]
    assert sorted(result_df.select("text", "epoch", "taken").collect()) == expected
