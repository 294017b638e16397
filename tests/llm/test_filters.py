"""Tests for the per-document filters: decontamination, URL, language and quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelreport.llm.bloom import BlockedBloomFilter
from reelreport.llm.decontamination import find_contamination
from reelreport.llm.languages import identify_languages, train_dictionaries
from reelreport.llm.quality_model import score_quality
from reelreport.llm.quality_rules import apply_quality_rules
from reelreport.llm.shrinkage import fit_prior
from reelreport.llm.url_filter import filter_urls
from reelreport.session import create_small_df
from tests.llm.samples import (
    create_documents_df,
    collect_sorted_by_id,
    generate_text,
    words,
)

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def test_tile_coverage_of_reordered_reformatted_and_partial_leaks(cluster_like):
    item = words(40, "item")
    a, b, c, d = (" ".join(item[pos : pos + 10]) for pos in range(0, 40, 10))
    texts = [
        f"{d}. Filler! {b} filler {a}, filler {c}",
        "“" + ",\n".join(item).upper() + "”",
        f"{a} filler {c}",
        f"{a} filler " * 9,
        " filler ".join(" ".join(item[pos : pos + 3]) for pos in range(0, 40, 3)),
    ]
    benchmark_df = create_small_df(
        cluster_like, [(1, " ".join(item))], BENCHMARK_ITEM_SCHEMA
    )
    result_df = find_contamination(
        create_documents_df(cluster_like, texts), benchmark_df
    )
    assert collect_sorted_by_id(result_df, "coverage", "tiles") == [
        (1.0, [(0, 22, 10), (10, 11, 10), (20, 33, 10), (30, 0, 10)]),
        (1.0, [(0, 0, 40)]),
        (0.5, [(0, 0, 10), (20, 11, 10)]),
        (0.0, None),
        (0.0, None),
    ]


def test_empty_benchmark_flags_no_contamination(spark):
    result_df = find_contamination(
        create_documents_df(spark, [generate_text(9, 0)]),
        create_small_df(spark, [], BENCHMARK_ITEM_SCHEMA),
    )
    assert collect_sorted_by_id(result_df, "contaminated") == [(False,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(600_000).select("id", F.xxhash64("id").alias("hash"))
    bloom = BlockedBloomFilter(hashes_df.filter("id < 300000").select("hash"))
    hits = bloom.might_contain(hashes_df.toArrow()["hash"].to_numpy())
    assert hits[:300_000].all() and hits[300_000:].mean() < 0.005


@pytest.mark.parametrize(
    "max_blocks", [1, 1 << 16], ids=["overfull filter", "roomy filter"]
)
def test_url_filter_applies_longest_rule_then_falls_back_to_blocklist(
    cluster_like, max_blocks
):
    rules = [
        ("net", "/", "block"),
        ("shop.net", "/en/", "allow"),
        ("x.shop.net", "/e", "block"),
    ]
    blocklist = ["http://www.Bad.org:80/page/?b=2&a=1", "http://shop.net/en/"]
    blocklist += [f"http://bad.org/{n}" for n in range(500)]
    expected = {
        "http://shop.net/de/": ("net/", "block"),
        "https://A.Shop.NET/en/?to=://x": ("shop.net/en/", "allow"),
        "http://shop.net/en/": ("shop.net/en/", "allow"),
        "http://x.shop.net/en/": ("x.shop.net/e", "block"),
        "http://workshop.net/en/": ("net/", "block"),
        "http://shop.net/EN/": ("net/", "block"),
        "http://shop.net?/en/": (None, "allow"),
        "http://planet/": (None, "allow"),
        "https://me@bad.org/page?a=1&utm_source=feed&b=2#top": (None, "block"),
        "https://bad.org/page?a=1": (None, "allow"),
        "https://bad.org/500": (None, "allow"),
    }
    result_df = filter_urls(
        create_small_df(
            cluster_like, list(enumerate(expected)), "page_id long, url string"
        ),
        create_small_df(
            cluster_like, rules, "host string, path string, verdict string"
        ),
        create_small_df(cluster_like, [(url,) for url in blocklist], "url string"),
        max_blocks,
    )
    assert {row.url: (row.rule, row.verdict) for row in result_df.collect()} == expected


def test_url_filter_allows_all_pages_without_rules_or_blocklist(spark):
    pages_df = create_small_df(
        spark, [(1, "http://shop.net/")], "page_id long, url string"
    )
    rules_df = create_small_df(spark, [], "host string, path string, verdict string")
    assert filter_urls(pages_df, rules_df, pages_df.limit(0)).first().verdict == "allow"


def test_identifies_unseen_texts_and_rejects_unknown_languages(spark):
    training_rows = [
        (generate_text(80, seed, lang), lang)
        for seed in range(20)
        for lang in ("north", "south")
    ]
    dictionaries = train_dictionaries(
        create_small_df(spark, training_rows, "text string, lang string")
    )
    texts = [
        generate_text(8, "new", "north"),
        generate_text(5000, "new").upper(),
        "только выдуманные слова здесь",
    ]
    docs_df = create_documents_df(spark, texts)
    north, south, unknown = collect_sorted_by_id(
        identify_languages(docs_df, dictionaries), "lang_pred", "rejected"
    )
    assert (north, south, unknown) == (
        ("north", False),
        ("south", False),
        ("north", True),
    )

    single_lang_df = identify_languages(docs_df, {"south": dictionaries["south"]})
    assert collect_sorted_by_id(single_lang_df, "lang_pred", "rejected")[1:] == [
        ("south", False),
        ("south", True),
    ]
    assert (
        collect_sorted_by_id(identify_languages(docs_df, {}), "lang_pred")
        == [("und",)] * 3
    )


def test_fit_prior_recovers_beta_distribution_from_counts(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes))).astype(float).tolist()
    group_stats = list(zip(sizes.tolist(), failures, failures))
    prior = fit_prior(
        create_small_df(spark, group_stats, "n long, total double, squares double")
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_high_failure_rate_rejects_large_host_but_not_small_host(cluster_like):
    host_counts = {
        "large": (20, 40),
        "small": (1, 2),
        **{f"fair {n}": (38 - n, n) for n in range(9)},
    }
    rows = [
        (text, host)
        for host, (num_good, num_bad) in host_counts.items()
        for text in [generate_text(60, host)] * num_good + ["too short"] * num_bad
    ]
    rows = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs_df = create_small_df(
        cluster_like, rows, "doc_id long, text string, host string"
    )
    passed_df = apply_quality_rules(docs_df, "host").filter("NOT base_failed")
    assert set(passed_df.select("host", "kept").collect()) == {
        (h, h != "large") for h in host_counts
    }


def test_ambiguous_page_uses_path_prior_or_falls_back_to_corpus_prior(cluster_like):
    def good_text(seed):
        return generate_text(100, seed)

    def junk_text(seed):
        return "$$$ ".join(words(100, seed))

    ambiguous_text = generate_text(12, "doubtful")
    sections = {
        ("a", "x"): good_text,
        ("a", "y"): good_text,
        ("b", "x"): junk_text,
        ("b", "y"): junk_text,
    }
    sections |= {("mixed", "x"): good_text, ("mixed", "y"): junk_text}
    pages = [
        (text_fn(n), *key, int(text_fn is good_text))
        for key, text_fn in sections.items()
        for n in range(30)
    ]
    pages += [
        (ambiguous_text, *key, label)
        for key in [*sections, ("new", None)]
        for label in (0, 1)
    ]
    schema = "doc_id long, text string, host string, path string, quality int"
    docs_df = create_small_df(
        cluster_like, [(n, *page) for n, page in enumerate(pages)], schema
    )

    scored_rows = score_quality(docs_df, docs_df, "host", "path").collect()
    assert all(
        row.kept == row.quality for row in scored_rows if row.text != ambiguous_text
    )
    ambiguous_rows = {
        (row.host, row.path): row for row in scored_rows if row.text == ambiguous_text
    }
    new_host_row = ambiguous_rows.pop(("new", None))
    assert (new_host_row.path_rate, new_host_row.quality_score) == pytest.approx(
        (0.5, new_host_row.text_score), abs=0.05
    )
    for key, text_fn in sections.items():
        assert ambiguous_rows[key].quality_score == pytest.approx(
            float(text_fn is good_text), abs=0.15
        )
