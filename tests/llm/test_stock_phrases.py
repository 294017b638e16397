"""Decontamination tests for benchmarks whose items share a template. All texts are synthetic."""

from __future__ import annotations

import random

import pytest

from reelreport.llm.corpus import Corpus
from reelreport.llm.decontamination import (
    MIN_MATCH,
    find_candidate_pairs,
    find_contamination,
)
from reelreport.session import create_small_df
from tests.llm import brute_force
from tests.llm.samples import create_documents_df, collect_sorted_by_id, generate_text

TEMPLATE = generate_text(9, "template")


def test_shared_template_alone_produces_no_candidate_pairs(spark):
    questions = [f"{TEMPLATE} {generate_text(10, f'question {n}')}" for n in range(200)]
    texts = [f"{generate_text(20, n)} {TEMPLATE}" for n in range(200)]
    borderline_leak = " ".join(questions[3].split()[:10])
    docs_df = Corpus(
        create_documents_df(spark, [*texts, questions[7], borderline_leak])
    ).texts()
    items_df = (
        Corpus(create_documents_df(spark, questions)).texts().toDF("item", "text")
    )
    pairs_df = find_candidate_pairs(docs_df, items_df, MIN_MATCH, 0.5).selectExpr(
        "doc", "item", "size(seeds)"
    )
    actual = {tuple(pair) for pair in pairs_df.collect()}
    assert {(200, 7, 16), (201, 3, 7)} <= actual
    assert {doc for doc, _, _ in actual} == {200, 201}


@pytest.mark.parametrize("min_coverage", [0.3, 0.5, 1.0])
def test_contamination_from_shared_phrases_matches_all_pairs_tiling(
    spark, min_coverage
):
    rng = random.Random(0)
    phrases = [generate_text(rng.randint(2, 7), n) for n in range(12)]

    def sample_text(num_phrases: int) -> str:
        return " ".join(rng.choices(phrases, range(1, len(phrases) + 1), k=num_phrases))

    items = sorted({sample_text(rng.randint(1, 5)) for _ in range(25)})
    texts = [sample_text(rng.randint(1, 6)) for _ in range(40)]

    def compute_expected(text: str) -> tuple:
        tilings = (
            brute_force.greedy_tiles(i.split(), text.split(), MIN_MATCH) for i in items
        )
        covered_counts = (sum(length for _, _, length in tiles) for tiles in tilings)
        coverages = [
            num_tokens / len(item.split())
            for num_tokens, item in zip(covered_counts, items)
        ]
        num_leaks = sum(coverage >= min_coverage for coverage in coverages)
        return (
            (num_leaks, coverages.index(max(coverages)), max(coverages))
            if num_leaks
            else (0, None, 0.0)
        )

    benchmark_df = create_small_df(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    result_df = find_contamination(
        create_documents_df(spark, texts), benchmark_df, min_coverage=min_coverage
    )
    assert collect_sorted_by_id(result_df, "n_items", "item_id", "coverage") == list(
        map(compute_expected, texts)
    )
