"""Compare the three deduplication operators with brute-force results on adversarial corpora."""

from __future__ import annotations

import random

import pytest

from reelreport.llm import link_verification
from reelreport.llm.components import connected_components
from reelreport.llm.corpus import Corpus
from reelreport.llm.link_verification import JaccardThreshold, verify_links
from reelreport.llm.near_duplicates import allocate_lookups, group_near_duplicates
from reelreport.llm.passage_dedup import (
    compact_walks,
    remove_repeated_passages,
    verify_unitigs,
)
from reelreport.llm.suffix_dedup import remove_repeated_bytes
from reelreport.session import create_small_df
from tests.events import PlanMetrics, event_log
from tests.llm import brute_force
from tests.llm.samples import (
    create_documents_df,
    apply_random_edits,
    collect_sorted_by_id,
    generate_text,
)


def generate_overlapping_texts(num_texts: int) -> list[str]:
    """Generate texts from shared, edited, periodic and unique segments, plus exact duplicates."""
    rng = random.Random(0)
    common_words = generate_text(40, "common").split()

    def generate_segment():
        start = rng.randrange(30)
        shared = " ".join(common_words[start : start + rng.randint(3, 25)])
        unique = generate_text(rng.randint(1, 12), rng.random())
        low_entropy = " ".join(rng.choices(["ña", "né"], k=14))
        return rng.choice(
            [
                shared,
                shared,
                apply_random_edits(shared, 1, unique),
                unique,
                low_entropy,
                f"{unique} " * 4,
            ]
        )

    texts = [
        " ".join(generate_segment() for _ in range(rng.randint(1, 5)))
        for _ in range(num_texts)
    ]
    return texts + texts[:5]


def test_repeated_passages_match_brute_force(cluster_like):
    texts = generate_overlapping_texts(150)
    result_df = remove_repeated_passages(
        create_documents_df(cluster_like, texts), window=9
    )
    expected = brute_force.find_repeated_spans(
        [brute_force.split(text) for text in texts], 9
    )
    assert [spans for (spans,) in collect_sorted_by_id(result_df, "spans")] == expected


def test_compact_walks_splits_only_at_branch_nodes(spark):
    walks = {1: [10, 11, 12, 13], 2: [10, 11, 12, 13], 3: [20, 12, 13]}
    steps = [
        (doc, start, 1, edge, [0, *edges][start], [*edges, 0][start + 1])
        for doc, edges in walks.items()
        for start, edge in enumerate(edges)
    ]
    schema = (
        "doc long, start int, windows int, edge long, word_before long, word_after long"
    )
    passages_df = compact_walks(create_small_df(spark, steps, schema), window=3)
    assert sorted(passages_df.select("unitig", "doc", "start", "end").collect()) == [
        *((10, doc, 0, 4) for doc in (1, 2)),
        *((12, doc, 2, 6) for doc in (1, 2)),
        (12, 3, 1, 5),
    ]


def test_hash_collision_causes_no_false_positives_or_negatives(spark):
    texts_df = Corpus(
        create_documents_df(spark, ["a b c d", "a b  c x", "p q r", "p q r"])
    ).texts()
    candidates = [(0, 0, 4, 1), (1, 0, 4, 1), (2, 0, 3, 2), (3, 0, 3, 2)]
    candidates = create_small_df(
        spark, candidates, "doc long, start int, end int, unitig long"
    )
    assert sorted(verify_unitigs(texts_df, candidates, 3).collect()) == [
        (n, 0, 3) for n in range(4)
    ]


def test_repeated_bytes_match_brute_force_with_split_buckets(cluster_like):
    texts = generate_overlapping_texts(150)
    result_df = remove_repeated_bytes(
        create_documents_df(cluster_like, texts), length=50, bucket_bytes=600
    )
    expected = brute_force.find_repeated_spans([text.encode() for text in texts], 50)
    assert [spans for (spans,) in collect_sorted_by_id(result_df, "spans")] == expected
    assert result_df.filter("NOT is_valid_utf8(kept_text)").isEmpty()
    assert not result_df.filter("NOT is_valid_utf8(string(kept_bytes))").isEmpty()


def test_join_output_stays_linear_when_all_documents_share_a_passage(spark, tmp_path):
    # All texts are synthetic. Pairs of documents also share the prefix before the passage.
    passage = generate_text(60, "common")
    texts = [
        f"{generate_text(20, n // 2)} {passage} {generate_text(20, f'own {n}')}"
        for n in range(900)
    ]
    with event_log(spark, tmp_path):
        result = remove_repeated_bytes(
            create_documents_df(spark, texts), bucket_bytes=100_000
        )
        result = [spans for (spans,) in collect_sorted_by_id(result, "spans")]
    assert result == brute_force.find_repeated_spans(
        [text.encode() for text in texts], 400
    )
    assert (
        0
        < PlanMetrics(tmp_path).overall("number of output rows", "Join")
        < 22 * len(texts)
    )


def test_repeat_length_is_measured_in_bytes_not_words(spark):
    # All texts are synthetic.
    many_words = " ".join(map(str, range(100, 200)))
    one_word = "".join(map(str, range(1000, 1100)))
    assert (len(many_words), len(one_word)) == (399, 400)
    texts = [
        f"{affix}{shared}{affix}" for shared in (many_words, one_word) for affix in "ab"
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, texts))
    assert collect_sorted_by_id(result_df, "n_removed") == [(0,), (0,), (400,), (400,)]


@pytest.mark.parametrize(
    "likeness", [JaccardThreshold(), JaccardThreshold(width=1, percent=45)]
)
def test_near_duplicate_groups_match_all_pairs_comparison(spark, monkeypatch, likeness):
    monkeypatch.setattr(link_verification, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(link_verification, "VISITOR_BYTES", 20_000)
    long_text = generate_text(400, "chain").split()
    texts = [
        *(
            apply_random_edits(generate_text(130, "crowd"), n % 7, n)
            for n in range(200)
        ),
        *(" ".join(long_text[start : start + 49]) for start in range(0, 100, 5)),
        *(" ".join(long_text[start : start + 48]) for start in range(200, 300, 5)),
        *(
            generate_text(size, "growing")
            for size in (1, 4, 5, 8, 9, 12, 14, 19, 23, 60, 74, 75, 93)
        ),
        *generate_overlapping_texts(60),
    ]
    random.Random(0).shuffle(texts)
    actual = collect_sorted_by_id(
        group_near_duplicates(create_documents_df(spark, texts), likeness),
        "component_id",
    )
    assert [
        component_id for (component_id,) in actual
    ] == brute_force.find_cluster_representatives(texts, *likeness)


def test_allocate_lookups_selects_shortest_posting_lists(spark):
    common_signature, rare_signature = 100, 200
    index = [(doc, 1, 2, 2, 0, True, common_signature) for doc in range(50)]
    index += [(doc, 1, 2, 2, 1, True, rare_signature) for doc in (1, 2)]
    segment_schema = "doc long, band int, segments int, spare int, segment int"
    index = create_small_df(
        spark, index, f"{segment_schema}, whole boolean, signature long"
    )
    lookups_df = allocate_lookups(index).select("doc", "sought").dropna()
    assert sorted(lookups_df.collect()) == [(1, rare_signature), (2, rare_signature)]


def test_links_pair_matching_only_on_a_deletion_signature(spark):
    texts_df = Corpus(
        create_documents_df(spark, [generate_text(50, 0), generate_text(51, 0)])
    ).texts()
    entries = [
        (0, 10, True, ~10, 0.0),
        (1, ~10, False, 10, 0.0),
        (1, 20, True, None, 0.0),
    ]
    schema = "doc long, home long, whole boolean, sought long, popularity double"
    links_df = verify_links(
        texts_df, create_small_df(spark, entries, schema), JaccardThreshold()
    )
    assert links_df.filter("doc != partner").collect() == [(0, 1)]


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(0).sample(range(100, 200), 100)
    edges = [*zip(path, path[1:]), *((99, leaf) for leaf in range(50)), (70, 70)]
    roots = connected_components(
        create_small_df(spark, edges, "a long, b long")
    ).collect()
    expected = [
        *((node, 0) for node in [*range(1, 50), 99]),
        *((n, 100) for n in range(101, 200)),
    ]
    assert sorted(roots) == expected
