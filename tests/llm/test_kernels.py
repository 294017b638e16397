"""Property-based tests comparing the executor-side array kernels with pure Python references."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from reelreport.llm import suffix_sort
from reelreport.llm.arrays import counts_to_offsets
from reelreport.llm.minimizers import find_minimizer_runs
from reelreport.llm.set_segments import Banding, HashedShingleSets, shingles
from reelreport.llm.tiling import greedy_string_tiling
from reelreport.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.samples import apply_random_edits, generate_text

property_settings = settings(max_examples=150)
TEXTS = st.lists(st.text("aA \n\x0b\x00\x1cé\xa0", max_size=40), min_size=1, max_size=6)
BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 9, b"\0" * 11, b"\xff"]), max_size=30
)


@property_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        "x" * 16,
        "x" * 17,
        "x" * 16 + "y",
        "12345678abcdefgh",
        "abcdefgh12345678",
    ]
    tokenized = TokenizedTexts([text.encode() for text in texts])
    expected = [word for text in texts for word in brute_force.split(text)]
    assert tokenized.counts.tolist() == [len(brute_force.split(text)) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@property_settings
@given(TEXTS, st.integers(1, 4))
def test_passage_words_are_joined_with_single_spaces(texts, length):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    _, starts = tokenized.windows(length)
    assert tokenized.spell(starts, starts + length) == [
        " ".join(words[start : start + length]).encode()
        for words in map(brute_force.split, texts)
        for start in range(len(words) - length + 1)
    ]


@property_settings
@given(
    st.lists(BYTES.map(b"".join), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(3, 50),
)
def test_minimizer_runs_cover_each_window_once_and_colocate_duplicates(
    texts, num_candidates, max_run_length
):
    data, window = b"".join(texts), 9
    offsets = counts_to_offsets([len(text) for text in texts])
    runs = find_minimizer_runs(
        np.frombuffer(data, np.uint8), offsets, window, num_candidates, max_run_length
    )
    starts, buckets = [], defaultdict(set)
    for text_idx, run_start, num_windows, bucket, may_repeat in zip(*runs):
        substrings = {
            data[pos : pos + window]
            for pos in range(run_start, run_start + num_windows)
        }
        assert may_repeat or len(substrings) == num_windows
        starts += [
            (text_idx, pos - offsets[text_idx])
            for pos in range(run_start, run_start + num_windows)
        ]
        for substring in substrings:
            buckets[substring].add(bucket)
    assert starts == [
        (n, pos) for n, text in enumerate(texts) for pos in range(len(text) - 8)
    ]
    assert all(len(bucket_ids) == 1 for bucket_ids in buckets.values())


@property_settings
@given(BYTES.map(b"".join), st.integers(2, 40), st.sampled_from([1, 5, 1000]))
def test_suffix_array_is_sorted_and_repeats_are_marked(
    monkeypatch, data, depth, batch_size
):
    monkeypatch.setattr(suffix_sort, "SUFFIXES_AT_ONCE", batch_size)
    data = data.ljust(depth, b"c")
    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in range(len(data))]
    suffix_array = suffix_sort.build_suffix_array(data, depth).tolist()
    assert sorted(suffix_array) == list(range(len(data)))
    assert [prefixes[pos] for pos in suffix_array] == sorted(prefixes)

    full_prefixes = prefixes[: len(data) - depth + 1]
    is_repeated = suffix_sort.mark_repeated_starts(
        data, np.arange(len(data)) < len(full_prefixes), depth
    )
    expected = [
        pos
        for pos, prefix in enumerate(full_prefixes)
        if full_prefixes.count(prefix) > 1
    ]
    assert np.flatnonzero(is_repeated).tolist() == expected


TOKENS = st.lists(
    st.sampled_from([[0], [1], [None], [0, 1] * 5, list(range(20))]), max_size=8
)


@property_settings
@given(TOKENS, TOKENS, st.integers(1, 5))
def test_greedy_string_tiling_matches_brute_force(item, doc, min_match):
    item, doc = sum(item, []), sum(doc, [])
    assert greedy_string_tiling(item, doc, min_match) == brute_force.greedy_tiles(
        item, doc, min_match
    )


@property_settings
@given(TEXTS)
def test_hashed_and_raw_shingle_set_sizes_match_brute_force(texts):
    expected = [len(brute_force.shingle_set(text)) for text in texts]
    encoded = [text.encode() for text in texts]
    assert HashedShingleSets(encoded, 5).sizes.tolist() == expected
    assert [len(shingles(text, 5)) for text in encoded] == expected


@property_settings
@given(
    st.integers(6, 300),
    st.integers(0, 5),
    st.sampled_from([30, 80, 100]),
    st.integers(),
)
def test_similar_sets_share_a_band_that_bounds_their_symmetric_difference(
    num_words, num_edits, threshold_pct, seed
):
    texts = [
        generate_text(num_words, seed),
        apply_random_edits(generate_text(num_words, seed), num_edits, seed),
    ]
    left, right = (brute_force.shingle_set(text, 2) for text in texts)
    banding = Banding(
        HashedShingleSets([text.encode() for text in texts], 2), threshold_pct
    )
    assert (banding.differences < banding.segments).all()
    if 100 * len(left & right) >= threshold_pct * len(left | right):
        max_differences = banding.differences[
            banding.band == min(len(left), len(right)).bit_length()
        ]
        assert len(max_differences) == 2 and max_differences.min() >= len(left ^ right)
