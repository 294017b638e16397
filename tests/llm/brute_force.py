"""Brute-force reference implementations of the corpus operators in pure Python."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby, product


def split(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^ \t\n\v\f\r]+", text or ""))


def find_repeated_spans(
    texts: Sequence[Sequence], length: int
) -> list[list[tuple[int, int]]]:
    """Return each text's spans covered by windows of ``length`` that repeat in the corpus."""

    def sliding_windows(text):
        return (text[pos : pos + length] for pos in range(len(text) - length + 1))

    def find_spans(text):
        covered = [False] * len(text)
        for pos, window in enumerate(sliding_windows(text)):
            if counts[hash(window)] > 1:
                covered[pos : pos + length] = [True] * length
        runs = (
            list(run)
            for is_covered, run in groupby(range(len(text)), covered.__getitem__)
            if is_covered
        )
        return [(run[0], run[-1] + 1) for run in runs]

    counts = Counter(hash(window) for text in texts for window in sliding_windows(text))
    return [find_spans(text) for text in texts]


def remove_spans(text: Sequence, spans: Sequence[tuple[int, int]]) -> list:
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    return [token for pos, token in enumerate(text) if pos not in removed_positions]


def shingle_set(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    words = split(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        words[pos : pos + width]
        for pos in range(max(len(words) - width + 1, 1))
        if words
    }


def find_cluster_representatives(
    texts: Sequence[str | None], width: int = 5, threshold_pct: int = 80
) -> list[int]:
    """Return, for each text, the lowest index in its connected component of near-duplicates."""
    shingle_sets, roots = [shingle_set(text, width) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            low, high = sorted([roots[i], roots[j]])
            roots = [low if root == high else root for root in roots]
    return roots


def greedy_tiles(
    item: Sequence, doc: Sequence, min_match: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = [*item, None], [*doc, None], []

    def match_at(i, d):
        length = 0
        while item[i + length] is not None and item[i + length] == doc[d + length]:
            length += 1
        return -length, i, d

    while True:
        neg_length, i, d = min(
            match_at(*starts) for starts in product(range(len(item)), range(len(doc)))
        )
        if -neg_length < min_match:
            return tiles
        tiles.append((i, d, -neg_length))
        item[i : i - neg_length] = doc[d : d - neg_length] = [None] * -neg_length


def compute_text_stats(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    (repeated_spans,) = find_repeated_spans([words], 3)
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        sum(end - start for start, end in repeated_spans),
    )


def capped_targets(sizes: dict, weights: dict, max_epochs: int = 3) -> dict:
    targets, budget, uncapped = {}, Fraction(sum(sizes.values())), dict(weights)
    while uncapped:
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets
