"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

INITIAL_SEARCH_LENGTH = 16

_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1

# Tokens are integer ids. None never matches, and also marks tokens already covered by a tile.
Tokens = Sequence[int | None]


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Greedily select the longest non-overlapping matches of at least ``min_match`` tokens.

    Ties are broken by earliest position in the item, then in the document. Long matches are
    searched for first so that the shorter, less selective searches can skip their tokens.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = max(INITIAL_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-match.length, match)
            for match in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            _, match = heapq.heappop(queue)
            for segment in list(_find_unmarked_segments(item, doc, match)):
                if segment == match:
                    tiles.append(match)
                    item[match.item_start : match.item_start + match.length] = [
                        None
                    ] * match.length
                    doc[match.doc_start : match.doc_start + match.length] = [
                        None
                    ] * match.length
                elif segment.length >= search_length:
                    heapq.heappush(queue, (-segment.length, segment))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item: Tokens, doc: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least ``search_length`` unmarked tokens that cannot be extended."""

    def tokens_match(item_pos: int, doc_pos: int) -> bool:
        in_bounds = 0 <= item_pos < len(item) and 0 <= doc_pos < len(doc)
        return (
            in_bounds and item[item_pos] is not None and item[item_pos] == doc[doc_pos]
        )

    starts_by_hash = defaultdict(list)
    for item_start, window_hash in _karp_rabin_hashes(item, search_length):
        starts_by_hash[window_hash].append(item_start)
    for doc_start, window_hash in (
        _karp_rabin_hashes(doc, search_length) if starts_by_hash else ()
    ):
        for item_start in starts_by_hash.get(window_hash, ()):
            if not tokens_match(item_start - 1, doc_start - 1):
                length = 0
                while tokens_match(item_start + length, doc_start + length):
                    length += 1
                if length >= search_length:
                    yield Tile(item_start, doc_start, length)


def _karp_rabin_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start and Karp-Rabin hash of each window of ``length`` unmarked tokens."""
    outgoing_weight = pow(_HASH_BASE, length, _HASH_MODULUS)
    window_hash = run_length = 0
    for position, token in enumerate(tokens):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - length] * outgoing_weight if run_length > length else 0
        )
        window_hash = (window_hash * _HASH_BASE + token - outgoing_term) % _HASH_MODULUS
        if run_length >= length:
            yield position - length + 1, window_hash


def _find_unmarked_segments(item: Tokens, doc: Tokens, match: Tile) -> Iterator[Tile]:
    """Yield the segments of a match that are unmarked in both the item and the document."""

    def is_unmarked(offset: int) -> bool:
        return None not in (
            item[match.item_start + offset],
            doc[match.doc_start + offset],
        )

    for unmarked, offsets in groupby(range(match.length), is_unmarked):
        if unmarked:
            first, *rest = offsets
            yield Tile(match.item_start + first, match.doc_start + first, 1 + len(rest))
