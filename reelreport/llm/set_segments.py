"""Split shingle sets into segments by range-partitioning the hash space.

If two sets have a Jaccard similarity of at least t, their symmetric difference is at most
(1 - t) / (1 + t) of their combined size. Set sizes are grouped into power-of-two bands, and each
pair is compared in the band of its smaller set. All sets in a band use the same segments, and the
segment count slightly exceeds the largest symmetric difference that such a pair can have.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from xxhash import xxh3_128_digest

from reelreport.llm.arrays import (
    expand_group_indices,
    splitmix64,
    counts_to_offsets,
    rolling_hashes,
    is_run_start,
)
from reelreport.llm.words import TokenizedTexts


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the lowercase ``width``-word shingles. A shorter, nonempty text forms one shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


class HashedShingleSets:
    """The ``shingles`` of a batch of texts as sorted 64-bit hashes; text i has ``sizes[i]``."""

    def __init__(self, texts: Sequence[bytes], width: int):
        words = TokenizedTexts([text.lower() for text in texts])
        word_hashes = words.hashes()
        window_hashes = rolling_hashes(word_hashes, width)
        sorted_hashes = [
            (
                np.sort(window_hashes[start : end - width + 1])
                if end - start >= width
                else rolling_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in pairwise(words.offsets.tolist())
        ]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(hashes) for hashes in sorted_hashes]
        )
        hashes = np.concatenate(sorted_hashes)
        distinct_mask = is_run_start(text_indices, hashes)
        self.hashes = hashes[distinct_mask]
        self.sizes = np.bincount(text_indices[distinct_mask], minlength=len(texts))
        self.offsets = counts_to_offsets(self.sizes)

    def digests(self, text_indices: np.ndarray) -> list[bytes]:
        """Return a 128-bit digest of each selected text's set. Equal sets have equal digests."""
        ranges = zip(
            self.offsets[text_indices].tolist(), self.offsets[text_indices + 1].tolist()
        )
        return [xxh3_128_digest(self.hashes[start:end]) for start, end in ranges]


class Banding:
    """One entry per set and size band in which it could match another set. Empty sets have none.

    Each entry has a ``text`` index, a ``band``, the band's number of ``segments``, and
    ``differences``, the maximum symmetric difference between the set and a match in that band.
    """

    def __init__(self, sets: HashedShingleSets, percent: int):
        def max_differences(size: np.ndarray, band_max_size: np.ndarray) -> np.ndarray:
            max_match_size = np.where(
                size <= band_max_size, size * 100 // percent, band_max_size
            )
            return (100 - percent) * (size + max_match_size) // (100 + percent)

        min_match_size = -(-sets.sizes * percent // 100)
        min_band = np.frexp(min_match_size)[1]
        max_band = np.frexp(sets.sizes)[1]
        self._sets = sets
        self.text, band_offset = expand_group_indices(
            np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        )
        self.band = min_band[self.text] + band_offset
        band_max_size = (1 << self.band) - 1
        self.differences = max_differences(sets.sizes[self.text], band_max_size)
        self.segments = max_differences(band_max_size, band_max_size) * 9 // 8 + 8

    def split(self) -> Segments:
        """Partition each entry's shingles into segments by hash range."""
        entry_idx, shingle_idx = expand_group_indices(self._sets.sizes[self.text])
        hashes = self._sets.hashes[
            self._sets.offsets[self.text][entry_idx] + shingle_idx
        ]
        segment_number = (hashes >> 32).view(np.int64) * self.segments[entry_idx] >> 32
        return Segments(
            self, hashes, counts_to_offsets(self.segments)[entry_idx] + segment_number
        )


class Segments:
    """The segments of all entries, each with an ``entry``, ``number``, ``size`` and ``signature``.

    A signature is a sum of shingle hashes, so a shingle can be deleted by subtracting its hash.
    """

    def __init__(
        self, banding: Banding, hashes: np.ndarray, segment_indices: np.ndarray
    ):
        self._hashes = hashes.view(np.int64)
        self._homes = segment_indices
        self.entry, self.number = expand_group_indices(banding.segments)
        self.size = np.bincount(segment_indices, minlength=len(self.entry))
        segment_keys = banding.band[self.entry] << 40 | self.number
        self.signature = splitmix64(segment_keys.view(np.uint64)).view(np.int64)
        np.add.at(self.signature, segment_indices, self._hashes)

    def deletions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and that segment's signature without the shingle."""
        return self._homes, self.signature[self._homes] - self._hashes
