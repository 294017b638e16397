"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from reelreport.llm.arrays import expand_group_indices, splitmix64, counts_to_offsets

# Matches one word, using the same whitespace delimiters as ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, indexed consecutively across the batch.

    Text ``i`` has ``counts[i]`` words, starting at word index ``offsets[i]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        self._data = b" ".join([*texts, b" " * 8])
        byte_values = np.frombuffer(self._data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, counts_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed as the sum of its 8-byte block hashes."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        group_indices, block_indices = expand_group_indices(
            (lengths[long_words] - 1) // 8
        )
        word_indices = long_words[group_indices]
        byte_offsets = 8 * (block_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            self._block_hashes(
                self.starts[word_indices] + byte_offsets,
                lengths[word_indices] - byte_offsets,
            ),
        )
        return hashes

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``length``-word window in a text."""
        text_indices, positions = expand_group_indices(
            np.maximum(self.counts - length + 1, 0)
        )
        return text_indices, self.offsets[text_indices] + positions

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each index range ``[start, end)``, joined by single spaces."""
        normalized = self._data.translate(_WHITESPACE_TO_SPACES)
        ranges = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        passages = (normalized[start:end] for start, end in ranges)
        return [
            b" ".join(passage.split()) if b"  " in passage else passage
            for passage in passages
        ]

    def _block_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        masked_blocks = (
            blocks[starts] & _PREFIX_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64(
            masked_blocks ^ remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO
        )
