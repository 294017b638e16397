"""Vectorized NumPy helpers for hashing and indexing batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_HASH_MULTIPLIERS = splitmix64(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``window_size`` values."""
    hashes = values.astype(np.uint64, copy=False)
    for multiplier, step in zip(_HASH_MULTIPLIERS, _doubling_steps(window_size)):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    return splitmix64(hashes)


def rolling_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the last group's end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def _doubling_steps(window_size: int) -> list[int]:
    """Return the shifts that grow a window from 1 to ``window_size``, each at most doubling it."""
    sizes = (1 << power for power in range((window_size - 1).bit_length()))
    return [min(size, window_size - size) for size in sizes]
