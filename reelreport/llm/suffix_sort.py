"""Suffix sorting by bucket-pointer refinement (Schuermann and Stoye, 2007), on NumPy arrays."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from reelreport.llm.arrays import is_run_start

QGRAM_BYTES = 8

# Adjacent buckets are refined together in batches of about this many suffixes.
SUFFIXES_AT_ONCE = 1 << 14


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix offsets of ``data``, sorted by at least the first ``depth`` bytes.

    Suffixes are first bucketed by their leading q-gram, and each points to its bucket's first
    slot. A bucket with a common prefix of ``n`` bytes is refined by sorting on the pointers of the
    suffixes ``n`` bytes later. This repeats until each sub-bucket is a singleton or sorted to
    ``depth``. Pointers are updated in place, so a lookup into a finished bucket resolves the order
    in a single step.
    """
    size = len(data)
    qgrams = np.ndarray(size, ">u8", data + bytes(QGRAM_BYTES), strides=(1,)).astype(
        np.uint64
    )
    suffix_array = np.argsort(qgrams)
    # The extra entry is the empty suffix, which sorts first.
    pointers = np.full(size + 1, -1)
    prefix_lengths = np.full(size + 1, QGRAM_BYTES, np.int32)
    prefix_lengths[size] = depth

    def split_buckets(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Update the bucket pointers for these slots and return a mask of those still tied."""
        is_bucket_start = is_run_start(sorted_keys)
        pointers[suffix_array[slots]] = np.maximum.accumulate(slots * is_bucket_start)
        return ~(is_bucket_start & np.roll(is_bucket_start, -1))

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        """Run one refinement pass over these slots and return the slots that need another."""
        suffixes = suffix_array[slots]
        current_lengths = prefix_lengths[suffixes]
        next_suffixes = np.minimum(suffixes + current_lengths, size)
        keys = (pointers[suffixes] << 32) + pointers[next_suffixes]
        key_order = np.argsort(keys)
        new_lengths = np.minimum(
            current_lengths + prefix_lengths[next_suffixes], depth
        )[key_order]
        suffix_array[slots] = suffixes[key_order]
        prefix_lengths[suffixes[key_order]] = new_lengths
        return slots[split_buckets(slots, keys[key_order]) & (new_lengths < depth)]

    tied_slots = np.flatnonzero(split_buckets(np.arange(size), qgrams[suffix_array]))
    batch_starts = np.searchsorted(
        tied_slots, pointers[suffix_array[tied_slots[::SUFFIXES_AT_ONCE]]]
    )
    for start, end in pairwise([*batch_starts.tolist(), len(tied_slots)]):
        slots = tied_slots[start:end]
        while len(slots):
            slots = refine_buckets(slots)
    return suffix_array


def find_first_occurrences(
    data: bytes, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Map each position in ``is_start`` to the first such position with the same ``length`` bytes.

    Other positions map to -1. Equal substrings are adjacent in the suffix array, so only adjacent
    entries are compared.
    """
    suffix_array = build_suffix_array(data, length)
    starts = suffix_array[is_start[suffix_array]]
    substrings = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))
    is_group_start = np.ones(len(starts), bool)
    for batch_start in range(0, len(starts), SUFFIXES_AT_ONCE):
        batch_end = batch_start + SUFFIXES_AT_ONCE + 1
        is_group_start[batch_start + 1 : batch_end] = is_run_start(
            substrings[starts[batch_start:batch_end]]
        )[1:]
    first_occurrences = np.full(len(data), -1)
    first_occurrences[starts] = np.minimum.reduceat(
        starts, np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return first_occurrences


def mark_repeated(first_occurrences: np.ndarray) -> np.ndarray:
    """Return a mask of positions that share their ``find_first_occurrences`` entry with another."""
    return (first_occurrences >= 0) & (
        np.bincount(first_occurrences + 1)[first_occurrences + 1] > 1
    )


def mark_repeated_starts(data: bytes, is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of ``is_start`` positions whose ``length`` bytes recur at another of them."""
    return mark_repeated(find_first_occurrences(data, is_start, length))
