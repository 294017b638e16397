"""Split texts into runs of windows bucketed by minimizer, so identical windows share a bucket.

A window's minimizer is the smallest hash among the shorter k-mers it contains (Roberts et al.,
2004). It depends only on the window's content, and adjacent windows usually share it. One row can
therefore represent a whole run of windows, and a run that is alone in its bucket has no duplicate
windows unless they repeat within the run itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from reelreport.llm.arrays import rolling_hashes, rolling_min, is_run_start


class MinimizerRuns(NamedTuple):
    """Per-run arrays of text index, first window position, window count and minimizer.

    ``echoes`` flags runs in which the minimizer occurs more than once. Only those runs can contain
    the same window twice.
    """

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    echoes: np.ndarray


def find_minimizer_runs(
    units: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    kmers_per_window: int,
    chunk_size: int,
) -> MinimizerRuns:
    """Find the minimizer runs of the texts concatenated in ``units`` and delimited by ``offsets``.

    Processes ``chunk_size`` windows at a time, which bounds both memory use and run length.
    """
    window_ends = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    boundaries = np.concatenate([offsets, window_ends])
    empty = np.zeros(0, np.int64)
    chunks = [MinimizerRuns(empty, empty, empty, empty, empty.astype(bool))]
    for start in range(0, len(units) - window_size + 1, chunk_size):
        hashes = rolling_hashes(
            units[start : start + chunk_size + window_size - 1],
            window_size - kmers_per_window + 1,
        )
        minimizers = rolling_min(hashes, kmers_per_window)
        is_start = is_run_start(minimizers)
        is_start[
            boundaries[(boundaries >= start) & (boundaries < start + len(minimizers))]
            - start
        ] = True
        prev_kmer_is_minimizer = np.concatenate(
            [[False], hashes[: len(minimizers) - 1] == minimizers[1:]]
        )

        run_starts = np.flatnonzero(is_start)
        runs = MinimizerRuns(
            text=np.searchsorted(offsets, start + run_starts, "right") - 1,
            first=start + run_starts,
            windows=np.diff(run_starts, append=len(minimizers)),
            bucket=minimizers[run_starts].view(np.int64),
            echoes=np.logical_or.reduceat(
                prev_kmer_is_minimizer & ~is_start, run_starts
            ),
        )
        within_text = runs.first < window_ends[runs.text]
        chunks.append(MinimizerRuns(*(column[within_text] for column in runs)))
    return MinimizerRuns(*map(np.concatenate, zip(*chunks)))
