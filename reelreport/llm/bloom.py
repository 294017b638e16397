"""A blocked Bloom filter of 64-bit hashes (Putze, Sanders and Singler, 2007).

All bits of a key are in one block, here one machine word, so a lookup is a single memory access.
The blocks are built with a Spark aggregation. The filter's size is capped, which makes it safe to
broadcast. Beyond the cap the false positive rate rises, but there are never false negatives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 3
MIN_BLOCKS = 1 << 16
MAX_BLOCKS = 1 << 22

# The hash's low half selects five bit positions, six bits each. Its high half selects the block.
_BIT_SHIFTS = (0, 6, 12, 18, 24)


class BlockedBloomFilter:
    """A Bloom filter over a one-column DataFrame of hashes, at most ``8 * max_blocks`` bytes."""

    def __init__(self, hashes_df: DataFrame, max_blocks: int = MAX_BLOCKS):
        num_blocks = min(
            max(hashes_df.count() // KEYS_PER_BLOCK, MIN_BLOCKS), max_blocks
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int((key >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        nonempty_blocks = (
            hashes_df.toDF("key")
            .groupBy(F.expr(f"((key >>> 32) * {num_blocks}) >> 32 AS block"))
            .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
            .toArrow()
        )
        blocks = np.zeros(num_blocks, np.int64)
        blocks[nonempty_blocks["block"].to_numpy()] = nonempty_blocks["bits"].to_numpy()
        self._blocks = hashes_df.sparkSession.sparkContext.broadcast(
            blocks.view(np.uint64)
        )

    def might_contain(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        blocks = self._blocks.value
        hashes = hashes.view(np.uint64)
        selected_blocks = blocks[((hashes >> 32) * len(blocks) >> 32).view(np.int64)]
        matches = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            matches &= selected_blocks >> (hashes >> shift & 63)
        return matches.astype(bool)

    def passes(self, hashes: Column) -> Column:
        """Apply ``might_contain`` to a column, which must not contain nulls."""

        def bloom_test(values: pa.Array) -> pa.Array:
            return pa.array(self.might_contain(values.to_numpy()))

        return F.arrow_udf(bloom_test, "boolean")(hashes)
