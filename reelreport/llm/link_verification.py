"""Verify near-duplicate candidates by exact Jaccard similarity, without enumerating all pairs.

First, each document is compared with one *pivot*: the most popular set in the posting lists it
must read. Documents that match their pivot form its cluster (``family``) and are already
connected. This resolves a group of near copies in linear time, regardless of its size.

Documents are then packed into blocks of bounded size, organized in block groups (``clan``). A large
cluster gets a dedicated (``close``) block group. Small clusters and singletons go into a shared
one, keyed by the most popular set with which they have a segment in common. A document probes
every block containing one of its candidates from another cluster, and is compared with the whole
block at once. Redundant edges are skipped, but connectivity is always preserved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.llm.arrays import counts_to_offsets
from reelreport.llm.batches import apply_row_udf, iter_sorted_groups
from reelreport.llm.corpus import settle
from reelreport.llm.set_segments import shingles

# Approximate limits on the text held per comparison, for the block and for its probe documents.
BLOCK_BYTES = 1 << 18
VISITOR_BYTES = 1 << 20


class JaccardThreshold(NamedTuple):
    """Minimum Jaccard similarity, in ``percent``, between two sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def holds(
        self, intersection_size: np.ndarray | int, summed_sizes: np.ndarray | int
    ) -> np.ndarray | bool:
        return 100 * intersection_size >= self.percent * (
            summed_sizes - intersection_size
        )


def verify_links(
    texts: DataFrame, entries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return verified edges ``(doc, partner)`` that connect all true matches in ``entries``.

    A document's candidates are those whose ``home`` posting list it looks up (``sought``). Each
    ``sought`` key is one of the document's own ``home`` keys or the bitwise complement of one.
    Every true pair must be a candidate in both directions.
    """
    clustered = _cluster_by_pivot(texts, entries, threshold)
    assignments = _assign_blocks(clustered)
    block_edges = _compare_blocks(
        texts, assignments, _plan_block_comparisons(entries, assignments), threshold
    )
    return clustered.selectExpr("doc", "family AS partner").union(block_edges)


def _cluster_by_pivot(
    texts: DataFrame, entries: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return each document's cluster (``family``), ``bytes`` and shared block group key (``hub``)."""

    def is_similar(text: bytes, pivot_text: bytes) -> bool:
        if text == pivot_text:
            return True
        left = shingles(text, threshold.width)
        right = shingles(pivot_text, threshold.width)
        return threshold.holds(len(left & right), len(left) + len(right))

    segments = entries.filter("whole")
    leaders = segments.groupBy("home").agg(
        F.max(F.struct("popularity", "doc")).alias("leader")
    )
    pairs = (
        segments.join(settle(leaders, "leaders"), "home")
        .groupBy("doc")
        .agg(
            F.expr(
                "nvl(max(IF(sought = home, leader, NULL)), max(leader)).doc AS pivot"
            ),
            F.max("leader").doc.alias("hub"),
        )
        .join(texts, "doc")
        .join(texts.toDF("pivot", "pivot_text"), "pivot")
    )
    matches_pivot = apply_row_udf(is_similar, "boolean", "text", "pivot_text")
    cluster_id = (
        F.when(matches_pivot, F.col("pivot")).otherwise(F.col("doc")).alias("family")
    )
    return settle(
        pairs.select("doc", cluster_id, F.length("text").alias("bytes"), "hub"),
        "followers",
    )


def _assign_blocks(clustered: DataFrame) -> DataFrame:
    """Assign each document to a block: a block group (``clan``) and a hash bucket (``part``)."""
    cluster_sizes = clustered.groupBy("family").agg(
        F.sum("bytes").alias("family_bytes")
    )
    large_clusters = settle(
        cluster_sizes.filter(F.col("family_bytes") > BLOCK_BYTES), "large-families"
    )
    is_large = F.isnotnull("family_bytes")
    group_key = F.when(is_large, F.col("family")).otherwise(F.col("hub"))
    members = clustered.join(large_clusters, "family", "left").select(
        "doc",
        "family",
        "bytes",
        F.struct(is_large.alias("close"), group_key.alias("head")).alias("clan"),
    )
    block_counts = members.groupBy("clan").agg(
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("parts")
    )
    bucket = F.pmod(F.xxhash64("doc"), "parts")
    return settle(
        members.join(settle(block_counts, "clans"), "clan").withColumn("part", bucket),
        "blocks",
    )


def _plan_block_comparisons(entries: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return the blocks ``(clan, part)`` that each document must probe.

    For any two blocks, only the earlier probes the later, and shared block groups sort first. The
    join is on block groups before individual blocks, so members of a dedicated group skip their
    whole group in one step. Each intermediate row encodes up to 64 blocks as a bitmap, where
    ``shelf`` is the word index and ``mask`` holds the bits.
    """

    def merge_bitmaps(df: DataFrame, *keys: str) -> DataFrame:
        cluster_bounds = F.min("least").alias("least"), F.max("most").alias("most")
        return df.groupBy(*keys).agg(*cluster_bounds, F.bit_or("mask").alias("mask"))

    block_entries = entries.join(assignments, "doc")
    postings = block_entries.selectExpr(
        "home AS sought",
        "greatest(home, ~home) AS signature",
        "clan",
        "part DIV 64 AS shelf",
        "shiftleft(1L, int(part % 64)) AS mask",
        "family AS least",
        "family AS most",
    )
    cross_cluster = settle(
        merge_bitmaps(postings, "signature").filter("least < most").select("signature"),
        "mixed",
    )
    bitmaps = settle(
        merge_bitmaps(
            postings.join(cross_cluster, "signature"), "sought", "clan", "shelf"
        ),
        "shelves",
    )
    block_groups = settle(merge_bitmaps(bitmaps, "sought", "clan"), "list-clans")
    target_parts_sql = """
        filter(sequence(64 * shelf, 64 * shelf + 63), part ->
            getbit(mask, int(part % 64)) = 1 AND (clan > own_clan OR part >= own_part))
    """
    probes = (
        block_entries.withColumnsRenamed({"clan": "own_clan", "part": "own_part"})
        .join(block_groups, "sought")
        .filter("(least != family OR most != family) AND clan >= own_clan")
        .drop("least", "most", "mask")
        .join(bitmaps, ["sought", "clan"])
        .groupBy("doc", "bytes", "own_clan", "own_part", "clan", "shelf")
        .agg(F.bit_or("mask").alias("mask"))
        .selectExpr("doc", "bytes", "clan", f"explode({target_parts_sql}) AS part")
    )
    return settle(probes, "visits")


def _compare_blocks(
    texts: DataFrame,
    assignments: DataFrame,
    probes: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Compare blocks with their probe documents, replicating hot blocks across salts (``lane``)."""

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_sorted_groups(batches):
            members = [(doc, text) for _, is_probe, doc, text in rows if not is_probe]
            probe_docs = [(doc, text) for _, is_probe, doc, text in rows if is_probe]
            salted_key = rows[0][0]
            if edges := list(
                _find_spanning_links(
                    members, probe_docs, salted_key["clan"]["close"], threshold
                )
            ):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*edges)], ["doc", "partner"]
                )

    block_keys = ["clan", "part"]
    salt_counts = probes.groupBy(block_keys).agg(
        F.ceil(F.sum("bytes") / VISITOR_BYTES).alias("lanes")
    )
    salt_counts = settle(salt_counts, "lanes")
    replicated_members = assignments.join(salt_counts, block_keys).selectExpr(
        "doc",
        *block_keys,
        "explode(sequence(0L, lanes - 1)) AS lane",
        "false AS visiting",
    )
    salted_probes = probes.join(salt_counts, block_keys).selectExpr(
        "doc", *block_keys, "pmod(hash(doc), lanes) AS lane", "true AS visiting"
    )
    return (
        replicated_members.union(salted_probes)
        .join(texts, "doc")
        .select(F.struct(*block_keys, "lane").alias("cell"), "visiting", "doc", "text")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(compare_partition, "doc long, partner long")
    )


def _find_spanning_links(
    members: Sequence[tuple[int, bytes]],
    probe_docs: Sequence[tuple[int, bytes]],
    already_connected: bool,
    threshold: JaccardThreshold,
) -> Iterator[tuple[int, int]]:
    """Link each probe document to one similar member per component, merging components as it goes."""
    shingle_ids: dict[tuple[bytes, ...], int] = {}
    member_sets = [
        [
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text, threshold.width)
        ]
        for _, text in members
    ]
    sizes = np.array([len(ids) for ids in member_sets])
    flat_ids = np.concatenate(member_sets)
    starts = counts_to_offsets(sizes)[:-1]
    components = (
        np.zeros(len(members), int) if already_connected else np.arange(len(members))
    )
    for doc, text in probe_docs:
        probe_shingles = shingles(text, threshold.width)
        in_probe = np.zeros(len(shingle_ids), bool)
        in_probe[
            [
                shingle_ids[shingle]
                for shingle in probe_shingles
                if shingle in shingle_ids
            ]
        ] = True
        intersection_sizes = np.add.reduceat(in_probe[flat_ids], starts, dtype=np.int64)
        matches = np.flatnonzero(
            threshold.holds(intersection_sizes, sizes + len(probe_shingles))
        )
        matched_components, first_idx = np.unique(
            components[matches], return_index=True
        )
        yield from ((doc, members[member_idx][0]) for member_idx in matches[first_idx])
        components[np.isin(components, matched_components)] = matched_components[:1]
