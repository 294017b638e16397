"""Group near duplicates with an exact, pigeonhole-based Jaccard similarity join on word shingles.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (VLDB 2015). Sets are partitioned into segments (``set_segments``), and each segment is
indexed both whole and with each single shingle deleted. An exact lookup finds the sets that match
a segment, so all other sets have at least one difference there. Also looking up its one-deletion
neighbours raises that lower bound to two. Once a set's bounds sum to more than the differences the
threshold allows, all its matches have been found. Each set reaches that total using the lookups
with the shortest posting lists.

Boilerplate therefore adds no cost unless a document consists of it. Candidates are verified against
their actual words, without enumerating all pairs in a group (``link_verification``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.llm.batches import ColumnBatch, Slice, map_text_slices
from reelreport.llm.components import connected_components
from reelreport.llm.corpus import Corpus, settle
from reelreport.llm.link_verification import JaccardThreshold, verify_links
from reelreport.llm.set_segments import Banding, HashedShingleSets


def group_near_duplicates(
    docs: DataFrame, threshold: JaccardThreshold = JaccardThreshold()
) -> DataFrame:
    """Group documents into connected components of pairs that meet the Jaccard ``threshold``.

    Adds ``n_shingles``, ``component_id`` (the group's minimum ``doc_id``) and ``representative``,
    which is true for exactly one row per group, a row with that id. Null and empty texts never
    match, and long texts are not truncated. Duplicate rows match like any other identical texts.
    Null ids sort last. Existing columns with the output names are overwritten. Empty input gives
    empty output.
    """
    if threshold.width < 1 or not 0 < threshold.percent <= 100:
        raise ValueError(
            f"{threshold} needs a positive width and a percentage above zero"
        )
    corpus = Corpus(docs)
    texts = corpus.texts()
    profiles = settle(_profile_shingle_sets(texts, threshold), "census")
    distinct_sets = (
        profiles.filter("suspect").groupBy("digest").agg(F.min("doc").alias("doc"))
    )
    distinct_sets = settle(distinct_sets, "distinct-sets")
    candidates = settle(texts.join(distinct_sets, "doc", "semi"), "suspects")

    entries = settle(
        allocate_lookups(_build_signature_index(candidates, threshold)), "entries"
    )
    roots = connected_components(verify_links(candidates, entries, threshold)).toDF(
        "doc", "root"
    )
    digest_roots = distinct_sets.join(roots, "doc", "left").selectExpr(
        "digest", "nvl(root, doc) AS root"
    )
    doc_roots = profiles.join(digest_roots, "digest", "left").withColumn(
        "root", F.nvl("root", "doc")
    )
    annotations = corpus.with_id_of(doc_roots, "root", "component_id").selectExpr(
        "doc", "n_shingles", "component_id", "doc = root AS representative"
    )
    return corpus.annotate(settle(annotations, "groups")).withColumns(
        {
            "n_shingles": F.expr("nvl(n_shingles, 0)"),
            "component_id": F.expr("nvl(component_id, doc_id)"),
            "representative": F.expr("nvl(representative, true)"),
        }
    )


def allocate_lookups(index: DataFrame) -> DataFrame:
    """Select each set's cheapest index lookups and drop sets whose lookups return no candidates.

    Each segment offers an exact lookup (``proof`` 1) and a one-deletion lookup (``proof`` 2), which
    requires the first. A lookup's cost is the length of the posting lists it reads, and a set may
    skip its ``spare`` most expensive lookups. Returns rows ``(doc, home, whole, sought,
    popularity)``: ``home`` is a posting list containing the set, ``whole`` marks entries for a whole
    segment, ``sought`` is a posting list to read (or null), and ``popularity`` is the average
    number of other sets sharing each of its segments.
    """
    list_sizes = index.groupBy("signature").agg(
        F.count_if("whole").alias("wholes"),
        F.count_if(~F.col("whole")).alias("deletions"),
    )
    shared_lists = settle(
        list_sizes.filter("wholes > 0 AND wholes + deletions > 1"), "lists"
    )
    # Whole-segment posting lists are keyed by signature, deletion lists by its bitwise complement.
    lookups_sql = """
        stack(3,
            whole, 1, signature, wholes - 1,
            whole, 2, ~signature, deletions,
            NOT whole, 2, signature, wholes
        ) AS (applies, proof, list, cost)
    """
    doc_window = Window.partitionBy("doc")
    band_window = Window.partitionBy("doc", "band")
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("doc", "band", "segment").orderBy("proof")
    )
    cost_rank = F.dense_rank().over(
        band_window.orderBy(F.desc("price"), F.desc("proof"), "segment")
    )
    is_selected = (cost_rank > F.col("spare")) & (F.col("cost") > 0)
    return (
        index.join(shared_lists, "signature")
        .repartition("doc")
        .selectExpr("*", "IF(whole, signature, ~signature) AS home", lookups_sql)
        .filter("applies")
        .withColumn("price", cumulative_cost)
        .withColumn("sought", F.when(is_selected, F.col("list")))
        .withColumn("shared", F.sum(F.expr("IF(proof = 1, cost, 0)")).over(band_window))
        .select(
            "doc",
            "home",
            "whole",
            "proof",
            "sought",
            F.max(F.col("shared") / F.col("segments"))
            .over(doc_window)
            .alias("popularity"),
            F.count("sought").over(doc_window).alias("reads"),
        )
        .filter("reads > 0 AND (proof = 1 OR NOT whole OR sought IS NOT NULL)")
        .drop("reads", "proof")
    )


def _profile_shingle_sets(texts: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each non-empty set's size and digest, and whether it may have a match (``suspect``).

    Most sets have enough unique segments that their cheapest lookups return nothing. Those sets
    cannot have a match, so their deletion neighbourhoods do not need to be indexed.
    """

    def compute_set_stats(batch: Slice) -> ColumnBatch:
        sets = HashedShingleSets(batch.texts, threshold.width)
        entries = Banding(sets, threshold.percent)
        return {
            "doc": batch.docs[entries.text],
            "band": entries.band,
            "differences": entries.differences,
            "n_shingles": sets.sizes[entries.text],
            "digest": sets.digests(entries.text),
        }

    def extract_segments(batch: Slice) -> ColumnBatch:
        entries = Banding(
            HashedShingleSets(batch.texts, threshold.width), threshold.percent
        )
        segments = entries.split()
        non_empty = segments.size > 0
        entry_idx = segments.entry[non_empty]
        return {
            "doc": batch.docs[entries.text][entry_idx],
            "band": entries.band[entry_idx],
            "signature": segments.signature[non_empty],
        }

    unique_segment_counts = (
        map_text_slices(texts, extract_segments, "doc long, band int, signature long")
        .groupBy("band", "signature")
        .agg(F.count("*").alias("sets"), F.min("doc").alias("doc"))
        .filter("sets = 1")
        .groupBy("doc", "band")
        .agg(F.count("*").alias("unshared"))
    )
    schema = "doc long, band int, differences long, n_shingles long, digest binary"
    return (
        map_text_slices(texts, compute_set_stats, schema)
        .join(unique_segment_counts, ["doc", "band"], "left")
        .groupBy("doc", "n_shingles", "digest")
        .agg(F.expr("bool_or(nvl(unshared, 0) <= differences) AS suspect"))
    )


def _build_signature_index(texts: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Index the signatures of every ``whole`` segment and each of its one-deletion variants."""

    def extract_signatures(batch: Slice) -> ColumnBatch:
        entries = Banding(
            HashedShingleSets(batch.texts, threshold.width), threshold.percent
        )
        segments = entries.split()
        deletion_segment_idx, deletion_signatures = segments.deletions()
        segment_idx = np.concatenate(
            [np.arange(len(segments.entry)), deletion_segment_idx]
        )
        entry_idx = segments.entry[segment_idx]
        return {
            "doc": batch.docs[entries.text][entry_idx],
            "band": entries.band[entry_idx],
            "segments": entries.segments[entry_idx],
            "spare": (2 * entries.segments - entries.differences - 1)[entry_idx],
            "segment": segments.number[segment_idx],
            "whole": np.arange(len(segment_idx)) < len(segments.entry),
            "signature": np.concatenate([segments.signature, deletion_signatures]),
        }

    segment_schema = "doc long, band int, segments int, spare int, segment int"
    return map_text_slices(
        texts, extract_signatures, f"{segment_schema}, whole boolean, signature long"
    )
