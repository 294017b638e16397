"""Remove repeated word passages by compacting the corpus's De Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and each document
is a walk. A passage is repeated wherever an edge is traversed more than once. Repeated edges that
all their walks traverse in the same order form a nonbranching path, a *unitig*. Joining the graph's
junctions back to the walks splits them into whole unitigs in one pass, regardless of path length
(following Minkin et al., "TwoPaCo", 2017). Edges are identified by hash, so each unitig is then
verified against the actual words at its positions in the documents.

The only per-edge and per-unitig aggregates are counts, minima and maxima, which are partially
aggregated before the shuffle. This avoids skew: a passage shared by a third of all documents costs
no more than the same number of rare passages.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.llm.arrays import expand_group_indices, rolling_hashes
from reelreport.llm.batches import (
    ColumnBatch,
    Slice,
    map_text_slices,
    apply_row_udf,
    to_utf8_bytes,
)
from reelreport.llm.corpus import Corpus, annotate_spans, settle, attach_positions
from reelreport.llm.minimizers import find_minimizer_runs
from reelreport.llm.words import TokenizedTexts

WINDOW_WORDS = 35
MAX_RUN_LENGTH = 1 << 18


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    All occurrences are removed, including repeats within one document. Adds ``spans`` (the removed
    word index ranges, zero-based and end-exclusive), ``n_removed`` (in words) and ``kept_text``,
    which preserves the spacing of the remaining words. Null, empty and short texts are unchanged,
    and long texts are never truncated. Duplicate rows count as repeats regardless of id. Existing
    columns with the output names are overwritten, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus(docs)
    texts = corpus.texts()
    steps = settle(
        _build_walk_steps(texts, _find_candidate_runs(texts, window), window), "steps"
    )
    annotated = annotate_spans(
        corpus, verify_unitigs(texts, compact_walks(steps, window), window)
    )
    text_to_clean = F.when(F.col("n_removed") > 0, to_utf8_bytes("text"))
    cleaned_text = apply_row_udf(
        _remove_word_spans, "binary", text_to_clean, "spans"
    ).cast("string")
    return annotated.withColumn("kept_text", F.coalesce(cleaned_text, "text"))


def compact_walks(steps: DataFrame, window: int) -> DataFrame:
    """Return one row per occurrence of a repeated unitig: ``doc``, word range and first edge."""
    edges = steps.groupBy("edge").agg(
        F.count("*").alias("walks"),
        F.expr("min(word_before) != max(word_before) AS merges"),
        F.expr("min(word_after) != max(word_after) AS forks"),
    )
    repeated_edges = settle(edges.filter("walks > 1").drop("walks"), "repeated-edges")

    doc_window = Window.partitionBy("doc").orderBy("start")
    next_start = F.when(~F.col("forks"), F.col("start") + F.col("windows"))
    extends_unitig = F.lag(next_start).over(doc_window).eqNullSafe(
        F.col("start")
    ) & ~F.col("merges")
    return (
        steps.join(repeated_edges, "edge")
        .withColumn("opening", F.when(~extends_unitig, F.col("start")))
        .withColumn("opened", F.max("opening").over(doc_window))
        .groupBy("doc", "opened")
        .agg(
            F.min_by("edge", "start").alias("unitig"),
            F.max(F.col("start") + F.col("windows") + (window - 1)).alias("end"),
        )
        .withColumnRenamed("opened", "start")
    )


def verify_unitigs(texts: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Return the confirmed repeated word ranges among ``passages`` ``(doc, start, end, unitig)``.

    A unitig is confirmed if it has multiple passages and they all contain the same words. Otherwise
    a hash collision occurred and its windows are compared individually, so collisions cause neither
    false positives nor false negatives.
    """
    hashed_passages = _add_passage_digests(texts, passages)
    digests_by_unitig = (
        hashed_passages.groupBy("unitig", "digest").count().groupBy("unitig")
    )
    collisions = digests_by_unitig.agg(
        F.expr("count(*) > 1 OR sum(count) = 1 AS doubted")
    ).filter("doubted")
    collisions = settle(collisions, "doubted-unitigs")
    if collisions.isEmpty():
        return hashed_passages.select("doc", "start", "end")

    unconfirmed = hashed_passages.join(collisions, "unitig", "semi")
    starts = unconfirmed.withColumn(
        "start", F.expr(f"explode(sequence(start, end - {window}))")
    )
    windows = _add_passage_digests(
        texts, starts.selectExpr("doc", "unitig", "start", f"start + {window} AS end")
    )
    repeated_digests = settle(
        windows.groupBy("digest").count().filter("count > 1"), "repeated-windows"
    )
    confirmed = hashed_passages.join(collisions, "unitig", "anti")
    return confirmed.unionByName(windows.join(repeated_digests, "digest", "semi")).drop(
        "unitig", "digest"
    )


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return the runs of edges that may contain a repeated edge, filtering out most of the corpus.

    A run is flagged as ``tangled`` unless all runs in its bucket are the same simple path.
    """

    def split_into_runs(text_slice: Slice) -> ColumnBatch:
        words = TokenizedTexts(text_slice.texts)
        hashes = words.hashes()
        runs = find_minimizer_runs(
            hashes, words.offsets, window, window - window // 3, MAX_RUN_LENGTH
        )
        return {
            **runs._asdict(),
            "doc": text_slice.docs[runs.text],
            "start": runs.first - words.offsets[runs.text],
            "path": _path_hashes(hashes, runs.first, runs.windows, window),
        }

    schema = "doc long, start int, windows int, bucket long, echoes boolean, path long"
    runs = settle(map_text_slices(texts, split_into_runs, schema), "runs")
    buckets = runs.groupBy("bucket").agg(
        F.count("*").alias("runs"),
        F.expr("min(path) != max(path) OR bool_or(echoes) AS tangled"),
    )
    candidate_buckets = settle(
        buckets.filter("runs > 1 OR tangled").drop("runs"), "shared-buckets"
    )
    return runs.join(candidate_buckets, "bucket").select(
        "doc", "start", "windows", "tangled"
    )


def _build_walk_steps(texts: DataFrame, runs: DataFrame, window: int) -> DataFrame:
    """Expand ``runs`` into walk steps with the hashes of the adjacent words (0 at text boundaries).

    A ``tangled`` run yields one step per edge. Other runs cannot branch internally and yield a
    single step.
    """

    def expand_runs(text_slice: Slice) -> ColumnBatch:
        words, (rows, runs) = TokenizedTexts(text_slice.texts), text_slice.places()
        run_idx, step_idx = expand_group_indices(
            np.where(runs["tangled"], runs["windows"], 1)
        )
        text_idx = rows[run_idx]
        start = runs["start"][run_idx] + step_idx
        windows = np.where(runs["tangled"], 1, runs["windows"])[run_idx]
        hashes = words.hashes()
        first = words.offsets[text_idx] + start
        end = first + windows + window - 1
        signed_hashes = hashes.view(np.int64)
        return {
            "doc": text_slice.docs[text_idx],
            "start": start,
            "windows": windows,
            "edge": _path_hashes(hashes, first, windows, window),
            "word_before": np.where(start > 0, signed_hashes[first - 1], 0),
            "word_after": np.where(
                end < words.offsets[text_idx + 1],
                signed_hashes.take(end, mode="clip"),
                0,
            ),
        }

    schema = (
        "doc long, start int, windows int, edge long, word_before long, word_after long"
    )
    return map_text_slices(attach_positions(texts, runs), expand_runs, schema)


def _path_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, edge_counts: np.ndarray, window: int
) -> np.ndarray:
    """Hash each path, given by its start word and edge count, as the sum of its edge hashes."""
    prefix_sums = np.cumulative_sum(
        rolling_hashes(word_hashes, window), include_initial=True
    )
    return (prefix_sums[starts + edge_counts] - prefix_sums[starts]).view(np.int64)


def _add_passage_digests(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """Add a ``digest`` of the words in each passage's range."""

    def hash_passages(text_slice: Slice) -> ColumnBatch:
        words, (rows, positions) = TokenizedTexts(text_slice.texts), text_slice.places()
        text_offsets = words.offsets[rows]
        passage_texts = words.spell(
            text_offsets + positions["start"], text_offsets + positions["end"]
        )
        digests = [sha256(passage_text).digest()[:16] for passage_text in passage_texts]
        return {**positions, "doc": text_slice.docs[rows], "digest": digests}

    schema = "doc long, start int, end int, unitig long, digest binary"
    return settle(
        map_text_slices(attach_positions(texts, passages), hash_passages, schema),
        "spelled",
    )


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    word_starts = np.append(TokenizedTexts([text]).starts, len(text))
    cut_offsets = word_starts[
        [word_idx for span in spans for word_idx in (span["start"], span["end"])]
    ].tolist()
    boundaries = [0, *cut_offsets, len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
