"""Exact substring deduplication using a suffix array sharded across the cluster.

Texts are split into overlapping pieces, one per run of substrings with the same minimizer. Equal
substrings then fall in the same bucket, so each bucket's suffixes can be sorted independently
(``suffix_sort``). Identical pieces are counted and sorted only once, and a piece that is alone in
its bucket is not sorted at all.

A passage shared by many documents skews its buckets, because it appears in many different contexts.
A skewed bucket is salted into parts, each of which detects the passage independently. To find
duplicates across parts, one occurrence of each substring per part is split again with longer
anchors, which distinguish the contexts, until every bucket is small. This bounds the amount of
text that any task sorts at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reelreport.llm.arrays import expand_group_indices, counts_to_offsets
from reelreport.llm.batches import (
    ColumnBatch,
    Slice,
    map_text_slices,
    apply_row_udf,
    iter_sorted_groups,
    to_utf8_bytes,
)
from reelreport.llm.corpus import (
    Corpus,
    annotate_spans,
    merge_ranges,
    settle,
    attach_positions,
)
from reelreport.llm.minimizers import find_minimizer_runs
from reelreport.llm.suffix_sort import (
    mark_repeated,
    find_first_occurrences,
    mark_repeated_starts,
)

MATCH_BYTES = 400
BUCKET_BYTES = 1 << 20
SHARD_BYTES = 1 << 17
MAX_RUN_LENGTH = 1 << 15

# Each recursive split divides the number of candidate minimizer anchors by this factor.
NARROWING_FACTOR = 8

# The (bucket, piece id, text) of each piece in one suffix array.
Shard = list[tuple[int, int, bytes]]

_RANGES_SCHEMA = "doc long, start int, end int"


def remove_repeated_bytes(
    docs: DataFrame, length: int = MATCH_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every UTF-8 substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Adds ``spans`` (the
    removed byte ranges, zero-based and end-exclusive), ``n_removed``, ``kept_bytes``, and
    ``kept_text``, which also drops partially removed characters. Null, empty and short texts are
    unchanged, and long texts are never truncated. Duplicate rows count as repeats regardless of id.
    Existing columns with the output names are overwritten, and empty input yields empty output.

    ``bucket_bytes`` is the size threshold for splitting a bucket. It does not affect the result.
    """
    if length < 2:
        raise ValueError("a match needs at least two bytes")
    corpus = Corpus(docs)
    texts = corpus.texts()
    segments = texts.withColumn("start", F.lit(0))
    starts = _find_repeated_runs(
        texts, segments, length, length - length // 6, bucket_bytes
    )
    ranges = starts.selectExpr("doc", "start", f"end + {length - 1} AS end")
    affected_bytes = F.when(F.col("n_removed") > 0, to_utf8_bytes("text"))
    kept_bytes = apply_row_udf(_remove_spans, "binary", affected_bytes, "spans")
    kept_text = apply_row_udf(
        _remove_spans_and_decode, "string", affected_bytes, "spans"
    )
    return annotate_spans(corpus, ranges).withColumns(
        {
            "kept_bytes": F.coalesce(kept_bytes, to_utf8_bytes("text")),
            "kept_text": F.coalesce(kept_text, "text"),
        }
    )


def _find_repeated_runs(
    texts: DataFrame,
    segments: DataFrame,
    length: int,
    num_anchors: int,
    bucket_bytes: int,
) -> DataFrame:
    """Return the ranges ``(doc, start, end)`` of positions where repeated substrings start.

    Only ``segments`` are searched. Each is a ``text`` at offset ``start`` in one of ``texts``.
    """
    pieces = settle(_split_into_pieces(segments, length, num_anchors), "pieces")
    first_value_aggs = (
        F.first(name).alias(name) for name in ("doc", "start", "windows", "echoes")
    )
    distinct_pieces = pieces.groupBy("bucket", "digest").agg(
        F.count("*").alias("copies"), *first_value_aggs
    )
    distinct_pieces = settle(distinct_pieces, "variants")

    bucket_size = F.sum(F.col("windows") + length)
    buckets = distinct_pieces.groupBy("bucket").agg(
        F.expr("count(*) > 1 OR bool_or(echoes) AS contested"),
        (
            F.ceil(bucket_size / max(bucket_bytes, 1)) if num_anchors > 1 else F.lit(1)
        ).alias("parts"),
    )
    buckets = settle(buckets.filter("contested").drop("contested"), "contested-buckets")
    candidates = settle(
        _extract_piece_texts(texts, distinct_pieces.join(buckets, "bucket"), length),
        "contested",
    )

    repeats = _search_buckets(
        candidates.filter("parts = 1"), length, _find_shard_repeats, _RANGES_SCHEMA
    )
    skewed = candidates.filter("parts > 1")
    if not skewed.isEmpty():
        repeats = repeats.unionByName(
            _find_runs_in_skewed_buckets(skewed, length, num_anchors, bucket_bytes)
        )

    partial_matches = repeats.join(
        candidates.filter("copies = 1").select("doc", "digest"), "doc"
    ).drop("doc")
    full_matches = distinct_pieces.filter("copies > 1").selectExpr(
        "digest", "0 AS start", "windows AS end"
    )
    return (
        pieces.withColumnRenamed("start", "shift")
        .join(settle(full_matches.unionByName(partial_matches), "repeats"), "digest")
        .selectExpr("doc", "shift + start AS start", "shift + end AS end")
    )


def _find_runs_in_skewed_buckets(
    pieces: DataFrame, length: int, num_anchors: int, bucket_bytes: int
) -> DataFrame:
    """Find runs of repeated substrings in buckets that must be salted into several ``parts``.

    A substring that is unique within its part is a repeat only if another part also contains it.
    Each part therefore passes one occurrence of every distinct substring to the next round.
    """
    salted = pieces.withColumn(
        "bucket", F.expr("xxhash64(bucket, pmod(xxhash64(digest), parts))")
    )
    runs = _search_buckets(
        salted,
        length,
        _find_repeats_and_first_occurrences,
        f"{_RANGES_SCHEMA}, text binary",
    )
    runs = settle(runs, "sorted-parts")
    local_repeats = runs.filter("text IS NULL").drop("text")
    first_occurrences = runs.filter("text IS NOT NULL")
    next_num_anchors = max(num_anchors // NARROWING_FACTOR, 1)
    cross_part_repeats = _find_repeated_runs(
        pieces.select("doc", "text"),
        first_occurrences,
        length,
        next_num_anchors,
        bucket_bytes,
    )
    return settle(
        merge_ranges(local_repeats.unionByName(cross_part_repeats)), "deeper-repeats"
    )


def _split_into_pieces(segments: DataFrame, length: int, num_anchors: int) -> DataFrame:
    """Split segments by minimizer and return each piece's position, bucket and 128-bit digest."""

    def split_batch(batch: Slice) -> ColumnBatch:
        data = b"".join(batch.texts)
        offsets = counts_to_offsets([len(text) for text in batch.texts])
        runs = find_minimizer_runs(
            np.frombuffer(data, np.uint8), offsets, length, num_anchors, MAX_RUN_LENGTH
        )
        ranges = zip(
            runs.first.tolist(), (runs.first + runs.windows + length - 1).tolist()
        )
        return {
            **runs._asdict(),
            "doc": batch.docs[runs.text],
            "start": runs.first
            - offsets[runs.text]
            + batch.numbers("start")[runs.text],
            "digest": [xxh3_128_digest(data[start:end]) for start, end in ranges],
        }

    schema = (
        "doc long, start int, windows int, bucket long, echoes boolean, digest binary"
    )
    return map_text_slices(segments, split_batch, schema)


def _extract_piece_texts(texts: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """Extract the text of each piece and assign it a new ``doc`` id."""

    def extract_batch(batch: Slice) -> ColumnBatch:
        rows, positions = batch.places()
        ends = positions["start"] + positions["windows"] + length - 1
        ranges = zip(rows.tolist(), positions["start"].tolist(), ends.tolist())
        return {
            **positions,
            "text": [batch.texts[row][start:end] for row, start, end in ranges],
        }

    texts_with_positions = attach_positions(texts, pieces.drop("echoes"))
    schema = "bucket long, digest binary, copies long, parts long, text binary"
    piece_texts = map_text_slices(texts_with_positions, extract_batch, schema)
    return piece_texts.withColumn("doc", F.monotonically_increasing_id())


def _search_buckets(
    pieces: DataFrame,
    length: int,
    search_fn: Callable[[Shard, int], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Pack buckets into shards and apply ``search_fn`` to each. Small buckets share a shard."""

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for bucket in iter_sorted_groups(batches):
            shard += bucket
            size += sum(len(text) for _, _, text in bucket)
            if size >= SHARD_BYTES:
                yield search_fn(shard, length)
                shard, size = [], 0
        if shard:
            yield search_fn(shard, length)

    by_bucket = pieces.select("bucket", "doc", "text").repartition("bucket")
    return by_bucket.sortWithinPartitions("bucket").mapInArrow(search_partition, schema)


def _find_shard_repeats(shard: Shard, length: int) -> pa.RecordBatch:
    """Return the runs of repeated substrings in a shard."""
    data, docs, offsets, is_start = _concat_shard(shard, length)
    starts, ends = _run_bounds(mark_repeated_starts(data, is_start, length))
    return pa.record_batch(_build_ranges(docs, offsets, starts, ends))


def _find_repeats_and_first_occurrences(shard: Shard, length: int) -> pa.RecordBatch:
    """Return runs of repeats (with null ``text``), then runs of first occurrences (with text)."""
    data, docs, offsets, is_start = _concat_shard(shard, length)
    first_occurrences = find_first_occurrences(data, is_start, length)
    repeat_runs = _run_bounds(mark_repeated(first_occurrences))
    first_runs = _run_bounds(first_occurrences == np.arange(len(data)))
    texts = [data[start : end + length - 1] for start, end in first_runs.T.tolist()]
    return pa.record_batch(
        {
            **_build_ranges(docs, offsets, *np.hstack([repeat_runs, first_runs])),
            "text": pa.array([None] * repeat_runs.shape[1] + texts, pa.binary()),
        }
    )


def _concat_shard(
    shard: Shard, length: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate a shard's texts.

    Also returns, for each byte, its piece id, its offset in that piece, and whether a substring of
    ``length`` bytes starting there fits in the piece.
    """
    _, docs, texts = zip(*shard)
    sizes = np.array([len(text) for text in texts])
    piece_indices, offsets = expand_group_indices(sizes)
    is_start = offsets + length <= sizes[piece_indices]
    return (
        b"".join(texts),
        np.array(docs)[piece_indices],
        offsets.astype(np.int32),
        is_start,
    )


def _run_bounds(mask: np.ndarray) -> np.ndarray:
    """Return a two-row array with the start and exclusive end of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T


def _build_ranges(
    docs: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> ColumnBatch:
    return {"doc": docs[starts], "start": offsets[starts], "end": offsets[ends - 1] + 1}


def _iter_bytes_outside_spans(
    text: bytes, spans: list[dict[str, int]]
) -> Iterator[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), None]
    return (text[start:end] for start, end in zip(starts, ends))


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    return b"".join(_iter_bytes_outside_spans(text, spans))


def _remove_spans_and_decode(text: bytes, spans: list[dict[str, int]]) -> str:
    return "".join(
        segment.decode(errors="ignore")
        for segment in _iter_bytes_outside_spans(text, spans)
    )
