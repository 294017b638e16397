"""Exact token counts, with large documents encoded in parallel by overlap resynchronisation.

A large text is split into overlapping chunks that can be encoded independently. Tokens near a
chunk edge can be wrong, but the two encodings of an overlap resynchronise. They are spliced at a
shared token boundary that is provably stable (see ``encoders``). If an overlap has no such
boundary, it is widened and only the two adjacent chunks are re-encoded. Chunks that still cannot
be aligned at the maximum overlap are merged.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.llm.batches import (
    ColumnBatch,
    Deferred,
    Slice,
    map_text_slices,
    apply_text_udf,
    apply_row_udf,
    to_utf8_bytes,
)
from reelreport.llm.corpus import Corpus, settle, attach_positions
from reelreport.llm.encoders import Encoding, load_encoder

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 128
OVERLAP_GROWTH_FACTOR = 16

# Minimum distance from a splice point to a chunk edge, which may split a special token or accent.
GUARD_CHARS = 32

_CHUNK_SCHEMA = (
    "doc long, low int, begin int, begun boolean, end int, ended boolean, high int"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without tokenizer-added special tokens.

    Chunk and overlap sizes do not affect the result. Null and empty texts have 0 tokens, and
    invalid UTF-8 counts as replacement characters. Duplicate rows and null ids are counted
    normally. An existing ``n_tokens`` column is overwritten, and empty input yields empty output.
    """
    if not 0 < 2 * overlap_chars < chunk_chars:
        raise ValueError("an overlap must be positive and shorter than half a chunk")
    encoder = load_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(texts: list[bytes]) -> ColumnBatch:
        return {"n_tokens": encoder.get().count([text.decode() for text in texts])}

    text = F.make_valid_utf8("text")
    is_large = F.length(to_utf8_bytes("text")) > chunk_chars
    token_count = apply_text_udf(
        to_utf8_bytes(text), count_batch, "n_tokens long"
    ).n_tokens
    large_corpus = Corpus(docs.filter(is_large))
    texts = settle(
        large_corpus.select(
            to_utf8_bytes(text).alias("text"), F.length(text).alias("chars")
        ),
        "huge",
    )
    large_docs = large_corpus.annotate(
        _count_in_chunks(texts, encoder, chunk_chars, overlap_chars)
    )
    return (
        docs.filter(~is_large)
        .drop("n_tokens")
        .withColumn("n_tokens", token_count)
        .union(large_docs)
    )


def _count_in_chunks(
    texts: DataFrame, encoder: Deferred, chunk_chars: int, overlap: int
) -> DataFrame:
    """Count tokens per document by encoding overlapping chunks.

    Each chunk encodes characters ``low`` to ``high`` and counts tokens from ``begin`` to ``end``.
    ``begun`` and ``ended`` are true once that boundary is a splice point or an end of the text.
    """
    pending = texts.selectExpr(
        "doc", "chars", f"explode(sequence(0, chars - 1, {chunk_chars})) AS begin"
    ).selectExpr(
        "doc",
        "0 AS low",
        "begin",
        "begin = 0 AS begun",
        f"least(begin + {chunk_chars}, chars) AS end",
        f"begin + {chunk_chars} >= chars AS ended",
        "chars AS high",
    )
    max_overlap, finished = (chunk_chars - 1) // 2, []
    while True:
        encode_bounds = {
            "low": F.expr(
                f"IF(begun, low, greatest(begin - {overlap + GUARD_CHARS}, 0))"
            ),
            "high": F.expr(f"IF(ended, high, end + {overlap + GUARD_CHARS})"),
        }
        encoded = _encode_chunks(
            texts, pending.withColumns(encode_bounds), encoder, overlap
        )
        chunks = settle(_align_chunk_boundaries(encoded), "chunks")
        finished.append(chunks.filter("begun AND ended").select("doc", "tokens"))
        pending = chunks.filter("NOT (begun AND ended)").drop("tokens")
        if pending.isEmpty():
            counts = reduce(DataFrame.union, finished)
            return counts.groupBy("doc").agg(F.sum("tokens").alias("n_tokens"))
        if overlap == max_overlap:
            pending = _merge_unaligned_chunks(pending)
        overlap = min(overlap * OVERLAP_GROWTH_FACTOR, max_overlap)


def _encode_chunks(
    texts: DataFrame, chunks: DataFrame, encoder: Deferred, overlap: int
) -> DataFrame:
    """Add ``heads`` and ``tails``, mapping each end's candidate splice points to token indices."""

    def extract_chunks(batch: Slice) -> ColumnBatch:
        (rows, positions), decoded = batch.places(), [
            text.decode() for text in batch.texts
        ]
        ranges = zip(
            rows.tolist(), positions["low"].tolist(), positions["high"].tolist()
        )
        chunk_texts = [decoded[row][low:high] for row, low, high in ranges]
        return {**positions, "doc": batch.docs[rows], "text": chunk_texts}

    def find_splices(
        text: str, low: int, begin: int, begun: bool, end: int, ended: bool
    ) -> tuple:
        encoding = encoder.get().encode(text)

        def find_candidates(boundary: int, is_aligned: bool) -> dict[int, int]:
            radius = 0 if is_aligned else overlap
            stable = _find_stable_boundaries(
                encoding, boundary - low - radius, boundary - low + radius
            )
            return {low + offset: token_index for offset, token_index in stable.items()}

        heads = {0: 0} if begin == 0 else find_candidates(begin, begun)
        is_last = ended and end == low + len(text)
        return heads, (
            {end: len(encoding.offsets)} if is_last else find_candidates(end, ended)
        )

    chunks_with_text = map_text_slices(
        attach_positions(texts, chunks), extract_chunks, f"{_CHUNK_SCHEMA}, text string"
    )
    columns = ("text", "low", "begin", "begun", "end", "ended")
    splices = apply_row_udf(
        find_splices, "heads map<int, int>, tails map<int, int>", *columns
    )
    encoded = chunks_with_text.repartition("doc", "begin").withColumn(
        "splices", splices
    )
    return encoded.select("*", "splices.*").drop("text", "splices")


def _find_stable_boundaries(
    encoding: Encoding, min_offset: int, max_offset: int
) -> dict[int, int]:
    """Map each stable boundary in an inclusive character range to the token count before it."""
    token_indices = range(
        *(
            bisect_left(encoding.offsets, (offset,))
            for offset in (max(min_offset, 1), max_offset + 1)
        )
    )
    return {
        encoding.offsets[i][0]: i for i in token_indices if i and encoding.is_stable(i)
    }


def _align_chunk_boundaries(chunks: DataFrame) -> DataFrame:
    """Move each unaligned boundary to the first splice point shared by the adjacent chunks."""
    over_clause = "OVER (PARTITION BY doc ORDER BY begin)"

    def first_shared_splice(column: str, neighbour_expr: str) -> str:
        return f"array_min(array_intersect(map_keys({column}), map_keys({neighbour_expr} {over_clause})))"

    return chunks.selectExpr(
        "*",
        f"IF(begun, begin, {first_shared_splice('heads', 'lag(tails)')}) AS head",
        f"IF(ended, end, {first_shared_splice('tails', 'lead(heads)')}) AS tail",
    ).selectExpr(
        "doc",
        "low",
        "nvl(head, begin) AS begin",
        "head IS NOT NULL AS begun",
        "nvl(tail, end) AS end",
        "tail IS NOT NULL AS ended",
        "high",
        "tails[tail] - heads[head] AS tokens",
    )


def _merge_unaligned_chunks(chunks: DataFrame) -> DataFrame:
    """Merge consecutive chunks that are separated by unaligned boundaries."""
    group_start = (
        "max(IF(begun, begin, NULL)) OVER (PARTITION BY doc ORDER BY begin) AS opened"
    )
    return (
        chunks.selectExpr("*", group_start)
        .groupBy("doc", F.col("opened").alias("begin"))
        .agg(
            F.min("low").alias("low"),
            F.max("end").alias("end"),
            F.max("high").alias("high"),
        )
        .withColumns({"begun": F.lit(True), "ended": F.lit(True)})
    )
