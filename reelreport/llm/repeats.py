"""Remove repeated text that reaches a length threshold in either bytes or words.

Neither threshold implies the other: 51 words can fit in 101 bytes, and one word can span thousands.
Both deduplication passes read the original texts, because removing the spans found by one could
break up a repeat that only the other detects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.llm.batches import apply_row_udf, to_utf8_bytes
from reelreport.llm.corpus import Corpus
from reelreport.llm.passage_dedup import remove_repeated_passages
from reelreport.llm.suffix_dedup import remove_repeated_bytes
from reelreport.llm.words import TokenizedTexts
from reelreport.sources.scratch import new_scratch_path, temporary_scratch

Spans = list[dict[str, int]]


def remove_repeats(docs: DataFrame, length: int, window: int) -> DataFrame:
    """Remove every sequence of ``length`` bytes or ``window`` words that occurs more than once.

    All occurrences are removed, and word matching ignores whitespace differences. Adds
    ``byte_spans`` and ``word_spans`` (the ranges found by each pass, or null if none), ``is_cut``
    and ``kept_text``, which also drops any multi-byte character split by a span boundary. Null,
    empty and short texts are unchanged, and long texts are never truncated. Duplicate rows count as
    repeats regardless of id. Existing columns with the output names are overwritten, and empty
    input produces empty output.
    """
    corpus = Corpus(docs)
    byte_repeats = _find_duplicate_spans(
        corpus, remove_repeated_bytes, length, "byte_spans"
    )
    word_repeats = _find_duplicate_spans(
        corpus, remove_repeated_passages, window, "word_spans"
    )
    # Avoid an automatic broadcast join: array columns take ten times their file size in memory.
    annotated = corpus.annotate(
        byte_repeats.join(word_repeats, "doc", "full").hint("shuffle_hash")
    )
    is_cut = F.col("byte_spans").isNotNull() | F.col("word_spans").isNotNull()
    text_to_clean = F.when(is_cut, to_utf8_bytes("text"))
    cleaned_text = apply_row_udf(
        _remove_byte_and_word_spans, "string", text_to_clean, "byte_spans", "word_spans"
    )
    return annotated.withColumns(
        {"is_cut": is_cut, "kept_text": F.coalesce(cleaned_text, "text")}
    )


def _find_duplicate_spans(
    corpus: Corpus,
    dedup_fn: Callable[[DataFrame, int], DataFrame],
    min_length: int,
    output_col: str,
) -> DataFrame:
    """Return ``doc`` and its spans as ``output_col`` for each document that has repeats.

    Intermediate tables written by ``dedup_fn`` are cleaned up.
    """
    docs = corpus.select("text").withColumnRenamed("doc", "doc_id")
    spark = docs.sparkSession
    path = new_scratch_path(spark, output_col)
    with temporary_scratch(spark):
        duplicates = dedup_fn(docs, min_length).filter("n_removed > 0")
        duplicates = duplicates.selectExpr("doc_id AS doc", f"spans AS {output_col}")
        duplicates.write.parquet(path)
    return spark.read.schema(duplicates.schema).parquet(path)


def _remove_byte_and_word_spans(
    text: bytes, byte_spans: Spans | None, word_spans: Spans | None
) -> str:
    byte_ranges = [(span["start"], span["end"]) for span in byte_spans or ()]
    if word_spans:
        words = TokenizedTexts([text])
        byte_ranges += [
            (words.starts[span["start"]], words.ends[span["end"] - 1])
            for span in word_spans
        ]
    kept_chunks, cursor = [], 0
    for start, end in sorted(byte_ranges):
        kept_chunks.append(text[cursor:start])
        cursor = max(cursor, end)
    return "".join(
        chunk.decode(errors="ignore") for chunk in [*kept_chunks, text[cursor:]]
    )
