"""Predefined queries over the corpus operators, each a function of ``(spark, data_dir)``.

The data directory contains ``documents.parquet`` and, where needed, ``benchmark.parquet`` and
``labels.parquet``. Documents have no URL, so ``source`` is used as the host and ``lang`` as the
path within the site. ``queries_sql`` provides exact reference implementations in DuckDB SQL.
"""

from __future__ import annotations

import os
from hashlib import sha256
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelreport.llm.batches import ColumnBatch, apply_text_udf, to_utf8_bytes
from reelreport.llm.decontamination import find_contamination
from reelreport.llm.languages import identify_languages, train_dictionaries
from reelreport.llm.mixing import mix_sources, build_cyclic_weights
from reelreport.llm.near_duplicates import group_near_duplicates
from reelreport.llm.passage_dedup import remove_repeated_passages
from reelreport.llm.quality_model import score_quality
from reelreport.llm.quality_rules import apply_quality_rules
from reelreport.llm.suffix_dedup import remove_repeated_bytes
from reelreport.llm.token_counts import count_tokens

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)
NUM_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining words."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir))
    kept_summary = apply_text_udf(
        to_utf8_bytes("kept_text"), _digest_words, "words long, digest string"
    )
    return cleaned.select("doc_id", "n_removed", kept_summary.alias("kept")).selectExpr(
        "doc_id",
        "kept.words + n_removed AS n_words",
        "n_removed",
        "kept.digest AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item and coverage of it."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    results = find_contamination(read_corpus_table(spark, data_dir), benchmark)
    return results.select("doc_id", "contaminated", "coverage", "n_items", "item_id")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those exceeding the model's context length.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(read_corpus_table(spark, data_dir), tokenizer_path).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and margin, training on 80% of the corpus."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", is_held_out())
    predictions = identify_languages(
        docs, train_dictionaries(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in long repeated substrings and hash the remaining bytes."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.length(to_utf8_bytes("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    grouped = group_near_duplicates(read_corpus_table(spark, data_dir))
    return grouped.select("doc_id", "n_shingles", "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = apply_quality_rules(read_corpus_table(spark, data_dir), host="source")
    return results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "host_failure_rate"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, based on its text, host and path."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = score_quality(docs, labels, host="source", path="lang")
    return scored.select(
        "doc_id", "kept", "quality_score", "text_score", "host_rate", "path_rate"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and source target for a corpus-sized mix."""
    docs = read_corpus_table(spark, data_dir)
    mix = mix_sources(docs, build_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def _digest_words(texts: list[bytes]) -> ColumnBatch:
    """Return each text's word count and the SHA-256 of its words joined by single spaces."""
    rows = (
        (len(words), sha256(b" ".join(words)).hexdigest())
        for words in map(bytes.split, texts)
    )
    return dict(zip(("words", "digest"), zip(*rows)))
