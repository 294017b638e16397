"""Text metrics used by the quality rules and the quality model."""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column

from reelreport.llm.arrays import splitmix64, rolling_hashes, is_run_start
from reelreport.llm.batches import ColumnBatch, apply_text_udf, to_utf8_bytes
from reelreport.llm.words import TokenizedTexts

NGRAM_WORDS = 3

# Maps each metric name to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
TEXT_METRICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *CHARACTER_CLASSES,
)

_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of ``TEXT_METRICS`` for the full text, all 0 for null.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the words
    covered by trigrams that occur more than once in the text.
    """
    return apply_text_udf(
        to_utf8_bytes(text),
        _compute_batch_metrics,
        ", ".join(f"{name} long" for name in TEXT_METRICS),
    )


def word_count(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return apply_text_udf(to_utf8_bytes(text), _count_words, "words long").words


def _count_words(texts: list[bytes]) -> ColumnBatch:
    return {"words": TokenizedTexts(texts).counts}


def _compute_batch_metrics(texts: list[bytes]) -> ColumnBatch:
    words = TokenizedTexts(texts)
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_ngram_words(words),
        **{
            name: [len(text) - len(text.translate(None, chars)) for text in texts]
            for name, chars in CHARACTER_CLASSES.items()
        },
    }


def _count_repeated_ngram_words(words: TokenizedTexts) -> np.ndarray:
    text_indices, ngram_starts = words.windows(NGRAM_WORDS)
    ngram_hashes = rolling_hashes(words.hashes(), NGRAM_WORDS)[
        ngram_starts
    ] + splitmix64(text_indices.view(np.uint64))
    order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(ngram_hashes[order]))
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices - 1])]
    ]
    covered = np.zeros(words.offsets[-1], bool)
    for offset in range(NGRAM_WORDS):
        covered[repeated_starts + offset] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), words.offsets))
