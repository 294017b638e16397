"""Small test corpora. All texts, hosts and languages are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelreport.session import create_small_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "north": "sk or vin ham ul fj ord bre ke sund ny gaard".split(),
    "south": "la mi cé zo ña ti bel rio qui ção pe gio".split(),
}


def words(num_words: int, seed: object, lang: str = "south") -> list[str]:
    rng = random.Random(f"{seed} {lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, lang: str = "south") -> str:
    return " ".join(words(num_words, seed, lang))


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply ``num_edits`` random word substitutions, deletions or insertions to the text."""
    rng, tokens = random.Random(seed), text.split()
    for word in words(num_edits, f"edit {seed}"):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + 1] = rng.choice([[word], [word], [], [word, tokens[pos]]])
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_small_df(spark, list(enumerate(texts)), "doc_id long, text string")


def collect_sorted_by_id(df: DataFrame, *columns: str) -> list[tuple]:
    return [row[1:] for row in sorted(df.select("doc_id", *columns).collect())]


def tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


LEAKED_TEXT = generate_text(30, "item")
BENCHMARK_ROWS = [
    (7, LEAKED_TEXT),
    (8, LEAKED_TEXT),
    (None, None),
    (9, ""),
    (9, "too short"),
]

_SHARED_PASSAGE = generate_text(70, "passage")
_EDGE_CASE_TEXTS = [
    (1, f"{generate_text(60, 1)} {_SHARED_PASSAGE}", "south", "a"),
    (1, f"{generate_text(60, 1)} {_SHARED_PASSAGE}", "south", "a"),
    (1, f"{_SHARED_PASSAGE}\n\t{generate_text(90, 2)}\n{LEAKED_TEXT}", "south", "B"),
    (None, generate_text(300, 3, "north"), "north", None),
    (-5, apply_random_edits(generate_text(300, 3, "north"), 1, 0), None, "a"),
    (None, None, None, None),
    (None, None, None, None),
    (2, None, "north", "é"),
    (3, "", "north", "a"),
    (4, " \n\x0b\x0c\r\t", "south", "a"),
    (5, "12 34 #$%", "south", "B"),
    (6, "One\xa0word \x00 \x1c 😀", None, "B"),
    (7, "ONE\xa0WORD \x00 \x1c 😀", None, "B"),
    (8, "hamul " * 400, "north", "B"),
    (9, "z" * 1000, None, "B"),
    (10, generate_text(120, 10, "north"), "north", "B"),
    (2**63 - 1, generate_text(120_000, "long"), "south", "a"),
]
EDGE_CASE_ROWS = [(*row, row[1] and len(row[1]) or None) for row in _EDGE_CASE_TEXTS]
