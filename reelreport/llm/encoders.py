"""Wrappers for pretrained tokenizers that report where encodings can be safely spliced.

Both encoders run without special tokens (such as BOS and EOS), truncation or padding.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelreport.llm.batches import Deferred


class Encoding(NamedTuple):
    """Token character offsets, and a predicate for whether the boundary before a token is stable."""

    offsets: Sequence[tuple[int, int]]
    is_stable: Callable[[int], bool]


class SentencePieceEncoder:
    """Encoder backed by a SentencePiece model.

    A boundary is stable if the characters on either side are not adjacent in any vocabulary piece.
    No token can then span it in any context, so the two sides are encoded independently.
    """

    def __init__(self, model: bytes):
        self._model = SentencePieceProcessor(model_proto=model)
        piece_ids = list(range(len(self._model)))
        pieces = zip(self._model.id_to_piece(piece_ids), self._model.is_byte(piece_ids))
        self._joinable = {
            pair for piece, is_byte in pieces if not is_byte for pair in pairwise(piece)
        }

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._model.encode(texts, num_threads=1)]

    def encode(self, text: str) -> Encoding:
        encoded = self._model.encode_as_offset_mapping(text)
        ids = encoded["ids"]
        pieces = encoded["pieces"]
        offsets = encoded["offsets"]

        def is_stable(index: int) -> bool:
            prev_start = offsets[index - 1][0]
            start = offsets[index][0]
            left = (
                text[start - 1]
                if self._model.is_byte(ids[index - 1])
                else pieces[index - 1][-1]
            )
            right = text[start] if self._model.is_byte(ids[index]) else pieces[index][0]
            return prev_start < start and (left, right) not in self._joinable

        return Encoding(offsets, is_stable)


class HuggingFaceEncoder:
    """Encoder backed by the Hugging Face ``tokenizers`` library.

    Text is pre-tokenized into words from left to right and each word is encoded independently.
    Word starts are therefore stable: two scans that start a word at the same position produce the
    same tokens from there on.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def count(self, texts: list[str]) -> list[int]:
        return [
            len(self._tokenizer.encode(text, add_special_tokens=False))
            for text in texts
        ]

    def encode(self, text: str) -> Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoded.word_ids
        offsets = encoded.offsets

        def is_stable(index: int) -> bool:
            start, end = offsets[index]
            return (
                word_ids[index] != word_ids[index - 1]
                and offsets[index - 1][1] <= start < end
            )

        return Encoding(offsets, is_stable)


Encoder = SentencePieceEncoder | HuggingFaceEncoder


def load_encoder(spark: SparkSession, path: str | Path) -> Deferred[Encoder]:
    """Load a tokenizer from a ``.model`` or ``.json`` file, which only the driver needs to have."""
    encoder_classes = {".model": SentencePieceEncoder, ".json": HuggingFaceEncoder}
    path = Path(path)
    if path.suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .model nor a .json file")
    return Deferred(spark, encoder_classes[path.suffix], path.read_bytes())
