"""Compression-based language identification.

Each language is modelled by a Zstandard raw-content dictionary, which is just sample text. A
document is compressed with every dictionary and assigned the language with the smallest output.
If the runner-up is nearly as small, the prediction is rejected: the document is multilingual, in
an unknown language, or too short to classify. Prediction is a single pass with no shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Mapping

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.llm.batches import ColumnBatch, Deferred, apply_text_udf, to_utf8_bytes

UNDETERMINED = "und"
MIN_MARGIN = 0.02
SAMPLES_PER_LANGUAGE = 256
SAMPLE_CHARS = 512
MAX_LANGUAGES = 256

# Compress texts in chunks. Otherwise a long text would match itself more than any dictionary,
# and its margin would shrink as its length grows.
PASSAGE_BYTES = 2048

# Use a four-byte minimum match, since syllable-length matches distinguish languages.
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY,
    "min_match": 4,
    "search_log": 3,
    "window_log": 19,
    "hash_log": 17,
    "chain_log": 18,
}
_FRAME_OVERHEAD_BYTES = 9

# Zstandard skips match finding in the last bytes of its input and stores short inputs
# uncompressed. Trailing spaces avoid both at negligible cost.
_PADDING = b" " * 24

_NON_LETTERS = (string.punctuation + string.digits).encode()
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))


def train_dictionaries(
    labelled: DataFrame,
    samples: int = SAMPLES_PER_LANGUAGE,
    sample_chars: int = SAMPLE_CHARS,
) -> dict[str, bytes]:
    """Build a dictionary per ``lang`` from up to ``samples`` excerpts of ``sample_chars`` each.

    The hash of each ``text`` determines its excerpt offset and its bucket within the language, and
    each bucket keeps the lowest hash. This deduplicates texts, makes sampling deterministic, and
    downsamples dominant languages before the shuffle. Rows with a null language or no letters are
    ignored.
    """
    num_offsets = F.greatest(F.length("text") - sample_chars + 1, F.lit(1))
    excerpt = F.substr(
        "text", F.pmod(F.hash("key"), num_offsets) + 1, F.lit(sample_chars)
    )
    sampled_rows = (
        labelled.select(
            F.col("lang").cast("string"), "text", F.xxhash64("text").alias("key")
        )
        .filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        .select("lang", "key", to_utf8_bytes(excerpt).alias("excerpt"))
        .groupBy("lang", F.pmod("key", F.lit(samples)).alias("slot"))
        .agg(F.min_by("excerpt", "key"))
        .take(MAX_LANGUAGES * samples + 1)
    )
    excerpts = defaultdict(list)
    for lang, _, text in sorted(sampled_rows):
        excerpts[lang].append(_extract_vocabulary(text.decode(errors="replace")))
    if len(excerpts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    return {lang: b"".join(texts) for lang, texts in excerpts.items()}


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language using only the distinct words of its full ``text``.

    Adds ``lang_pred``, ``score`` and ``rejected``. The score is the margin, from 0 to 1: the
    relative reduction in compressed size from the runner-up to the best language. With only one
    language, the baseline is an empty dictionary. Documents below ``min_margin`` are rejected but
    keep their prediction. Ties are broken by language name.

    Null texts and texts without letters get 'und' with score 0, as do all texts if ``dictionaries``
    is empty. Duplicate rows and null ids get no special handling. Existing columns with the output
    names are overwritten. Empty input gives empty output.
    """
    classifier = Deferred(docs.sparkSession, _LanguageClassifier, dict(dictionaries))

    def predict_batch(texts: list[bytes]) -> ColumnBatch:
        return dict(zip(("lang", "margin"), zip(*map(classifier.get().guess, texts))))

    prediction = apply_text_udf(
        to_utf8_bytes("text"), predict_batch, "lang string, margin double"
    )
    return docs.withColumns(
        {
            "lang_pred": prediction.lang,
            "score": prediction.margin,
            "rejected": prediction.margin < min_margin,
        }
    )


class _LanguageClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes]):
        self._languages = sorted(dictionaries)
        self._compressors = [
            _build_compressor(dictionaries[lang]) for lang in self._languages
        ]
        if len(self._languages) == 1:
            self._compressors.append(_build_compressor(b""))

    def guess(self, text: bytes) -> tuple[str, float]:
        decoded = text.decode(errors="replace")
        if not (self._languages and any(map(str.isalpha, decoded))):
            return UNDETERMINED, 0.0
        words = _extract_vocabulary(decoded)
        starts = range(0, len(words), PASSAGE_BYTES)
        passages = [words[start : start + PASSAGE_BYTES] + _PADDING for start in starts]
        sizes = [
            sum(
                len(compressor.compress(passage)) - _FRAME_OVERHEAD_BYTES
                for passage in passages
            )
            for compressor in self._compressors
        ]
        best_idx = min(range(len(self._languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        return self._languages[best_idx], max(1 - best_size / min(sizes), 0.0)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        **_ZSTD_PARAMS, write_content_size=False
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _extract_vocabulary(text: str) -> bytes:
    """Return the distinct lowercased words, dropping uninformative ASCII digits and punctuation."""
    return b" ".join(
        [
            b"",
            *dict.fromkeys(
                text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
            ),
        ]
    )
