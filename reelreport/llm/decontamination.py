"""Detect benchmark contamination in documents, including reordered or interrupted matches.

Documents and benchmark items are joined on *seeds*, token n-grams of the minimum match length. A
Bloom filter of the item seeds removes almost all of the corpus before the join. Pairs that share
enough seeds are aligned with greedy string tiling (``tiling``) and scored by the fraction of the
item that the tiles cover. Tiles consist of seeds, so tiling needs only a document's shared seeds:
the corpus is scanned once and its texts are never shuffled.

A common phrase such as "which of the following" would pair every document containing it with every
item containing it. An item's most frequent seeds are therefore excluded from candidate generation,
provided they cannot reach the coverage threshold on their own. They are joined back afterwards,
only for the candidate pairs generated by the item's other seeds.
"""

from __future__ import annotations

import re
import string

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelreport.llm.arrays import rolling_hashes
from reelreport.llm.batches import (
    ColumnBatch,
    Slice,
    map_text_slices,
    apply_row_udf,
    to_utf8_bytes,
)
from reelreport.llm.bloom import BlockedBloomFilter
from reelreport.llm.corpus import Corpus, settle
from reelreport.llm.tiling import Tile, greedy_string_tiling
from reelreport.llm.words import TokenizedTexts

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# ASCII, Latin-1, general and CJK punctuation are all treated as token delimiters.
_ASCII_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION_RE = re.compile(
    r"[\xa0-\xbf\U00002000-\U0000206f\U00003000-\U0000303f]"
)

_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag documents containing at least ``min_coverage`` of a benchmark item ``(item_id, text)``.

    Tokens are words, ignoring case and punctuation. Matches are runs of at least ``min_match``
    tokens and may occur in any order; each token of either text is matched at most once. Adds
    ``contaminated``, ``n_items`` (the number of distinct item texts matched), and the ``item_id``,
    ``coverage`` and ``tiles`` of the item with the highest coverage, breaking ties by lowest id.
    For clean documents, those three columns are null, 0 and null.

    Null or empty texts and texts shorter than ``min_match`` never match, on either side. Long texts
    are not truncated. Duplicate rows and null ids get no special handling. An empty benchmark flags
    nothing. Existing columns with the output names are overwritten. Empty input gives empty output.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("a match needs a token, and the coverage must lie in (0, 1]")

    def compute_tiles(item_text: bytes, seeds: list[dict[str, int]]) -> list[Tile]:
        return _tiles_from_seeds(_normalize_text(item_text).split(), seeds, min_match)

    items = benchmark.groupBy(to_utf8_bytes("text").alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = settle(items.withColumn("item", F.monotonically_increasing_id()), "items")
    corpus = Corpus(docs)
    pairs = find_candidate_pairs(corpus.texts(), items, min_match, min_coverage)

    # Prune by upper bound: tiles cannot cover more than the seeds do or reuse a document token.
    pruned_pairs = pairs.filter(
        F.size("seeds") * min_match / F.col("tokens") >= min_coverage
    )
    tiles = apply_row_udf(compute_tiles, _TILES_SCHEMA, "text", "seeds").alias("tiles")
    tiled = settle(
        pruned_pairs.join(items, "item").select("doc", "item_id", "tokens", tiles),
        "tiled",
    )
    matches = (
        tiled.withColumn(
            "coverage", F.expr("reduce(tiles.length, 0, (a, b) -> a + b) / tokens")
        )
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("doc")
        .agg(
            F.count("*").alias("n_items"),
            F.expr("min(struct(-coverage, item_id, coverage, tiles)) AS best"),
        )
        .select("doc", "n_items", "best.item_id", "best.coverage", "best.tiles")
    )
    return corpus.annotate(matches).withColumns(
        {
            "contaminated": F.isnotnull("n_items"),
            "n_items": F.coalesce("n_items", F.lit(0)),
            "coverage": F.coalesce("coverage", F.lit(0.0)),
        }
    )


def find_candidate_pairs(
    texts: DataFrame, items: DataFrame, seed_length: int, min_coverage: float
) -> DataFrame:
    """Pair texts ``(doc, text)`` with items ``(item, text)`` that share at least one rare seed.

    Each pair has the item's token count in ``tokens`` and, in ``seeds``, the position of every
    shared seed in both texts.
    """
    item_seeds = settle(
        _build_item_seeds(items, seed_length, min_coverage), "item-seeds"
    )
    doc_seeds = _extract_seeds(
        texts, seed_length, among=BlockedBloomFilter(item_seeds.select("hash"))
    )
    doc_seeds = settle(
        doc_seeds.selectExpr("doc", "seed", "place AS in_doc"), "document-seeds"
    )

    rare_matches = doc_seeds.join(item_seeds.filter("NOT stock"), "seed")
    candidates = settle(rare_matches.select("doc", "item").distinct(), "pairs")
    common_matches = candidates.join(item_seeds.filter("stock"), "item").join(
        doc_seeds, ["doc", "seed"]
    )
    return (
        rare_matches.unionByName(common_matches)
        .groupBy("doc", "item", "tokens")
        .agg(F.collect_list(F.struct("in_doc", "in_item")).alias("seeds"))
    )


def _build_item_seeds(
    items: DataFrame, seed_length: int, min_coverage: float
) -> DataFrame:
    """Return each item's distinct seeds with their first position and a ``stock`` (common) flag.

    Seeds are accumulated in descending order of frequency across all items until their tokens
    reach ``min_coverage``. Seeds more frequent than that cutoff are flagged as ``stock``.
    """
    seeds = _extract_seeds(
        items.selectExpr("item AS doc", "text"), seed_length
    ).withColumnRenamed("doc", "item")
    seeds = settle(seeds, "seed-places")
    seed_counts = settle(
        seeds.groupBy("seed").agg(F.count("*").alias("uses")), "seed-uses"
    )
    seeds = seeds.join(seed_counts, "seed")
    covered_tokens = F.count("*").over(
        Window.partitionBy("item").orderBy(F.desc("uses"))
    )
    frequency_cutoffs = (
        seeds.withColumn(
            "token", F.expr(f"explode(sequence(place, place + {seed_length - 1}))")
        )
        .groupBy("item", "tokens", "token")
        .agg(F.max("uses").alias("uses"))
        .withColumn("coverage", covered_tokens / F.col("tokens"))
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("item")
        .agg(F.max("uses").alias("last_uses"))
    )
    return (
        seeds.join(frequency_cutoffs, "item")
        .groupBy("seed", "hash", "item", "tokens", F.expr("uses > last_uses AS stock"))
        .agg(F.min("place").alias("in_item"))
    )


def _extract_seeds(
    texts: DataFrame, seed_length: int, among: BlockedBloomFilter | None = None
) -> DataFrame:
    def extract_batch_seeds(batch: Slice) -> ColumnBatch:
        words = TokenizedTexts([_normalize_text(text) for text in batch.texts])
        text_idx, starts = words.windows(seed_length)
        hashes = rolling_hashes(words.hashes(), seed_length)[starts]
        if among:
            hits = np.flatnonzero(among.might_contain(hashes))
            text_idx = text_idx[hits]
            starts = starts[hits]
            hashes = hashes[hits]
        return {
            "doc": batch.docs[text_idx],
            "tokens": words.counts[text_idx],
            "place": starts - words.offsets[text_idx],
            "hash": hashes.view(np.int64),
            "seed": words.spell(starts, starts + seed_length),
        }

    return map_text_slices(
        texts,
        extract_batch_seeds,
        "doc long, tokens int, place int, hash long, seed binary",
    )


def _normalize_text(text: bytes) -> bytes:
    if not text.isascii():
        text = _UNICODE_PUNCTUATION_RE.sub(
            " ", text.decode(errors="replace").casefold()
        ).encode()
    return text.lower().translate(_ASCII_PUNCTUATION_TO_SPACES)


def _tiles_from_seeds(
    item_words: list[bytes], seeds: list[dict[str, int]], seed_length: int
) -> list[Tile]:
    """Reconstruct the document tokens covered by seeds, with ``None`` per gap, and tile them."""
    vocab: dict[bytes, int] = {}
    item_tokens = [vocab.setdefault(word, len(vocab)) for word in item_words]
    doc_tokens = {
        seed["in_doc"] + offset: item_tokens[seed["in_item"] + offset]
        for seed in seeds
        for offset in range(seed_length)
    }
    positions = sorted({*doc_tokens, *(pos + 1 for pos in doc_tokens)})
    tiles = greedy_string_tiling(
        item_tokens, [doc_tokens.get(pos) for pos in positions], seed_length
    )
    return sorted(tile._replace(doc_start=positions[tile.doc_start]) for tile in tiles)
