"""Mix data sources according to target weights, with exact token counts.

Each source gets a token budget. The source is repeated for as many full epochs as fit, and the
remainder comes from a final partial epoch: documents are ordered by hash and cut off where their
running total reaches the budget. The running total is a distributed prefix sum. Hashes are uniform,
so fixed hash ranges partition any source evenly. Each range is sorted independently, and only the
per-range totals are combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelreport.llm.corpus import Corpus, settle
from reelreport.llm.text_figures import word_count
from reelreport.operators.joins import join_null_safe
from reelreport.operators.ordering import add_row_numbers
from reelreport.operators.sizes import shuffle_partitions

MAX_EPOCHS = 3
RANGES_PER_PARTITION = 4

_WORD_END = r"(?<=\S)(?=\s)"


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the tokens to sample from each document, given ``weights`` ``(source, weight)``.

    ``size`` is a document's token count and defaults to its word count. The total budget is
    ``share`` times the corpus size, split across sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and any excess is redistributed. Adds ``size``,
    ``source_size``, the source's ``target``, and ``taken`` (tokens sampled, including repeats).
    For each source, ``taken`` sums to the rounded target. The result is deterministic.

    A null text or size counts as 0, and long texts are not truncated. A null source is treated as
    a regular source. Sources without a positive weight contribute nothing, and multiple weights for
    a source are summed. Duplicate rows and rows with null ids are separate documents. Existing
    columns with the output names are overwritten. Empty input gives empty output.
    """
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    corpus = Corpus(docs)
    range_bits = (RANGES_PER_PARTITION * shuffle_partitions(docs)).bit_length()
    doc_sizes = (
        settle(corpus.select("source", size.alias("size")), "sizes")
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc"))
        .withColumn("range", F.shiftright("draw", 64 - range_bits))
    )

    source_window = Window.partitionBy("source")
    ranges = doc_sizes.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = ranges.select(
        "source",
        "range",
        _exclusive_running_sum("range_size", source_window.orderBy("range")).alias(
            "before_range"
        ),
        F.sum("range_size").over(source_window).alias("source_size"),
    )
    ranges = settle(ranges, "ranges")
    sources = ranges.select("source", "source_size").distinct()
    targets = _compute_source_targets(sources, weights, share, max_epochs)
    budgets = join_null_safe(ranges, targets, ["source"]).withColumns(
        {
            "epochs": F.expr("bigint(round(target)) DIV greatest(source_size, 1)"),
            "left_over": F.expr(
                "bigint(round(target)) % greatest(source_size, 1) - before_range"
            ),
        }
    )

    range_window = Window.partitionBy("source", "range").orderBy("draw", "doc")
    remaining_budget = F.greatest(
        F.col("left_over") - _exclusive_running_sum("size", range_window), F.lit(0)
    )
    sampled_tokens = F.col("epochs") * F.col("size") + F.least("size", remaining_budget)
    docs_with_budgets = join_null_safe(doc_sizes, budgets, ["source", "range"])
    return corpus.annotate(
        docs_with_budgets.select(
            "doc", "size", "source_size", "target", sampled_tokens.alias("taken")
        )
    )


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling through ``pattern`` over the sources sorted by name, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")]
    )
    pattern_idx = ((F.col("position") - 1) % len(pattern)).cast("int")
    return sources.select("source", F.lit(list(pattern))[pattern_idx].alias("weight"))


def explode_epochs(mix: DataFrame) -> DataFrame:
    """Explode a mix sized in words into one row per document and zero-based ``epoch`` sampling it.

    ``taken`` becomes the word count for that epoch, and a partially sampled text is truncated to it.
    """
    first_words = F.slice(F.split("text", _WORD_END), 1, F.col("taken").cast("int"))
    truncated_text = F.when(
        F.col("taken") < F.col("size"), F.array_join(first_words, "")
    )
    return (
        mix.filter("taken > 0")
        .withColumn("epoch", F.expr("explode(sequence(0L, (taken - 1) DIV size))"))
        .withColumn("taken", F.expr("least(size, taken - epoch * size)"))
        .withColumn("text", F.coalesce(truncated_text, "text"))
    )


def _compute_source_targets(
    sources: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling: proportional to weight, up to its cap."""
    grouped_weights = weights.filter("weight > 0").groupBy("source")
    source_weights = grouped_weights.agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = settle(
        join_null_safe(sources, source_weights, ["source"], "left"), "sources"
    )
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    allocation, prev_num_capped = weight * 0, -1
    while True:
        is_capped = allocation >= cap
        total_size, num_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least(F.coalesce(allocation, F.lit(0.0)), cap)
            return sources.select("source", target.alias("target"))
        allocation = weight * (share * total_size - capped_tokens) / uncapped_weight
        prev_num_capped = num_capped


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(column).over(running_window) - F.col(column)
