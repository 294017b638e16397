"""Rule-based quality filtering at the document and host level.

A host whose documents mostly fail the rules is a poor source, even for the documents that pass.
Small samples are unreliable, though (two failures out of three pages prove little), so each host's
failure rate is shrunk toward the corpus mean using a beta prior fitted to all hosts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.llm.corpus import Corpus, settle
from reelreport.llm.shrinkage import fit_prior, posterior_rate, aggregate_group_stats
from reelreport.llm.text_figures import compute_text_metrics
from reelreport.operators.joins import Lookup, join_lookups


class QualityRules(NamedTuple):
    """Thresholds for rejecting short or repetitive documents and hosts with high failure rates."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_failure_rate: float = 0.5


def apply_quality_rules(
    docs: DataFrame, host: Column | str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Flag a document as ``kept`` if both it and its ``host`` pass the rules.

    Adds the ``compute_text_metrics`` fields, ``base_failed``, ``host_failure_rate`` (after
    shrinkage), ``host_failed`` and ``kept``. Null and empty texts have no words and fail, and long
    texts are never truncated. Documents with a null host are grouped as one host. Duplicate rows
    and null ids are treated like any other row. Existing columns with the output names are
    overwritten, and empty input produces empty output.
    """
    corpus = Corpus(docs)
    metrics = corpus.select(
        F.xxhash64(host).alias("site"), compute_text_metrics("text").alias("figures")
    )
    too_short = F.col("n_words") < rules.min_words
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    doc_results = settle(
        metrics.select("doc", "site", "figures.*"), "figures"
    ).withColumn("base_failed", too_short | too_repetitive)

    host_stats = settle(
        aggregate_group_stats(
            doc_results, ["site"], F.col("base_failed").cast("double")
        ),
        "hosts",
    )
    failure_rate = posterior_rate(F.col("total"), F.col("n"), *fit_prior(host_stats))
    host_results = host_stats.select(
        "site",
        failure_rate.alias("host_failure_rate"),
        (failure_rate > rules.max_host_failure_rate).alias("host_failed"),
    )
    results = join_lookups(
        doc_results, Lookup(host_results, "site"), spread_by="doc"
    ).drop("site")
    return corpus.annotate(
        results.withColumn("kept", F.expr("NOT (base_failed OR host_failed)"))
    )
