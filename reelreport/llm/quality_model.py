"""Document quality classifier with host-level and path-level priors.

A logistic regression on text features scores each document individually. These scores are
aggregated over the whole corpus into a rate for each host and for each path within a host. Path
rates are shrunk toward their host's rate and host rates toward the corpus mean, with strengths
estimated from the data (see ``shrinkage``). The path rate then replaces the classifier's prior.
As a result, borderline pages follow the other pages on their path, confident predictions are
largely unaffected, and sites with few pages have little influence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelreport.llm.corpus import Corpus, settle
from reelreport.llm.shrinkage import fit_prior, posterior_rate, aggregate_group_stats
from reelreport.llm.text_figures import CHARACTER_CLASSES, compute_text_metrics
from reelreport.operators.joins import Lookup, join_lookups

MAX_TRAINING_ROWS = 50_000
L2_PENALTY = 0.01
MAX_NEWTON_STEPS = 100

_RATIO_FEATURES = (
    *(f"{name} / greatest(word_chars, 1)" for name in CHARACTER_CLASSES),
    "n_words / greatest(word_chars, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "1 / (1 + n_words)",
)
# All features are in [0, 1]. The square root terms allow each ratio to have a nonlinear effect.
FEATURES = ("1D", *_RATIO_FEATURES, *(f"sqrt({ratio})" for ratio in _RATIO_FEATURES))


class QualityClassifier(NamedTuple):
    """Fitted weights for ``FEATURES`` and the fraction of good documents in the training data."""

    weights: list[float]
    base_rate: float

    def log_odds(self) -> Column:
        return sum(
            weight * F.expr(feature) for weight, feature in zip(self.weights, FEATURES)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column | str,
    path: Column | str,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Estimate the probability that each document is good from ``labels`` ``(doc_id, quality)``.

    The classifier is trained on at most ``max_training_rows`` labelled documents, sampled by hash.
    Host and path rates are leave-one-out estimates over all documents. Adds ``text_score`` (the
    classifier alone), ``host_rate``, ``path_rate``, ``quality_score`` and ``kept``, which is true
    when ``quality_score`` is at least 0.5.

    Null and empty texts are scored as having no words, and long texts are never truncated. A null
    host or path forms its own group. Null labels are ignored, and multiple labels for an id are
    averaged. Without labels, all scores are 0.5. Duplicate rows and null ids are treated like any
    other row. Existing columns with the output names are overwritten, and empty input produces
    empty output.
    """
    corpus = Corpus(docs)
    metrics = corpus.select(
        "doc_id",
        F.xxhash64(host).alias("site"),
        F.xxhash64(F.xxhash64(host), path).alias("section"),
        compute_text_metrics("text").alias("figures"),
    )
    metrics = settle(metrics.select("*", "figures.*").drop("figures"), "figures")
    classifier = _fit_logistic(
        *_sample_training_data(metrics, labels, max_training_rows)
    )
    scored = metrics.select(
        "doc", "site", "section", classifier.log_odds().alias("log_odds")
    )
    scored = _add_site_rates(
        scored.withColumn("text_score", _sigmoid(F.col("log_odds")))
    )

    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.base_rate))
    quality = _sigmoid(log_likelihood_ratio + _logit(F.col("path_rate")))
    quality_cols = quality.alias("quality_score"), (quality >= 0.5).alias("kept")
    return corpus.annotate(
        scored.select("doc", "text_score", "host_rate", "path_rate", *quality_cols)
    )


def _add_site_rates(scored: DataFrame) -> DataFrame:
    section_stats = settle(
        aggregate_group_stats(scored, ["site", "section"], F.col("text_score")),
        "sections",
    )
    sums = (F.sum(name).alias(name) for name in ("n", "total", "squares"))
    site_stats = settle(section_stats.groupBy("site").agg(*sums), "sites")
    site_prior = fit_prior(site_stats)
    section_prior = fit_prior(section_stats, within=["site"])

    def build_lookup(group_stats: DataFrame, key: str) -> Lookup:
        return Lookup(
            group_stats.selectExpr(key, f"n AS {key}_n", f"total AS {key}_total"), key
        )

    def leave_one_out_rate(
        key: str, prior_mean: Column | float, strength: float
    ) -> Column:
        total_excluding_doc = F.col(f"{key}_total") - F.col("text_score")
        return posterior_rate(
            total_excluding_doc, F.col(f"{key}_n") - 1, prior_mean, strength
        )

    lookups = build_lookup(site_stats, "site"), build_lookup(section_stats, "section")
    host_rate = leave_one_out_rate("site", *site_prior)
    path_rate = leave_one_out_rate("section", host_rate, section_prior.strength)
    rates = {"host_rate": host_rate, "path_rate": path_rate}
    return join_lookups(scored, *lookups, spread_by="doc").withColumns(rates)


def _sample_training_data(
    metrics: DataFrame, labels: DataFrame, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels for up to ``max_rows`` documents from a 2x oversample."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    doc_labels = settle(doc_labels.dropna(), "labels")
    sampled_labels = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(max(doc_labels.count(), 1))) < 2 * max_rows
    )
    sample = (
        metrics.join(sampled_labels, "doc_id")
        .orderBy(F.hash("doc"), "doc")
        .limit(max_rows)
        .selectExpr("label", *FEATURES)
        .toArrow()
    )
    label, *features = (column.to_numpy() for column in sample.columns)
    return np.column_stack(features), np.clip(label, 0, 1)


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> QualityClassifier:
    """Fit an L2-regularized logistic regression using Newton's method with step halving."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            np.sum(np.logaddexp(0, log_odds) - labels * log_odds)
            + L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(len(FEATURES))
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probs - labels) + L2_PENALTY * weights
        hessian = (features.T * probs * (1 - probs)) @ features + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        current_loss = loss(weights)
        if gradient @ step < 1e-9 * (1 + current_loss):
            return QualityClassifier(
                weights.tolist(), float(labels.sum() + 1) / (len(labels) + 2)
            )
        while loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    raise RuntimeError(
        f"the quality classifier did not converge in {MAX_NEWTON_STEPS} steps"
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(rate / (1 - rate))
