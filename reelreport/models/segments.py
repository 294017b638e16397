"""Cluster films by popularity, average days rented and late-return rate using k-means."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelreport.session import run_concurrently
from reelreport.sources.scratch import materialize

CLUSTERING_FEATURES = (
    "log1p(times_rented)",
    "double(average_days_rented)",
    "double(percentage_returned_late)",
)

# k-means|| tends to place centroids on outliers and random initialisation to miss them; try both.
INIT_MODES = ("k-means||", "k-means||", "random")
MAX_ATTEMPTS = 5
MAX_STEPS = 300


def segment_films(summary: DataFrame, segments: int = 5) -> DataFrame:
    """Assign a zero-based ``segment`` to each summary row with a non-null ``average_days_rented``.

    Features are standardised to give them equal weight. They come from integer or rounded values,
    so most films share a feature vector; the model is fitted on distinct points weighted by count.
    """
    films_df = summary.filter("average_days_rented IS NOT NULL")
    feature_stats = films_df.selectExpr(
        *(
            f"struct(avg({f}), IF(min({f}) < max({f}), stddev_pop({f}), 0))"
            for f in CLUSTERING_FEATURES
        )
    ).first()
    if not any(stddev for _, stddev in feature_stats):
        return films_df.selectExpr("film_id", "genre_name", "0 AS segment")

    scaled_features = (
        (F.expr(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(CLUSTERING_FEATURES, feature_stats)
    )
    films_df = films_df.withColumn("point", F.array(*scaled_features))
    points_df = materialize(
        films_df.groupBy("point").count().sortWithinPartitions("point"), "points"
    )
    model = _fit_best_kmeans(
        points_df.withColumn("features", array_to_vector("point")), segments
    )
    segmented_df = model.transform(
        films_df.withColumn("features", array_to_vector("point"))
    )
    return segmented_df.select("film_id", "genre_name", "segment")


def _fit_best_kmeans(points_df: DataFrame, segments: int) -> KMeansModel:
    """Fit several models and return the lowest-cost one that converged with no empty cluster."""

    def fit_kmeans(init_mode: str, seed: int) -> KMeansModel:
        params = {
            "weightCol": "count",
            "predictionCol": "segment",
            "maxIter": MAX_STEPS,
        }
        return KMeans(k=segments, initMode=init_mode, seed=seed, **params).fit(
            points_df
        )

    expected_clusters = min(segments, points_df.count())
    seeds = count()
    for _ in range(MAX_ATTEMPTS):
        fit_tasks = (
            partial(fit_kmeans, init_mode, next(seeds)) for init_mode in INIT_MODES
        )
        models = run_concurrently(points_df.sparkSession, *fit_tasks)
        converged = (model for model in models if model.summary.numIter < MAX_STEPS)
        for model in sorted(converged, key=lambda model: model.summary.trainingCost):
            if (
                sum(size > 0 for size in model.summary.clusterSizes)
                == expected_clusters
            ):
                return model
    raise RuntimeError(f"no start converged to {expected_clusters} segments")
