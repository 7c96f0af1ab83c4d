"""Cluster users into segments by their activity counts per source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmill.marts.activity import count_rows_per_user
from feedmill.storage.scratch import materialize

_MAX_FIT_ATTEMPTS = 10


def user_segments(
    sources: Mapping[str, DataFrame], num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's ``segment`` and one row count column named after each source.

    Counts are log-transformed so that a few very active users don't dominate the clustering. Most
    users share a feature vector with others, so k-means is fitted on distinct vectors weighted by
    user count, which gives the same centroids from far fewer rows.
    """
    user_counts = materialize(count_rows_per_user(sources), "segments")
    features = array_to_vector(F.array(*(F.log1p(name) for name in sources))).alias(
        "features"
    )
    points = (
        user_counts.groupBy(*sources)
        .agg(F.count("*").alias("users"))
        .select(features, "users")
    )
    points.persist()
    try:
        num_points = points.count()
        if num_points < 2:
            return user_counts.withColumn("segment", F.lit(0))
        model = _fit_kmeans(points, min(num_segments, num_points), seed)
    finally:
        points.unpersist()
    return model.transform(user_counts.select("*", features)).drop("features")


def _fit_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new initialization in the rare case of an empty cluster."""
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            weightCol="users",
            predictionCol="segment",
            initSteps=2 + attempt,
            maxIter=200,
            tol=1e-4,
            seed=seed + attempt,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            break
    return model
