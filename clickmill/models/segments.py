"""Behavioural segmentation: cluster users by their view, cart, purchase and active-day counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count_distinct,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from clickmill.functions.shop import funnel_counts
from clickmill.sources.scratch import materialise

FEATURE_COLUMNS = ("views", "carts", "purchases", "active_days")
RESTARTS = 4


def behaviour_segments(
    events: DataFrame, segments: int = 6, seed: int = 1
) -> DataFrame:
    """Return each user's counts and k-means `segment`, numbered from least to most active.

    Many users have identical counts, so k-means runs on the distinct feature vectors, weighted by user count.
    """
    user_features = materialise(
        events.groupBy("user_id").agg(
            *funnel_counts(), count_distinct("event_date").alias("active_days")
        )
    )
    scaled_cols = _standardised_logs(user_features)
    distinct_features = materialise(user_features.groupBy(*FEATURE_COLUMNS).count())
    distinct_count = distinct_features.count()
    if distinct_count < 2:
        return user_features.withColumn("segment", lit(0))
    train_df = distinct_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    # MLlib's k-means|| initialisation can yield fewer than k centres and fail. Restarts offset poor random seeding.
    k_means = KMeans(
        k=min(segments, distinct_count),
        initMode="random",
        weightCol="count",
        maxIter=60,
        tol=0.005,
    )
    models = (
        k_means.setSeed(seed + restart).fit(train_df) for restart in range(RESTARTS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    distances = [
        struct(
            _squared_distance(scaled_cols, centroid.tolist()).alias("distance"),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(sorted(best_model.clusterCenters(), key=sum))
    ]
    return user_features.withColumn("segment", array_min(array(*distances))["segment"])


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2
        for feature, coordinate in zip(features, centroid, strict=True)
    )


def _standardised_logs(user_features: DataFrame) -> list[Column]:
    """Return ln(1 + count) for each feature, scaled to mean 0 and variance 1. Constant features become 0."""
    log_cols = [log1p(name) for name in FEATURE_COLUMNS]
    stats = user_features.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()
    return [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_cols, stats)
    ]
