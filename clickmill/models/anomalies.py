"""Multivariate anomaly detection for sessions, based on event rate, product variety and purchase activity."""

import sys

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    greatest,
    lit,
    ln,
    log1p,
    sqrt,
    struct,
)

from clickmill.analytics.journeys import session_summaries
from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import SESSION_KEY
from clickmill.sources.scratch import materialise

# Added to every variance so that small deviations in a near-constant feature cannot inflate the distance.
VARIANCE_FLOOR = 0.01

# Sessions beyond this distance are excluded from the second fit so that heavy bot traffic is not scored as normal.
OUTLIER_DISTANCE = 5.0


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session's metrics, anomaly `score` and most anomalous feature (`main_reason`).

    The score is the Mahalanobis distance from the mean, in standard deviations. It also detects sessions
    whose features are individually normal but jointly unusual, such as many purchases with few views.
    """
    sessions = materialise(session_summaries(events))
    events_per_minute = col("event_count") * 60 / (col("duration_seconds") + 60)
    features = {
        "length": ln("event_count"),
        "pace": log1p(events_per_minute),
        "breadth": ln("product_count"),
        "carts": log1p("carts"),
        "purchases": log1p("purchases"),
        # A sum of finite prices can still overflow a double; clamp it to the largest finite value.
        "spend": log1p(
            coalesce(finite_or_null(F.abs("revenue")), lit(sys.float_info.max))
        ),
    }
    feature_cols = list(features.values())
    initial_distance, _ = _fit_distances(sessions, feature_cols)
    distance, z_scores = _fit_distances(
        sessions.filter(initial_distance <= OUTLIER_DISTANCE), feature_cols
    )
    reasons = (
        struct(F.abs(z).alias("size"), lit(name).alias("name"))
        for name, z in zip(features, z_scores)
    )
    return sessions.select(
        *SESSION_KEY,
        "started_at",
        "event_count",
        events_per_minute.alias("events_per_minute"),
        "product_count",
        "purchases",
        "revenue",
        distance.alias("score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )


def _fit_distances(
    sessions: DataFrame, features: list[Column]
) -> tuple[Column, list[Column]]:
    """Fit the mean and covariance; return expressions for the Mahalanobis distance and per-feature z-scores."""
    indices = range(len(features))
    covariance_exprs = (
        covar_pop(features[row], features[column])
        for row in indices
        for column in range(row + 1)
    )
    means, lower_triangle = sessions.agg(
        array(*map(avg, features)), array(*covariance_exprs)
    ).first()
    covariance = VARIANCE_FLOOR * np.eye(len(features))
    covariance[np.tril_indices(len(features))] += [
        entry or 0.0 for entry in lower_triangle
    ]
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred = [feature - (mean or 0.0) for feature, mean in zip(features, means)]
    squares = (
        sum(centred[column] * whitening[row][column] for column in range(row + 1)) ** 2
        for row in indices
    )
    return sqrt(sum(squares)), [
        centred[i] / float(covariance[i, i]) ** 0.5 for i in indices
    ]
