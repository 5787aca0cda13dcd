"""Model evaluation metrics, computed independently of Spark."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
import pandas as pd


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    """Return the ROC AUC: the probability that a positive row scores above a negative one. Ties count as half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def get_product_departments(events: pd.DataFrame) -> pd.Series:
    """Return the department of each product's latest event, excluding unknown departments."""
    latest_categories = (
        events.sort_values(["event_time", "category_code"])
        .groupby("product_id")
        .category_code.last()
    )
    departments = latest_categories.str.split(".").str[0]
    return departments[~departments.isin(["unknown", ""])]


@dataclass
class RecommendationQuality:
    users_with_a_hit: int
    distinct_products: int


def products_by_user(events: pd.DataFrame) -> dict[int, set[int]]:
    return events.groupby("user_id").product_id.agg(set).to_dict()


def recommend_most_popular(
    train_events: pd.DataFrame, top_k: int = 10
) -> dict[int, list[int]]:
    user_counts = train_events.groupby("product_id").user_id.nunique()
    ranking = user_counts.sort_values(ascending=False, kind="stable").index.tolist()
    return {
        user: [
            product
            for product in ranking[: len(seen_products) + top_k]
            if product not in seen_products
        ][:top_k]
        for user, seen_products in products_by_user(train_events).items()
    }


def evaluate_recommendations(
    recommendations: dict[int, list[int]], events: pd.DataFrame, cutoff: datetime
) -> RecommendationQuality:
    holdout = products_by_user(events[events.event_time >= cutoff])
    hits = sum(
        not holdout.get(user, set()).isdisjoint(products)
        for user, products in recommendations.items()
    )
    return RecommendationQuality(hits, len(set().union(*recommendations.values())))


def evaluate_segments(users: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of users nearest to their own segment's centroid, and the unexplained variance ratio."""
    log_features = np.log1p(users[["views", "carts", "purchases", "active_days"]])
    points = ((log_features - log_features.mean()) / log_features.std(ddof=0)).fillna(0)
    centroids = points.groupby(users.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    squared_errors = (
        (points.to_numpy() - centroids.loc[users.segment].to_numpy()) ** 2
    ).sum(axis=1)
    return (
        squared_errors <= distances.min(axis=1) + 1e-12
    ).mean(), squared_errors.sum() / (points.to_numpy() ** 2).sum()


def neighbour_agreement(
    embeddings: pd.DataFrame, events: pd.DataFrame
) -> tuple[float, float]:
    """Return the fraction of products whose nearest neighbour is in the same department, and the random baseline."""
    labelled = embeddings.join(
        get_product_departments(events).rename("department"),
        on="product_id",
        how="inner",
    )
    matrix = np.stack(labelled.embedding)
    labels = labelled.department.to_numpy()
    similarity = matrix @ matrix.T
    np.fill_diagonal(similarity, -2)
    random_baseline = (labelled.department.value_counts(normalize=True) ** 2).sum()
    return (labels[similarity.argmax(axis=1)] == labels).mean(), random_baseline
