"""Tests for model accuracy on held-out data, absence of data leakage, and robustness to edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from clickmill import schemas
from clickmill.analytics.journeys import session_summaries
from clickmill.functions.shop import SESSION_KEY
from clickmill.functions.times import timestamp_literal
from clickmill.models import queries
from clickmill.models.anomalies import OUTLIER_DISTANCE, VARIANCE_FLOOR, score_sessions
from clickmill.models.churn import predict_churn
from clickmill.models.embeddings import compute_product_embeddings
from clickmill.models.forecast import forecast_purchases
from clickmill.models.imputation import predict_departments
from clickmill.models.propensity import predict_purchase_propensity
from clickmill.models.recommendations import (
    CART_INTEREST,
    GLOBAL_POPULARITY_WEIGHT,
    PURCHASE_INTEREST,
    recommend,
)
from clickmill.models.segments import behaviour_segments
from clickmill.sources.tables import load, table_path
from tests import accuracy
from tests.support import (
    MINUTES_PER_DAY,
    assert_same_table,
    at,
    event,
    frame,
    get_sample_folder,
    save,
)


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    return pd.read_parquet(table_path(get_sample_folder("sf0.1"), "silver_events"))


@pytest.fixture
def on_sample(spark):
    return lambda query: query(spark, get_sample_folder("sf0.1")).toArrow().to_pandas()


@pytest.fixture
def odd_events(spark, odd_folder):
    return load(spark, odd_folder, "silver_events")


def collect_recommendation_lists(recommendations: pd.DataFrame) -> dict[int, list[int]]:
    ranked_by_user = recommendations.sort_values("list_rank").groupby("user_id")
    assert (
        ranked_by_user.cumcount() + 1
    ).sort_index().tolist() == recommendations.list_rank.tolist()
    return ranked_by_user.product_id.agg(list).to_dict()


def test_purchase_propensity_meets_auc_threshold_and_is_calibrated(on_sample):
    sessions = on_sample(queries.purchase_propensity)
    assert accuracy.area_under_curve(sessions.purchased, sessions.score) >= 0.58
    assert sessions.score.mean() == pytest.approx(sessions.purchased.mean(), abs=0.07)


def test_churn_scores_meet_auc_threshold(on_sample):
    users = on_sample(queries.user_churn)
    assert accuracy.area_under_curve(users.churned, users.score) >= 0.68


def test_recommendations_approach_popularity_hit_rate_with_higher_coverage(
    on_sample, sample
):
    model_lists = collect_recommendation_lists(
        on_sample(queries.product_recommendations)
    )
    baseline_lists = accuracy.recommend_most_popular(
        sample[sample.event_time < queries.CUTOFF]
    )
    model_metrics, baseline_metrics = (
        accuracy.evaluate_recommendations(lists, sample, queries.CUTOFF)
        for lists in (model_lists, baseline_lists)
    )
    assert model_lists.keys() == baseline_lists.keys()
    assert model_metrics.users_with_a_hit >= 0.9 * baseline_metrics.users_with_a_hit
    assert model_metrics.distinct_products >= 3 * baseline_metrics.distinct_products


def test_segments_have_low_within_cluster_variance(on_sample):
    users = on_sample(queries.user_segments)
    nearest_centroid_rate, unexplained_variance = accuracy.evaluate_segments(users)
    assert set(users.segment) == set(range(6))
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.3


def test_department_predictions_beat_majority_class_baseline(on_sample):
    products = on_sample(queries.category_imputation)
    held_out = products[products.role == "test"]
    majority_class = products[products.role == "train"].known_l1.mode()[0]
    assert (held_out.predicted_l1 == held_out.known_l1).mean() >= (
        held_out.known_l1 == majority_class
    ).mean() + 0.2


def test_forecast_beats_mean_baseline(on_sample):
    forecasts = on_sample(queries.demand_forecast)
    assert (forecasts.forecast - forecasts.actual).abs().sum() < (
        forecasts.baseline - forecasts.actual
    ).abs().sum()


def test_nearest_neighbour_department_agreement_beats_chance(on_sample, sample):
    agreement, chance_agreement = accuracy.neighbour_agreement(
        on_sample(queries.product_embeddings), sample
    )
    assert agreement >= 2 * chance_agreement


def test_scraping_and_card_testing_sessions_score_as_anomalies(spark):
    # Both sessions are synthetic.
    scraper_events = [
        event(second / 60, user_session="scraper", product_id=second)
        for second in range(300)
    ]
    card_testing_events = [
        event(minute, user_session="tester", event_type="purchase", price=0.5)
        for minute in range(25)
    ]
    events = load(spark, get_sample_folder("sf0.01"), "silver_events").union(
        frame(spark, scraper_events + card_testing_events)
    )
    sessions = score_sessions(events).toArrow().to_pandas().set_index("user_session")
    assert (sessions.score.rank(pct=True)[["scraper", "tester"]] > 0.99).all()
    assert sessions.main_reason["tester"] == "purchases"


def test_session_scores_match_numpy_mahalanobis_distances(odd_events):
    sessions = session_summaries(odd_events).join(
        score_sessions(odd_events).select(*SESSION_KEY, "score"), list(SESSION_KEY)
    )
    sessions_pdf = sessions.toArrow().to_pandas()
    events_per_minute = (
        sessions_pdf.event_count * 60 / (sessions_pdf.duration_seconds + 60)
    )
    features = np.log(
        [
            sessions_pdf.event_count,
            1 + events_per_minute,
            sessions_pdf.product_count,
            1 + sessions_pdf.carts,
            1 + sessions_pdf.purchases,
        ]
    )
    features = np.vstack([features, np.log1p(sessions_pdf.revenue.abs())]).T

    def compute_distances(training_features: np.ndarray) -> np.ndarray:
        centred = features - training_features.mean(axis=0)
        covariance = np.cov(training_features.T, ddof=0) + VARIANCE_FLOOR * np.eye(6)
        return np.sqrt((centred @ np.linalg.inv(covariance) * centred).sum(axis=1))

    assert sessions_pdf.score.to_numpy() == pytest.approx(
        compute_distances(features[compute_distances(features) <= OUTLIER_DISTANCE])
    )


def test_anomaly_score_increases_with_revenue_and_stays_finite_on_overflow(spark):
    normal_events = [event(0, user_id=user_id) for user_id in range(200)]
    large_purchases = [
        event(0, user_session=f"{price}", event_type="purchase", price=price)
        for price in (1e16, 1e100, 1e308)
    ]
    scores = dict(
        score_sessions(frame(spark, normal_events + large_purchases * 2))
        .select("user_session", "score")
        .collect()
    )
    assert (
        scores["s"]
        < scores["1e+16"]
        < scores["1e+100"]
        < scores["1e+308"]
        < float("inf")
    )


def test_each_profile_gets_own_segment_when_fewer_profiles_than_segments(spark):
    profiles = {
        0: [None],
        1: ["view", "view"],
        2: ["view", "cart", "purchase", "purchase"],
    }
    events = [
        event(0, user_id=user_id, event_type=event_type)
        for user_id in range(30)
        for event_type in profiles[user_id % 3]
    ]
    assert {
        (row.user_id % 3, row.segment)
        for row in behaviour_segments(frame(spark, events)).collect()
    } == {(profile_id, profile_id) for profile_id in profiles}


def test_purchase_propensity_ignores_events_after_session_start(odd_events):
    cutoff = at(MINUTES_PER_DAY)
    session_start = at(2 * MINUTES_PER_DAY)
    first_events = frame(
        odd_events.sparkSession,
        [
            event(2 * MINUTES_PER_DAY, user_id=user_id, user_session="new")
            for user_id in (7, 8)
        ],
    )
    future_events = frame(
        odd_events.sparkSession,
        [
            event(
                2 * MINUTES_PER_DAY + 1,
                user_id=7,
                user_session="new",
                event_type="purchase",
            )
        ],
    )
    all_events = odd_events.union(first_events).union(future_events)
    with_future, without_future = (
        predict_purchase_propensity(events, cutoff)
        .where("user_session = 'new'")
        .drop("purchased")
        .toArrow()
        for events in (
            all_events,
            all_events.where(col("event_time") <= timestamp_literal(session_start)),
        )
    )
    assert_same_table(with_future, without_future)
    assert [0 < score < 1 for score in without_future["score"].to_pylist()] == [
        True,
        True,
    ]


def test_churn_scores_ignore_events_after_cutoff(odd_events):
    cutoff = at(15 * MINUTES_PER_DAY)
    past_events = odd_events.where(col("event_time") < timestamp_literal(cutoff))
    assert_same_table(
        *(
            predict_churn(events, cutoff).drop("churned")
            for events in (odd_events, past_events)
        )
    )


def test_forecast_ignores_events_in_forecast_horizon(odd_events):
    forecast_start = at(7 * MINUTES_PER_DAY).date()
    past_events = odd_events.where(col("event_date") < forecast_start)
    assert_same_table(
        *(
            forecast_purchases(events, forecast_start).drop("actual")
            for events in (odd_events, past_events)
        )
    )


def test_department_predictions_ignore_held_out_labels(odd_events):
    modified_category = when(col("product_id") % 5 == 0, "other.code").otherwise(
        col("category_code")
    )
    variants = odd_events, odd_events.withColumn("category_code", modified_category)
    assert_same_table(
        *(
            predict_departments(events).select("product_id", "predicted_l1")
            for events in variants
        )
    )


def test_recommendations_match_brute_force_scoring(spark, sliced):
    # Add a synthetic crawler that has viewed all but three products.
    sample_events = load(spark, get_sample_folder("sf0.001"), "silver_events")
    crawled_ids = [
        row.product_id
        for row in sample_events.select("product_id").distinct().collect()
    ][3:]
    events = sample_events.union(
        frame(
            spark,
            [event(0, user_id=-1, product_id=product_id) for product_id in crawled_ids],
        )
    )
    events_pdf = events.toArrow().to_pandas()
    events_pdf["interest"] = events_pdf.event_type.map(
        {"purchase": PURCHASE_INTEREST, "cart": CART_INTEREST}
    ).fillna(1)
    interest_matrix = events_pdf.pivot_table("interest", "product_id", "user_id", "max")
    category = events_pdf.groupby("product_id").category_code.agg(
        lambda codes: codes.mode().max()
    )
    user_counts = interest_matrix.count(axis=1)
    category_affinity = (
        interest_matrix.groupby(category)
        .transform("sum")
        .div(user_counts.groupby(category).transform("sum"), axis=0)
    )
    scores = (
        (category_affinity + GLOBAL_POPULARITY_WEIGHT / user_counts.sum())
        .mul(user_counts, axis=0)
        .where(interest_matrix.isna())
    )
    expected = {
        user_id: list((-scores[user_id].dropna()).sort_values(kind="stable").index[:10])
        for user_id in scores
    }

    assert (
        collect_recommendation_lists(recommend(events).toArrow().to_pandas())
        == expected
    )
    assert len(expected[-1]) == 3


def test_embeddings_have_unit_norm_including_isolated_products(odd_events):
    isolated_product_events = frame(
        odd_events.sparkSession,
        [event(0, product_id=555, user_id=-user_id) for user_id in range(100, 105)],
    )
    embeddings = {
        row.product_id: row.embedding
        for row in compute_product_embeddings(
            odd_events.union(isolated_product_events)
        ).collect()
    }
    assert 555 in embeddings
    assert {len(vector) for vector in embeddings.values()} == {32}
    assert np.linalg.norm(list(embeddings.values()), axis=1) == pytest.approx(1)


@pytest.mark.parametrize("event_count", [0, 1])
@pytest.mark.parametrize(
    "model", [behaviour_segments, score_sessions, predict_departments]
)
def test_models_handle_empty_and_single_row_input(spark, model, event_count):
    assert (
        len(model(frame(spark, [event(0)] * event_count, schemas.SILVER)).collect())
        == event_count
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.purchase_propensity,
        queries.user_churn,
        queries.product_recommendations,
        queries.demand_forecast,
        queries.product_embeddings,
    ],
)
def test_empty_input_returns_no_predictions(spark, tmp_path, query):
    save(tmp_path / "silver_events.parquet", [])
    assert query(spark, str(tmp_path)).collect() == []
