"""Queries that run the models on a data directory's Silver table. Predictive models are backtested from a cutoff."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.functions.times import timestamp_literal
from clickmill.models.anomalies import score_sessions
from clickmill.models.churn import predict_churn
from clickmill.models.embeddings import compute_product_embeddings
from clickmill.models.forecast import forecast_purchases
from clickmill.models.imputation import predict_departments
from clickmill.models.propensity import predict_purchase_propensity
from clickmill.models.recommendations import recommend
from clickmill.models.segments import behaviour_segments
from clickmill.sources.tables import load

CUTOFF = datetime(2024, 4, 8)
FIRST_FORECAST_DAY = date(2024, 4, 15)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the purchase probability at session start and the actual outcome for sessions from the cutoff onwards."""
    return predict_purchase_propensity(_load_events(spark, data_dir), cutoff)


def user_churn(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the two-week churn probability and the actual outcome for each user seen before the cutoff."""
    return predict_churn(_load_events(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Rank the top ten products for each user, excluding those they interacted with before the cutoff."""
    return recommend(
        _load_events(spark, data_dir).filter(
            col("event_time") < timestamp_literal(cutoff)
        )
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of six behavioural segments."""
    return behaviour_segments(_load_events(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for every product, primarily to impute unknown categories."""
    return predict_departments(_load_events(spark, data_dir))


def demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast one week of daily purchases per department, alongside actuals and a baseline."""
    return forecast_purchases(_load_events(spark, data_dir), first_day)


def product_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 32-dimensional product embeddings from sessions, for similarity search."""
    return compute_product_embeddings(_load_events(spark, data_dir))


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and main reason, to surface scrapers and fraud that static rules miss."""
    return score_sessions(_load_events(spark, data_dir))


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_events")
