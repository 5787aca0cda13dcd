"""Query wrappers for the streaming jobs: each replays a data folder's table as a stream and returns the final table.

The replay runs in about three batches; the job is stopped and resumed from its checkpoint before the last one.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmill import schemas
from clickmill.monitoring.journal import Journal
from clickmill.plans.queries import LOAD_DATE
from clickmill.sources.tables import load, table_path
from clickmill.streaming import layers, reports
from clickmill.streaming.feed import Feed
from clickmill.streaming.replay import replay


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Build Bronze by ingesting the landed raw files as a stream."""

    def start_job(
        session: SparkSession, journal: Journal, feed: Feed, bronze: str
    ) -> StreamingQuery:
        return layers.stream_bronze(session, journal, feed, bronze, load_date)

    return replay(load(spark, data_dir, "landed_events"), start_job, schemas.BRONZE)


def stream_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver by cleaning Bronze as a stream. The result matches the batch build."""
    return replay(
        load(spark, data_dir, "bronze_events"), layers.stream_silver, schemas.SILVER
    )


def stream_dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension from a stream of Silver events. The result matches the batch build."""
    return replay(
        load(spark, data_dir, "silver_events"), layers.stream_users, schemas.USERS
    )


def stream_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product history from a stream of Silver events. The result matches the batch build."""
    return replay(
        load(spark, data_dir, "silver_events"), layers.stream_products, schemas.PRODUCTS
    )


def stream_fact_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a stream of Silver events and the stored product history."""

    def start_job(
        session: SparkSession, journal: Journal, feed: Feed, facts: str
    ) -> StreamingQuery:
        return layers.stream_facts(
            session, journal, feed, table_path(data_dir, "gold_products"), facts
        )

    return replay(load(spark, data_dir, "silver_events"), start_job, schemas.FACTS)


def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly traffic and revenue per department from a stream of Silver events."""
    return replay(
        load(spark, data_dir, "silver_events"),
        reports.stream_sales,
        reports.HOURLY_SALES,
    ).drop("day")


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise a stream of Silver events into visits per user."""
    return replay(
        load(spark, data_dir, "silver_events"),
        reports.stream_user_visits,
        reports.VISITS,
    ).drop("day")


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cart event in a stream of Silver events, and whether it converted within a day."""
    return replay(
        load(spark, data_dir, "silver_events"),
        reports.stream_carts,
        reports.CART_OUTCOMES,
    ).drop("day")
