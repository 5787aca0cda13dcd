"""Report entry points that load their input tables from a data directory."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmill import schemas
from clickmill.analytics import (
    affinity,
    customers,
    journeys,
    products,
    sales,
    sketches,
    traffic,
)
from clickmill.operators import history
from clickmill.operators.joins import union_by_name
from clickmill.plans.layers import copy_by_day
from clickmill.sources.scratch import create_scratch_folder
from clickmill.sources.tables import load, read_table, write_table

SNAPSHOT_DAYS = tuple(date(2024, 1, 1) + timedelta(weeks=week) for week in range(9))
PRICE_REPORT_TIME = datetime(2024, 2, 26)
FIRST_SALES_DAY = date(2024, 1, 15)
LAST_SALES_DAY = date(2024, 2, 11)


def product_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price, category and brand history, with the event activity for each version."""
    return history.timeline(_load_events(spark, data_dir))


def dim_products_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current category, brand and price."""
    return history.get_current_states(_load_events(spark, data_dir))


def catalog_as_of(
    spark: SparkSession, data_dir: str, days: Sequence[date] = SNAPSHOT_DAYS
) -> DataFrame:
    """Return a product catalog snapshot as of the start of each given day."""
    return products.catalog_snapshots(_load_product_history(spark, data_dir), days)


def price_history_stats(
    spark: SparkSession, data_dir: str, report_time: datetime = PRICE_REPORT_TIME
) -> DataFrame:
    """Compute each product's price range, time-weighted mean price and share of time at a discount."""
    return products.price_statistics(
        _load_product_history(spark, data_dir), report_time
    )


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a product's views and purchases in the week before and after each price change."""
    return products.activity_around_price_changes(
        _load_product_history(spark, data_dir), _load_facts(spark, data_dir)
    )


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how purchases per view vary with a product's price, by department."""
    return products.estimate_price_sensitivity(_load_events(spark, data_dir))


def fact_by_date(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_SALES_DAY,
    last_day: date = LAST_SALES_DAY,
) -> DataFrame:
    """Compute daily traffic, buyers and revenue for a date range from a date-partitioned copy of the fact table."""
    partitioned_path = f"{create_scratch_folder(spark, 'facts')}/by_date"
    copy_by_day(_load_facts(spark, data_dir), partitioned_path, "event_date")
    return sales.daily_sales(
        read_table(spark, partitioned_path, schemas.FACTS), first_day, last_day
    )


def revenue_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up purchases, buyers and revenue by subcategory, by department and in total."""
    categories = load(spark, data_dir, "gold_categories")
    return sales.category_rollup(
        _load_facts(spark, data_dir), _load_product_history(spark, data_dir), categories
    )


def revenue_price_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's revenue at paid, version and latest prices to show the effect of ignoring price history."""
    return sales.revenue_by_price_basis(
        _load_facts(spark, data_dir), _load_product_history(spark, data_dir)
    )


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per department and week."""
    return sales.best_sellers(_load_events(spark, data_dir))


def brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's share of department revenue week over week."""
    return sales.weekly_brand_share(_load_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ordered funnel from view to cart to purchase, by day and department."""
    return journeys.funnel(_load_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart items abandoned for at least a day, with their cart price and latest price."""
    return journeys.abandoned_carts(_load_events(spark, data_dir))


def purchase_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the user's views of the product in the week before each purchase."""
    return journeys.views_before_purchases(_load_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's duration, event and product counts, entry and exit products, and revenue."""
    return journeys.session_summaries(_load_events(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between departments, including session entries and exits."""
    return journeys.count_department_transitions(_load_events(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative revenue per user for each weekly cohort."""
    return customers.weekly_cohorts(
        load(spark, data_dir, "gold_users"), _load_facts(spark, data_dir)
    )


def user_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed users per week across Gold facts and Silver events."""
    activity = union_by_name(
        loader(spark, data_dir).select("user_id", "event_date")
        for loader in (_load_facts, _load_events)
    )
    return customers.weekly_lifecycle(activity, load(spark, data_dir, "gold_users"))


def user_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_load_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active user counts for each day."""
    return customers.active_users(_load_events(spark, data_dir))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve user IDs to person IDs using shared session tokens."""
    return customers.resolve_user_identities(_load_events(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and spikes by comparing hourly traffic with the same hour in the previous four weeks."""
    return traffic.detect_hourly_anomalies(_load_events(spark, data_dir))


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely crawlers (users with 20 or more events in one minute) that other reports may need to exclude."""
    return traffic.detect_high_rate_users(_load_events(spark, data_dir))


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs with at least two buyers in common, for cross-selling."""
    return affinity.co_purchases(_load_events(spark, data_dir))


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find substitute products: pairs whose viewers have a Jaccard similarity of at least 0.4. No pairs are missed."""
    return affinity.find_substitutes(_load_events(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four categories, for planning bundles and shop layout."""
    return affinity.find_category_itemsets(_load_events(spark, data_dir))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the browsing graph."""
    return affinity.compute_product_pagerank(_load_events(spark, data_dir))


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per department by day, by week and overall, from a stored table of daily sketches."""
    sketch_path = f"{create_scratch_folder(spark, 'reach')}/daily"
    daily_sketches = sketches.daily_reach_sketches(_load_events(spark, data_dir))
    write_table(daily_sketches, sketch_path)
    return sketches.reach(read_table(spark, sketch_path, daily_sketches.schema))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per department and event type."""
    return sketches.price_quantiles(_load_events(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, users, sessions and brands that each account for at least 1% of all events."""
    return sketches.find_hot_keys(
        _load_events(spark, data_dir),
        ["product_id", "user_id", "user_session", "brand"],
    )


def _load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_events")


def _load_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gold_products")


def _load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "gold_facts")
