"""Sales and revenue by day, category, brand and product."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import (
    UNKNOWN,
    department,
    funnel_counts,
    has_session,
    is_event_type,
    revenue,
    total,
)
from clickmill.functions.times import hour_start, week_start
from clickmill.operators.history import get_latest_versions
from clickmill.operators.joins import join_aggregate, union_by_name


def daily_sales(facts: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute daily traffic, users, buyers and revenue for an inclusive date range.

    The date filter allows partition pruning on a date-partitioned table. Aggregating by session and then by user gives
    all three distinct counts without duplicating the rows for each one.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("event_count", "views", "carts", "purchases")
    ]
    return (
        facts.filter(col("event_date").between(first_day, last_day))
        .groupBy("event_date", "user_id", "user_session")
        .agg(
            count("*").alias("event_count"),
            *funnel_counts(),
            revenue("price_at_event").alias("revenue"),
        )
        .groupBy("event_date", "user_id")
        .agg(
            *sums,
            count_if(has_session()).alias("sessions"),
            F.sum("revenue").alias("revenue"),
        )
        .groupBy("event_date")
        .agg(
            *sums,
            count("*").alias("user_count"),
            count_if(col("purchases") > 0).alias("buyers"),
            F.sum("sessions").alias("session_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def hourly_sales(events: DataFrame) -> DataFrame:
    """Aggregate traffic and revenue by hour and department. Supports batch and streaming DataFrames."""
    return events.groupBy(
        hour_start(col("event_time")).alias("hour_start"),
        department().alias("category_l1"),
    ).agg(count("*").alias("event_count"), *funnel_counts(), revenue().alias("revenue"))


def category_rollup(
    facts: DataFrame, history: DataFrame, categories: DataFrame
) -> DataFrame:
    """Roll up purchases, buyers and revenue by subcategory (depth 2), department (1) and grand total (0).

    Purchases with no matching product version or category are grouped under `unknown`.
    """
    levels = ["category_l1", "category_l2"]
    category_lookup = categories.groupBy("category_id").agg(
        min_by(struct(*levels), "category_code").alias("levels")
    )
    purchases = facts.filter(is_event_type("purchase")).join(
        history.select("product_sk", "category_id"), "product_sk", "left"
    )
    rolled_up = (
        join_aggregate(purchases, category_lookup, "category_id", "left")
        .withColumns(
            {name: coalesce(f"levels.{name}", lit(UNKNOWN)) for name in levels}
        )
        .rollup(*levels)
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            revenue("price_at_event").alias("revenue"),
        )
    )
    # A rollup of empty input has no grand total row, so add a placeholder row to guarantee one.
    placeholder_row = facts.sparkSession.range(1, numPartitions=1).drop("id")
    metrics = [total(name).alias(name) for name in ("purchases", "buyers", "revenue")]
    depth = sum(col(name).isNotNull().cast("int") for name in levels)
    return (
        union_by_name([rolled_up, placeholder_row])
        .groupBy(*levels)
        .agg(*metrics)
        .select(depth.alias("depth"), "*")
    )


def revenue_by_price_basis(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each brand's revenue at the paid price, the product version's price and the product's latest price."""
    latest_versions = get_latest_versions(
        history.select("product_id", "product_sk", "valid_from", "price")
    )
    version_sales = (
        facts.filter(is_event_type("purchase"))
        .groupBy("product_sk")
        .agg(
            count("*").alias("purchases"),
            count(finite_or_null(col("price_at_event"))).alias("paid"),
            revenue("price_at_event").alias("revenue"),
        )
        .join(history, "product_sk")
    )
    sales_with_prices = join_aggregate(
        version_sales,
        latest_versions.select("product_id", col("price").alias("latest_price")),
        "product_id",
    )
    version_price = finite_or_null(col("price"))
    latest_price = finite_or_null(col("latest_price"))
    is_comparable = version_price.isNotNull() & latest_price.isNotNull()
    comparable_count = when(is_comparable, col("paid"))
    return sales_with_prices.groupBy("brand").agg(
        F.sum("purchases").alias("purchases"),
        total(comparable_count).alias("compared"),
        total(when(version_price != latest_price, comparable_count)).alias("repriced"),
        total(when(is_comparable, col("revenue"))).alias("paid_revenue"),
        total(comparable_count * version_price).alias("version_revenue"),
        total(comparable_count * latest_price).alias("latest_revenue"),
    )


def best_sellers(events: DataFrame, places: int = 10) -> DataFrame:
    """Return the top `places` products by purchase count for each week and department.

    Spark also applies the rank limit before the window shuffle, so a large department shuffles only its top candidates.
    """
    rank_window = Window.partitionBy("week_start", "category_l1").orderBy(
        desc("purchases"), desc("buyers"), "product_id"
    )
    return (
        _weekly_purchases(events)
        .groupBy("week_start", "category_l1", "product_id")
        .agg(
            count("*").alias("purchases"),
            count_distinct("user_id").alias("buyers"),
            revenue().alias("revenue"),
        )
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= places)
        .select(
            "week_start",
            "category_l1",
            "sales_rank",
            "product_id",
            "purchases",
            "buyers",
            "revenue",
        )
    )


def weekly_brand_share(events: DataFrame) -> DataFrame:
    """Compute each brand's share of weekly department revenue, along with its share in the previous calendar week."""
    market_key = ["week_start", "category_l1"]
    # Explode each purchase into its own week and the next (as prior-week revenue) to avoid a self-join.
    brand_revenue = (
        _weekly_purchases(events.filter(finite_or_null(col("price")) > 0))
        .withColumn("age", explode(lit([0, 7])))
        .groupBy(
            date_add("week_start", "age").alias("week_start"), "category_l1", "brand"
        )
        .agg(
            F.sum(when(col("age") == 0, col("price"))).alias("revenue"),
            F.sum(when(col("age") > 0, col("price"))).alias("earlier"),
        )
    )
    market_totals = brand_revenue.groupBy(*market_key).agg(
        F.sum("revenue").alias("all_revenue"), F.sum("earlier").alias("all_earlier")
    )
    return join_aggregate(
        brand_revenue.filter(col("revenue").isNotNull()), market_totals, market_key
    ).select(
        *market_key,
        "brand",
        "revenue",
        (col("revenue") / col("all_revenue")).alias("share"),
        (coalesce("earlier", lit(0.0)) / col("all_earlier")).alias("prev_share"),
    )


def _weekly_purchases(events: DataFrame) -> DataFrame:
    grouping_columns = {
        "week_start": week_start(col("event_date")),
        "category_l1": department(),
    }
    return events.filter(is_event_type("purchase")).withColumns(grouping_columns)
