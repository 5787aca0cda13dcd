"""Product analytics: point-in-time catalog snapshots, price statistics and price sensitivity."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    ln,
    max_by,
    struct,
    try_divide,
    when,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import department, is_event_type
from clickmill.functions.times import timestamp_literal
from clickmill.operators.history import with_version_window_columns
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.operators.ordered import KeyOrder, following, previous, running_total
from clickmill.sources.scratch import checkpoint


def catalog_snapshots(history: DataFrame, snapshot_dates: Sequence[date]) -> DataFrame:
    """Return each product's version as of the start of each date, taking the latest `valid_from` on overlaps."""
    snapshot_time = col("snapshot_date").cast("timestamp_ntz")
    version = struct("product_sk", "category_id", "brand", "price", "valid_from")
    return (
        history.withColumn(
            "snapshot_date", explode(lit(list(snapshot_dates)).cast("array<date>"))
        )
        .filter(
            (col("valid_from") <= snapshot_time)
            & (col("valid_to").isNull() | (col("valid_to") > snapshot_time))
        )
        .groupBy("snapshot_date", "product_id")
        .agg(max_by(version, struct("valid_from", "product_sk")).alias("version"))
        .select("snapshot_date", "product_id", "version.*")
    )


def price_statistics(history: DataFrame, report_time: datetime) -> DataFrame:
    """Compute each product's price range, time-weighted mean price and share of time below its maximum price.

    Each version's end is capped at the next version's start, so overlapping intervals are not double-counted.
    """
    effective_end = least("valid_to", "next_start", timestamp_literal(report_time))
    # Use decimal seconds so the discounted share is exactly 0 for a product with a single price.
    seconds = (effective_end - col("valid_from")).cast("decimal(18,6)")
    per_price = (
        with_version_window_columns(history, next_start=following("valid_from"))
        .filter((seconds > 0) & finite_or_null(col("price")).isNotNull())
        .groupBy("product_id", "price")
        .agg(count("*").alias("versions"), F.sum(seconds).alias("seconds"))
    )
    priced_seconds = F.sum("seconds")
    return per_price.groupBy("product_id").agg(
        F.sum("versions").alias("version_count"),
        priced_seconds.cast("double").alias("priced_seconds"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        (F.sum(col("price") * col("seconds")) / priced_seconds).alias("avg_price"),
        (
            (priced_seconds - max_by("seconds", "price")).cast("double")
            / priced_seconds
        ).alias("discounted_share"),
    )


def price_changes(history: DataFrame) -> DataFrame:
    """Return price changes between consecutive product versions where both prices are non-null and finite."""
    version_prices = history.select(
        "product_id",
        "product_sk",
        "valid_from",
        finite_or_null(col("price")).alias("new_price"),
    )
    return (
        with_version_window_columns(version_prices, old_price=previous("new_price"))
        .filter(col("old_price") != col("new_price"))
        .select(
            "product_id",
            col("valid_from").alias("changed_at"),
            "old_price",
            "new_price",
        )
    )


def activity_around_price_changes(
    history: DataFrame, facts: DataFrame, window_duration: timedelta = timedelta(days=7)
) -> DataFrame:
    """Count a product's views and purchases within `window_duration` before and after each price change.

    A frequently repriced product can have thousands of overlapping windows. To avoid a range join of facts to changes,
    read the product's running counts at the three window boundaries of each change and take the differences.
    """
    activity = (
        facts.filter(is_event_type("view", "purchase"))
        .join(history.select("product_sk", "product_id"), "product_sk")
        .groupBy("product_id", col("event_time").alias("at"))
        .agg(
            count_if(is_event_type("view")).alias("view"),
            count_if(is_event_type("purchase")).alias("purchase"),
        )
    )
    boundaries = (
        price_changes(history)
        .withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("at", col("changed_at") + lit(window_duration) * col("side"))
    )
    timeline = checkpoint(union_by_name([boundaries, activity]))
    # Boundary rows have a null `view` count, so they sort before activity with the same timestamp.
    running_counts = KeyOrder(timeline, ["product_id"], ["at"]).scan(
        timeline,
        ties=["view"],
        views=running_total("view"),
        purchases=running_total("purchase"),
    )

    def count_in_window(name: str, side: int) -> Column:
        return F.sum(
            when(col("side") == side, col(name)).when(
                col("side") == side - 1, -col(name)
            )
        )

    metrics = [
        count_in_window(name, side).alias(f"{name}_{period}")
        for side, period in enumerate(["before", "after"])
        for name in ("views", "purchases")
    ]
    changes = running_counts.filter(col("side").isNotNull()).groupBy(
        "product_id", "changed_at", "old_price", "new_price"
    )
    return changes.agg(*metrics)


def estimate_price_sensitivity(events: DataFrame) -> DataFrame:
    """Estimate the within-product slope of purchases per view against log price for each department.

    Uses weighted least squares with product fixed effects, so price differences between products are never compared.
    """
    product_key = ["category_l1", "product_id"]
    price_points = (
        events.filter(
            is_event_type("view", "purchase") & (finite_or_null(col("price")) > 0)
        )
        .groupBy(department().alias("category_l1"), "product_id", "price")
        .agg(
            count_if(is_event_type("view")).alias("views"),
            count_if(is_event_type("purchase")).alias("purchases"),
        )
        .filter(col("views") > 0)
    )
    views, log_price = col("views"), ln("price")
    product_stats = (
        price_points.groupBy(*product_key)
        .agg(
            count("*").alias("cells"),
            F.min("price").alias("lowest"),
            (F.sum(views * log_price) / F.sum(views)).alias("mean_x"),
            (F.sum("purchases") / F.sum(views)).alias("mean_y"),
        )
        .filter(col("cells") > 1)
    )
    x = log_price - col("mean_x")
    y = col("purchases") / views - col("mean_y")
    return (
        join_aggregate(price_points, product_stats, product_key)
        .groupBy("category_l1")
        .agg(
            count_if(col("price") == col("lowest")).alias("product_count"),
            count("*").alias("cell_count"),
            F.sum(views).alias("views"),
            try_divide(F.sum(views * x * y), F.sum(views * x * x)).alias("slope"),
        )
    )
