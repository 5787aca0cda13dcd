"""Sessionisation of user events into visits by inactivity timeout, ignoring session tokens."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from clickmill.functions.shop import is_event_type, revenue
from clickmill.functions.times import time_bucket_index
from clickmill.operators.joins import join_aggregate, bloom_prefilter

INACTIVITY_TIMEOUT = timedelta(minutes=30)


def build_partial_visits(
    events: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Aggregate events by user and time bucket. A bucket is no longer than `timeout`, so it never spans two visits."""
    time_bucket = time_bucket_index(col("event_time"), int(timeout.total_seconds()))
    return events.groupBy("user_id", time_bucket.alias("slot")).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        count("*").alias("event_count"),
        count_if(is_event_type("purchase")).alias("purchases"),
        revenue().alias("revenue"),
    )


def merge_partial_visits(
    partial_visits: DataFrame, timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Merge a batch's partial visits, and any existing visits passed with them, into one row per visit.

    A batch has at most one row per user and time bucket, even for crawlers, so a regular per-user window is safe.
    """
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_visits.withColumn(
            "after_pause", col("started_at") > max_previous_end + lit(timeout)
        )
        .withColumn("visit_no", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("event_count", "purchases", "revenue")
            ),
        )
        .drop("visit_no")
    )


def find_affected_visits(
    visits: DataFrame,
    partial_visits: DataFrame,
    timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Return the visits that may change: those within `timeout` of their user's time range in `partial_visits`."""
    max_gap = lit(timeout)
    time_ranges = partial_visits.groupBy("user_id").agg(
        F.min("started_at").alias("since"), F.max("ended_at").alias("until")
    )
    is_affected = (col("ended_at") + max_gap >= col("since")) & (
        col("started_at") - max_gap <= col("until")
    )
    return (
        join_aggregate(
            bloom_prefilter(visits, partial_visits, ["user_id"]), time_ranges, "user_id"
        )
        .filter(is_affected)
        .select(*visits.columns)
    )
