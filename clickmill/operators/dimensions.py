"""Build the user and category dimensions from events, or upsert a batch of events into them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    least,
    row_number,
    struct,
    when,
)

from clickmill import schemas
from clickmill.functions.shop import UNKNOWN, department, subcategory
from clickmill.functions.times import day_of
from clickmill.operators.joins import union_by_name


def users(events: DataFrame) -> DataFrame:
    """Return the date and timestamp of each user's first event."""
    first_ts = F.min("event_time")
    return events.groupBy("user_id").agg(
        day_of(first_ts).alias("first_event_date"), first_ts.alias("first_event_ts")
    )


def merge_user_dimension(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a batch and return all users, each with its `action`. A first event time can only move earlier."""
    batch_users = users(events).toDF("user_id", "seen_date", "seen_ts")
    is_new = col("first_event_ts").isNull()
    is_earlier = col("seen_ts") < col("first_event_ts")
    return existing.join(batch_users, "user_id", "full").select(
        "user_id",
        when(is_new | is_earlier, col("seen_date"))
        .otherwise(col("first_event_date"))
        .alias("first_event_date"),
        least("first_event_ts", "seen_ts").alias("first_event_ts"),
        when(is_new, "inserted")
        .when(is_earlier, "updated")
        .otherwise("unchanged")
        .alias("action"),
    )


def categories(events: DataFrame) -> DataFrame:
    """Return the distinct category id and code pairs, with the top two levels of each code."""
    return _with_category_levels(
        events.select("category_id", "category_code").distinct()
    )


def merge_category_dimension(existing: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert a batch and return one row per category id, with its highest-priority code and its `action`.

    Priority order: known codes before placeholders, then batch codes before existing ones, then the most recently
    seen, then the lexicographically smallest.
    """
    attributes = struct("category_code", "category_l1", "category_l2")
    batch_codes = events.groupBy("category_id", "category_code").agg(
        F.max("event_time").alias("last_seen")
    )
    candidates = union_by_name(
        [batch_codes, existing.select("category_id", "category_code")]
    )
    is_known_code = ~col("category_code").isin(UNKNOWN, "")
    priority_window = Window.partitionBy("category_id").orderBy(
        is_known_code.desc(), desc_nulls_last("last_seen"), "category_code"
    )
    preferred_codes = (
        candidates.filter(col("category_id").isNotNull())
        .withColumn("place", row_number().over(priority_window))
        .filter(col("place") == 1)
        .select("category_id", "category_code")
    )
    existing_agg = existing.groupBy("category_id").agg(
        count("*").alias("copies"), F.min(attributes).alias("stored")
    )
    action = (
        when(col("copies").isNull(), "inserted")
        .when((col("copies") == 1) & (col("stored") == attributes), "unchanged")
        .otherwise("updated")
    )
    merged = _with_category_levels(preferred_codes).join(
        existing_agg, "category_id", "left"
    )
    return merged.select(*schemas.CATEGORIES.names, action.alias("action"))


def _with_category_levels(df: DataFrame) -> DataFrame:
    return df.withColumns({"category_l1": department(), "category_l2": subcategory()})
