"""Customer analytics: cohort retention, lifecycle, active users, RFM scores and identity resolution.

Window partitions in this module hold one row per day or week, so their size is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    format_string,
    lag,
    lead,
    least,
    lit,
    raise_error,
    sequence,
    try_divide,
    try_sum,
    when,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import has_session, is_event_type, revenue
from clickmill.functions.times import week_start
from clickmill.operators.calendar import generate_date_range
from clickmill.operators.graphs import connected_components
from clickmill.operators.joins import join_aggregate
from clickmill.operators.ordered import KeyOrder, running_total
from clickmill.sources.scratch import checkpoint, materialise


def weekly_cohorts(users: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative revenue per user, with cohorts defined by first event week."""
    cohorts = users.select(
        "user_id", week_start(col("first_event_date")).alias("cohort_week")
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    weekly_activity = (
        facts.groupBy("user_id", week_start(col("event_date")).alias("week"))
        .agg(revenue("price_at_event").alias("revenue"))
        .join(cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_week").orderBy("week_no")
    )
    return weekly_activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "week_no",
        "cohort_size",
        "active_users",
        (col("active_users") / col("cohort_size")).alias("retention"),
        "revenue",
        (cumulative_revenue / col("cohort_size")).alias("value_per_user"),
    )


def weekly_lifecycle(activity: DataFrame, users: DataFrame) -> DataFrame:
    """Count active users (split into new, retained and returning) and lapsed users per week."""
    week = col("week_start")
    prev_active_week = lag(week).over(Window.partitionBy("user_id").orderBy(week))
    is_existing_user = coalesce(col("first_event_date") < week, lit(False))
    counts = checkpoint(
        activity.select("user_id", week_start(col("event_date")).alias("week_start"))
        .distinct()
        .withColumn("week_before", prev_active_week)
        .join(users, "user_id", "left")
        .groupBy(week)
        .agg(
            count("*").alias("active"),
            count_if(col("week_before").isNull() & ~is_existing_user).alias("new"),
            count_if(col("week_before") == date_sub(week, 7)).alias("retained"),
        )
    )
    weeks = generate_date_range(counts, "week_start", step=7)
    prev_week_counts = counts.select(
        date_add(week, 7).alias("week_start"), col("active").alias("active_before")
    )
    active = col("active")
    new = col("new")
    retained = col("retained")
    return (
        weeks.join(counts, "week_start", "left")
        .join(prev_week_counts, "week_start", "left")
        .fillna(0)
        .select(
            week,
            active.alias("active_users"),
            new.alias("new_users"),
            retained.alias("retained_users"),
            (active - new - retained).alias("returning_users"),
            (col("active_before") - retained).alias("lapsed_users"),
        )
    )


def active_users(
    events: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact active user counts per day for each trailing window length in `window_days`.

    Each user is counted only through their most recent active day. It is therefore enough to count users by date and
    gap to their next activity, so only that small aggregate is exploded over the following days.
    """
    max_window = max(window_days)
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_counts = checkpoint(
        events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            least(datediff(next_active_date, "event_date"), lit(max_window)).alias(
                "latest_for"
            ),
        )
        .groupBy("event_date", "latest_for")
        .count()
    )
    counts = (
        gap_counts.withColumn("age", explode(sequence(lit(0), col("latest_for") - 1)))
        .groupBy(date_add("event_date", "age").alias("event_date"))
        .agg(
            *(
                F.sum(when(col("age") < days, col("count"))).alias(f"users_{days}d")
                for days in window_days
            )
        )
    )
    daily_counts = (
        generate_date_range(gap_counts, "event_date")
        .join(counts, "event_date", "left")
        .fillna(0)
    )
    return daily_counts.withColumn(
        "stickiness", try_divide(f"users_{min(window_days)}d", f"users_{max_window}d")
    )


def rfm_scores(events: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend from 1 to `num_buckets` by the share of strictly worse buyers.

    Scores come from a cumulative count over each metric's distinct values, which avoids ranking individual buyers.
    No finite price is dropped: the query fails if a buyer's spend in cents overflows a 64-bit integer.
    """
    amount = F.round(finite_or_null(col("price")) * 100)
    cents = coalesce(
        amount.try_cast("bigint").cast("decimal(38,0)"),
        amount.try_cast("decimal(38,0)"),
    )
    spend = when(count(amount) == 0, 0).when(
        count(cents) == count(amount), try_sum(cents).try_cast("bigint")
    )
    overflow_error = raise_error(
        format_string("the spend of user %d does not fit 64 bits in cents", "user_id")
    )
    max_event_date = events.agg(F.max("event_date")).scalar()
    buyers = materialise(
        events.filter(is_event_type("purchase"))
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_purchase"),
            count_distinct("event_date").alias("frequency"),
            coalesce(spend, overflow_error).alias("spend_cents"),
        )
        .select(
            "user_id",
            datediff(max_event_date, "last_purchase").alias("recency_days"),
            "frequency",
            "spend_cents",
        )
    )
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("spend_cents"),
    }
    buyer_metrics = buyers.withColumns(metrics).unpivot(
        buyers.columns, list(metrics), "score", "merit"
    )
    histogram = buyer_metrics.groupBy("score", "merit").count()
    cumulative_counts = KeyOrder(buyer_metrics, ["score"], ["merit"]).scan(
        histogram, up_to=running_total("count")
    )
    count_below = col("up_to") - col("count")
    bucket = (
        1 + call_function("div", count_below * num_buckets, lit(max(buyers.count(), 1)))
    ).cast("int")
    return (
        join_aggregate(
            buyer_metrics,
            cumulative_counts.select("score", "merit", bucket.alias("grade")),
            ["score", "merit"],
        )
        .groupBy(*buyers.columns)
        .agg(
            *(
                F.max(when(col("score") == name, col("grade"))).alias(name)
                for name in metrics
            )
        )
    )


def resolve_user_identities(events: DataFrame) -> DataFrame:
    """Map each user ID to a person ID, grouping IDs that are transitively linked by shared session tokens."""
    user_sessions = materialise(
        events.groupBy("user_id", "user_session").agg(
            F.min("event_time").alias("first_ts")
        )
    )
    # Link a session token's users to its minimum user ID, which connects them all with one edge per user.
    shared_sessions = (
        user_sessions.filter(has_session())
        .groupBy("user_session")
        .agg(F.min("user_id").alias("a"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    components = connected_components(
        join_aggregate(user_sessions, shared_sessions, "user_session").select(
            "a", col("user_id").alias("b")
        )
    )
    identities = checkpoint(
        user_sessions.groupBy("user_id")
        .agg(F.min("first_ts").alias("first_ts"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("person_id"), "first_ts")
    )
    person_stats = identities.groupBy("person_id").agg(
        count("*").alias("id_count"), F.min("first_ts").alias("person_first_ts")
    )
    return join_aggregate(identities, person_stats, "person_id").select(
        "user_id", "person_id", "id_count", "person_first_ts"
    )
