"""Streaming jobs that maintain report tables. Each table is partitioned by `day`; only changed days are rewritten."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill.analytics.journeys import cart_outcomes
from clickmill.analytics.sales import hourly_sales
from clickmill.functions.shop import is_event_type
from clickmill.functions.times import day_of
from clickmill.incremental.changes import apply_partitioned_changes
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.joins import semi_join, union_by_name
from clickmill.operators.visits import (
    INACTIVITY_TIMEOUT,
    merge_partial_visits,
    build_partial_visits,
    find_affected_visits,
)
from clickmill.schemas import AMOUNT, COUNT, DATE, FLAG, ID, SILVER, TEXT, TIME, table
from clickmill.session import clone_session_with_setting
from clickmill.sources.days import (
    day_number,
    expand_days,
    earliest_day,
    is_in_days,
    read_days,
    read_since,
)
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.scratch import materialise, materialise_with_metrics
from clickmill.sources.updates import settle
from clickmill.streaming.feed import Feed
from clickmill.streaming.ledger import append_to_ledger

HOURLY_SALES = table(
    hour_start=TIME,
    category_l1=TEXT,
    event_count=COUNT,
    views=COUNT,
    carts=COUNT,
    purchases=COUNT,
    revenue=AMOUNT,
    day=DATE,
)
VISITS = table(
    user_id=ID,
    started_at=TIME,
    ended_at=TIME,
    event_count=COUNT,
    purchases=COUNT,
    revenue=AMOUNT,
    day=DATE,
)
CART_OUTCOMES = table(
    user_id=ID,
    product_id=ID,
    carted_at=TIME,
    purchased_at=TIME,
    converted=FLAG,
    day=DATE,
)

CART_CONVERSION_WINDOW = timedelta(hours=24)


def stream_sales(
    spark: SparkSession,
    journal: Journal,
    feed: Feed,
    sales: str,
    state_partitions: int = 8,
) -> StreamingQuery:
    """Maintain traffic and revenue totals per hour and department. A late event updates the hour it occurred in.

    Running totals are held in Spark's streaming state, which grows with the time range rather than event volume. Each
    batch writes one file per state partition; `state_partitions` is fixed when the stream first starts.
    """

    def process_batch(totals: DataFrame, batch_name: str, run: StageRun) -> None:
        settle(totals.sparkSession, sales)
        updates, metrics = materialise_with_metrics(
            _with_day(totals, "hour_start"), days=collect_set(day_number("day"))
        )
        existing = read_days(
            totals.sparkSession, sales, HOURLY_SALES, "day", metrics["days"]
        )
        run.rows = apply_partitioned_changes(
            existing.join(updates, ["hour_start", "category_l1"], "left_semi"),
            updates,
            sales,
            "day",
        )

    session = clone_session_with_setting(
        spark, "spark.sql.shuffle.partitions", state_partitions
    )
    return feed.start(
        hourly_sales(feed.read(session, SILVER)),
        journal,
        "stream_sales",
        process_batch,
        "update",
    )


def stream_user_visits(
    spark: SparkSession, journal: Journal, feed: Feed, visits: str
) -> StreamingQuery:
    """Sessionise each user's events into visits, splitting at gaps over 30 minutes. A late event may merge two visits.

    New events can only extend or merge existing visits, so the target table is the only state the job needs.
    """

    def process_batch(events: DataFrame, batch_name: str, run: StageRun) -> None:
        session = events.sparkSession
        commit_marker = feed.receipt(batch_name)
        settle(session, visits)
        if HadoopFileSystem(session, commit_marker).exists(commit_marker):
            return
        start_day = earliest_day(col("started_at") - lit(INACTIVITY_TIMEOUT))
        partial_visits, metrics = materialise_with_metrics(
            build_partial_visits(events), day=start_day
        )
        # Visits are partitioned by end day, so earlier partitions cannot contain affected visits.
        affected = materialise(
            find_affected_visits(
                read_since(session, visits, VISITS, metrics["day"]), partial_visits
            )
        )
        merged = _with_day(
            merge_partial_visits(union_by_name([partial_visits, affected])), "ended_at"
        )
        run.rows = apply_partitioned_changes(
            affected, merged, visits, "day", commit_marker
        )

    stream_df = feed.read(spark, SILVER).select(
        "user_id", "event_time", "event_type", "price"
    )
    return feed.start(stream_df, journal, "stream_visits", process_batch)


def stream_carts(
    spark: SparkSession, journal: Journal, feed: Feed, outcomes: str
) -> StreamingQuery:
    """Match cart events to purchases that follow within a day, regardless of arrival order.

    Each batch recomputes only the outcomes for its own (user, product) pairs, from a ledger of carts and purchases.
    """
    window_days = ceil(CART_CONVERSION_WINDOW / timedelta(days=1))
    join_keys = ["user_id", "product_id"]

    def process_batch(batch_df: DataFrame, batch_name: str, run: StageRun) -> None:
        session = batch_df.sparkSession
        settle(session, outcomes)
        events, metrics = materialise_with_metrics(
            batch_df, days=collect_set(day_number("day"))
        )
        append_to_ledger(events, feed.ledger, batch_name, "day")
        cart_days = expand_days(metrics["days"], before=window_days, after=0)
        history = read_days(
            session,
            feed.ledger,
            events.schema,
            "day",
            expand_days(cart_days, before=0, after=window_days),
        )
        recomputed = _with_day(
            cart_outcomes(
                materialise(semi_join(history, events, join_keys)),
                CART_CONVERSION_WINDOW,
            ),
            "carted_at",
        )
        outdated = semi_join(
            read_days(session, outcomes, CART_OUTCOMES, "day", cart_days),
            events,
            join_keys,
        )
        run.rows = apply_partitioned_changes(
            outdated, recomputed.filter(is_in_days("day", cart_days)), outcomes, "day"
        )

    stream_df = feed.read(spark, SILVER).filter(is_event_type("cart", "purchase"))
    projected_df = stream_df.select(*join_keys, "event_time", "event_type")
    return feed.start(
        _with_day(projected_df, "event_time"), journal, "stream_carts", process_batch
    )


def _with_day(df: DataFrame, time_column: str) -> DataFrame:
    return df.withColumn("day", day_of(col(time_column)))
