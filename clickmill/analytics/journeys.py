"""User journey analytics: sessions, conversion funnels, cart outcomes and navigation paths."""

from datetime import timedelta
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import (
    SESSION_KEY,
    department,
    funnel_counts,
    has_session,
    is_event_type,
    revenue,
    event_time_if_type,
)
from clickmill.functions.times import day_of, seconds_between
from clickmill.operators.joins import (
    join_aggregate,
    aggregate_after_join,
    union_by_name,
)
from clickmill.operators.ordered import (
    KeyOrder,
    RunningColumn,
    Scan,
    following,
    latest,
    previous,
    running_total,
    upcoming,
)
from clickmill.operators.sizing import TASK_ROWS, compute_task_count
from clickmill.sources.scratch import checkpoint

_USER_PRODUCT_KEY = ["user_id", "product_id"]


def session_summaries(events: DataFrame) -> DataFrame:
    """Return one row per session with its duration, event and product counts, entry and exit products, and revenue.

    Events are shuffled once, by session. Only sessions too large for one task are first partitioned by product.
    """
    session_events = events.filter(has_session()).select(
        *SESSION_KEY, "product_id", "event_time", "event_type", "price"
    )
    row_count = events.count()
    order = KeyOrder(
        session_events,
        SESSION_KEY,
        ["product_id"],
        compute_task_count(events.sparkSession, row_count, TASK_ROWS),
        row_count,
    )
    return order.per_key(session_events, lambda df, _: _aggregate_sessions(df))


def funnel(events: DataFrame) -> DataFrame:
    """Count products viewed, then carted, then purchased within a session, by date and department of the first view."""
    journey_key = [*SESSION_KEY, "product_id"]
    funnel_events = events.filter(
        has_session() & is_event_type("view", "cart", "purchase")
    )
    first_view = F.min(
        when(
            is_event_type("view"),
            struct("event_time", department().alias("category_l1")),
        )
    )
    journeys = checkpoint(
        funnel_events.groupBy(*journey_key)
        .agg(
            first_view["event_time"].alias("viewed_at"),
            first_view["category_l1"].alias("category_l1"),
            F.max(event_time_if_type("cart")).alias("last_cart"),
            F.max(event_time_if_type("purchase")).alias("last_purchase"),
        )
        .filter(col("viewed_at").isNotNull())
    )
    is_carted = col("last_cart") >= col("viewed_at")
    # Only the few journeys with a cart and a purchase need a second pass, to find a cart between view and purchase.
    carts = join_aggregate(
        funnel_events.filter(is_event_type("cart")),
        journeys.filter(is_carted & col("last_purchase").isNotNull()),
        journey_key,
    )
    converted_carts = carts.filter(
        col("event_time").between(col("viewed_at"), col("last_purchase"))
    )
    completed = aggregate_after_join(
        converted_carts,
        [*journey_key, "viewed_at", "category_l1"],
        lit(True).alias("completed"),
    )
    viewed = count_if(col("completed").isNull())
    carted = count_if(is_carted)
    purchased = count("completed")
    return (
        union_by_name([journeys, completed])
        .groupBy(day_of(col("viewed_at")).alias("view_date"), "category_l1")
        .agg(
            viewed.alias("viewed"),
            carted.alias("carted"),
            purchased.alias("purchased"),
            (carted / viewed).alias("cart_rate"),
            try_divide(purchased, carted).alias("purchase_rate"),
        )
    )


def abandoned_carts(
    events: DataFrame, min_age: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Return cart items last added at least `min_age` before the latest event and not purchased or removed since."""
    price = finite_or_null(col("price"))
    last_cart = F.max(
        when(is_event_type("cart"), struct("event_time", price.alias("price")))
    )
    max_event_time = events.agg(F.max("event_time")).scalar()
    carts = checkpoint(
        events.filter(is_event_type("cart", "purchase", "remove_from_cart"))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            last_cart["event_time"].alias("carted_at"),
            last_cart["price"].alias("cart_price"),
            F.max(event_time_if_type("purchase", "remove_from_cart")).alias(
                "settled_at"
            ),
        )
        .filter(col("settled_at").isNull() | (col("settled_at") < col("carted_at")))
        .filter(col("carted_at") + lit(min_age) <= max_event_time)
    )
    views = join_aggregate(
        events.filter(is_event_type("view")), carts, _USER_PRODUCT_KEY
    ).filter(col("event_time") > col("carted_at"))
    later_views = aggregate_after_join(
        views, _USER_PRODUCT_KEY, count("*").alias("count")
    )
    latest_prices = (
        events.filter(price.isNotNull())
        .groupBy("product_id", "price")
        .agg(F.max("event_time").alias("shown_at"))
        .groupBy("product_id")
        .agg(F.max(struct("shown_at", "price"))["price"].alias("latest_price"))
    )
    return join_aggregate(
        carts.join(later_views, _USER_PRODUCT_KEY, "left"),
        latest_prices,
        "product_id",
        "left",
    ).select(
        *_USER_PRODUCT_KEY,
        "carted_at",
        "cart_price",
        coalesce("count", lit(0)).alias("later_views"),
        "latest_price",
    )


def cart_outcomes(
    events: DataFrame, conversion_window: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Match each distinct cart event to the user's first purchase of the product within `conversion_window`, if any."""

    def with_next_purchase(df: DataFrame, scan: Scan) -> DataFrame:
        per_timestamp = df.groupBy(*_USER_PRODUCT_KEY, "event_time").agg(
            bool_or(is_event_type("cart")).alias("carted"),
            F.max(event_time_if_type("purchase")).alias("bought_at"),
        )
        return scan(per_timestamp, next_purchase=upcoming("bought_at"))

    funnel_events = events.filter(is_event_type("cart", "purchase"))
    outcomes = KeyOrder(funnel_events, _USER_PRODUCT_KEY, ["event_time"]).per_key(
        funnel_events, with_next_purchase
    )
    purchased_at = when(
        col("next_purchase") <= col("event_time") + lit(conversion_window),
        col("next_purchase"),
    )
    return outcomes.filter("carted").select(
        *_USER_PRODUCT_KEY,
        col("event_time").alias("carted_at"),
        purchased_at.alias("purchased_at"),
        purchased_at.isNotNull().alias("converted"),
    )


def views_before_purchases(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarise the user's views of the product in the `lookback` window before each distinct purchase.

    Running view aggregates are read at both window boundaries, which avoids a range join of purchases to views.
    """
    purchases = (
        events.filter(is_event_type("purchase"))
        .select(*_USER_PRODUCT_KEY, col("event_time").alias("purchased_at"))
        .distinct()
    )
    views = aggregate_after_join(
        join_aggregate(
            events.filter(is_event_type("view")),
            purchases.select(*_USER_PRODUCT_KEY).distinct(),
            _USER_PRODUCT_KEY,
            "left_semi",
        ),
        [*_USER_PRODUCT_KEY, "event_time"],
        count("*").alias("views"),
        struct(
            F.max("event_time").alias("event_time"),
            F.max(finite_or_null(col("price"))).alias("price"),
        ).alias("view"),
        lit(0).alias("side"),
    )
    is_window_start = col("side") < 0
    boundaries = purchases.withColumn("side", explode(lit([-1, 1]))).withColumn(
        "event_time",
        when(is_window_start, col("purchased_at") - lit(lookback)).otherwise(
            col("purchased_at")
        ),
    )
    running_stats = KeyOrder(events, _USER_PRODUCT_KEY, ["event_time"]).scan(
        union_by_name([views, boundaries]),
        ties=["side"],
        seen=running_total("views"),
        after=upcoming("view"),
        before=latest("view"),
    )
    window_stats = (
        running_stats.filter(col("side") != 0)
        .groupBy(*_USER_PRODUCT_KEY, "purchased_at")
        .agg(
            F.sum(col("seen") * col("side")).alias("view_count"),
            F.max(when(is_window_start, col("after.event_time"))).alias(
                "first_view_at"
            ),
            F.max(when(~is_window_start, col("before.event_time"))).alias(
                "last_view_at"
            ),
            F.max(when(is_window_start, col("after.price"))).alias("first_view_price"),
        )
        .withColumn(
            "seconds_to_buy", seconds_between(col("first_view_at"), col("purchased_at"))
        )
    )
    view_column_names = (
        "first_view_at",
        "last_view_at",
        "seconds_to_buy",
        "first_view_price",
    )
    view_columns = (
        when(col("view_count") > 0, col(name)).alias(name) for name in view_column_names
    )
    return window_stats.select(
        *_USER_PRODUCT_KEY, "purchased_at", "view_count", *view_columns
    )


def count_department_transitions(events: DataFrame) -> DataFrame:
    """Count in-session transitions between departments. A null department marks session entry or exit."""
    session_events = events.filter(has_session()).select(
        *SESSION_KEY, "event_time", department().alias("here")
    )
    sequenced_events = _scan_sessions(
        session_events, "here", before=previous("here"), after=following("here")
    )
    incoming_transition = struct(
        col("before").alias("from_l1"), col("here").alias("to_l1")
    )
    exit_transition = struct(col("here").alias("from_l1"), col("after").alias("to_l1"))
    transitions = checkpoint(
        sequenced_events.select(
            *SESSION_KEY,
            inline(
                array(incoming_transition, when(col("after").isNull(), exit_transition))
            ),
        )
        .filter(~col("from_l1").eqNullSafe(col("to_l1")))
        .groupBy("from_l1", "to_l1")
        .agg(
            count("*").alias("moves"),
            count_distinct(*SESSION_KEY).alias("session_count"),
        )
        .withColumn("origin", struct("from_l1"))
    )
    outgoing_totals = transitions.groupBy("origin").agg(
        F.sum("moves").alias("departures")
    )
    share = (col("moves") / col("departures")).alias("share")
    return join_aggregate(transitions, outgoing_totals, "origin").select(
        "from_l1", "to_l1", "moves", "session_count", share
    )


def build_product_edges(events: DataFrame) -> DataFrame:
    """Build the product graph's edges, where `weight` counts direct in-session transitions from `source` to `target`."""
    session_events = events.filter(has_session()).select(
        *SESSION_KEY, "event_time", col("product_id").alias("target")
    )
    return (
        _scan_sessions(session_events, "target", source=previous("target"))
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )


def build_undirected_product_edges(events: DataFrame) -> DataFrame:
    """Build symmetric (`product_id`, `neighbour`) edges, with `weight` summed over both directions."""
    edge_structs = [
        struct(col(src_col).alias("product_id"), col(dst_col).alias("neighbour"))
        for src_col, dst_col in permutations(["source", "target"])
    ]
    symmetric_edges = build_product_edges(events).select(
        inline(array(*edge_structs)), "weight"
    )
    return symmetric_edges.groupBy("product_id", "neighbour").agg(
        F.sum("weight").alias("weight")
    )


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events by session and product, then by session.

    Both aggregations compare structs, so Spark uses sort-based aggregation: they share one sort and need no hash table.
    """
    per_product = events.groupBy(*SESSION_KEY, "product_id").agg(
        F.min("event_time").alias("first_at"),
        F.max(struct("event_time", "product_id")).alias("last_step"),
        count("*").alias("event_count"),
        *funnel_counts(),
        revenue().alias("revenue"),
    )
    last_event = F.max("last_step")
    return per_product.groupBy(*SESSION_KEY).agg(
        F.min("first_at").alias("started_at"),
        last_event["event_time"].alias("ended_at"),
        seconds_between(F.min("first_at"), last_event["event_time"]).alias(
            "duration_seconds"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("event_count", "views", "carts", "purchases")
        ),
        count("*").alias("product_count"),
        F.min(struct("first_at", "product_id"))["product_id"].alias("entry_product_id"),
        last_event["product_id"].alias("exit_product_id"),
        F.sum("revenue").alias("revenue"),
    )


def _scan_sessions(
    events: DataFrame, node_col: str, **columns: RunningColumn
) -> DataFrame:
    """Add running columns over each session's events, ordered by event time and `node_col`.

    Duplicate events produce no transitions, so they can safely be dropped to reduce skew when there are hot keys.
    """
    order = KeyOrder(events, SESSION_KEY, ["event_time", node_col])
    return order.per_key(
        events,
        lambda df, scan: scan(df.distinct() if order.is_sliced else df, **columns),
    )
