"""Business definitions shared by all reports: departments, sessions, event counts and revenue."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    split_part,
    substring_index,
    when,
)

from clickmill.functions.parsing import finite_or_null

UNKNOWN = "unknown"
EVENT_TYPES = ("view", "cart", "remove_from_cart", "purchase")
SESSION_KEY = ("user_id", "user_session")


def department(code: str = "category_code") -> Column:
    """Return the top level of a dot-separated category code."""
    return substring_index(code, ".", 1)


def subcategory(code: str = "category_code") -> Column:
    """Return the second level of a dot-separated category code, or `UNKNOWN` if the code has no dot."""
    return when(col(code).contains("."), split_part(code, lit("."), lit(2))).otherwise(
        UNKNOWN
    )


def has_session() -> Column:
    """Return whether the event has a non-empty session token."""
    return col("user_session") != ""


def is_event_type(*event_types: str) -> Column:
    """Return whether the event's type is in `event_types`."""
    return col("event_type").isin(*event_types)


def event_time_if_type(*event_types: str) -> Column:
    """Return `event_time` if the event's type is in `event_types`, otherwise null."""
    return when(is_event_type(*event_types), col("event_time"))


def funnel_counts() -> list[Column]:
    """Return the `views`, `carts` and `purchases` count aggregates."""
    return [
        count_if(is_event_type(step)).alias(f"{step}s")
        for step in ("view", "cart", "purchase")
    ]


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 for empty or all-null input."""
    return coalesce(F.sum(amount), lit(0))


def revenue(price: str = "price") -> Column:
    """Sum the finite prices of purchase events, including refunds (negative prices)."""
    return total(when(is_event_type("purchase"), finite_or_null(col(price))))
