"""Product and category affinity analysis based on purchase and browsing behaviour."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_distinct, size

from clickmill.analytics.journeys import build_product_edges
from clickmill.functions.shop import is_event_type
from clickmill.operators.graphs import page_rank
from clickmill.operators.itemsets import find_frequent_itemsets
from clickmill.operators.overlap import find_overlapping_pairs
from clickmill.sources.scratch import materialise


def co_purchases(events: DataFrame, min_buyers: int = 2) -> DataFrame:
    """Return product pairs with at least `min_buyers` buyers in common, with confidence and lift."""
    purchases = _get_product_user_pairs(events, "purchase")
    total_buyers = purchases.agg(count_distinct("member")).scalar()
    shared_buyers = col("shared")
    buyers_a = col("size_a")
    buyers_b = col("size_b")
    return find_overlapping_pairs(purchases, min_buyers).select(
        col("set_a").alias("product_a"),
        col("set_b").alias("product_b"),
        shared_buyers.alias("both_buyers"),
        buyers_a.alias("buyers_a"),
        buyers_b.alias("buyers_b"),
        (shared_buyers / buyers_a).alias("confidence_ab"),
        (shared_buyers / buyers_b).alias("confidence_ba"),
        (
            shared_buyers.cast("double")
            * total_buyers
            / (buyers_a.cast("double") * buyers_b)
        ).alias("lift"),
    )


def find_substitutes(
    events: DataFrame, min_users: int = 5, min_jaccard: Fraction = Fraction(2, 5)
) -> DataFrame:
    """Return all product pairs whose viewer sets meet the minimum overlap and Jaccard similarity."""
    shared_users = col("shared")
    return find_overlapping_pairs(
        _get_product_user_pairs(events, "view"), min_users, min_jaccard
    ).select(
        col("set_a").alias("product_a"),
        col("set_b").alias("product_b"),
        shared_users.alias("shared_users"),
        (shared_users / (col("size_a") + col("size_b") - shared_users)).alias(
            "jaccard"
        ),
    )


def find_category_itemsets(
    events: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 2000),
) -> DataFrame:
    """Find frequent category itemsets, treating each user's cart and purchase events as one basket."""
    basket_events = events.filter(
        is_event_type("cart", "purchase") & col("category_id").isNotNull()
    )
    basket_items = basket_events.select(
        col("user_id").alias("basket"), col("category_id").alias("item")
    )
    return find_frequent_itemsets(
        basket_items, max_size, min_baskets, min_support
    ).select(
        array_join(col("items").cast("array<string>"), ",").alias("category_ids"),
        size("items").alias("set_size"),
        "basket_count",
        "support",
    )


def compute_product_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank and weighted in-degree in the graph of in-session product transitions."""
    edges = materialise(build_product_edges(events))
    scores = page_rank(
        events.select(col("product_id").alias("node")).distinct(), edges, iterations
    )
    in_weights = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("in_weight")
    )
    return (
        scores.join(in_weights, "node", "left")
        .fillna(0, "in_weight")
        .withColumnRenamed("node", "product_id")
    )


def _get_product_user_pairs(events: DataFrame, event_type: str) -> DataFrame:
    return events.filter(is_event_type(event_type)).select(
        col("product_id").alias("set"), col("user_id").alias("member")
    )
