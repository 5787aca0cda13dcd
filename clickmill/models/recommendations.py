"""Product recommendations based on category affinity and product popularity.

The model assumes a user first picks a category, based on their own affinity blended with global popularity, and then
picks a product within it by popularity. The exact top K per user is found without scoring every product.
Each product appears in two popularity rankings (keyed by `shelf`): one for its category and one global. It is enough
to consider the top K + N products of a ranking, where N is how many of its products the user has interacted with.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from clickmill.functions.shop import is_event_type
from clickmill.operators.joins import join_aggregate
from clickmill.operators.ordered import KeyOrder, running_total
from clickmill.sources.scratch import materialise

# Implicit feedback weights for purchase and cart events. All other events have weight 1.
PURCHASE_INTEREST, CART_INTEREST = 4, 2

# Weight of the global popularity prior, in the same units as the user's implicit feedback.
GLOBAL_POPULARITY_WEIGHT = 20

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_RANKS_PER_PAGE = 1024


def recommend(events: DataFrame, length: int = 10) -> DataFrame:
    """Return the top `length` unseen products for each user, or fewer only if there are not enough unseen products."""
    interest = (
        when(is_event_type("purchase"), PURCHASE_INTEREST)
        .when(is_event_type("cart"), CART_INTEREST)
        .otherwise(1)
    )
    interactions = materialise(
        events.groupBy(*_USER_PRODUCT_KEY).agg(F.max(interest).alias("interest"))
    )
    rankings = materialise(_rank_products(events, interactions))
    affinity = when(
        col("shelf.category").isNotNull(), col("interest") / col("shelf_audience")
    ).otherwise(0)
    score = col("audience") * (
        affinity + GLOBAL_POPULARITY_WEIGHT / max(interactions.count(), 1)
    )
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        _generate_candidate_ranks(interactions, rankings, length)
        .join(rankings, ["shelf", "place"])
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.max(score).alias("score"))
        .join(interactions, _USER_PRODUCT_KEY, "left_anti")
        .select(
            "user_id", row_number().over(rank_window).alias("list_rank"), "product_id"
        )
        .filter(col("list_rank") <= length)
    )


def _rank_products(events: DataFrame, interactions: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (`place`), both within its most frequent category and globally.

    `shelf` identifies the ranking; the global ranking has a null category.
    """
    category_counts = events.groupBy("product_id", "category_code").count()
    primary_categories = category_counts.groupBy("product_id").agg(
        F.max(struct("count", "category_code")).alias("listing")
    )
    ranking_keys = array(
        _category_key(col("listing.category_code")), _category_key(lit(None))
    )
    popularity = materialise(
        interactions.groupBy("product_id")
        .agg(count("*").alias("audience"))
        .join(primary_categories, "product_id")
        .select("product_id", "audience", explode(ranking_keys).alias("shelf"))
        .withColumn("rarity", -col("audience"))
    )
    ranked = KeyOrder(popularity, ["shelf"], ["rarity", "product_id"]).scan(
        popularity, place=running_total(lit(1))
    )
    return join_aggregate(
        ranked,
        popularity.groupBy("shelf").agg(F.sum("audience").alias("shelf_audience")),
        "shelf",
    )


def _generate_candidate_ranks(
    interactions: DataFrame, rankings: DataFrame, length: int
) -> DataFrame:
    """Return one row per user, ranking (`shelf`) and candidate rank (`place`), with the user's per-ranking `interest`.

    Ranks are exploded in pages to avoid skew, so a crawler's candidates are spread across many tasks.
    """
    page_start = col("first")
    max_rank = col("depth")
    return (
        interactions.join(rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.sum("interest").alias("interest"), (count("*") + length).alias("depth"))
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_PAGE))))
        .repartition("user_id", page_start)
        .withColumn(
            "place",
            explode(
                sequence(page_start, least(page_start + _RANKS_PER_PAGE - 1, max_rank))
            ),
        )
    )


def _category_key(category: Column) -> Column:
    return struct(category.cast("string").alias("category"))
