"""Level-wise (Apriori) frequent itemset mining with a maximum itemset size (Agrawal and Srikant 1994).

MLlib's FP-growth has no size limit, so a few identical large baskets make it enumerate all of their subsets.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
)

from clickmill.operators.joins import union_by_name
from clickmill.sources.scratch import materialise


def find_frequent_itemsets(
    basket_items: DataFrame, max_size: int, min_baskets: int, min_support: Fraction
) -> DataFrame:
    """Return frequent itemsets of size 2 to `max_size`, with columns `items` (sorted), `basket_count` and `support`.

    `basket_items` has the columns `basket` and `item`. Only frequent itemsets are extended, and only with frequent
    items from the baskets that contain them. There are at most (mean basket size / `min_support`) frequent items,
    which bounds each basket's item array regardless of the basket's original size.
    """
    basket_items = materialise(basket_items.select("basket", "item").distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    is_frequent = col("basket_count") >= max(
        min_baskets, ceil(total_baskets * min_support)
    )
    frequent_items = materialise(
        basket_items.groupBy("item")
        .agg(count("*").alias("basket_count"))
        .filter(is_frequent)
    )
    filtered_items = basket_items.join(frequent_items, "item", "left_semi")
    baskets = filtered_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("rest")
    )
    weighted_baskets = (
        baskets.filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(count("*").alias("baskets"))
    )
    prefixes = _extend_itemsets(weighted_baskets, [], "item_1")
    levels = []
    for size in range(2, max_size + 1):
        item_columns = [f"item_{position}" for position in range(1, size + 1)]
        # Rebalance the rows exploded from a large basket to avoid skew before exploding them again.
        rebalanced = materialise(prefixes.filter(F.size("rest") > 0).hint("rebalance"))
        candidates = _extend_itemsets(rebalanced, item_columns[:-1], item_columns[-1])
        candidate_counts = candidates.groupBy(*item_columns).agg(
            F.sum("baskets").alias("basket_count")
        )
        frequent_itemsets = materialise(candidate_counts.filter(is_frequent))
        levels.append(
            frequent_itemsets.select(
                array(*item_columns).alias("items"), "basket_count"
            )
        )
        prefixes = candidates.join(frequent_itemsets, item_columns, "left_semi")
    return union_by_name(levels).withColumn(
        "support", col("basket_count") / total_baskets
    )


def _extend_itemsets(
    prefixes: DataFrame, item_columns: list[str], new_item_column: str
) -> DataFrame:
    """Extend each itemset with each item in its sorted `rest` array, leaving only the later items in `rest`."""
    exploded = prefixes.select("*", posexplode("rest").alias("place", new_item_column))
    remaining_items = F.slice("rest", col("place") + 2, F.size("rest"))
    return exploded.select(
        *item_columns, new_item_column, remaining_items.alias("rest"), "baskets"
    )
