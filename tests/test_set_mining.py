"""Test set overlap and frequent itemset mining against brute-force results."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from clickmill.operators.itemsets import find_frequent_itemsets
from clickmill.operators.overlap import find_overlapping_pairs


@pytest.mark.parametrize(
    ("min_shared", "min_jaccard"),
    [(1, Fraction(0)), (2, Fraction(0)), (3, Fraction(2, 5))],
)
def test_overlapping_pairs_match_brute_force(spark, min_shared, min_jaccard):
    rng = Random(0)
    # Member 0 is in all sets and member 1 is in most, so pair generation for each spans multiple blocks.
    sets = {
        set_id: {0, min(set_id % 10, 1), *rng.sample(range(2, 40), rng.randrange(9))}
        for set_id in range(300)
    }
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    expected = [
        (a, b, len(sets[a]), len(sets[b]), shared_count)
        for a, b in combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b]))
        >= max(min_shared, min_jaccard * len(sets[a] | sets[b]))
    ]
    pairs_df = find_overlapping_pairs(
        spark.createDataFrame(rows * 2, "set bigint, member bigint"),
        min_shared,
        min_jaccard,
    )
    assert sorted(pairs_df.collect()) == expected


def test_member_of_all_sets_generates_no_candidate_pairs(spark):
    """Pairing all sets that contain the crawler would produce five billion rows."""
    crawler_df = spark.range(100_000).select(
        col("id").alias("set"), lit(-1).alias("member")
    )
    shopper_df = spark.createDataFrame([(3, 7), (4, 7)], "set bigint, member int")
    assert find_overlapping_pairs(
        crawler_df.union(shopper_df), min_shared=2
    ).collect() == [(3, 4, 2, 2, 2)]


def test_frequent_itemsets_match_brute_force(spark):
    rng = Random(0)
    baskets = [rng.sample(range(-3, 9), rng.randrange(1, 7)) for _ in range(200)] + [
        list(range(-3, 25))
    ] * 2
    counts = Counter(
        items
        for basket in baskets
        for size in (2, 3, 4)
        for items in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = find_frequent_itemsets(
        spark.createDataFrame(rows * 2, "basket bigint, item bigint"),
        4,
        3,
        Fraction(1, 40),
    )
    assert {tuple(row.items): row.basket_count for row in itemsets_df.collect()} == {
        items: count for items, count in counts.items() if count >= 6
    }
