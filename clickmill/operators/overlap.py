"""Exact set-similarity join that avoids comparing all pairs.

Uses prefix filtering (Chaudhuri et al. 2006; Bayardo et al. 2007), with members sorted by ascending frequency.
If two sets share k members, at least one of them lies outside the last k - 1 members (the suffix) of both sets.
Each set's k - 1 most frequent members, such as crawlers and bulk buyers, are therefore excluded from candidate
generation. They are only looked up afterwards, to verify the candidate pairs generated from the prefixes.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.operators.ordered import KeyOrder, running_total
from clickmill.sources.scratch import materialise

# Approximate number of sets per self-join block, so that no single task generates all of a frequent member's pairs.
_BLOCK_SIZE = 256

_PAIR_COLUMNS = ["set_a", "set_b", "size_a", "size_b"]


def find_overlapping_pairs(
    memberships: DataFrame, min_shared: int, min_jaccard: Fraction = Fraction(0)
) -> DataFrame:
    """Return all set pairs with at least `min_shared` common members and Jaccard similarity of at least `min_jaccard`.

    `memberships` has the columns `set` and `member`; duplicate rows are ignored. Each pair is returned with `set_a` <
    `set_b`, the set sizes `size_a` and `size_b`, and the exact intersection size `shared`.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator

    def meets_thresholds(shared_count: Column) -> Column:
        union_size = col("size_a") + col("size_b") - shared_count
        return (shared_count >= min_shared) & (
            shared_count * denominator >= union_size * numerator
        )

    required_overlap = greatest(
        lit(min_shared), ceil(col("size") * numerator / denominator)
    )
    ranked = _rank_members(memberships, min_shared).withColumn(
        "tail", required_overlap - 1
    )
    ranked = materialise(
        ranked.withColumn("proposes", col("place") <= col("size") - col("tail"))
    )
    candidates = _generate_candidate_pairs(ranked.filter("proposes"), meets_thresholds)
    overlaps = union_by_name(
        [candidates, _find_shared_suffix_members(candidates, ranked)]
    )
    return (
        overlaps.groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(meets_thresholds(col("shared")))
    )


def _rank_members(memberships: DataFrame, min_size: int) -> DataFrame:
    """Return distinct memberships with the set `size`, member frequency (`spread`) and rank in the set (`place`)."""
    deduplicated = materialise(memberships.select("set", "member").distinct())
    set_sizes = (
        deduplicated.groupBy("set")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    frequencies = deduplicated.groupBy("member").agg(count("*").alias("spread"))
    with_counts = materialise(
        join_aggregate(
            join_aggregate(deduplicated, frequencies, "member"), set_sizes, "set"
        )
    )
    return KeyOrder(with_counts, ["set"], ["spread", "member"]).scan(
        with_counts, place=running_total(lit(1))
    )


def _generate_candidate_pairs(
    prefix_members: DataFrame, meets_thresholds: Callable[[Column], Column]
) -> DataFrame:
    """Return the pairs that can still meet the thresholds, with their count of common prefix members as `shared`."""
    num_blocks = ceil(col("spread") / _BLOCK_SIZE)
    prefix_members = prefix_members.filter(col("spread") > 1)

    def build_join_side(side: str, block_id: Column) -> DataFrame:
        set_columns = (
            col(name).alias(f"{name}_{side}") for name in ("set", "size", "tail")
        )
        return prefix_members.select("member", block_id.alias("block"), *set_columns)

    left = build_join_side("a", pmod(xxhash64("set"), num_blocks)).hint(
        "rebalance", "member", "block"
    )
    right = build_join_side("b", explode(sequence(lit(0), num_blocks - 1)))
    return materialise(
        left.join(right, ["member", "block"])
        .filter(
            (col("set_a") < col("set_b")) & meets_thresholds(least("size_a", "size_b"))
        )
        .groupBy(*_PAIR_COLUMNS, greatest("tail_a", "tail_b").alias("uncounted"))
        .agg(count("*").alias("shared"))
        .filter(meets_thresholds(col("shared") + col("uncounted")))
        .drop("uncounted")
    )


def _find_shared_suffix_members(candidates: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return one row per shared member of a candidate pair that is in either set's suffix and so not yet counted."""

    def select_members(side: str, condition: Column) -> DataFrame:
        return ranked.filter(condition).select(
            col("set").alias(f"set_{side}"), "member"
        )

    in_suffix = ~col("proposes")
    suffix_a = candidates.join(select_members("a", in_suffix), "set_a").join(
        select_members("b", lit(True)), ["set_b", "member"]
    )
    suffix_b = candidates.join(select_members("b", in_suffix), "set_b").join(
        select_members("a", ~in_suffix), ["set_a", "member"]
    )
    return union_by_name([suffix_a, suffix_b]).select(
        *_PAIR_COLUMNS, lit(1).alias("shared")
    )
