"""Join helpers for skewed or nullable join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Maximum number of 64-bit words used by `bloom_prefilter`, which bounds the broadcast size. With three bits per key,
# the false positive rate is about 1% at ten million keys and increases beyond that.
_BLOOM_FILTER_WORDS = 1 << 21


def join_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. An aggregate
    on the join key is already partitioned and skips that shuffle, so a hot key would silently stay in one task. The
    rebalance restores the shuffle and provides size statistics, so a small aggregate can be broadcast.
    """
    return df.join(
        aggregate_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def aggregate_after_join(
    joined_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `groupBy(*keys).agg(*aggregates)` after a join on some of `keys`, preserving skew join handling.

    By default, Spark does not split a skewed join if a downstream aggregation reuses its partitioning. Grouping by a
    struct avoids that dependency by forcing a separate shuffle, which carries only partial aggregates.
    """
    return (
        joined_df.groupBy(struct(*keys).alias("_keys"))
        .agg(*aggregates)
        .select("_keys.*", "*")
        .drop("_keys")
    )


def bloom_prefilter(
    df: DataFrame,
    batch_df: DataFrame,
    columns: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the rows that match `batch_df` on `columns`, plus some false positives, without shuffling `df`.

    Use this to prefilter a large table before an exact join with the batch. Column types must match on both sides.
    `num_words` must be a power of two. Lower values shrink the broadcast but raise the false positive rate.
    """
    key_hash = xxhash64(*columns)
    # Unlike modulo, a bit mask is non-nullable, so Spark adds no null filter to `batch_df` and can reuse its shuffles.
    word_index = key_hash.bitwiseAND(num_words - 1)
    bit_positions = (
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (40, 46, 52)
    )
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    bit_mask = first.bitwiseOR(second).bitwiseOR(third)
    bloom_filter = batch_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    join_condition = [
        word_index == col("_word"),
        col("_bits").bitwiseAND(bit_mask) == bit_mask,
    ]
    return df.join(broadcast(bloom_filter), join_condition, "left_semi")


def semi_join(df: DataFrame, batch_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Run an exact semi join on `columns`, using a Bloom prefilter to reduce the shuffle. Null keys never match."""
    batch_keys = batch_df.select(*columns).distinct()
    return join_aggregate(
        bloom_prefilter(df, batch_df, columns), batch_keys, columns, "left_semi"
    ).select(*df.columns)


def anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows with no match in `existing_df` on `columns`, using null-safe equality.

    Spark cannot split skewed partitions on the right side of an anti join, so that side is deduplicated first.
    """
    # With a hash as the leading join key, the join sorts on a number and compares the full values only on ties.
    key_hash = xxhash64(*columns)
    key_struct = struct(*columns)
    existing_keys = existing_df.select(
        key_hash.alias("_digest"), key_struct.alias("_values")
    ).distinct()
    return df.join(
        existing_keys,
        [key_hash == col("_digest"), key_struct == col("_values")],
        "left_anti",
    )


def distinct_anti_join(
    df: DataFrame, existing_df: DataFrame, columns: Sequence[str], num_tasks: int
) -> DataFrame:
    """Return the distinct rows of `anti_join`, shuffling `df` once into `num_tasks` partitions for both steps.

    There is no map-side deduplication, so heavily duplicated rows in `df` should be collapsed beforehand.
    """
    keys = {"_digest": xxhash64(*columns), "_values": struct(*columns)}
    deduplicated = (
        df.withColumns(keys).drop(*columns).repartition(num_tasks, *keys).distinct()
    )
    existing_keys = (
        existing_df.withColumns(keys)
        .select(*keys)
        .distinct()
        .repartition(num_tasks, *keys)
    )
    return (
        deduplicated.join(existing_keys.hint("merge"), list(keys), "left_anti")
        .select("*", "_values.*")
        .select(*df.columns)
    )


def missing_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return distinct rows not in `existing_df`, like `subtract`, but in one shuffle that duplicates cannot skew."""
    tagged = df.withColumn("_stored", lit(False)).unionByName(
        existing_df.withColumn("_stored", lit(True))
    )
    return (
        tagged.groupBy(*df.columns)
        .agg(F.max("_stored").alias("_stored"))
        .filter(~col("_stored"))
        .drop("_stored")
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
