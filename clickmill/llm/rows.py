"""Helpers for joining operator results back to their source rows and for bounded sampling.

Operators work on narrow DataFrames and join back to the full text only at the end. Ids may be null or duplicated,
so narrow DataFrames carry a `row_key` to use as the join key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from clickmill.sources.scratch import materialise_with_metrics

# Session config key for the maximum in-memory size, in bytes, that `broadcast_if_small` broadcasts.
BROADCAST_BYTES = "spark.clickmill.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated broadcast size of a row with a key and a few numeric columns.
NARROW_ROW_BYTES = 96


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a non-null join key that is equal for rows with the same id and content."""
    hash_inputs = [
        part for name in content_columns for part in (col(name), col(name).isNull())
    ]
    return struct(col(id_column).alias("id"), xxhash64(*hash_inputs).alias("digest"))


def broadcast_if_small(
    df: DataFrame, row_bytes: Column | int = NARROW_ROW_BYTES
) -> DataFrame:
    """Materialise `df` and, if its estimated size is within the threshold, broadcast it to avoid a shuffle join."""
    materialised, metrics = materialise_with_metrics(df, size=F.sum(lit(row_bytes)))
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )
    return (
        broadcast(materialised) if (metrics["size"] or 0) <= threshold else materialised
    )


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def exclude_by_key(df: DataFrame, key: Column, excluded: DataFrame) -> DataFrame:
    """Anti-join `df` on `key` against the `row_key` column of `excluded`, preserving all columns of `df`."""
    key_column = unused_column_name(df, "row_key")
    excluded_keys = broadcast_if_small(
        excluded.select(col("row_key").alias(key_column)).distinct()
    )
    return df.join(excluded_keys, key == col(key_column), "left_anti")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows, selected and ordered by hash to be independent of partitioning.

    The input is pre-filtered to roughly that size, because a limit alone would take `max_rows` rows from every task.
    """
    draw = deterministic_uniform(*df.columns)
    fraction = 1.25 * max_rows / max(df.count(), 1)
    return df.filter(draw < fraction).distinct().orderBy(draw).limit(max_rows)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash `columns` to a uniform value in [0, 1). Unlike `rand`, the result is stable across task retries."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
