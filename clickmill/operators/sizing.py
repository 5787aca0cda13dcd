"""Shuffle sizing helpers that scale the task count with the row count to keep task size stable."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    xxhash64,
)

from clickmill.sources.days import MAX_DAY, Day, day_number
from clickmill.sources.scratch import materialise
from clickmill.sources.tables import cluster_by_partition

# A deduplication task holds each event in two hash tables and a sort buffer, using about 800 bytes per event.
TASK_ROWS = 250_000
SAMPLES_PER_TASK = 50


def compute_task_count(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for `rows_per_task` rows each, with at least one task per core."""
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def sample_for_task_sizing(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Sample about `SAMPLES_PER_TASK` rows for every `rows_per_task` input rows."""
    return df.sample(min(SAMPLES_PER_TASK / rows_per_task, 1.0), seed=0)


def collapse_heavy_duplicates(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Deduplicate rows that occur often enough to fill half a task, leaving other duplicates in place.

    Unlike `distinct`, this buffers and shuffles only those duplicate groups, of which there are at most two per task.
    """
    row_hash = xxhash64(*df.columns)
    hash_counts = sample_for_task_sizing(df, rows_per_task).groupBy(row_hash).count()
    hot_hashes = [
        hash_value
        for hash_value, _ in hash_counts.filter(
            col("count") >= SAMPLES_PER_TASK / 2
        ).collect()
    ]
    if not hot_hashes:
        return df
    return df.filter(~row_hash.isin(hot_hashes)).union(
        materialise(df.filter(row_hash.isin(hot_hashes)).distinct())
    )


def assign_task_id(
    group: Column, row_hash: Column, group_sizes: Mapping[int, int], num_tasks: int
) -> Column:
    """Assign each row a task ID, balancing the tasks while spreading each group over as few as possible.

    Groups get contiguous ranges proportional to `group_sizes`, and the combined range is split evenly across tasks.
    `row_hash` sets a row's offset within its group. Hash partitioning chunks of groups would give some tasks several
    chunks and others none. A group missing from `group_sizes` is assumed to be small and goes to a single task.
    """
    fallback_id = pmod(F.hash(group), num_tasks)
    if not group_sizes:
        return fallback_id
    groups, lengths = map(list, zip(*sorted(group_sizes.items()), strict=True))
    *starts, total = accumulate(lengths, initial=0)
    start, length = (
        map_from_arrays(lit(groups), lit(values))[group] for values in (starts, lengths)
    )
    return coalesce(
        floor((start + pmod(row_hash, length)) * num_tasks / total).cast("int"),
        fallback_id,
    )


def count_rows_by_day(df: DataFrame, date_column: str) -> dict[Day, int]:
    """Collect the row count per day. The result size is bounded by the number of days, regardless of table size."""
    return dict(df.groupBy(_day_key(date_column)).count().collect())


def cluster_by_day(
    df: DataFrame,
    date_column: str,
    chunk_id: Column,
    day_counts: Mapping[Day, int],
    rows_per_task: int,
) -> DataFrame:
    """Cluster rows like `cluster_by_partition`, with about `rows_per_task` per task. `day_counts` affects only the plan.

    A partitioned write sorts each task's entire input. A rebalance sizes tasks by compressed bytes, so better
    compression means more rows per sort. It is therefore used only when all rows would fit in one task anyway.

    Rows with the same day, input partition and `chunk_id` stay together, so the output files still compress well.
    """
    row_count = sum(day_counts.values())
    if row_count <= rows_per_task:
        return cluster_by_partition(df, date_column)
    num_tasks = compute_task_count(df.sparkSession, row_count, rows_per_task)
    with_task_id = df.withColumn(
        "_task",
        assign_task_id(
            _day_key(date_column),
            xxhash64(spark_partition_id(), chunk_id),
            day_counts,
            num_tasks,
        ),
    )
    return with_task_id.repartitionById(num_tasks, "_task").drop("_task")


def _day_key(date_column: str) -> Column:
    """Return the day number, mapping null dates to `MAX_DAY` so they form their own group."""
    return coalesce(day_number(date_column), lit(MAX_DAY))
