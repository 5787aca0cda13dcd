"""Date helpers for selecting table partitions.

A `Day` is an epoch day: the number of days since 1970-01-01. Python dates are unsuitable because a timestamp with
a UTC offset can fall outside their supported range.
"""

from collections.abc import Collection, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, unix_date
from pyspark.sql.types import StructType

from clickmill.sources.tables import (
    NULL_PARTITION,
    list_partitions,
    read_if_present,
    read_partitions,
)

Day = int

# Sentinel later than any day that Spark can store.
MAX_DAY: Day = 2**31 - 1


def day_number(date_column: Column | str) -> Column:
    """Convert a date or timestamp column to an epoch day."""
    return unix_date(
        (col(date_column) if isinstance(date_column, str) else date_column).cast("date")
    )


def earliest_day(date_column: Column | str) -> Column:
    """Return an aggregate expression for the earliest epoch day, or `MAX_DAY` if there are no rows."""
    return coalesce(F.min(day_number(date_column)), lit(MAX_DAY))


def first_day(df: DataFrame, date_column: Column | str) -> Day:
    return df.agg(earliest_day(date_column)).first()[0]


def collect_distinct_days(df: DataFrame, date_column: Column | str) -> list[Day]:
    """Collect the distinct days in sorted order. The result size is bounded by the date range, regardless of row count."""
    return sorted(df.agg(collect_set(day_number(date_column))).first()[0])


def expand_days(days: Iterable[Day], before: int, after: int) -> set[Day]:
    return {day + offset for day in days for offset in range(-before, after + 1)}


def is_in_days(date_column: Column | str, days: Collection[Day]) -> Column:
    return day_number(date_column).isin(list(days))


def get_day_partitions(partition_column: str, days: Iterable[Day]) -> set[str]:
    """Return the partition directory names for `days` in a table partitioned by `partition_column`."""
    iso_dates = (str(np.datetime64(day, "D")) for day in days)
    return {
        f"{partition_column}={'+' * (iso_date.find('-') > 4)}{iso_date}"
        for iso_date in iso_dates
    }


def read_days(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_column: str,
    days: Iterable[Day],
) -> DataFrame:
    """Read the partitions for `days` without listing the files in other partitions."""
    return read_partitions(
        spark, path, schema, get_day_partitions(partition_column, days)
    )


def read_since(
    spark: SparkSession, path: str, schema: StructType, start_day: Day
) -> DataFrame:
    """Like `read_days`, but read all days on or after `start_day`. An unpartitioned table is read in full."""
    partition_values = {
        partition: partition.partition("=")[2]
        for partition in list_partitions(spark, path)
    }
    partitions = [
        partition
        for partition, value in partition_values.items()
        if value != NULL_PARTITION and np.datetime64(value).astype(int) >= start_day
    ]
    return (
        read_partitions(spark, path, schema, partitions)
        if partition_values
        else read_if_present(spark, path, schema)
    )
