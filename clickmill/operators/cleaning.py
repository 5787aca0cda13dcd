"""Clean raw events: parse types, reject invalid rows, normalise text and deduplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    struct,
    trim,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from clickmill import schemas
from clickmill.functions import parsing
from clickmill.functions.projection import expand_struct_once
from clickmill.functions.shop import UNKNOWN
from clickmill.functions.times import as_utc, day_of
from clickmill.operators.sizing import (
    SAMPLES_PER_TASK,
    TASK_ROWS,
    compute_task_count,
    assign_task_id,
    sample_for_task_sizing,
)
from clickmill.sources.tables import cluster_by_partition

COLUMN_PARSERS = {
    "event_time": parsing.event_time,
    "product_id": parsing.whole_number,
    "category_id": parsing.whole_number,
    "price": parsing.decimal_number,
    "user_id": parsing.whole_number,
}

# These columns are often null in otherwise useful events, so fill them instead of dropping the row.
FILLED_COLUMNS = ("brand", "category_code")


def cast_to_strings(raw_df: DataFrame) -> DataFrame:
    """Cast the event columns to strings that cleaning can parse back without loss of precision."""

    def strip_timezone(name: str) -> Column:
        return (
            as_utc(col(name))
            if isinstance(raw_df.schema[name].dataType, TimestampType)
            else col(name)
        )

    present_columns = (name for name in schemas.EVENT_COLUMNS if name in raw_df.columns)
    return raw_df.withColumns(
        {name: strip_timezone(name).cast("string") for name in present_columns}
    )


def parse_raw_column(raw_df: DataFrame, name: str) -> Column:
    """Parse a string or already typed column to its target type. Unparseable values become null."""
    if isinstance(raw_df.schema[name].dataType, TimestampType):
        return as_utc(col(name))
    return COLUMN_PARSERS[name](col(name).cast("string"))


def normalise_text(name: str) -> Column:
    """Lowercase and trim a column. Only nulls in `FILLED_COLUMNS` get a default; blank strings become empty."""
    text = col(name).cast("string")
    return trim(lower(coalesce(text, lit(UNKNOWN)) if name in FILLED_COLUMNS else text))


def parse_events(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse and normalise the nine event columns of every raw row, passing `extra_columns` through."""
    parsed_cols = [
        (
            parse_raw_column(raw_df, name)
            if name in COLUMN_PARSERS
            else normalise_text(name)
        ).alias(name)
        for name in schemas.EVENT_COLUMNS
    ]
    return raw_df.select(expand_struct_once(struct(*parsed_cols)), *extra_columns)


def is_complete() -> Column:
    """Return whether a parsed event has a non-null time, user and product."""
    has_time, has_user, has_product = (
        col(name).isNotNull() for name in schemas.CRITICAL_EVENT_COLUMNS
    )
    return has_time & has_user & has_product


def get_complete_events(raw_df: DataFrame) -> DataFrame:
    """Return the complete events in the Silver schema, without deduplicating."""
    return (
        parse_events(raw_df)
        .filter(is_complete())
        .withColumn("event_date", day_of(col("event_time")))
    )


def clean_events(raw_df: DataFrame) -> DataFrame:
    """Return the complete, deduplicated events in the Silver schema.

    Deduplication compares only the cleaned values, so an event delivered by two loads is kept once.
    """
    return get_complete_events(raw_df).distinct()


def clean_events_by_day(raw_df: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Clean events like `clean_events`, deduplicating and clustering for a date-partitioned write in one shuffle.

    Daily volumes are estimated from a sample, and each task gets about `task_rows` rows: part of a large day, or
    several small days. This shuffle allows no map-side deduplication, so if the sample shows enough duplicates of one
    event to fill a task, deduplication runs in a separate shuffle. Sampling affects only the plan, not the result.
    """
    day = unix_date("event_date")
    event_hash = xxhash64(*schemas.CRITICAL_EVENT_COLUMNS)
    day_counts = {}
    row_count = raw_df.count()
    if row_count > task_rows:
        sample = get_complete_events(sample_for_task_sizing(raw_df, task_rows))
        duplicate_counts = sample.groupBy(day.alias("day"), event_hash).count()
        day_stats = (
            duplicate_counts.groupBy("day")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )
        if any(
            max_duplicates >= SAMPLES_PER_TASK for _, _, max_duplicates in day_stats
        ):
            return cluster_by_partition(clean_events(raw_df), "event_date")
        day_counts = {epoch_day: count for epoch_day, count, _ in day_stats}
    task_count = compute_task_count(raw_df.sparkSession, row_count, task_rows)
    assigned = get_complete_events(raw_df).withColumn(
        "_task", assign_task_id(day, event_hash, day_counts, task_count)
    )
    return assigned.repartitionById(task_count, "_task").distinct().drop("_task")


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that cleaning rejects, with `reasons` such as `user_id:null`."""
    reasons = [
        when(col(name).isNull(), f"{name}:null").when(
            parse_raw_column(raw_df, name).isNull(), f"{name}:unreadable"
        )
        for name in schemas.CRITICAL_EVENT_COLUMNS
    ]
    return raw_df.withColumn("reasons", concat_ws(",", *reasons)).filter(
        col("reasons") != ""
    )
