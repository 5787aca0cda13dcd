"""Quality metrics for each Bronze load: type conformance, row count reconciliation and missing-value drift."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from clickmill import schemas
from clickmill.functions.shop import total
from clickmill.functions.times import day_of
from clickmill.operators.cleaning import (
    COLUMN_PARSERS,
    is_complete,
    parse_events,
    parse_raw_column,
)


def compute_type_conformance(bronze: DataFrame) -> DataFrame:
    """Count null, parseable and unparseable values per load and typed column, and report the most common bad value."""
    parse_results = [
        struct(
            lit(name).alias("column_name"),
            col(name).isNull().alias("is_null"),
            when(
                parse_raw_column(bronze, name).isNull(), col(name).cast("string")
            ).alias("bad_text"),
        )
        for name in COLUMN_PARSERS
    ]
    row_count = col("count")
    is_null = col("is_null")
    is_unparseable = col("bad_text").isNotNull()
    return (
        bronze.select("ingestion_date", inline(array(*parse_results)))
        .groupBy("ingestion_date", "column_name", "is_null", "bad_text")
        .count()
        .groupBy("ingestion_date", "column_name")
        .agg(
            total(when(is_null, row_count)).alias("null_rows"),
            total(when(~is_null & ~is_unparseable, row_count)).alias("readable_rows"),
            total(when(is_unparseable, row_count)).alias("unreadable_rows"),
            min_by(
                "bad_text", when(is_unparseable, struct(-row_count, "bad_text"))
            ).alias("commonest_bad"),
        )
    )


def reconcile_loads(bronze: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Break down each load's row count into rejects, in-load duplicates, duplicates of earlier loads and new events."""
    parsed_df = parse_events(bronze, "ingestion_date")
    # Group rejected rows under one all-null event, so they are counted in the same scan.
    event_columns = [
        when(is_complete(), col(name)).alias(name) for name in schemas.EVENT_COLUMNS
    ]
    event_counts = parsed_df.groupBy(*event_columns, "ingestion_date").agg(
        count("*").alias("copies")
    )
    # After aggregation, each event has at most one row per load, regardless of its duplicate count.
    first_load_date = F.min("ingestion_date").over(
        Window.partitionBy(*schemas.EVENT_COLUMNS)
    )
    is_valid = col("event_time").isNotNull()
    row_count = col("copies")
    delay = col("delay")
    days_late = datediff("ingestion_date", day_of(col("event_time")))
    return (
        event_counts.withColumn(
            "delay", when(col("ingestion_date") == first_load_date, days_late)
        )
        .groupBy("ingestion_date")
        .agg(
            F.sum(row_count).alias("raw_rows"),
            total(when(~is_valid, row_count)).alias("rejected_rows"),
            total(when(is_valid, row_count - 1)).alias("repeated_rows"),
            count_if(is_valid & delay.isNull()).alias("resent_events"),
            count(delay).alias("new_events"),
            count_if(delay > late_after_days).alias("late_events"),
            count_if(delay < 0).alias("future_events"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def detect_missing_value_drift(
    bronze: DataFrame, baseline_loads: int = 7, tolerance: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Compute the null-or-blank rate per load and column, and flag drift from the preceding loads."""
    missing_counts = [
        count_if(col(name).isNull() | (trim(col(name).cast("string")) == "")).alias(
            name
        )
        for name in schemas.EVENT_COLUMNS
    ]
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy("ingestion_date")
        .rowsBetween(-baseline_loads, -1)
    )
    load_stats = (
        bronze.groupBy("ingestion_date")
        .agg(count("*").alias("row_count"), *missing_counts)
        .unpivot(
            ["ingestion_date", "row_count"],
            list(schemas.EVENT_COLUMNS),
            "column_name",
            "missing_rows",
        )
        .withColumn("base_missing", F.sum("missing_rows").over(baseline_window))
        .withColumn("base_rows", F.sum("row_count").over(baseline_window))
    )
    # Cross-multiply to compare the rates exactly: in floating point, 0.4 - 0.3 is greater than 0.1.
    row_count, baseline_row_count = (
        col(name).cast("decimal(18,0)") for name in ("row_count", "base_rows")
    )
    difference = F.abs(
        col("missing_rows") * baseline_row_count - col("base_missing") * row_count
    )
    has_drifted = (
        difference * tolerance.denominator
        > row_count * baseline_row_count * tolerance.numerator
    )
    return load_stats.select(
        "ingestion_date",
        "column_name",
        "row_count",
        "missing_rows",
        (col("missing_rows") / col("row_count")).alias("missing_share"),
        (col("base_missing") / col("base_rows")).alias("baseline_share"),
        coalesce(has_drifted, lit(False)).alias("drifted"),
    )
