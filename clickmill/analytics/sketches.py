"""Approximate aggregates from small, mergeable sketches, for metrics that need a full shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from clickmill.functions.parsing import finite_or_null
from clickmill.functions.shop import department
from clickmill.functions.times import week_start

# A sketch of 2^15 buckets takes at most 32 KB and has a standard error of 0.6%.
REACH_PRECISION = 15


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and a HyperLogLog sketch of users per day and department, to be stored for reuse."""
    return events.groupBy("event_date", department().alias("category_l1")).agg(
        count("*").alias("event_count"),
        hll_sketch_agg("user_id", REACH_PRECISION).alias("users"),
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate each department's distinct users by day, by week and overall, using only the daily sketches."""
    day = col("event_date")
    period_starts = {"day": day, "week": week_start(day), "all": col("first_day")}
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.withColumn("first_day", sketches.agg(F.min(day)).scalar())
        .select("*", inline(array(*periods)))
        .groupBy("grain", "period_start", "category_l1")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
    )


def price_quantiles(
    events: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate price quantiles per department and event type, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = percentile_approx(
        "price", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        events.filter(finite_or_null(col("price")).isNotNull())
        .groupBy(department().alias("category_l1"), "event_type")
        .agg(
            count("*").alias("price_count"),
            F.min("price").alias("min_price"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ),
            F.max("price").alias("max_price"),
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least `min_share` of the rows, without a full group-by per column.

    The first pass collects a few hundred heavy-hitter candidates per column, with no false negatives (Karp et al.
    2003). The second pass counts only those candidates.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    candidates = string_df.freqItems(list(columns), min_share / 2).first()
    key_structs = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isin(values), col(name)).alias("key_value"),
        )
        for name, values in zip(columns, candidates, strict=True)
    ]
    # Non-candidate values are grouped under null, so each column has few groups and they sum to the total row count.
    return (
        string_df.select(inline(array(*key_structs)))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_rows"))
        .withColumn(
            "total_rows", F.sum("approx_rows").over(Window.partitionBy("column_name"))
        )
        .filter(
            col("key_value").isNotNull()
            & (col("approx_rows") / col("total_rows") >= min_share)
        )
    )
