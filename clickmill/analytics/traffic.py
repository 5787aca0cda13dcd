"""Traffic anomaly detection: tracking outages, spikes and crawlers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    dayofweek,
    explode,
    get,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from clickmill.functions.shop import is_event_type
from clickmill.functions.times import day_of, hour_start, time_bucket_index, span
from clickmill.operators.calendar import generate_hour_range
from clickmill.operators.joins import aggregate_after_join
from clickmill.operators.ordered import KeyOrder, Scan, running_total
from clickmill.sources.scratch import checkpoint, materialise


def detect_hourly_anomalies(
    events: DataFrame,
    weeks: int = 4,
    min_baseline: int = 10,
    drop_below: float = 0.25,
    spike_above: float = 2.0,
) -> DataFrame:
    """Classify each hourly event count against the median for the same weekday and hour over the previous `weeks`."""
    counts = checkpoint(
        events.groupBy(hour_start(col("event_time")).alias("hour_start")).count()
    )
    hour = col("hour_start")
    event_count = col("event_count")
    baseline = col("baseline")
    baseline_window = (
        Window.partitionBy(dayofweek(day_of(hour)), F.hour(hour))
        .orderBy(hour)
        .rowsBetween(-weeks, -1)
    )
    prior_counts = sort_array(collect_list(event_count).over(baseline_window))
    median = (get(prior_counts, (weeks - 1) // 2) + get(prior_counts, weeks // 2)) / 2
    verdict = (
        when(baseline.isNull() | (baseline < min_baseline), "no_baseline")
        .when(event_count < baseline * drop_below, "drop")
        .when(event_count > baseline * spike_above, "spike")
        .otherwise("normal")
    )
    return (
        generate_hour_range(counts, "hour_start")
        .join(counts, "hour_start", "left")
        .select(hour, coalesce("count", lit(0)).alias("event_count"))
        .withColumn("baseline", when(size(prior_counts) == weeks, median))
        .withColumn("verdict", verdict)
    )


def detect_high_rate_users(
    events: DataFrame, min_events: int = 20, seconds: int = 60
) -> DataFrame:
    """Return peak and total activity for users with at least `min_events` in any sliding window of `seconds`."""
    # Prefilter: a qualifying window overlaps at most two fixed time buckets, so one has at least half of its events.
    bucket_counts = events.groupBy(
        "user_id", time_bucket_index(col("event_time"), seconds)
    ).count()
    candidate_users = materialise(
        bucket_counts.filter(col("count") * 2 >= min_events)
        .select("user_id")
        .distinct()
    )
    candidate_events = events.join(candidate_users, "user_id", "left_semi")
    count = col("count")
    enters_window = col("enters")
    window_count = col("ahead") + count

    def find_peaks(user_events: DataFrame, scan: Scan) -> DataFrame:
        # An event at time t belongs to every window that starts in (t - seconds, t].
        boundaries = (
            user_events.groupBy("user_id", "event_time")
            .count()
            .withColumn("enters", explode(lit([False, True])))
            .withColumn(
                "event_time",
                col("event_time") - span(seconds=seconds) * enters_window.cast("int"),
            )
        )
        return (
            scan(
                boundaries,
                ties=["enters"],
                ahead=running_total(when(enters_window, count).otherwise(-count)),
            )
            .filter(~enters_window & (window_count >= min_events))
            .groupBy("user_id")
            .agg(
                F.max(window_count).alias("peak_events"),
                min_by("event_time", struct(-window_count, "event_time")).alias(
                    "peak_start"
                ),
            )
        )

    peaks = KeyOrder(events, ["user_id"], ["event_time"]).per_key(
        candidate_events, find_peaks
    )
    totals = aggregate_after_join(
        candidate_events,
        ["user_id"],
        F.count("*").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
        count_if(is_event_type("purchase")).alias("purchases"),
    )
    return peaks.join(totals, "user_id")
