"""Parse JSON Lines run logs from many installations into a run table, and derive health metrics and outages.

Input rows have `site`, `line_no` and `line`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from clickmill.functions import json_fields
from clickmill.functions.parsing import iso_time
from clickmill.functions.projection import expand_struct_once
from clickmill.functions.times import day_of, seconds_between, week_start
from clickmill.operators.joins import join_aggregate, aggregate_after_join
from clickmill.operators.ordered import KeyOrder, running_total, upcoming
from clickmill.sources.scratch import checkpoint

RUN_KEY = ("site", "job_name", "start_time")

# Maps each run record field to the parser for its JSON type.
RUN_FIELD_PARSERS = {
    "job_name": json_fields.text,
    "start_time": json_fields.text,
    "end_time": json_fields.text,
    "duration_seconds": json_fields.number,
    "status": json_fields.text,
    "rows_processed": json_fields.integer,
    "error_message": json_fields.text,
}
_TIME_FIELDS = ("start_time", "end_time")


def read_log_files(spark: SparkSession, path: str, site: str) -> DataFrame:
    """Read the lines in a journal's run log directory. Each run is logged once, so `line_no` can be constant."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return lines.select(
        lit(site).alias("site"),
        lit(1).cast("bigint").alias("line_no"),
        lines.value.alias("line"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed fields, flagging it as `usable` if it has a job name, start time and status."""
    schema = ", ".join(f"{name}: variant" for name in RUN_FIELD_PARSERS)
    records = lines.select(
        "*",
        explode_outer(json_fields.parse_json_object(col("line"), schema)).alias(
            "record"
        ),
    )
    fields = records.withColumns(
        {
            name: parser(col("record")[name])
            for name, parser in RUN_FIELD_PARSERS.items()
        }
    )
    typed = struct(
        *(
            iso_time(col(name)).alias(name) if name in _TIME_FIELDS else name
            for name in RUN_FIELD_PARSERS
        )
    )
    is_usable = (
        col("job_name").isNotNull()
        & col("start_time").isNotNull()
        & col("status").isNotNull()
    )
    return fields.select(*lines.columns, expand_struct_once(typed)).withColumn(
        "usable", is_usable
    )


def runs(parsed: DataFrame) -> DataFrame:
    """Deduplicate the usable lines to one row per run, keeping the one with the highest `line_no`."""
    details = struct(*(name for name in RUN_FIELD_PARSERS if name not in RUN_KEY))
    return (
        parsed.filter("usable")
        .groupBy(*RUN_KEY)
        .agg(max_by(details, "line_no").alias("last"))
        .select(*RUN_KEY, "last.*")
    )


def compute_weekly_health(runs_df: DataFrame) -> DataFrame:
    """Compute each job's weekly failure rate, plus median duration, p95 duration and throughput of successful runs.

    Percentiles are exact. They are derived from a cumulative count, so no task has to collect a week's durations.
    """
    group_keys = ["job_name", "week_start"]
    is_timed_success = (col("status") == "success") & (col("duration_seconds") > 0)
    by_duration = checkpoint(
        runs_df.groupBy(
            "job_name",
            week_start(day_of(col("start_time"))).alias("week_start"),
            when(is_timed_success, col("duration_seconds")).alias("seconds"),
        ).agg(
            count("*").alias("runs"),
            count_if(is_timed_success).alias("timed"),
            count_if(col("status") == "failed").alias("failed"),
            F.sum(
                when(
                    is_timed_success, coalesce("rows_processed", lit(0)).cast("double")
                )
            ).alias("rows"),
        )
    )
    totals = by_duration.groupBy(*group_keys).agg(F.sum("timed").alias("all_timed"))
    ranked = KeyOrder(by_duration, group_keys, ["seconds"]).scan(
        by_duration, place=running_total("timed")
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("place") * 100 >= col("all_timed") * percent, col("seconds"))
        )

    return aggregate_after_join(
        join_aggregate(ranked, totals, group_keys),
        group_keys,
        F.sum("runs").alias("run_count"),
        F.sum("failed").alias("failures"),
        (F.sum("failed") / F.sum("runs")).alias("failure_rate"),
        percentile(50).alias("median_seconds"),
        percentile(95).alias("p95_seconds"),
        (F.sum("rows") / F.sum(col("seconds") * col("timed"))).alias("rows_per_second"),
    )


def find_outages(runs_df: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs per site and job, with the start time of the next success."""
    completed = checkpoint(
        runs_df.filter(col("status").isin("success", "failed")).select(
            *RUN_KEY, "status", "error_message"
        )
    )
    success_at = when(col("status") == "success", col("start_time"))
    # Failures belong to the same outage if and only if they share the same next successful run.
    tagged = KeyOrder(completed, ["site", "job_name"], ["start_time"]).scan(
        completed, recovered_at=upcoming(success_at)
    )
    outages = (
        tagged.filter(col("status") == "failed")
        .groupBy("site", "job_name", "recovered_at")
        .agg(
            F.min("start_time").alias("failed_at"),
            count("*").alias("failed_runs"),
            min_by("error_message", "start_time").alias("first_error"),
        )
    )
    return outages.select(
        "site",
        "job_name",
        "failed_at",
        "failed_runs",
        "first_error",
        "recovered_at",
        seconds_between(col("failed_at"), col("recovered_at")).alias("outage_seconds"),
    )
