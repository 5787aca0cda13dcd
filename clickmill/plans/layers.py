"""Idempotent jobs that load CSV exports through the raw and Bronze layers into Silver."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id, shiftright

from clickmill import schemas
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.cleaning import (
    cast_to_strings,
    clean_events_by_day,
    rejected_rows,
)
from clickmill.operators.sizing import TASK_ROWS, cluster_by_day, count_rows_by_day
from clickmill.quality import checks
from clickmill.quality.profiles import profile_metric
from clickmill.sources import csv_exports
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.tables import has_data, read_as_stored, write_table
from clickmill.sources.updates import replace_partition, replace_table, settle

log = logging.getLogger(__name__)


def land_exports(
    spark: SparkSession,
    journal: Journal,
    exports: str,
    raw: str,
    broken: str,
    line_break: str | None = None,
) -> StageRun:
    """Overwrite the raw data with the CSV export records as strings, and write malformed lines to `broken`."""
    with journal.stage("landing") as run:
        lines = csv_exports.read_lines(spark, exports, line_break)
        run.rows = replace_table(csv_exports.parse_records(lines, schemas.RAW), raw)[
            "rows"
        ]
        run.figures["broken_lines"] = replace_table(
            csv_exports.broken_lines(lines, schemas.RAW), broken
        )["rows"]
    return run


def ingest_bronze(
    spark: SparkSession,
    journal: Journal,
    raw: str,
    bronze: str,
    load_date: date | None = None,
) -> StageRun:
    """Load the raw data as is into Bronze, overwriting only the partition for `load_date` (today by default).

    Event columns are stored as strings so that string and typed inputs share one schema. Input with a lossy column
    type, such as an ID stored as a double, is rejected even when checks run in report-only mode.
    The job is skipped if there is no raw data and Bronze exists, so that a warehouse can be rebuilt from Bronze.
    """
    with journal.stage("ingestion", report_as="bronze") as run:
        if not has_data(spark, raw) and HadoopFileSystem(spark, bronze).exists(bronze):
            log.info("no raw drop at %s; keeping Bronze as it is", raw)
            run.status = "skipped"
            return run
        run.rows = 0
        raw_df = read_as_stored(spark, raw, schemas.RAW)
        type_check = checks.check_types(raw_df, schemas.ACCEPTED_RAW_TYPES)
        run.gate(
            checks.check_columns(raw_df, schemas.EVENT_COLUMNS),
            checks.check_row_count(raw_df),
            type_check,
        )
        type_check.enforce()
        day = load_date or datetime.now(UTC).date()
        bronze_df = cast_to_strings(raw_df).withColumn("ingestion_date", lit(day))
        partition = f"ingestion_date={day}"
        metrics = replace_partition(
            bronze_df,
            bronze,
            partition,
            profile=profile_metric(cast_to_strings(raw_df).schema),
        )
        run.rows, run.profile = metrics["rows"], metrics["profile"]
    return run


def copy_by_day(
    source_df: DataFrame, path: str, date_column: str, task_rows: int = TASK_ROWS
) -> None:
    """Copy a stored table to `path`, partitioned by `date_column`, keeping task size independent of daily volume."""
    # File read order is deterministic, so a retry produces the same chunks of adjacent rows (over 100 per task).
    chunk_id = shiftright(
        monotonically_increasing_id(), (task_rows // 256).bit_length()
    )
    clustered = cluster_by_day(
        source_df,
        date_column,
        chunk_id,
        count_rows_by_day(source_df, date_column),
        task_rows,
    )
    write_table(clustered, path, date_column, cluster=False)


def build_silver(
    spark: SparkSession, journal: Journal, bronze: str, silver: str
) -> StageRun:
    """Overwrite Silver with the typed, normalised, deduplicated events from all Bronze loads, partitioned by day."""
    with journal.stage("cleaning", report_as="silver") as run:
        settle(spark, bronze)
        metrics = replace_table(
            clean_events_by_day(read_as_stored(spark, bronze, schemas.BRONZE)),
            silver,
            partition_by="event_date",
            cluster=False,
            nulls=checks.null_counts_metric(schemas.CRITICAL_EVENT_COLUMNS),
            profile=profile_metric(schemas.SILVER),
        )
        run.rows, run.profile = metrics["rows"], metrics["profile"]
        run.gate(
            checks.check_row_count(run.rows),
            checks.check_null_counts(metrics["nulls"].asDict()),
        )
    return run


def quarantine_rejects(
    spark: SparkSession, journal: Journal, bronze: str, quarantine: str
) -> StageRun:
    """Overwrite the quarantine table with the Bronze rows rejected during cleaning and their rejection reasons."""
    with journal.stage("quarantine") as run:
        rejected_df = rejected_rows(read_as_stored(spark, bronze, schemas.BRONZE))
        run.rows = replace_table(
            rejected_df, quarantine, partition_by="ingestion_date"
        )["rows"]
    return run
