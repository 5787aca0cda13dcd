"""Job health reports across installations, built from the run logs and quality reports in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from clickmill import schemas
from clickmill.monitoring import jobs, run_logs
from clickmill.plans.layout import create_scratch_warehouse
from clickmill.sources.tables import load, read_table, table_path


def run_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log lines and return the typed run table, quarantining malformed lines."""
    warehouse, journal = create_scratch_warehouse(spark)
    runs_path = f"{warehouse.root}/runs"
    quarantine_path = f"{warehouse.root}/unusable_lines"
    jobs.load_run_logs(
        spark,
        journal,
        table_path(data_dir, "run_log_lines"),
        runs_path,
        quarantine_path,
    )
    return read_table(spark, runs_path, schemas.RUNS)


def run_log_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's weekly failure rate, duration and throughput across all sites."""
    return run_logs.compute_weekly_health(_load_runs(spark, data_dir))


def run_log_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streak of consecutive failures per site and stage, with its time to recovery."""
    return run_logs.find_outages(_load_runs(spark, data_dir))


def quality_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved reports and return the check results table, with each verdict recomputed."""
    warehouse, journal = create_scratch_warehouse(spark)
    results_path = f"{warehouse.root}/check_results"
    jobs.load_reports(
        spark, journal, table_path(data_dir, "quality_reports"), results_path
    )
    return read_table(spark, results_path, schemas.CHECK_RESULTS)


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_logs.runs(run_logs.parse_lines(load(spark, data_dir, "run_log_lines")))
