"""Jobs that load run logs and quality reports into tables."""

from pyspark.sql import SparkSession

from clickmill import schemas
from clickmill.monitoring import reports, run_logs
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.sources.scratch import materialise
from clickmill.sources.tables import read_table
from clickmill.sources.updates import replace_table


def load_run_logs(
    spark: SparkSession,
    journal: Journal,
    logs: str,
    runs: str,
    unusable: str,
    site: str | None = None,
) -> StageRun:
    """Overwrite the run table from JSON Lines logs, and the quarantine table with malformed or incomplete lines.

    `logs` is a table of lines collected from many sites or, if `site` is given, that site's log directory.
    """
    with journal.stage("load_run_logs") as run:
        lines = (
            run_logs.read_log_files(spark, logs, site)
            if site
            else read_table(spark, logs, schemas.LOG_LINES)
        )
        parsed = materialise(run_logs.parse_lines(lines))
        run.rows = replace_table(run_logs.runs(parsed), runs)["rows"]
        rejected_lines = parsed.filter(~parsed.usable).select(*lines.columns)
        run.figures["unusable_lines"] = replace_table(rejected_lines, unusable)["rows"]
    return run


def load_reports(
    spark: SparkSession,
    journal: Journal,
    saved: str,
    results: str,
    from_files: bool = False,
) -> StageRun:
    """Overwrite the check results table from saved quality reports.

    `saved` is a table with one report per row or, with `from_files`, a directory of JSON files.
    """
    with journal.stage("load_reports") as run:
        raw_df = (
            reports.read_report_files(spark, saved)
            if from_files
            else read_table(spark, saved, schemas.REPORTS)
        )
        run.rows = replace_table(reports.check_results(raw_df), results)["rows"]
    return run
