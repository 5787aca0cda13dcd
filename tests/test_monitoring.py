"""Tests that the monitoring jobs can load the run logs and quality reports written by the journal."""

import pytest

from clickmill import schemas
from clickmill.monitoring import jobs
from clickmill.monitoring.journal import Journal
from clickmill.quality.checks import DataQualityError, check_row_count
from tests.support import collect_sorted_rows, read_stored_rows


@pytest.fixture
def used_journal(spark, tmp_path) -> Journal:
    journal = Journal(spark, str(tmp_path / "site"))
    with journal.stage("good") as run:
        run.rows = 3
        run.gate(check_row_count(3))
    with pytest.raises(DataQualityError), journal.stage("bad") as run:
        run.gate(check_row_count(0))
    return journal


def test_loads_run_logs_and_quarantines_malformed_lines(
    spark, journal, used_journal, tmp_path
):
    runs_path = str(tmp_path / "runs")
    quarantine_path = str(tmp_path / "unusable")
    # Simulate a partially written log line.
    (tmp_path / "site" / "run_log" / "torn.jsonl").write_text(
        '{"job_name": "good", "sta'
    )
    jobs.load_run_logs(
        spark,
        journal,
        used_journal.run_log_path,
        runs_path,
        quarantine_path,
        site="home",
    )
    assert read_stored_rows(
        spark, runs_path, schemas.RUNS, "site", "job_name", "status", "rows_processed"
    ) == [
        ("home", "bad", "failed", None),
        ("home", "good", "success", 3),
    ]
    assert read_stored_rows(spark, quarantine_path, schemas.LOG_LINES, "line") == [
        ('{"job_name": "good", "sta',)
    ]


def test_loads_quality_reports_into_table(spark, journal, used_journal, tmp_path):
    results_path = str(tmp_path / "results")
    jobs.load_reports(
        spark, journal, used_journal.reports_path, results_path, from_files=True
    )
    assert read_stored_rows(
        spark,
        results_path,
        schemas.CHECK_RESULTS,
        "stage",
        "checked_rows",
        "stored_verdict",
        "verdict",
    ) == [
        ("bad", 0, False, False),
        ("good", 3, True, True),
    ]


def test_non_enforcing_journal_records_failed_check_without_raising(spark, tmp_path):
    journal = Journal(spark, str(tmp_path), enforce=False)
    for _attempt in range(2):
        with journal.stage("lenient") as run:
            run.gate(check_row_count(0))
    assert collect_sorted_rows(journal.latest_runs(), "status") == [("success",)]
    assert (
        collect_sorted_rows(journal.check_results(), "overall_passed") == [(False,)] * 2
    )
