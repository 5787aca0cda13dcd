"""Job run tracking: write a run log record and a quality report for each stage run.

Each record is a separate file, because object stores do not support appends and jobs may log concurrently. Records
are grouped in one directory per build, so resuming a build does not scan the logs of earlier builds.
"""

import json
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, inline, max_by, struct

from clickmill.functions.parsing import iso_time
from clickmill.quality.checks import Check
from clickmill.sources.files import HadoopFileSystem, generate_unique_timestamp
from clickmill.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

_RUN_RECORD_SCHEMA = """job_name string, start_time string, end_time string, duration_seconds double, status string,
    rows_processed bigint, error_message string, build_id string, figures map<string, bigint>"""
_REPORT_SCHEMA = """stage string, generated_at string, overall_passed boolean,
    checks array<struct<`check`: string, observed: bigint, passed: boolean>>"""


@dataclass
class StageRun:
    """State of one stage run. The job updates it as it runs, so partial results are retained on failure."""

    job_name: str
    enforce: bool = True
    status: str = "running"
    rows: int | None = None
    error: str | None = None
    figures: dict[str, int] = field(default_factory=dict)
    checks: list[Check] = field(default_factory=list)
    profile: Sequence[Row] = ()

    def gate(self, *checks: Check) -> None:
        """Record the checks and raise on the first failure, or only log warnings if `enforce` is disabled."""
        self.checks.extend(checks)
        for check in checks:
            if self.enforce:
                check.enforce()
            elif not check.passed:
                log.warning(
                    "%s: %s failed: %s", self.job_name, check.name, check.figures
                )


class Journal:
    """Reads and writes run logs and quality reports under `folder`.

    Runs that share a `build_id` are attempts at the same build. With `enforce` disabled, failed checks are
    reported but do not fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        build_id: str | None = None,
        enforce: bool = True,
    ):
        self.spark = spark
        self.build_id = build_id or generate_unique_timestamp()
        self.enforce = enforce
        self.run_log_path = f"{folder}/run_log"
        self.reports_path = f"{folder}/quality_reports"
        self._own_log_path = (
            f"{self.run_log_path}/build-{quote(self.build_id, safe='')}"
        )
        self._files = HadoopFileSystem(spark, folder)
        self._files.make_folder(self._own_log_path)
        self._files.make_folder(self.reports_path)

    @contextmanager
    def stage(self, job_name: str, report_as: str | None = None) -> Iterator[StageRun]:
        """Track the block as a run of `job_name`. The run is always logged, and exceptions propagate.

        A stage persists its results to tables, so its scratch space is released on exit.
        """
        run = StageRun(job_name, self.enforce)
        start_time = datetime.now(UTC)
        timer_start = time.perf_counter()
        try:
            with scratch_scope():
                yield run
            if run.status == "running":
                run.status = "success"
        except BaseException as error:
            run.status, run.error = "failed", str(error) or type(error).__name__
            raise
        finally:
            if run.checks:
                self.save_report(
                    report_as or job_name, run.checks, run.profile, run.figures
                )
            self._log_run(run, start_time, time.perf_counter() - timer_start)

    def save_report(
        self,
        stage: str,
        checks: Sequence[Check],
        profile: Sequence[Row] = (),
        metrics: dict | None = None,
    ) -> str:
        """Save a new JSON report and return its path. Any profile is included but does not affect `overall_passed`."""
        entries: list[dict[str, Any]] = [
            {
                "check": check.name,
                "passed": check.passed,
                "observed": check.observed,
                **check.figures,
            }
            for check in checks
        ]
        if profile:
            entries.append(
                {
                    "row_count": profile[0].row_count,
                    "columns": [row.asDict() for row in profile],
                }
            )
        report = {
            "stage": stage,
            "build_id": self.build_id,
            "generated_at": datetime.now(UTC).isoformat(),
            "overall_passed": all(check.passed or check.advisory for check in checks),
            "figures": metrics or {},
            "checks": entries,
        }
        path = f"{self.reports_path}/{stage}_{generate_unique_timestamp()}.json"
        self._files.create_text(path, json.dumps(report, indent=2))
        return path

    def runs(self) -> DataFrame:
        """Return the run log records of all builds."""
        return self._read_runs(self.run_log_path)

    def latest_runs(self) -> DataFrame:
        """Return `job_name`, `status` and `rows_processed` for this build's latest attempt at each stage."""
        attempts = self._read_runs(self._own_log_path)
        latest_attempt = max_by(struct("status", "rows_processed"), "start_time").alias(
            "last"
        )
        return (
            attempts.groupBy("job_name")
            .agg(latest_attempt)
            .select("job_name", "last.*")
        )

    def check_results(self) -> DataFrame:
        """Return one row per check across all saved reports."""
        reports = self.spark.read.schema(_REPORT_SCHEMA).json(
            self.reports_path, multiLine=True
        )
        entries = reports.select(
            "stage", "generated_at", inline("checks"), "overall_passed"
        )
        checks = entries.filter(col("check").isNotNull()).withColumnRenamed(
            "check", "check_name"
        )
        return checks.withColumn("generated_at", iso_time(col("generated_at")))

    def _read_runs(self, path: str) -> DataFrame:
        records = self.spark.read.schema(_RUN_RECORD_SCHEMA).json(
            path, recursiveFileLookup=True
        )
        return records.withColumns(
            {name: iso_time(col(name)) for name in ("start_time", "end_time")}
        )

    def _log_run(self, run: StageRun, start_time: datetime, seconds: float) -> None:
        record = {
            "job_name": run.job_name,
            "start_time": start_time.isoformat(),
            "end_time": datetime.now(UTC).isoformat(),
            "duration_seconds": round(seconds, 3),
            "status": run.status,
            "rows_processed": run.rows,
            "error_message": run.error,
            "build_id": self.build_id,
            "figures": run.figures,
        }
        self._files.create_text(
            f"{self._own_log_path}/{generate_unique_timestamp()}.jsonl",
            json.dumps(record) + "\n",
        )
        log.info(
            "%s: %s after %.1f s, %d rows %s",
            run.job_name,
            run.status,
            seconds,
            run.rows or 0,
            run.figures or "",
        )
