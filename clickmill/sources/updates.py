"""Idempotent table updates that can be retried after a failure at any point.

New rows are first written to the table's staging directory, the sibling `_standby/<name>`, where they can be audited.
The whole table, or some of its partitions, is then swapped with the staged data by renaming directories. Until then
readers see the old rows. These remain in the staging directory as the last good version until the next update.

If the application crashes between two renames, `settle` completes the swap; every job calls it before reading a table
that it will update. A table must have only one writer at a time.
"""

import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from clickmill.sources.files import HadoopFileSystem, run_concurrently
from clickmill.sources.tables import (
    Metrics,
    has_data,
    overwrite_partitions,
    read_if_present,
    read_table,
    write_table,
)

# Validates the staged rows; raising an exception prevents the commit.
Audit = Callable[[DataFrame], object]

# Marker files, in order: the write is complete; which partitions to swap; no commit is pending.
_SUCCESS_MARKER = "_SUCCESS"
_PLAN_FILE = "_plan.json"
_SETTLED = "_SETTLED"


@dataclass(frozen=True)
class StagingArea:
    """The staging directory of the table at `table`, with operations to commit the staged data."""

    spark: SparkSession
    table: str

    @property
    def path(self) -> str:
        parent, slash, name = self.table.rstrip("/").rpartition("/")
        return f"{parent}{slash}_standby/{name}"

    @property
    def is_unfinished(self) -> bool:
        """Whether an update to the table was started but has not completed."""
        fs = self._files
        return fs.exists(self._outgoing) or (
            fs.exists(self.path) and not fs.exists(self._settled)
        )

    @property
    def is_trading(self) -> bool:
        """Whether a swap is in progress or was interrupted, so the table may be missing partitions."""
        return self._files.exists(self._outgoing) or self._files.exists(self._plan)

    def trade_whole(self) -> None:
        if self._files.exists(self.table):
            self._files.move(self.table, self._outgoing)
            self.settle()
        else:
            self._files.move(self.path, self.table)

    def trade_parts(self, parts: Collection[str], receipt: str | None = None) -> None:
        """Swap in `parts`, dropping those with no staged rows. The commit also creates the `receipt` marker, if any."""
        self._carry_out(
            parts=sorted(parts), staged=self._files.names(self.path), receipt=receipt
        )

    def copy_over(self, parts: Collection[str] | None) -> None:
        """Overwrite the table or some partitions with the staged rows. Costs a second write, but keeps no old rows."""
        self._carry_out(parts=parts and sorted(parts), in_place=True)

    def give_up(self) -> None:
        """Abort the staged update, leaving the table unchanged."""
        if self._files.exists(self.path):
            _create_marker(self._files, self._settled)

    def settle(self) -> None:
        """Complete any pending commit."""
        fs = self._files
        if fs.exists(self._outgoing):
            if not fs.exists(self.table):
                fs.move(self.path, self.table)
            _create_marker(fs, f"{self._outgoing}/{_SETTLED}")
            fs.move(self._outgoing, self.path)
        elif fs.exists(self._plan):
            plan = fs.read_json(self._plan)
            if plan.get("in_place"):
                self._overwrite(plan["parts"])
            else:
                self._move_parts(plan["parts"], plan["staged"])
            if plan.get("receipt"):
                _create_marker(
                    HadoopFileSystem(self.spark, plan["receipt"]), plan["receipt"]
                )
            fs.move(self._plan, self._settled)

    def _carry_out(self, **plan) -> None:
        self._files.commit_json(self._plan, plan)
        self.settle()

    def _move_parts(self, parts: list[str], staged: list[str]) -> None:
        fs = self._files
        for folder in (self.table, f"{self.path}/_previous"):
            fs.make_folder(folder)
        existing = set(fs.names(self.table))
        pending = set(fs.names(self.path))

        def swap_partition(partition: str) -> None:
            if partition in existing:
                fs.move(
                    f"{self.table}/{partition}", f"{self.path}/_previous/{partition}"
                )
            if partition in pending:
                fs.move(f"{self.path}/{partition}", f"{self.table}/{partition}")

        run_concurrently(
            swap_partition, sorted(pending | set(parts).difference(staged))
        )

    def _overwrite(self, parts: list[str] | None) -> None:
        if parts is None:
            write_table(self.spark.read.parquet(self.path), self.table)
        elif parts:
            has_rows = has_data(self.spark, self.path)
            rows = (
                self.spark.read.parquet(self.path)
                if has_rows
                else self.spark.read.parquet(self.table).limit(0)
            )
            overwrite_partitions(rows, self.table, parts)

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.table)

    @property
    def _outgoing(self) -> str:
        return f"{self.path}.outgoing"

    @property
    def _plan(self) -> str:
        return f"{self.path}/{_PLAN_FILE}"

    @property
    def _settled(self) -> str:
        return f"{self.path}/{_SETTLED}"


def settle(spark: SparkSession, path: str) -> None:
    StagingArea(spark, path).settle()


def wait_for_swap(spark: SparkSession, path: str, patience_seconds: float = 60) -> None:
    """Wait for another job's swap to complete. No recovery is attempted, as that job may still be running."""
    deadline = time.monotonic() + patience_seconds
    while StagingArea(spark, path).is_trading:
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"a change to {path} was cut short; run the job that made it again"
            )
        time.sleep(0.2)


def read_committed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    wait_for_swap(spark, path)
    return read_table(spark, path, schema)


def open_for_update(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Complete any interrupted commit, then read the table for an update. A new table reads as empty."""
    settle(spark, path)
    return read_if_present(spark, path, schema)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    cluster: bool = True,
    audit: Audit | None = None,
    **measures: Column,
) -> Metrics:
    """Like `write_table`, but keep the old rows until the write completes. `rows` may be read from the same table."""
    staging = StagingArea(rows.sparkSession, path)
    metrics = _write_to_staging(rows, staging, partition_by, cluster, audit, measures)
    staging.trade_whole()
    return metrics


def replace_partitions(
    rows: DataFrame,
    path: str,
    parts: Collection[str],
    *,
    cluster: bool = True,
    audit: Audit | None = None,
    receipt: str | None = None,
    **measures: Column,
) -> Metrics:
    """Replace one or more partitions, such as `event_date=2024-05-01`, with `rows`, leaving the others unchanged."""
    staging = StagingArea(rows.sparkSession, path)
    metrics = _write_to_staging(
        rows, staging, min(parts).partition("=")[0], cluster, audit, measures
    )
    staging.trade_parts(parts, receipt)
    return metrics


def replace_partition(
    rows: DataFrame, path: str, partition: str, **measures: Column
) -> Metrics:
    """Like `replace_partitions`, for rows that all belong to one partition.

    Writes directly to the partition directory, because a partitioned write would first sort each task's input.
    """
    if rows.isEmpty():
        return replace_partitions(rows, path, [partition], cluster=False, **measures)
    staging = StagingArea(rows.sparkSession, path)
    partition_column = partition.partition("=")[0]
    _write_to_staging(
        rows.limit(0), staging, partition_column, cluster=False, audit=None, measures={}
    )
    # The measures may reference the partition column, which is not stored in the files.
    observation = Observation()
    metric_columns = [
        measure.alias(name)
        for name, measure in {"rows": count("*"), **measures}.items()
    ]
    write_table(
        rows.observe(observation, *metric_columns).drop(partition_column),
        f"{staging.path}/{partition}",
    )
    staging.trade_parts([partition])
    return observation.get


def append_once(
    rows: DataFrame,
    path: str,
    idempotency_key: str,
    partition_by: str,
    *,
    cluster: bool = True,
    **measures: Column,
) -> Metrics | None:
    """Append rows at most once per `idempotency_key`.

    The rows are staged in a hidden directory of the table and then moved into place. That directory's success marker
    is retained, so a retry only moves any remaining files and returns None instead of the metrics.
    """
    settle(rows.sparkSession, path)
    fs = HadoopFileSystem(rows.sparkSession, path)
    staging_path = f"{path}/_appends/{idempotency_key}"
    metrics = None
    if not fs.exists(f"{staging_path}/{_SUCCESS_MARKER}"):
        metrics = write_table(
            rows, staging_path, partition_by, cluster=cluster, **measures
        )
        _create_marker(fs, f"{staging_path}/{_SUCCESS_MARKER}")
    existing, pending = set(fs.names(path)), []
    for part in fs.names(staging_path):
        pending += (
            [f"{part}/{name}" for name in fs.names(f"{staging_path}/{part}")]
            if part in existing
            else [part]
        )
    run_concurrently(
        lambda name: fs.move(f"{staging_path}/{name}", f"{path}/{name}"), pending
    )
    return metrics


def _write_to_staging(
    rows: DataFrame,
    staging: StagingArea,
    partition_by: str | None,
    cluster: bool,
    audit: Audit | None,
    measures: dict,
) -> Metrics:
    staging.settle()
    metrics = write_table(rows, staging.path, partition_by, cluster=cluster, **measures)
    try:
        if audit:
            audit(read_table(staging.spark, staging.path, rows.schema))
    except Exception:
        staging.give_up()
        raise
    return metrics


def _create_marker(fs: HadoopFileSystem, path: str) -> None:
    if not fs.exists(path):
        fs.create_text(path, "")
