"""Publish the Gold tables to the dataset that analysts query, and validate the copies."""

import logging
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import IntegerType

from clickmill import schemas
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.joins import union_by_name
from clickmill.plans.layout import GOLD_TABLES, get_gold_paths
from clickmill.quality.checks import Check
from clickmill.quality.measures import null_count
from clickmill.sources.buckets import BUCKET_PREFIX
from clickmill.sources.datasets import Dataset, StagedTable
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.tables import (
    create_empty_table,
    get_partition_versions,
    read_as_stored,
)
from clickmill.sources.updates import StagingArea

log = logging.getLogger(__name__)

PUBLISHING_CHECKS = ("sources_finished", "published_row_count")

_INVENTORY_SCHEMA = schemas.table(
    table_name=schemas.TEXT,
    row_count=schemas.COUNT,
    column_count=IntegerType(),
    null_cells=schemas.COUNT,
)


def publish(
    spark: SparkSession,
    journal: Journal,
    gold: Mapping[str, str],
    dataset: Dataset | None,
) -> StageRun:
    """Overwrite the dataset's tables with the Gold tables. `gold` maps table names to paths.

    All tables are staged and validated before any goes live. Partitioning is preserved to avoid a shuffle. Missing
    tables are skipped with a warning, tables left unfinished by their last job are rejected, and the stage is skipped
    if no dataset is given. The run's `figures` hold the row count of each published table.
    """
    with journal.stage("publish") as run:
        if dataset is None:
            log.warning("no dataset is configured; nothing is published")
            run.status = "skipped"
        else:
            publish_tables(spark, run, gold, dataset)
    return run


def publish_tables(
    spark: SparkSession, run: StageRun, gold: Mapping[str, str], dataset: Dataset
) -> None:
    """Stage, validate and publish the tables. Checks are enforced even in report-only mode, to protect consumers."""
    run.enforce = True
    unfinished = [
        name for name, path in gold.items() if StagingArea(spark, path).is_unfinished
    ]
    run.gate(
        Check(
            "sources_finished",
            not unfinished,
            len(unfinished),
            {"unfinished_tables": unfinished},
        )
    )
    dataset.create(spark)
    existing_tables = {
        name: path
        for name, path in gold.items()
        if HadoopFileSystem(spark, path).exists(path)
    }
    for name in gold.keys() - existing_tables.keys():
        log.warning("%s is not published: there is nothing at %s", name, gold[name])
    # Stage the small tables concurrently with the large one; on their own they would underutilise the cluster.
    with ThreadPoolExecutor() as pool:
        results = list(
            pool.map(
                partial(_stage_table, spark, dataset),
                existing_tables,
                existing_tables.values(),
            )
        )
    run.gate(*(check for _, check, _ in results))
    for name, (staged, _, row_count) in zip(existing_tables, results, strict=True):
        staged.go_live()
        run.figures[name] = row_count
    run.rows = sum(run.figures.values())


def publish_folder(
    spark: SparkSession, journal: Journal, gold: str, dataset: Dataset | None = None
) -> StageRun:
    """Publish the four tables in a Gold folder to a dataset, overwriting its contents, and validate the row counts."""
    return publish(spark, journal, get_gold_paths(gold), dataset)


def build_inventory(
    spark: SparkSession, dataset: Dataset, table_names: Iterable[str]
) -> DataFrame:
    """Return the row, column and null counts of the given published tables."""
    stats_dfs = [create_empty_table(spark, _INVENTORY_SCHEMA)]
    for name in table_names:
        df = dataset.read(spark, name, GOLD_TABLES[name].schema)
        metrics = count("*"), lit(len(df.columns)), sum(map(null_count, df.columns))
        stats_dfs.append(df.agg(lit(name), *metrics).toDF(*_INVENTORY_SCHEMA.names))
    return union_by_name(stats_dfs)


def _stage_table(
    spark: SparkSession, dataset: Dataset, name: str, path: str
) -> tuple[StagedTable, Check, int]:
    """Stage a table and return it with a check of the staged row count and columns, and the full table's row count."""
    table = GOLD_TABLES[name]
    df = read_as_stored(spark, path, table.schema)
    df = df.drop(*(column for column in df.columns if column.startswith(BUCKET_PREFIX)))
    versions = (
        get_partition_versions(spark, path, table.partition_by)
        if table.partition_by
        else {}
    )
    staged = dataset.stage(name, df, table.partition_by if versions else None, versions)
    expected = staged.sent.count()
    actual = staged.arrived.count()
    missing_columns = [
        column for column in df.columns if column not in staged.arrived.columns
    ]
    metrics = {
        "table": name,
        "actual_count": actual,
        "source_count": expected,
        "missing_columns": missing_columns,
    }
    check = Check(
        "published_row_count",
        actual == expected and not missing_columns,
        actual,
        metrics,
    )
    return staged, check, expected if staged.sent is df else df.count()
