"""Hard-delete user data from tables so that no copies remain and a rebuild cannot restore it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, regexp_extract

from clickmill import schemas
from clickmill.functions.parsing import whole_number
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.joins import bloom_prefilter, union_by_name
from clickmill.plans.layout import Warehouse
from clickmill.quality.checks import Check
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.scratch import materialise
from clickmill.sources.tables import (
    create_empty_table,
    has_data,
    partition_name,
    list_partitions,
    write_table,
)
from clickmill.sources.updates import StagingArea, replace_table

ERASURE_REPORT_SCHEMA = schemas.table(
    table_path=schemas.TEXT,
    partition_date=schemas.DATE,
    rows_before=schemas.COUNT,
    rows_after=schemas.COUNT,
    users_erased=schemas.COUNT,
)


def erase_users(
    spark: SparkSession,
    journal: Journal,
    listed: str,
    account: str,
    tables: Sequence[str] = (),
    warehouse: str | None = None,
) -> StageRun:
    """Delete all rows for the users in the `listed` table and write a report by table and date to `account`.

    Rows are deleted from `tables` (e.g. the raw landing zone, quarantine, stream ledgers and published copies), then
    from every layer of `warehouse`. Any Parquet table with a `user_id` is supported; string ids are parsed with the
    same rules as in cleaning. Only partitions containing a listed user are overwritten in place, along with the
    previous version retained in the table's staging area. Rerun the job to complete an interrupted run.
    """
    with journal.stage("erasure") as run:
        run.enforce = True
        if not (tables := [*tables, *_layers_with_users(spark, warehouse)]):
            raise ValueError("there is no table to erase users from")
        ids = spark.read.parquet(listed).select(_user_id().alias("listed_id"))
        users = materialise(ids.dropna().distinct())
        report = union_by_name(
            [
                create_empty_table(spark, ERASURE_REPORT_SCHEMA),
                *(_erase_from(spark, run, path, users) for path in tables),
            ]
        )
        run.rows = (
            replace_table(
                report, account, erased=F.sum(expr("rows_before - rows_after"))
            )["erased"]
            or 0
        )
    return run


def _layers_with_users(spark: SparkSession, warehouse: str | None) -> list[str]:
    if warehouse is None:
        return []
    paths = Warehouse(warehouse)
    layers = paths.bronze, paths.silver, paths.backlog, paths.facts, paths.users
    return [
        path
        for path in layers
        if HadoopFileSystem(spark, path).exists(path)
        or StagingArea(spark, path).is_trading
    ]


def _erase_from(
    spark: SparkSession, run: StageRun, path: str, users: DataFrame
) -> DataFrame:
    staging = StagingArea(spark, path)
    staging.settle()
    partition_column = next(
        (name.partition("=")[0] for name in list_partitions(spark, path)), None
    )
    partition = partition_name(partition_column) if partition_column else lit("")
    existing = _read(spark, path)
    counts_before = _count_rows_by_partition(existing, partition, users)
    expected_counts = {
        row.part: row.rows - row.listed_rows
        for row in counts_before.filter(col("users") > 0).collect()
    }

    retained = existing.filter(partition.isin(list(expected_counts))).join(
        users, _user_id() == users.listed_id, "left_anti"
    )
    staged_total = write_table(retained, staging.path, partition_column)["rows"]
    expected_total = sum(expected_counts.values())
    run.gate(
        Check(
            "other_rows_kept",
            staged_total == expected_total,
            staged_total,
            {"table": path, "expected": expected_total},
        )
    )
    staging.copy_over(
        None if expected_counts and not partition_column else list(expected_counts)
    )

    counts_after = _count_rows_by_partition(_read(spark, path), partition, users)
    undeleted_count = counts_after.agg(F.sum("listed_rows")).first()[0] or 0
    run.gate(
        Check("no_listed_user", undeleted_count == 0, undeleted_count, {"table": path})
    )
    joined_counts = counts_before.join(
        counts_after.select("part", col("rows").alias("rows_after")), "part", "left"
    ).fillna(0)
    partition_date = regexp_extract("part", r"=(\+?\d+-\d\d-\d\d)$", 1).try_cast("date")
    return (
        joined_counts.groupBy(lit(path), partition_date)
        .sum("rows", "rows_after", "users")
        .toDF(*ERASURE_REPORT_SCHEMA.names)
    )


def _read(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table with schema merging enabled. Raise an error if the path does not exist."""
    if has_data(spark, path):
        return spark.read.parquet(path, mergeSchema=True)
    return spark.read.schema(schemas.USER_ACTIVITY).parquet(path)


def _count_rows_by_partition(
    df: DataFrame, partition: Column, users: DataFrame
) -> DataFrame:
    """Count total rows (`rows`), rows to erase (`listed_rows`) and distinct users to erase (`users`) per partition."""
    ids = df.select(partition.alias("part"), _user_id().alias("listed_id"))
    matches = (
        bloom_prefilter(ids, users, ["listed_id"])
        .groupBy("part", "listed_id")
        .count()
        .join(users, "listed_id")
    )
    match_counts = matches.groupBy("part").agg(
        F.sum("count").alias("listed_rows"), count("*").alias("users")
    )
    return materialise(
        ids.groupBy("part")
        .agg(count("*").alias("rows"))
        .join(match_counts, "part", "left")
        .fillna(0)
    )


def _user_id() -> Column:
    return whole_number(col("user_id").cast("string"))
