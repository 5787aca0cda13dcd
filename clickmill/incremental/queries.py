"""Incremental jobs exposed as queries. Each updates a scratch copy of a table in `data_dir` and returns the result."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from clickmill import schemas
from clickmill.incremental import dimensions
from clickmill.incremental.erasure import ERASURE_REPORT_SCHEMA, erase_users
from clickmill.incremental.refresh import refresh_warehouse, roll_back_load
from clickmill.monitoring.journal import Journal
from clickmill.plans.build import build_warehouse
from clickmill.plans.layers import copy_by_day, ingest_bronze
from clickmill.plans.layout import create_scratch_warehouse
from clickmill.plans.queries import LOAD_DATE, read_published_star_schema
from clickmill.sources.datasets import FolderDataset
from clickmill.sources.tables import (
    load,
    read_if_present,
    read_table,
    table_path,
    write_table,
)

FAULTY_LOAD = date(2024, 4, 28)
FIRST_ERASED_DAY = date(2024, 1, 8)
LAST_ERASED_DAY = date(2024, 1, 14)


def bronze_add_load(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Ingest the raw batch as a new load, repeat the ingestion to simulate a retry, and return Bronze."""
    warehouse, journal = create_scratch_warehouse(spark)
    copy_by_day(
        load(spark, data_dir, "bronze_events"), warehouse.bronze, "ingestion_date"
    )
    for _attempt in range(2):
        ingest_bronze(
            spark,
            journal,
            table_path(data_dir, "landed_events"),
            warehouse.bronze,
            load_date,
        )
    return read_table(spark, warehouse.bronze, schemas.BRONZE)


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the user dimension from Silver and return it with the action taken for each user."""
    warehouse, journal = create_scratch_warehouse(spark)
    actions_path = f"{warehouse.root}/actions"
    write_table(load(spark, data_dir, "gold_users"), warehouse.users)
    dimensions.upsert_users(
        spark,
        journal,
        table_path(data_dir, "silver_events"),
        warehouse.users,
        actions_path,
    )
    return spark.read.parquet(actions_path)


def dim_users_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user dimension after backfilling missing users and earlier first-seen times from the fact table."""
    warehouse, journal = create_scratch_warehouse(spark)
    actions_path = f"{warehouse.root}/actions"
    write_table(load(spark, data_dir, "gold_users"), warehouse.users)
    dimensions.upsert_users(
        spark,
        journal,
        table_path(data_dir, "gold_facts"),
        warehouse.users,
        actions_path,
    )
    return spark.read.parquet(actions_path)


def dim_categories_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the category dimension from Silver and return it with the action taken for each id."""
    warehouse, journal = create_scratch_warehouse(spark)
    silver_path = table_path(data_dir, "silver_events")
    actions_path = f"{warehouse.root}/actions"
    write_table(load(spark, data_dir, "gold_categories"), warehouse.categories)
    dimensions.upsert_categories(
        spark, journal, silver_path, warehouse.categories, actions_path
    )
    return spark.read.parquet(actions_path)


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Silver events onto the end of the SCD2 product history and return the result."""
    warehouse, journal = create_scratch_warehouse(spark)
    silver_path = table_path(data_dir, "silver_events")
    late_events_path = f"{warehouse.root}/late_events"
    write_table(load(spark, data_dir, "gold_products"), warehouse.products)
    dimensions.merge_products(
        spark, journal, silver_path, warehouse.products, late_events_path
    )
    return read_table(spark, warehouse.products, schemas.PRODUCTS)


def scd2_late_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 product history restated with all Silver events, including late-arriving ones."""
    warehouse, journal = create_scratch_warehouse(spark)
    write_table(load(spark, data_dir, "gold_products"), warehouse.products)
    dimensions.restate_products(
        spark, journal, table_path(data_dir, "silver_events"), warehouse.products
    )
    return read_table(spark, warehouse.products, schemas.PRODUCTS)


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD2 product history after repairing gaps, overlaps and incorrect current flags."""
    warehouse, journal = create_scratch_warehouse(spark)
    write_table(load(spark, data_dir, "gold_products"), warehouse.products)
    dimensions.repair_products(spark, journal, warehouse.products)
    return read_table(spark, warehouse.products, schemas.PRODUCTS)


def warehouse_refresh(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Return the fact table after two daily refreshes: one with all Bronze rows, then one with the next raw batch.

    Failed quality checks are reported but do not fail the run.
    """
    warehouse, _ = create_scratch_warehouse(spark)
    for table_name, run_date in {
        "bronze_events": load_date - timedelta(days=1),
        "landed_events": load_date,
    }.items():
        journal = Journal(spark, warehouse.metadata, enforce=False)
        refresh_warehouse(
            spark, journal, table_path(data_dir, table_name), warehouse.root, run_date
        )
    return read_if_present(spark, warehouse.facts, schemas.FACTS)


def load_rollback(
    spark: SparkSession, data_dir: str, load_date: date = FAULTY_LOAD
) -> DataFrame:
    """Build a warehouse from Bronze, roll back one load, and return the published facts joined to their dimensions.

    Failed quality checks are reported but do not fail the run.
    """
    warehouse, journal = create_scratch_warehouse(spark, enforce=False)
    dataset = FolderDataset(f"{warehouse.root}/published")
    copy_by_day(
        load(spark, data_dir, "bronze_events"), warehouse.bronze, "ingestion_date"
    )
    build_warehouse(spark, journal, f"{warehouse.root}/raw", warehouse.root, dataset)
    roll_back_load(
        spark,
        Journal(spark, warehouse.metadata, enforce=False),
        warehouse.root,
        load_date,
        dataset,
    )
    return read_published_star_schema(spark, dataset, "valid_to", "is_current")


def user_erasure(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_ERASED_DAY,
    last_day: date = LAST_ERASED_DAY,
) -> DataFrame:
    """Erase users first seen in the date range from every layer and return the erasure report by table and date."""
    warehouse, journal = create_scratch_warehouse(spark)
    erasure_list_path = f"{warehouse.root}/listed"
    report_path = f"{warehouse.root}/account"
    layers = {
        "landed_events": None,
        "bronze_events": "ingestion_date",
        "silver_events": "event_date",
        "gold_facts": "event_date",
        "gold_users": None,
    }
    for name, partition_column in layers.items():
        if partition_column:
            copy_by_day(
                load(spark, data_dir, name),
                f"{warehouse.root}/{name}",
                partition_column,
            )
        else:
            write_table(load(spark, data_dir, name), f"{warehouse.root}/{name}")
    should_erase = col("first_event_date").between(first_day, last_day)
    write_table(
        load(spark, data_dir, "gold_users").filter(should_erase), erasure_list_path
    )
    erase_users(
        spark,
        journal,
        erasure_list_path,
        report_path,
        [f"{warehouse.root}/{name}" for name in layers],
    )
    name = substring_index("table_path", "/", -1).alias("table_name")
    return (
        read_table(spark, report_path, ERASURE_REPORT_SCHEMA)
        .select(name, "*")
        .drop("table_path")
    )
