"""Build jobs exposed as queries: each reads a data folder, writes to a scratch warehouse and returns its output."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clickmill import schemas
from clickmill.monitoring.journal import Journal
from clickmill.plans import layers
from clickmill.plans.build import get_build_status, get_build_steps, run_steps
from clickmill.plans.drills import inject_fact_stage_failure
from clickmill.plans.layout import GOLD_TABLES, Warehouse, create_scratch_warehouse
from clickmill.plans.publish import PUBLISHING_CHECKS, build_inventory, publish
from clickmill.plans.release import release
from clickmill.quality.checks import DataQualityError
from clickmill.sources.datasets import FolderDataset
from clickmill.sources.tables import load, read_table, table_path

LOAD_DATE = date(2024, 5, 20)


def land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export lines back to CSV files, land them, and return the raw table."""
    warehouse, journal = create_scratch_warehouse(spark)
    exports_path, raw_path, malformed_path = (
        f"{warehouse.root}/{name}" for name in ("exports", "raw", "broken_lines")
    )
    load(spark, data_dir, "export_lines").select("line").write.text(
        exports_path, lineSep="\n"
    )
    layers.land_exports(
        spark, journal, exports_path, raw_path, malformed_path, line_break="\n"
    )
    return read_table(spark, raw_path, schemas.RAW)


def bronze_ingest(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Validate, profile and ingest the raw data under its load date, and return the new Bronze table."""
    warehouse, journal = create_scratch_warehouse(spark)
    layers.ingest_bronze(
        spark,
        journal,
        table_path(data_dir, "landed_events"),
        warehouse.bronze,
        load_date,
    )
    return read_table(spark, warehouse.bronze, schemas.BRONZE)


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all Bronze loads and return the typed, normalised and deduplicated events."""
    warehouse, journal = create_scratch_warehouse(spark)
    layers.build_silver(
        spark, journal, table_path(data_dir, "bronze_events"), warehouse.silver
    )
    return read_table(spark, warehouse.silver, schemas.SILVER)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: Bronze rows excluded from Silver, with their rejection reasons."""
    warehouse, journal = create_scratch_warehouse(spark)
    quarantine_path = f"{warehouse.root}/quarantine"
    layers.quarantine_rejects(
        spark, journal, table_path(data_dir, "bronze_events"), quarantine_path
    )
    return read_table(spark, quarantine_path, schemas.QUARANTINE)


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored Gold tables and return the row, column and null counts of each published table."""
    warehouse, journal = create_scratch_warehouse(spark)
    dataset = _get_published_dataset(warehouse)
    return build_inventory(
        spark,
        dataset,
        publish(spark, journal, _get_stored_gold_paths(data_dir), dataset).figures,
    )


def check_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a fresh build, then the stored Gold, to one ORC dataset. Return check results and publish status."""
    warehouse, journal = create_scratch_warehouse(spark, enforce=False)
    run_steps(
        journal,
        get_build_steps(
            spark,
            journal,
            table_path(data_dir, "landed_events"),
            warehouse,
            None,
            LOAD_DATE,
        ),
    )
    dataset = FolderDataset(
        f"{warehouse.root}/published", "orc", {"compression": "zlib"}
    )

    def try_release(candidate: str, table_paths: dict[str, str]) -> DataFrame:
        candidate_journal = Journal(spark, f"{warehouse.metadata}/{candidate}")
        published = False
        with suppress(DataQualityError):
            published = (
                release(spark, candidate_journal, table_paths, dataset).status
                == "success"
            )
        has_facts = dataset.has(spark, "fact_events")
        live_fact_count = (
            dataset.read(spark, "fact_events", schemas.FACTS).count()
            if has_facts
            else 0
        )
        checks_df = candidate_journal.check_results().filter(
            ~col("check_name").isin(*PUBLISHING_CHECKS)
        )
        return checks_df.select(
            lit(candidate).alias("candidate"),
            "check_name",
            col("observed").alias("violations"),
            "passed",
            lit(published).alias("published"),
            lit(live_fact_count).cast("long").alias("live_facts"),
        )

    return try_release("fresh", warehouse.gold).union(
        try_release("stored", _get_stored_gold_paths(data_dir))
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build from raw data and return each step's status. Quality gate failures are reported, not raised."""
    warehouse, journal = create_scratch_warehouse(spark)
    return _run_build_and_get_status(
        spark, journal, table_path(data_dir, "landed_events"), warehouse
    )


def warehouse_build_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a build from existing Bronze data, with no raw input, and return each step's status."""
    warehouse, journal = create_scratch_warehouse(spark)
    layers.copy_by_day(
        load(spark, data_dir, "bronze_events"), warehouse.bronze, "ingestion_date"
    )
    return _run_build_and_get_status(spark, journal, f"{warehouse.root}/raw", warehouse)


def warehouse_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a build after an injected failure and return the published facts joined to their dimensions.

    The first run is aborted while writing the fact table. Checks run in report-only mode.
    """
    warehouse, journal = create_scratch_warehouse(spark, enforce=False)
    dataset = _get_published_dataset(warehouse)
    steps = get_build_steps(
        spark,
        journal,
        table_path(data_dir, "landed_events"),
        warehouse,
        dataset,
        LOAD_DATE,
    )
    inject_fact_stage_failure(journal, steps, warehouse)
    run_steps(journal, steps)
    return read_published_star_schema(spark, dataset)


def read_published_star_schema(
    spark: SparkSession, dataset: FolderDataset, *extra_columns: str
) -> DataFrame:
    """Return the published facts with the user's first event time, product version attributes and `extra_columns`."""
    published = {
        name: dataset.read(spark, name, table.schema)
        for name, table in GOLD_TABLES.items()
    }
    version_columns = [
        "product_id",
        "category_id",
        "brand",
        col("price").alias("version_price"),
        "valid_from",
    ]
    return (
        published["fact_events"]
        .join(published["dim_users"], "user_id", "left")
        .join(published["dim_products_scd2"], "product_sk", "left")
        .select(
            *schemas.FACTS.names, "first_event_ts", *version_columns, *extra_columns
        )
    )


def _run_build_and_get_status(
    spark: SparkSession, journal: Journal, raw_path: str, warehouse: Warehouse
) -> DataFrame:
    steps = get_build_steps(
        spark,
        journal,
        raw_path,
        warehouse,
        _get_published_dataset(warehouse),
        LOAD_DATE,
    )
    with suppress(DataQualityError):
        run_steps(journal, steps)
    return get_build_status(journal, steps)


def _get_published_dataset(warehouse: Warehouse) -> FolderDataset:
    return FolderDataset(f"{warehouse.root}/published")


def _get_stored_gold_paths(data_dir: str) -> dict[str, str]:
    return {
        name: table_path(data_dir, stored_name)
        for name, stored_name in schemas.STORED_GOLD_NAMES.items()
    }
