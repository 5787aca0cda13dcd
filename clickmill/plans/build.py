"""End-to-end warehouse build, from raw data to published dataset."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode

from clickmill.monitoring.journal import Journal, StageRun
from clickmill.plans import gold, layers
from clickmill.plans.layout import Warehouse
from clickmill.plans.notes import BUILD_MARKER, CLEANED_LOADS_MARKER, MarkerStore
from clickmill.plans.publish import publish
from clickmill.sources.datasets import Dataset
from clickmill.sources.tables import list_partitions

log = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], StageRun]]


def build_warehouse(
    spark: SparkSession,
    journal: Journal,
    raw: str,
    warehouse: str,
    dataset: Dataset | None = None,
    load_date: date | None = None,
) -> None:
    """Build Bronze, Silver and Gold from the raw data, then publish. Stop at the first failed quality gate."""
    run_steps(
        journal,
        get_build_steps(spark, journal, raw, Warehouse(warehouse), dataset, load_date),
    )


def get_build_steps(
    spark: SparkSession,
    journal: Journal,
    raw: str,
    warehouse: Warehouse,
    dataset: Dataset | None = None,
    load_date: date | None = None,
) -> Steps:
    """Return the build steps, keyed by job name, in dependency order."""
    return {
        "ingestion": lambda: layers.ingest_bronze(
            spark, journal, raw, warehouse.bronze, load_date
        ),
        **get_rebuild_steps(spark, journal, warehouse),
        "publish": lambda: publish(spark, journal, warehouse.gold, dataset),
    }


def get_rebuild_steps(
    spark: SparkSession, journal: Journal, warehouse: Warehouse
) -> Steps:
    """Return the Bronze-to-Gold steps. A marker flags Gold as stale from the first step until the last completes."""
    silver = warehouse.silver
    markers = MarkerStore(spark, warehouse.notes)

    def run_silver_stage() -> StageRun:
        markers.leave(BUILD_MARKER)
        markers.leave(CLEANED_LOADS_MARKER, list_partitions(spark, warehouse.bronze))
        return layers.build_silver(spark, journal, warehouse.bronze, silver)

    def run_fact_stage() -> StageRun:
        run = gold.build_facts(
            spark, journal, silver, warehouse.products, warehouse.facts
        )
        markers.finish()
        return run

    return {
        "cleaning": run_silver_stage,
        "dim_users": lambda: gold.build_users(spark, journal, silver, warehouse.users),
        "dim_categories": lambda: gold.build_categories(
            spark, journal, silver, warehouse.categories
        ),
        "dim_products_scd2": lambda: gold.build_products(
            spark, journal, silver, warehouse.products
        ),
        "fact_events": run_fact_stage,
    }


def run_steps(journal: Journal, steps: Steps) -> None:
    """Run the steps in order, raising on the first failure. Completed writes are not rolled back.

    A rerun with the same build ID resumes from the first step that has not succeeded or been skipped.
    """
    finished = {
        run.job_name
        for run in journal.latest_runs().collect()
        if run.status in ("success", "skipped")
    }
    pending = list(dropwhile(finished.__contains__, steps))
    log.info("build %s: running %s", journal.build_id, ", ".join(pending) or "nothing")
    for name in pending:
        steps[name]()


def get_build_status(journal: Journal, steps: Steps) -> DataFrame:
    """Return one row per step with the `status` and `rows_processed` of its latest attempt in the run log."""
    planned_steps = journal.spark.range(1, numPartitions=1).select(
        posexplode(lit(list(steps)))
    )
    return (
        planned_steps.select(
            (col("pos") + 1).alias("step"), col("col").alias("job_name")
        )
        .join(journal.latest_runs(), "job_name", "left")
        .select(
            "step",
            "job_name",
            coalesce("status", lit("not_run")).alias("status"),
            "rows_processed",
        )
    )
