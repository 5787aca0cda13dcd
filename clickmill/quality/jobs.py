"""Validation-only jobs: quality gates to run between scheduled steps or before using external tables."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from clickmill import schemas
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.plans.layout import GOLD_TABLES
from clickmill.quality import checks
from clickmill.quality.profiles import profile
from clickmill.sources.tables import read_if_present


def check_table(
    spark: SparkSession,
    journal: Journal,
    table: str,
    not_null: Sequence[str] = (),
    unique: Sequence[str] = (),
) -> StageRun:
    """Profile a table and check that it is non-empty, with no nulls in `not_null` and no duplicates on `unique`."""
    with journal.stage("check_table") as run:
        df = spark.read.parquet(table)
        run.gate(checks.check_columns(df, [*not_null, *unique]))
        run.profile = profile(df).collect()
        run.rows = run.profile[0].row_count
        null_counts = {
            stats.column_name: stats.null_count
            for stats in run.profile
            if stats.column_name in not_null
        }
        duplicate_checks = [checks.check_duplicates(df, unique)] if unique else []
        run.gate(
            checks.check_row_count(run.rows),
            checks.check_null_counts(null_counts),
            *duplicate_checks,
        )
    return run


def check_gold(
    spark: SparkSession, journal: Journal, gold: str, silver: str | None = None
) -> StageRun:
    """Validate primary keys, foreign keys and product history across the four Gold tables.

    If `silver` is given, the fact row count must also match the Silver event count.
    """
    with journal.stage("check_gold") as run:
        users, categories, products, facts = (
            read_if_present(spark, f"{gold}/{name}", table.schema)
            for name, table in GOLD_TABLES.items()
        )
        results_by_table = {
            "dim_users": [checks.check_primary_key(users, "user_id")],
            "dim_categories": [
                checks.check_primary_key(categories, "category_id"),
                checks.check_nulls(categories, ["category_l1", "category_l2"]),
                checks.check_dependency(categories, ["category_code"], "category_l1"),
            ],
            "dim_products_scd2": [
                checks.check_primary_key(products, "product_sk"),
                checks.check_foreign_key(products, categories, "category_id"),
                checks.check_history(products),
            ],
            "fact_events": [
                checks.check_row_count(facts),
                checks.check_nulls(facts, schemas.CRITICAL_FACT_COLUMNS),
                checks.check_foreign_key(facts, users, "user_id"),
                checks.check_foreign_key(facts, products, "product_sk"),
            ],
        }
        if silver:
            counts = {
                "facts": facts.count(),
                "events": read_if_present(spark, silver, schemas.SILVER).count(),
            }
            diff = abs(counts["facts"] - counts["events"])
            results_by_table["fact_events"].append(
                checks.Check("one_fact_per_event", diff == 0, diff, counts)
            )
        run.gate(
            *(
                _tag_with_table(name, check)
                for name, results in results_by_table.items()
                for check in results
            )
        )
    return run


def _tag_with_table(table: str, check: checks.Check) -> checks.Check:
    return replace(check, figures={"table": table, **check.figures})
