"""Release Gold: publish it only if the primary key, foreign key and product history checks pass."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, lit

from clickmill.functions.shop import total
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.joins import join_aggregate, union_by_name
from clickmill.plans.layout import GOLD_TABLES, get_gold_paths
from clickmill.plans.publish import publish_tables
from clickmill.quality.checks import Check
from clickmill.quality.measures import find_orphan_keys
from clickmill.sources.datasets import Dataset
from clickmill.sources.tables import read_table

# Events with the same user, product and timestamp share an id, so duplicate ids are reported but do not block.
ADVISORY_CHECKS = ("event_key",)


def release_gold(
    spark: SparkSession, journal: Journal, gold: str, dataset: Dataset
) -> StageRun:
    """Validate and publish the four tables in a Gold folder. If validation fails, the previous release stays live."""
    return release(spark, journal, get_gold_paths(gold), dataset)


def release(
    spark: SparkSession, journal: Journal, gold: dict[str, str], dataset: Dataset
) -> StageRun:
    """Like `release_gold`, but with a path for each table. Checks are enforced even in report-only mode."""
    with journal.stage("release") as run:
        run.enforce = True
        tables = (
            read_table(spark, gold[name], table.schema)
            for name, table in GOLD_TABLES.items()
        )
        results = count_release_violations(*tables).collect()
        run.gate(
            *(
                Check(
                    name,
                    not count,
                    count,
                    {"violations": count},
                    name in ADVISORY_CHECKS,
                )
                for name, count in results
            )
        )
        publish_tables(spark, run, gold, dataset)
    return run


def count_release_violations(
    users: DataFrame, categories: DataFrame, products: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return one row per release check, with its `check_name` and number of `violations`."""
    start, end, is_current, event_ts = map(
        col, ("valid_from", "valid_to", "is_current", "event_time")
    )
    intervals = products.groupBy("product_sk").agg(
        F.max(start).alias("valid_from"), F.min(end).alias("valid_to")
    )
    current_counts = products.groupBy("product_id").agg(
        count_if(is_current).alias("current")
    )
    non_empty = union_by_name(
        df.select(lit(1).alias("row")).limit(1)
        for df in (users, categories, products, facts)
    )
    check_specs = {
        "has_rows": (non_empty, len(GOLD_TABLES) - F.count("*")),
        "user_key": (users, _count_key_violations("user_id")),
        "category_key": (categories, _count_key_violations("category_id")),
        "product_key": (products, _count_key_violations("product_sk")),
        "event_key": (facts, _count_key_violations("event_id")),
        "category_levels": (
            categories,
            count_if(isnull("category_l1") | isnull("category_l2")),
        ),
        "one_current": (current_counts, count_if(col("current") != 1)),
        "current_open": (products, count_if(is_current & end.isNotNull())),
        "interval_order": (products, count_if(~is_current & (end <= start))),
        "fact_user": (find_orphan_keys(facts, users, "user_id"), total("child_rows")),
        "fact_product": (
            find_orphan_keys(facts, products, "product_sk"),
            total("child_rows"),
        ),
        "product_category": (
            find_orphan_keys(products, categories, "category_id"),
            total("child_rows"),
        ),
        "fact_interval": (
            join_aggregate(facts, intervals, "product_sk"),
            count_if((start > event_ts) | (end <= event_ts)),
        ),
    }
    return union_by_name(
        df.agg(lit(name).alias("check_name"), count.alias("violations"))
        for name, (df, count) in check_specs.items()
    )


def _count_key_violations(key: str) -> Column:
    """Count the rows that must be removed to make `key` unique and non-null."""
    return F.count("*") - count_distinct(key)
