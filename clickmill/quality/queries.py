"""Data quality reports on the stored layers of a data directory. Failed checks are reported and never raise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill import schemas
from clickmill.operators.joins import union_by_name
from clickmill.plans.layout import GOLD_TABLES, create_scratch_warehouse
from clickmill.quality import audits, checks, loads, measures, profiles
from clickmill.sources.tables import load, load_as_stored

EVENT_TABLES = ("landed_events", "bronze_events", "silver_events", "gold_facts")

CRITICAL_COLUMNS = {
    "bronze_events": schemas.CRITICAL_EVENT_COLUMNS,
    "silver_events": schemas.CRITICAL_EVENT_COLUMNS,
    "gold_facts": (*schemas.CRITICAL_FACT_COLUMNS, "product_sk"),
    "gold_categories": ("category_l1", "category_l2"),
}

# Column combinations expected to be unique; an empty tuple means the whole row.
UNIQUE_COLUMNS = (
    ("landed_events", ()),
    ("silver_events", ()),
    ("silver_events", ("user_id", "product_id", "event_time")),
    ("silver_events", ("user_session", "product_id", "event_type")),
    ("gold_facts", ("event_id", "event_type")),
)

PRIMARY_KEYS = {
    "gold_users": "user_id",
    "gold_categories": "category_id",
    "gold_products": "product_sk",
    "gold_facts": "event_id",
}

# Each value is (child table, parent table, join key).
FOREIGN_KEYS = {
    "fact_user": ("gold_facts", "gold_users", "user_id"),
    "fact_product": ("gold_facts", "gold_products", "product_sk"),
    "product_category": ("gold_products", "gold_categories", "category_id"),
}

# Functional dependencies assumed by the Gold model: (table, determinant columns, dependent column).
DEPENDENCIES = (
    ("silver_events", ("category_id",), "category_code"),
    ("silver_events", ("product_id", "event_time"), "price"),
    ("silver_events", ("user_session",), "user_id"),
    ("gold_categories", ("category_code",), "category_l1"),
    ("gold_categories", ("category_code",), "category_l2"),
    ("gold_facts", ("event_id",), "product_sk"),
)


def dq_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and mistyped columns in each event table, compared with the typed event schema."""
    return union_by_name(
        _with_labels(
            measures.compare_schema(
                load_as_stored(spark, data_dir, name), schemas.EVENT_COLUMN_TYPES
            ),
            table_name=name,
        )
        for name in EVENT_TABLES
    )


def dq_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each Bronze load that would be lost when cast from strings to their target types."""
    return loads.compute_type_conformance(load(spark, data_dir, "bronze_events"))


def dq_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each layer's critical columns."""
    return union_by_name(
        _with_labels(
            measures.null_counts(load(spark, data_dir, name), columns), table_name=name
        )
        for name, columns in CRITICAL_COLUMNS.items()
    )


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the event tables, by whole row (`*`) and by composite key."""
    return union_by_name(
        _with_labels(
            measures.count_duplicates(load(spark, data_dir, name), key_columns),
            table_name=name,
            key_columns=",".join(key_columns) or "*",
        )
        for name, key_columns in UNIQUE_COLUMNS
    )


def dq_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the primary key of each Gold table is unique and non-null."""
    return union_by_name(
        _with_labels(
            measures.compute_key_stats(load(spark, data_dir, name), key),
            table_name=name,
            column_name=key,
        )
        for name, key in PRIMARY_KEYS.items()
    )


def dq_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in Gold that have no matching parent row."""
    return union_by_name(
        _with_labels(
            measures.find_orphan_keys(
                load(spark, data_dir, child), load(spark, data_dir, parent), key
            ),
            relation=name,
        )
        for name, (child, parent, key) in FOREIGN_KEYS.items()
    )


def dq_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the data satisfies the functional dependencies assumed by the normalised Gold model."""
    return union_by_name(
        _with_labels(
            measures.compute_dependency_stats(
                load(spark, data_dir, name), determinant, dependent
            ),
            table_name=name,
            determinant=",".join(determinant),
            dependent=dependent,
        )
        for name, determinant, dependent in DEPENDENCIES
    )


def dq_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver events per day with correctly typed but invalid values, such as a price of zero."""
    return measures.count_rule_violations(
        load(spark, data_dir, "silver_events"),
        audits.get_event_rules(),
        per=["event_date"],
    )


def dq_scd2_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose SCD2 history has gaps, overlaps, empty intervals or incorrect current flags."""
    return audits.count_history_violations(load(spark, data_dir, "gold_products"))


def dq_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report category IDs whose events have multiple codes or conflict with the stored dimension."""
    return audits.find_category_conflicts(
        load(spark, data_dir, "silver_events"), load(spark, data_dir, "gold_categories")
    )


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type, nulls and approximate distinct count of every Silver column."""
    return profiles.profile(load_as_stored(spark, data_dir, "silver_events"))


def dq_profile_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw landed events cheaply, using a 5% sample regardless of table size."""
    return profiles.profile_with_sampling(
        load_as_stored(spark, data_dir, "landed_events"), above_rows=0
    )


def dq_stage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each stage's checks on the stored layers, save the quality reports and read the results back."""
    _, journal = create_scratch_warehouse(spark)
    for stage, name in {
        "bronze": "bronze_events",
        "silver": "silver_events",
        **schemas.STORED_GOLD_NAMES,
    }.items():
        df = load_as_stored(spark, data_dir, name)
        journal.save_report(
            stage, [checks.check_row_count(df), _run_content_check(stage, df)]
        )
    return journal.check_results().drop("generated_at")


def silver_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of each Bronze load and report how late its new events arrived."""
    return loads.reconcile_loads(load(spark, data_dir, "bronze_events"))


def load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing-value rate per Bronze load and column, flagging drift from earlier loads."""
    return loads.detect_missing_value_drift(load(spark, data_dir, "bronze_events"))


def fact_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily match rate of Silver events to the stored product versions."""
    return audits.compute_daily_match_rate(
        load(spark, data_dir, "silver_events"), load(spark, data_dir, "gold_products")
    )


def fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored facts per day that are internally inconsistent or conflict with the dimensions."""
    facts_df, products_df, users_df = (
        load(spark, data_dir, name)
        for name in ("gold_facts", "gold_products", "gold_users")
    )
    return audits.count_daily_fact_mismatches(facts_df, products_df, users_df)


def _run_content_check(stage: str, df: DataFrame) -> checks.Check:
    match stage:
        case "bronze":
            return checks.check_columns(df, schemas.EVENT_COLUMNS)
        case "silver":
            return checks.check_nulls(df, schemas.CRITICAL_EVENT_COLUMNS)
        case "fact_events":
            return checks.check_nulls(df, schemas.CRITICAL_FACT_COLUMNS)
        case _:
            return checks.check_primary_key(df, GOLD_TABLES[stage].key)


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")
