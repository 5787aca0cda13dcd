"""Incremental updates to dimension tables from a batch of cleaned events.

Each new version of a dimension is staged and must pass a primary key check before it replaces the existing one.
Frequent updates, from a refresh or a stream, rewrite only the buckets that contain changed rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from clickmill import schemas
from clickmill.incremental.changes import apply_bucketed_changes
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators import history
from clickmill.operators.dimensions import (
    merge_category_dimension,
    merge_user_dimension,
)
from clickmill.operators.joins import bloom_prefilter
from clickmill.plans.layout import GOLD_TABLES
from clickmill.quality.checks import check_primary_key
from clickmill.sources.buckets import Buckets
from clickmill.sources.scratch import materialise, create_scratch_folder
from clickmill.sources.tables import read_if_present, read_table
from clickmill.sources.updates import (
    Audit,
    append_once,
    open_for_update,
    read_committed,
    replace_table,
)

ACTIONS = ("inserted", "updated", "unchanged")


def upsert_users(
    spark: SparkSession,
    journal: Journal,
    events: str,
    users: str,
    actions: str | None = None,
) -> StageRun:
    """Insert new users and backdate first-seen values for late-arriving events.

    Each user's merge action is written to `actions`, if given. `events` may also be the fact table, to backfill
    users for its orphaned foreign keys.
    """
    with journal.stage("upsert_users") as run:
        upsert_user_batch(
            run, read_committed(spark, events, schemas.USER_ACTIVITY), users, actions
        )
    return run


def upsert_categories(
    spark: SparkSession,
    journal: Journal,
    events: str,
    categories: str,
    actions: str | None = None,
) -> StageRun:
    """Upsert one row per category id with its latest known code. Write merge actions to `actions`, if given."""
    with journal.stage("upsert_categories") as run:
        existing = open_for_update(spark, categories, schemas.CATEGORIES)
        batch = read_committed(spark, events, schemas.SILVER)
        upserted = _record_actions(
            run, merge_category_dimension(existing, batch), actions
        )
        overwrite_dimension(run, "dim_categories", upserted, categories)
    return run


def merge_products(
    spark: SparkSession, journal: Journal, events: str, products: str, late: str
) -> StageRun:
    """Merge a batch into the SCD2 product history without restating past versions.

    Late-arriving events are appended to the table at `late`. It has the Silver schema, so `restate_products` can
    apply it later.
    """
    with journal.stage("merge_products") as run:
        batch = read_committed(spark, events, schemas.SILVER)
        merged, late_events = history.merge_history(
            open_for_update(spark, products, schemas.PRODUCTS), batch
        )
        # Append once per batch: a retry against the merged history would misclassify most of its events as late.
        if append_metrics := append_once(
            late_events, late, _fingerprint(batch), "event_date"
        ):
            run.figures["late_events"] = append_metrics["rows"]
        overwrite_dimension(run, "dim_products_scd2", merged, products)
    return run


def restate_products(
    spark: SparkSession, journal: Journal, events: str, products: str
) -> StageRun:
    """Restate the product history with events of any age, preserving existing keys. Run `rekey_facts` afterwards."""
    with journal.stage("restate_products") as run:
        existing = open_for_update(spark, products, schemas.PRODUCTS)
        restated = history.restate_history(
            existing, read_committed(spark, events, schemas.SILVER)
        )
        overwrite_dimension(run, "dim_products_scd2", restated, products)
    return run


def repair_products(spark: SparkSession, journal: Journal, products: str) -> StageRun:
    """Repair gaps, overlaps and current flags in the product history, preserving keys, start times and attributes."""
    with journal.stage("repair_products") as run:
        repaired = history.repair_history_intervals(
            open_for_update(spark, products, schemas.PRODUCTS)
        )
        overwrite_dimension(run, "dim_products_scd2", repaired, products)
    return run


def upsert_user_batch(
    run: StageRun, batch: DataFrame, path: str, actions: str | None = None
) -> None:
    """Upsert users from a batch of activity. Existing users are prefiltered by the batch unless `actions` is given."""
    table = Buckets.open(batch.sparkSession, path, "user_id")
    if actions:
        existing = read_if_present(table.spark, path, schemas.USERS)
    else:
        existing = bloom_prefilter(
            table.read(schemas.USERS, table.parts_for(batch)), batch, ["user_id"]
        )
    update_dimension(
        run,
        "dim_users",
        table,
        existing,
        _record_actions(run, merge_user_dimension(existing, batch), actions),
    )


def recompute_product_versions(
    table: Buckets, events: DataFrame, since: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the existing versions of the products in `since` and the versions rebuilt from `events`.

    Bloom filter false positives may add a few other products.
    """
    existing = materialise(
        bloom_prefilter(
            table.read(schemas.PRODUCTS, table.parts_for(since)), since, ["product_id"]
        )
    )
    return existing, history.rebuild_history_since(existing, events, since)


def overwrite_dimension(run: StageRun, name: str, df: DataFrame, path: str) -> None:
    """Overwrite dimension `name` with `df`, which may be derived from it, if the primary key check passes."""
    run.rows = replace_table(
        df.select(*GOLD_TABLES[name].schema.names),
        path,
        audit=_make_primary_key_audit(run, name),
    )["rows"]


def update_dimension(
    run: StageRun, name: str, table: Buckets, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Replace `old_rows` with `new_rows` in dimension `name` if the affected buckets pass the primary key check."""
    run.rows = apply_bucketed_changes(
        old_rows, new_rows, table, _make_primary_key_audit(run, name)
    )


def _make_primary_key_audit(run: StageRun, name: str) -> Audit:
    return lambda staged: run.gate(check_primary_key(staged, GOLD_TABLES[name].key))


def _record_actions(
    run: StageRun, df: DataFrame, actions_path: str | None
) -> DataFrame:
    """Write `df`, add the count of each `action` to the run's metrics, and return the rows without that column."""
    spark = df.sparkSession
    actions_path = actions_path or f"{create_scratch_folder(spark, 'upsert')}/actions"
    counts = replace_table(
        df,
        actions_path,
        **{action: count_if(col("action") == action) for action in ACTIONS},
    )
    run.figures.update({action: counts[action] for action in ACTIONS})
    return read_table(spark, actions_path, df.drop("action").schema)


def _fingerprint(batch: DataFrame) -> str:
    """Return a content fingerprint of the batch that is independent of row order and file layout."""
    row_count, hash_sum = batch.agg(
        count("*"), F.sum(xxhash64(*batch.columns).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}_{int(hash_sum or 0) % 2**64:016x}"
