"""Daily incremental refresh, which adds one raw batch to a warehouse, and rollback, which removes one.

Both produce the same tables as a full build and apply the same quality gates. Both first persist the backlog: the
events actually inserted into or deleted from Silver. Only the affected Gold rows are recomputed, and only days whose
facts change are rewritten and published. Steps are idempotent, so all of them are simply rerun after a failure.

A refresh also picks up the backlog of an abandoned refresh and any load that was ingested but never cleaned. If
another job left Gold lagging behind Silver, the extent of the lag is unknown, so the warehouse is rebuilt from Bronze.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from clickmill import schemas
from clickmill.incremental.dimensions import (
    recompute_product_versions,
    overwrite_dimension,
    update_dimension,
    upsert_users,
)
from clickmill.incremental.events import missing_events
from clickmill.monitoring.journal import Journal
from clickmill.operators import dimensions
from clickmill.operators.cleaning import get_complete_events
from clickmill.operators.facts import make_facts
from clickmill.operators.history import (
    PRODUCT,
    get_earliest_event_times,
    filter_events_since,
    find_newly_covered_intervals,
)
from clickmill.operators.joins import (
    semi_join,
    bloom_prefilter,
    missing_rows,
    anti_join,
)
from clickmill.operators.temporal import version_at
from clickmill.plans.build import get_rebuild_steps, run_steps
from clickmill.plans.gold import fact_measures, record_facts
from clickmill.plans.layers import ingest_bronze
from clickmill.plans.layout import Warehouse
from clickmill.plans.notes import BUILD_MARKER, CLEANED_LOADS_MARKER, MarkerStore
from clickmill.plans.publish import publish
from clickmill.quality.audits import get_event_rules
from clickmill.quality.checks import check_row_count, check_rules
from clickmill.quality.jobs import check_gold
from clickmill.sources import tables
from clickmill.sources.buckets import Buckets
from clickmill.sources.datasets import Dataset
from clickmill.sources.days import (
    get_day_partitions,
    collect_distinct_days,
    first_day,
    read_days,
    read_since,
)
from clickmill.sources.scratch import materialise, materialise_with_metrics
from clickmill.sources.updates import (
    open_for_update,
    replace_partitions,
    replace_table,
    settle,
)

log = logging.getLogger(__name__)

# Marker types: load in progress, rollback in progress, backlog persisted for that operation, days with stale facts.
_LOAD = "load"
_WITHDRAWAL = "withdrawal"
_BACKLOG = "backlog"
_STALE_DAYS = "stale_days"


def refresh_warehouse(
    spark: SparkSession,
    journal: Journal,
    raw: str,
    warehouse: str,
    load_date: date,
    dataset: Dataset | None = None,
) -> None:
    """Add a raw batch to the warehouse, including late and redelivered events, then validate and publish the result.

    A refresh only adds events. To reprocess a faulty load, roll it back first.
    """
    paths = Warehouse(warehouse)
    # A retry with the same build id skips a completed ingestion, because the raw batch may have changed since.
    run_steps(
        journal,
        {
            "ingestion": lambda: ingest_bronze(
                spark, journal, raw, paths.bronze, load_date
            )
        },
    )
    if _needs_rebuild(spark, paths) or MarkerStore(spark, paths.notes).unfinished(
        _WITHDRAWAL
    ):
        _rebuild(spark, journal, paths)
    else:
        _add_to_silver(spark, journal, paths, load_date)
        upsert_users(spark, journal, paths.backlog, paths.users)
        for step in (_add_categories, _refresh_products, _refresh_facts):
            step(spark, journal, paths)
    _check_and_publish(spark, journal, paths, dataset)


def roll_back_load(
    spark: SparkSession,
    journal: Journal,
    warehouse: str,
    load_date: date,
    dataset: Dataset | None = None,
) -> None:
    """Remove the load for `load_date` from every layer, as if it had never been ingested, and publish the result.

    Its events are retained only if another load also contains them. Rolling back a nonexistent load is a no-op.
    """
    paths = Warehouse(warehouse)
    markers = MarkerStore(spark, paths.notes)
    has_other_pending_work = markers.unfinished(_LOAD) or set(
        markers.unfinished(_WITHDRAWAL)
    ) - {str(load_date)}
    if has_other_pending_work or _needs_rebuild(spark, paths):
        markers.leave(BUILD_MARKER)
    _remove_bronze_load(spark, journal, paths, load_date)
    if markers.unfinished(BUILD_MARKER):
        _rebuild(spark, journal, paths)
    else:
        for step in (
            _take_from_silver,
            _roll_back_users,
            _withdraw_categories,
            _refresh_products,
            _refresh_facts,
        ):
            step(spark, journal, paths)
    _check_and_publish(spark, journal, paths, dataset)


def _needs_rebuild(spark: SparkSession, paths: Warehouse) -> bool:
    """Return whether a build was interrupted or Silver was written by jobs that do not record markers."""
    markers = MarkerStore(spark, paths.notes)
    return (
        bool(markers.unfinished(BUILD_MARKER))
        if markers.exist()
        else tables.has_data(spark, paths.silver)
    )


def _rebuild(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    log.warning(
        "Gold may lag behind Silver in %s, so both are rebuilt from Bronze", paths.root
    )
    for step in get_rebuild_steps(spark, journal, paths).values():
        step()


def _check_and_publish(
    spark: SparkSession, journal: Journal, paths: Warehouse, dataset: Dataset | None
) -> None:
    check_gold(spark, journal, paths.gold_folder, paths.silver)
    publish(spark, journal, paths.gold, dataset)


def _add_to_silver(
    spark: SparkSession, journal: Journal, paths: Warehouse, load_date: date
) -> None:
    with journal.stage("refresh_silver") as run:
        markers = MarkerStore(spark, paths.notes)
        markers.leave(_LOAD, str(load_date))
        loads = tables.list_partitions(spark, paths.bronze)
        pending = set(loads).difference(markers.latest(CLEANED_LOADS_MARKER) or ()) | {
            f"ingestion_date={load_date}"
        }
        raw = tables.read_partitions(spark, paths.bronze, schemas.BRONZE, pending)
        events, metrics = materialise_with_metrics(
            get_complete_events(raw), count=count("*")
        )
        run.gate(
            check_row_count(metrics["count"]),
            replace(check_rules(events, get_event_rules()), advisory=True),
        )
        inserts = materialise(missing_events(events, paths.silver, slack_days=0))
        backlog = (
            inserts.union(_read_backlog(spark, paths)).distinct()
            if markers.unfinished(_BACKLOG)
            else inserts
        )
        replace_table(backlog, paths.backlog)
        markers.leave(_BACKLOG)
        run.rows = tables.append_rows(inserts, paths.silver, "event_date")["rows"]
        markers.leave(CLEANED_LOADS_MARKER, loads)


def _add_categories(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    """Add the backlog's categories. As in a full build, a null id or one with multiple codes fails the quality gate."""
    with journal.stage("refresh_categories") as run:
        columns = "category_id", "category_code"
        existing = open_for_update(spark, paths.categories, schemas.CATEGORIES)
        combined = existing.select(*columns).union(
            _read_backlog(spark, paths).select(*columns)
        )
        overwrite_dimension(
            run, "dim_categories", dimensions.categories(combined), paths.categories
        )


def _remove_bronze_load(
    spark: SparkSession, journal: Journal, paths: Warehouse, load_date: date
) -> None:
    """Persist the events found only in this load as the backlog, then delete the load's Bronze partition."""
    with journal.stage("withdraw_load") as run:
        markers = MarkerStore(spark, paths.notes)
        partition = f"ingestion_date={load_date}"
        markers.leave(_WITHDRAWAL, str(load_date))
        bronze = open_for_update(spark, paths.bronze, schemas.BRONZE)
        in_load = col("ingestion_date") == load_date
        run.rows = bronze.filter(in_load).count()
        if not markers.unfinished(_BACKLOG):
            events = materialise(get_complete_events(bronze.filter(in_load)))
            other_events = bloom_prefilter(
                get_complete_events(bronze.filter(~in_load)),
                events,
                schemas.CRITICAL_EVENT_COLUMNS,
            )
            replace_table(missing_rows(events, other_events), paths.backlog)
            markers.leave(_BACKLOG)
        if partition in tables.list_partitions(spark, paths.bronze):
            markers.leave(
                CLEANED_LOADS_MARKER,
                [
                    load
                    for load in markers.latest(CLEANED_LOADS_MARKER) or ()
                    if load != partition
                ],
            )
            replace_partitions(
                tables.create_empty_table(spark, schemas.BRONZE),
                paths.bronze,
                [partition],
            )


def _take_from_silver(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    with journal.stage("withdraw_events") as run:
        settle(spark, paths.silver)
        deletes = _read_backlog(spark, paths)
        if partitions := get_day_partitions(
            "event_date", collect_distinct_days(deletes, "event_date")
        ):
            existing = tables.read_partitions(
                spark, paths.silver, schemas.SILVER, partitions
            )
            replace_partitions(
                anti_join(existing, deletes, schemas.EVENT_COLUMNS),
                paths.silver,
                partitions,
            )
        run.rows, run.figures["rewritten_days"] = deletes.count(), len(partitions)


def _roll_back_users(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    """Update users whose first event was rolled back to their next event, or delete them if none remains."""
    with journal.stage("withdraw_users") as run:
        table = Buckets.open(spark, paths.users, "user_id")
        deletes = _read_backlog(spark, paths).select(
            "user_id", col("event_time").alias("first_event_ts")
        )
        outdated = materialise(
            semi_join(
                table.read(schemas.USERS, table.parts_for(deletes)),
                deletes,
                deletes.columns,
            )
        )
        events = read_since(
            spark, paths.silver, schemas.SILVER, first_day(outdated, "first_event_ts")
        )
        update_dimension(
            run,
            "dim_users",
            table,
            outdated,
            dimensions.users(semi_join(events, outdated, ["user_id"])),
        )


def _withdraw_categories(
    spark: SparkSession, journal: Journal, paths: Warehouse
) -> None:
    """Rebuild the categories. An event on any day may still reference one, so this scans two columns of all Silver."""
    with journal.stage("withdraw_categories") as run:
        remaining = dimensions.categories(
            tables.read_table(spark, paths.silver, schemas.SILVER)
        )
        overwrite_dimension(run, "dim_categories", remaining, paths.categories)


def _refresh_products(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    """Mark days whose events map to a different product version as stale, then update the SCD2 history."""
    with journal.stage("refresh_products") as run:
        table = Buckets.open(spark, paths.products, "product_id")
        since = get_earliest_event_times(_read_backlog(spark, paths))
        recent_events = read_since(
            spark, paths.silver, schemas.SILVER, first_day(since, "since")
        )
        product_states = recent_events.select(
            PRODUCT.key, PRODUCT.time, *PRODUCT.attributes, "event_date"
        )
        affected = materialise(filter_events_since(product_states, since))
        outdated, updated = map(
            materialise, recompute_product_versions(table, affected, since)
        )
        remapped = version_at(
            affected, find_newly_covered_intervals(outdated, updated), "product_sk"
        ).dropna(subset="product_sk")
        MarkerStore(spark, paths.notes).leave(
            _STALE_DAYS, collect_distinct_days(remapped, "event_date")
        )
        update_dimension(run, "dim_products_scd2", table, outdated, updated)


def _refresh_facts(spark: SparkSession, journal: Journal, paths: Warehouse) -> None:
    """Rewrite the fact partitions in which events were inserted, deleted or mapped to a different product version."""
    with journal.stage("refresh_facts") as run:
        markers = MarkerStore(spark, paths.notes)
        days = set(
            collect_distinct_days(_read_backlog(spark, paths), "event_date")
        ).union(*markers.unfinished(_STALE_DAYS))
        run.rows, run.figures["rewritten_days"] = 0, len(days)
        if days:
            events = read_days(spark, paths.silver, schemas.SILVER, "event_date", days)
            history = bloom_prefilter(
                tables.read_table(spark, paths.products, schemas.PRODUCTS),
                events,
                ["product_id"],
            )
            facts = make_facts(events, history)
            partitions = get_day_partitions("event_date", days)
            record_facts(
                run,
                replace_partitions(
                    facts, paths.facts, partitions, cluster=False, **fact_measures()
                ),
            )
        markers.finish()


def _read_backlog(spark: SparkSession, paths: Warehouse) -> DataFrame:
    return open_for_update(spark, paths.backlog, schemas.SILVER)
