"""Streaming jobs for Bronze, Silver and Gold. They write the same plain tables as the batch build."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_from_unix_date, lit
from pyspark.sql.streaming import StreamingQuery

from clickmill import schemas
from clickmill.functions.times import day_of
from clickmill.incremental.dimensions import (
    upsert_user_batch,
    recompute_product_versions,
    update_dimension,
)
from clickmill.incremental.events import add_missing_events
from clickmill.monitoring.journal import Journal, StageRun
from clickmill.operators.cleaning import get_complete_events
from clickmill.operators.facts import make_facts
from clickmill.operators.history import (
    PRODUCT,
    get_earliest_event_times,
    filter_events_since,
)
from clickmill.operators.joins import bloom_prefilter
from clickmill.operators.temporal import effective_history
from clickmill.plans.gold import fact_measures, record_facts
from clickmill.quality.checks import DataQualityError
from clickmill.sources.buckets import Buckets
from clickmill.sources.days import first_day, read_since
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.scratch import materialise, materialise_with_metrics
from clickmill.sources.tables import has_data, read_table
from clickmill.sources.updates import append_once, wait_for_swap
from clickmill.streaming.feed import Feed
from clickmill.streaming.ledger import append_to_ledger


def stream_bronze(
    spark: SparkSession,
    journal: Journal,
    feed: Feed,
    bronze: str,
    load_date: date | None = None,
) -> StreamingQuery:
    """Append each incoming raw file to Bronze exactly once, partitioned by load date (default: today in UTC)."""

    def process_batch(raw_df: DataFrame, batch_name: str, run: StageRun) -> None:
        bronze_df = raw_df.withColumn(
            "ingestion_date", lit(load_date or datetime.now(UTC).date())
        )
        if metrics := append_once(
            bronze_df, bronze, batch_name, "ingestion_date", cluster=False
        ):
            run.rows = metrics["rows"]

    return feed.start(
        feed.read(spark, schemas.RAW), journal, "stream_bronze", process_batch
    )


def stream_silver(
    spark: SparkSession, journal: Journal, feed: Feed, silver: str
) -> StreamingQuery:
    """Clean incoming Bronze rows into Silver, deduplicating events however late their duplicates arrive."""

    def process_batch(raw_df: DataFrame, batch_name: str, run: StageRun) -> None:
        run.rows = add_missing_events(
            materialise(get_complete_events(raw_df)), silver, slack_days=0
        )

    return feed.start(
        feed.read(spark, schemas.BRONZE), journal, "stream_silver", process_batch
    )


def stream_users(
    spark: SparkSession, journal: Journal, feed: Feed, users: str
) -> StreamingQuery:
    """Upsert the user dimension from clean events. A late-arriving earlier event corrects the first-seen values."""

    def process_batch(events: DataFrame, batch_name: str, run: StageRun) -> None:
        upsert_user_batch(run, materialise(events), users)

    return feed.start(
        feed.read(spark, schemas.USER_ACTIVITY), journal, "stream_users", process_batch
    )


def stream_products(
    spark: SparkSession,
    journal: Journal,
    feed: Feed,
    products: str,
    silver: str | None = None,
) -> StreamingQuery:
    """Maintain the SCD Type 2 product history from clean events that may arrive out of order.

    A late event can turn a previously unchanged state into a new version, so states are stored in a ledger. Each
    product in a batch is rebuilt from its earliest new event; earlier versions are preserved. A history that this
    stream did not create is rejected, unless `silver` points to the events it was built from.
    """
    fs = HadoopFileSystem(spark, feed.checkpoint)
    empty_start_marker = feed.receipt("began_empty")
    source_error = DataQualityError(
        f"{products} was built from events that this stream lacks; name them as `silver`"
    )
    if not (silver and has_data(spark, silver)) and not fs.exists(empty_start_marker):
        if has_data(spark, products):
            raise source_error
        fs.create_text(empty_start_marker, "")

    def process_batch(states: DataFrame, batch_name: str, run: StageRun) -> None:
        session = states.sparkSession
        ledger, table = (
            Buckets.open(session, path, PRODUCT.key) for path in (feed.ledger, products)
        )
        if table.is_undivided and not silver:
            raise source_error
        append_to_ledger(ledger.placed(states), ledger.path, batch_name, ledger.column)
        start_times = get_earliest_event_times(states)
        start_day = first_day(start_times, "since")
        is_recent = col("day") >= date_from_unix_date(lit(start_day))
        candidates = ledger.read(states.schema, ledger.parts_for(start_times)).filter(
            is_recent
        )
        if silver:
            candidates = candidates.union(
                _select_product_states(
                    read_since(session, silver, schemas.SILVER, start_day)
                )
            )
        affected = materialise(filter_events_since(candidates, start_times))
        update_dimension(
            run,
            "dim_products_scd2",
            table,
            *recompute_product_versions(table, affected, start_times),
        )

    return feed.start(
        _select_product_states(feed.read(spark, schemas.SILVER)),
        journal,
        "stream_products",
        process_batch,
    )


def stream_facts(
    spark: SparkSession, journal: Journal, feed: Feed, products: str, facts: str
) -> StreamingQuery:
    """Append a fact for each incoming clean event, using the product history as stored when the batch runs."""
    schema = read_table(spark, products, schemas.PRODUCTS).schema

    def process_batch(batch_df: DataFrame, batch_name: str, run: StageRun) -> None:
        events = materialise(batch_df)
        wait_for_swap(events.sparkSession, products)
        table = Buckets.open(
            events.sparkSession, products, PRODUCT.key, for_update=False
        )
        candidates = bloom_prefilter(
            table.read(schema, table.parts_for(events)), events, [PRODUCT.key]
        )
        history, history_metrics = materialise_with_metrics(
            candidates, versions=count("*")
        )
        effective_versions = effective_history(
            history, version_count=history_metrics["versions"]
        )
        facts_df = make_facts(
            events, effective_versions, version_count=history_metrics["versions"]
        )
        if write_metrics := append_once(
            facts_df, facts, batch_name, "event_date", cluster=False, **fact_measures()
        ):
            record_facts(run, write_metrics)

    stream_df = feed.read(spark, schemas.SILVER).drop(
        "category_id", "category_code", "brand"
    )
    return feed.start(stream_df, journal, "stream_facts", process_batch)


def _select_product_states(events: DataFrame) -> DataFrame:
    """Select the columns the product history needs. Parquet statistics on `day` let scans skip older files."""
    return events.select(
        PRODUCT.key,
        PRODUCT.time,
        *PRODUCT.attributes,
        day_of(col(PRODUCT.time)).alias("day"),
    )
