"""Tests for late events and crash recovery in streams. The second micro-batch fails after writing and is replayed."""

from collections.abc import Callable
from contextlib import contextmanager
from datetime import date
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from clickmill import schemas
from clickmill.monitoring.journal import Journal
from clickmill.operators.history import build_history
from clickmill.sources.buckets import Buckets
from clickmill.sources.updates import replace_table
from clickmill.streaming import layers, reports
from clickmill.streaming.feed import Feed
from tests.effort import measured
from tests.support import (
    MINUTES_PER_DAY,
    at,
    event,
    fact,
    frame,
    raw_event,
    collect_sorted_rows,
    save,
    read_stored_rows,
    version,
)


class CrashingJournal(Journal):
    """Journal that fails the job after a micro-batch writes its output but before Spark commits the batch."""

    @contextmanager
    def stage(self, job_name, report_as=None):
        with super().stage(job_name, report_as) as run:
            yield run
        raise InterruptedError("made-up crash")


@pytest.fixture
def table(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def stream(spark, journal, warehouse, tmp_path) -> Callable:
    feed = Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))

    def run_with_replay(
        job: Callable,
        *paths,
        first_batch: list[dict],
        second_batch: list[dict],
        schema=schemas.SILVER,
    ) -> None:
        save(tmp_path / "inbox" / "1.parquet", first_batch, schema)
        job(spark, journal, feed, *paths).awaitTermination()
        save(tmp_path / "inbox" / "2.parquet", second_batch, schema)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            job(
                spark, CrashingJournal(spark, warehouse.metadata), feed, *paths
            ).awaitTermination()
        job(spark, journal, feed, *paths).awaitTermination()

    return run_with_replay


def test_bronze_preserves_source_duplicates_and_replay_is_idempotent(
    spark, journal, stream, table
):
    row = raw_event(price="tbd")
    stream(
        layers.stream_bronze,
        table,
        date(2024, 5, 1),
        first_batch=[row],
        second_batch=[row, row],
        schema=schemas.RAW,
    )
    assert (
        read_stored_rows(spark, table, schemas.BRONZE, "price", "ingestion_date")
        == [("tbd", date(2024, 5, 1))] * 3
    )
    assert collect_sorted_rows(journal.runs(), "rows_processed") == [
        (None,),
        (1,),
        (2,),
    ]


def test_silver_deduplicates_arbitrarily_late_events(spark, stream, table):
    first_batch = [raw_event(0), raw_event(900 * MINUTES_PER_DAY)]
    second_batch = [raw_event(0, brand="ACME"), raw_event(1)]
    stream(
        layers.stream_silver,
        table,
        first_batch=first_batch,
        second_batch=second_batch,
        schema=schemas.BRONZE,
    )
    assert read_stored_rows(spark, table, schemas.SILVER, "event_time") == [
        (at(0),),
        (at(1),),
        (at(900 * MINUTES_PER_DAY),),
    ]


def test_late_event_backdates_user_first_seen_time(spark, stream, table):
    stream(
        layers.stream_users,
        table,
        first_batch=[event(MINUTES_PER_DAY), event(0, user_id=1)],
        second_batch=[event(5), event(9, user_id=1)],
    )
    assert read_stored_rows(spark, table, schemas.USERS) == [
        (1, at(0).date(), at(0)),
        (100, at(0).date(), at(5)),
    ]


def test_late_events_split_and_backdate_product_versions(spark, stream, table):
    first_batch = [
        event(0),
        event(MINUTES_PER_DAY),
        event(2 * MINUTES_PER_DAY, price=7.0),
    ]
    stream(
        layers.stream_products,
        table,
        first_batch=first_batch,
        second_batch=[event(9, price=6.0), event(MINUTES_PER_DAY + 9, price=7.0)],
    )
    assert read_stored_rows(
        spark, table, schemas.PRODUCTS, "valid_from", "valid_to", "price"
    ) == [
        (at(0), at(9), 5.0),
        (at(9), at(MINUTES_PER_DAY), 6.0),
        (at(MINUTES_PER_DAY), at(MINUTES_PER_DAY + 9), 5.0),
        (at(MINUTES_PER_DAY + 9), None, 7.0),
    ]


def test_running_fact_stream_picks_up_new_product_versions(
    spark, journal, warehouse, table, tmp_path
):
    def write_version_and_event(product_sk: int) -> None:
        replace_table(
            frame(spark, [version(product_sk, 0, None)], schemas.PRODUCTS),
            warehouse.products,
        )
        frame(spark, [event(product_sk)]).coalesce(1).write.parquet(
            feed.inbox, mode="append"
        )

    feed = Feed(
        str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    write_version_and_event(1)
    query = layers.stream_facts(spark, journal, feed, warehouse.products, table)
    try:
        query.processAllAvailable()
        write_version_and_event(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_stored_rows(
        spark, table, schemas.FACTS, "event_time", "product_sk"
    ) == [(at(1), 1), (at(2), 2)]


def test_silver_stream_handles_timestamp_before_datetime_min(spark, stream, table):
    row = raw_event(event_time="0001-01-01T00:00:00+02:00")
    stream(
        layers.stream_silver,
        table,
        first_batch=[row],
        second_batch=[row, raw_event(0)],
        schema=schemas.BRONZE,
    )
    assert spark.read.parquet(table).count() == 2


def test_fact_stream_appends_exactly_once_and_counts_unmatched_events(
    spark, journal, stream, table, tmp_path
):
    products_path = save(
        tmp_path / "products.parquet",
        [version(1, 5, None), version(2, 8, 9)],
        schemas.PRODUCTS,
    )
    stream(
        layers.stream_facts,
        products_path,
        table,
        first_batch=[event(9)],
        second_batch=[event(0), event(8), event(9)],
    )
    assert read_stored_rows(spark, table, schemas.FACTS, "product_sk") == [
        (None,),
        (1,),
        (1,),
        (2,),
    ]
    assert [
        run.figures.get("unmatched_events")
        for run in journal.runs().sort("start_time").collect()
    ] == [0, 1, None]


@pytest.mark.parametrize(("event_count", "version_count"), [(5000, 1), (1, 5000)])
def test_fact_batch_avoids_extra_scans_for_row_counts(
    spark, journal, table, tmp_path, event_count, version_count
):
    versions = [version(start, start, start + 1) for start in range(version_count)]
    products_path = save(tmp_path / "products.parquet", versions, schemas.PRODUCTS)
    save(
        tmp_path / "inbox" / "1.parquet",
        [event(minute) for minute in range(event_count)],
    )
    feed = Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    with measured(spark, tmp_path / "log") as metrics:
        layers.stream_facts(
            spark, journal, feed, products_path, table
        ).awaitTermination()
    assert spark.read.parquet(table).count() == event_count
    assert metrics["read"] <= 4 * event_count + 7 * version_count


@pytest.mark.parametrize("divided", [False, True])
def test_fact_stream_handles_edge_case_events_and_invalid_history(
    spark, either_way, stream, warehouse, table, divided
):
    versions = [
        version(1, 0, None),
        version(2, 5, 7),
        version(3, 8, 8),
        version(4, 9, 3),
    ]
    history_df = frame(
        spark,
        [*versions, versions[1], version(5, 0, None, product_id=None)],
        schemas.PRODUCTS,
    )
    buckets = Buckets.open(spark, warehouse.products, "product_id")
    replace_table(
        buckets.placed(history_df), buckets.path, buckets.column if divided else None
    )
    null_fields = dict.fromkeys(["event_type", "price", "user_session", "event_date"])
    null_product = {"product_id": None}
    cases = [
        (6, 2, {}),
        (6, 2, {}),
        (8, 1, null_fields),
        (9, 1, {}),
        (-1, None, {}),
        (6, None, {"product_id": 2}),
    ]
    first_batch = [event(minute, **overrides) for minute, _, overrides in cases]
    stream(
        layers.stream_facts,
        buckets.path,
        table,
        first_batch=first_batch,
        second_batch=[event(6, **null_product)],
    )
    expected = [
        fact(minute, product_sk, **overrides) for minute, product_sk, overrides in cases
    ]
    expected.append(
        fact(6, None, **null_product)
        | {"event_id": sha256(f"100|{at(6)}".encode()).hexdigest()}
    )
    assert read_stored_rows(spark, table, schemas.FACTS) == collect_sorted_rows(
        frame(spark, expected, schemas.FACTS)
    )


def test_no_facts_are_lost_with_empty_batch_and_empty_history(
    spark, stream, table, tmp_path
):
    products_path = save(tmp_path / "products.parquet", [], schemas.PRODUCTS)
    stream(
        layers.stream_facts,
        products_path,
        table,
        first_batch=[],
        second_batch=[event(0)] * 2,
    )
    assert (
        read_stored_rows(spark, table, schemas.FACTS, "event_time", "product_sk")
        == [(at(0), None)] * 2
    )


def test_late_purchase_updates_its_hourly_aggregate(spark, stream, table):
    first_batch = [event(0), event(150), event(MINUTES_PER_DAY)]
    second_batch = [event(179, event_type="purchase")]
    stream(
        reports.stream_sales, table, first_batch=first_batch, second_batch=second_batch
    )
    assert read_stored_rows(
        spark, table, reports.HOURLY_SALES, "hour_start", "event_count", "revenue"
    ) == [
        (at(0), 1, 0),
        (at(120), 2, 5),
        (at(MINUTES_PER_DAY), 1, 0),
    ]


def test_late_event_merges_visits_across_midnight(spark, stream, table):
    first_batch = [event(minutes) for minutes in (-90, -60, -30, 30, 60.001)]
    stream(
        reports.stream_user_visits,
        table,
        first_batch=first_batch,
        second_batch=[event(0)],
    )
    assert read_stored_rows(
        spark, table, reports.VISITS, "started_at", "ended_at", "event_count"
    ) == [
        (at(-90), at(30), 5),
        (at(60.001), at(60.001), 1),
    ]


def test_carts_match_purchases_regardless_of_arrival_order(spark, stream, table):
    first_batch = [
        event(MINUTES_PER_DAY, event_type="purchase"),
        event(5 * MINUTES_PER_DAY, event_type="cart"),
    ]
    second_batch = [
        event(0, event_type="cart"),
        event(-0.001, event_type="cart"),
        event(6 * MINUTES_PER_DAY, event_type="purchase"),
    ]
    stream(
        reports.stream_carts, table, first_batch=first_batch, second_batch=second_batch
    )
    assert read_stored_rows(
        spark, table, reports.CART_OUTCOMES, "carted_at", "purchased_at"
    ) == [
        (at(-0.001), None),
        (at(0), at(MINUTES_PER_DAY)),
        (at(5 * MINUTES_PER_DAY), at(6 * MINUTES_PER_DAY)),
    ]


@pytest.mark.parametrize(
    ("job", "schema"),
    [
        (layers.stream_products, schemas.PRODUCTS),
        (reports.stream_sales, reports.HOURLY_SALES),
        (reports.stream_user_visits, reports.VISITS),
        (reports.stream_carts, reports.CART_OUTCOMES),
    ],
)
def test_empty_input_file_produces_no_rows(
    spark, journal, table, tmp_path, job, schema
):
    save(tmp_path / "inbox" / "1.parquet", [])
    job(
        spark,
        journal,
        Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint")),
        table,
    ).awaitTermination()
    assert read_stored_rows(spark, table, schema) == []
