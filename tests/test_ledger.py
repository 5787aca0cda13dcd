"""Tests that streaming ledger compaction limits the file count and preserves all rows, even when interrupted."""

from collections.abc import Callable, Iterator

import pytest

from clickmill import schemas
from clickmill.operators.history import build_history
from clickmill.session import setting
from clickmill.streaming import layers, reports
from clickmill.streaming.feed import Feed
from clickmill.streaming.ledger import LEDGER_FILES, append_to_ledger
from tests.effort import dying_at_rename
from tests.support import (
    MINUTES_PER_DAY,
    at,
    data_files,
    event,
    frame,
    collect_sorted_rows,
    save,
    read_stored_rows,
)

LEDGER_SCHEMA = schemas.table(id=schemas.ID, day=schemas.DATE)


@pytest.fixture(autouse=True)
def two_files_at_most(spark) -> Iterator[None]:
    with setting(spark, LEDGER_FILES, 2):
        yield


@pytest.fixture
def feed(tmp_path) -> Feed:
    return Feed(
        str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def add(spark, feed) -> Callable[..., None]:
    """Return a function that appends a batch of two identical rows to the ledger."""

    def append_batch(batch_id: int, minutes: int = 0) -> None:
        batch_df = frame(
            spark, [{"id": batch_id, "day": at(minutes).date()}] * 2, LEDGER_SCHEMA
        )
        append_to_ledger(batch_df, feed.ledger, f"batch_{batch_id}", "day")

    return append_batch


def test_compacts_only_fragmented_partitions_and_skips_replayed_batch(spark, feed, add):
    add(0, MINUTES_PER_DAY)
    unaffected_files = data_files(feed.ledger)
    for batch_id in (1, 2, 3, 4, 5, 2):
        add(batch_id)
    assert read_stored_rows(spark, feed.ledger, LEDGER_SCHEMA, "id") == sorted(
        [(batch_id,) for batch_id in range(6)] * 2
    )
    assert (
        unaffected_files < data_files(feed.ledger) and len(data_files(feed.ledger)) == 2
    )


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, feed, add, renames
):
    add(0)
    add(1)
    with dying_at_rename(renames), pytest.raises(InterruptedError):
        add(2)
    add(2)
    add(3)
    assert read_stored_rows(spark, feed.ledger, LEDGER_SCHEMA, "id") == sorted(
        [(batch_id,) for batch_id in range(4)] * 2
    )
    assert len(data_files(feed.ledger)) <= 2


def test_streaming_history_matches_batch_history_after_compaction(
    spark, journal, warehouse, feed, tmp_path
):
    events = [
        event(0),
        event(2 * MINUTES_PER_DAY),
        event(3 * MINUTES_PER_DAY, price=7.0),
        event(MINUTES_PER_DAY, price=6.0),
    ]
    for batch_id, row in enumerate(events):
        save(tmp_path / "inbox" / f"{batch_id}.parquet", [row])
    layers.stream_products(spark, journal, feed, warehouse.products).awaitTermination()
    assert read_stored_rows(
        spark, warehouse.products, schemas.PRODUCTS
    ) == collect_sorted_rows(build_history(frame(spark, events)))
    assert len(data_files(feed.ledger)) == 2


def test_purchase_matches_cart_events_after_compaction(spark, journal, feed, tmp_path):
    outcomes_path = str(tmp_path / "outcomes")
    for minute, event_type in enumerate(["cart", "cart", "cart", "purchase"]):
        save(
            tmp_path / "inbox" / f"{minute}.parquet",
            [event(minute, event_type=event_type)],
        )
    reports.stream_carts(spark, journal, feed, outcomes_path).awaitTermination()
    assert (
        read_stored_rows(spark, outcomes_path, reports.CART_OUTCOMES, "purchased_at")
        == [(at(3),)] * 3
    )
    assert len(data_files(feed.ledger)) == 2
