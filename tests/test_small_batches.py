"""Test that a single-row update to a large table does work proportional to the change, even without broadcast joins."""

from collections.abc import Iterator
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, md5, sequence
from clickmill.functions.times import day_of, timestamp_literal, span
from clickmill.operators.history import build_history
from clickmill.session import setting
from clickmill.sources.tables import write_table
from clickmill.streaming import layers, reports
from clickmill.streaming.feed import Feed
from tests.effort import measured
from tests.support import MINUTES_PER_DAY, at, event, frame, save

ROW_COUNT = 64_000
LATE_EVENT = event(
    MINUTES_PER_DAY + 0.5, user_id=9000, product_id=9000, price=0.5, event_type="cart"
)


@pytest.fixture(autouse=True)
def no_broadcasts(spark) -> Iterator[None]:
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield


@pytest.fixture(scope="module")
def many(spark) -> DataFrame:
    """Generate one cart event per minute over 45 days: two per user and product, weeks apart and at different prices."""
    row_id = col("id")
    event_time = timestamp_literal(at(0)) + span(minutes=1) * col("id")
    overrides = {
        "event_time": event_time,
        "event_date": day_of(event_time),
        "price": row_id.cast("double"),
    }
    overrides |= {
        "user_id": row_id % (ROW_COUNT // 2),
        "product_id": row_id % (ROW_COUNT // 2),
        "user_session": md5(F.bin(row_id)),
    }
    template_df = frame(spark, [event(0, event_type="cart")])
    exploded_ids = explode(sequence(lit(0).cast("long"), lit(ROW_COUNT - 1)))
    return template_df.withColumn("id", exploded_ids).withColumns(overrides).drop("id")


@pytest.fixture(scope="module")
def products(many, tmp_path_factory) -> str:
    write_table(build_history(many), path := str(tmp_path_factory.mktemp("products")))
    return path


@pytest.mark.parametrize(
    "job",
    [
        layers.stream_users,
        layers.stream_products,
        layers.stream_facts,
        reports.stream_user_visits,
        reports.stream_carts,
    ],
)
def test_late_event_causes_bounded_writes_and_shuffle(
    spark, journal, many, products, tmp_path, job
):
    feed = Feed(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    paths = [products] * (job is layers.stream_facts) + [str(tmp_path / "table")]
    many.write.parquet(feed.inbox)
    job(spark, journal, feed, *paths).awaitTermination()
    save(tmp_path / "inbox" / "late.parquet", [LATE_EVENT])
    with measured(spark, tmp_path / "log") as metrics:
        job(spark, journal, feed, *paths).awaitTermination()
    assert (
        0 < metrics["written"] < ROW_COUNT / 12 and metrics["shuffled"] < ROW_COUNT / 4
    )
