"""Tests for the SCD Type 2 history operators."""

from math import nan

import pytest

from clickmill import schemas
from clickmill.operators import history
from clickmill.quality.audits import count_history_violations
from clickmill.sources.tables import load
from tests.support import (
    assert_same_table,
    at,
    event,
    frame,
    collect_sorted_rows,
    version,
    version_key,
)


def make_price_events(spark, *prices):
    """Create one event per price for a single product, one minute apart."""
    return frame(
        spark, [event(minute, price=price) for minute, price in enumerate(prices)]
    )


def test_reverting_to_previous_price_creates_new_version(spark, either_way):
    history_df = history.build_history(
        make_price_events(spark, 5.0, 5.0, 6.0, 6.0, 5.0)
    )
    expected = [
        version(version_key(1, at(0)), 0, 2),
        version(version_key(1, at(2)), 2, 4, price=6.0),
        version(version_key(1, at(4)), 4, None),
    ]
    assert_same_table(history_df, frame(spark, expected, schemas.PRODUCTS))


@pytest.mark.parametrize(
    ("prices", "starts"),
    [
        ((None, None, 5.0, 5.0), [0, 1, 2]),
        ((nan, nan, 5.0), [0, 2]),
        ((0.0, -0.0), [0]),
        ((), []),
    ],
)
def test_change_detection_treats_nulls_as_distinct_and_nans_as_equal(
    spark, prices, starts
):
    assert collect_sorted_rows(
        history.build_history(make_price_events(spark, *prices)), "valid_from"
    ) == [(at(start),) for start in starts]


def test_timestamp_ties_resolve_to_greatest_attribute_values(spark, either_way):
    prices_by_minute = {
        0: [5.0],
        1: [4.0, 5.0, None],
        2: [5.0, 7.0],
        3: [7.0, 7.0],
        4: [6.0],
    }
    events = frame(
        spark,
        [
            event(minute, price=price)
            for minute, prices in prices_by_minute.items()
            for price in prices
        ],
    )
    assert collect_sorted_rows(
        history.build_history(events), "valid_from", "price"
    ) == [(at(0), 5.0), (at(2), 7.0), (at(4), 6.0)]


def test_surrogate_keys_are_independent_of_time_zone_and_trailing_zeros(spark):
    events = frame(
        spark, [event(150, product_id=-6), event(150.0025, product_id=2**62)]
    )
    assert collect_sorted_rows(
        history.build_history(events), "product_id", "product_sk"
    ) == [
        (-6, version_key(-6, at(150))),
        (2**62, version_key(2**62, at(150.0025))),
    ]


def test_built_history_has_no_violations_and_matches_current_states(spark, odd_folder):
    events = load(spark, odd_folder, "silver_events")
    history_df = history.build_history(events)
    current_df = history.get_current_states(events)
    assert count_history_violations(history_df).isEmpty()
    assert_same_table(
        history_df.filter("is_current").select(*current_df.columns), current_df
    )


def test_interval_repair_fixes_all_violations(spark, odd_folder):
    existing_df = load(spark, odd_folder, "gold_products")
    assert not count_history_violations(existing_df).isEmpty()
    assert count_history_violations(
        history.repair_history_intervals(existing_df)
    ).isEmpty()


def test_merge_quarantines_late_events_and_leaves_existing_violations(spark):
    existing_df = frame(
        spark, [version(1, 0, None), version(2, 10, None, price=6.0)], schemas.PRODUCTS
    )
    events = frame(
        spark,
        [
            event(10, price=9.0),
            event(11, price=6.0),
            event(12, price=7.0),
            event(3, product_id=2),
        ],
    )
    merged_df, late_events = history.merge_history(existing_df, events)
    assert collect_sorted_rows(
        merged_df, "product_id", "valid_from", "valid_to", "product_sk"
    ) == [
        (1, at(0), None, 1),
        (1, at(10), at(12), 2),
        (1, at(12), None, version_key(1, at(12))),
        (2, at(3), None, version_key(2, at(3))),
    ]
    assert collect_sorted_rows(late_events, "event_time", "price") == [(at(10), 9.0)]


def test_restatement_splits_version_and_preserves_surrogate_keys(spark, either_way):
    existing_df = frame(
        spark, [version(1, 0, 10), version(2, 10, None, price=6.0)], schemas.PRODUCTS
    )
    events = frame(
        spark, [event(4, price=9.0), event(10, price=9.0), event(11, price=9.0)]
    )
    assert collect_sorted_rows(
        history.restate_history(existing_df, events),
        "valid_from",
        "valid_to",
        "price",
        "product_sk",
    ) == [
        (at(0), at(4), 5.0, 1),
        (at(4), at(10), 9.0, version_key(1, at(4))),
        (at(10), at(11), 6.0, 2),
        (at(11), None, 9.0, version_key(1, at(11))),
    ]


def test_build_history_supports_custom_entities(spark):
    schema = schemas.table(shop=schemas.TEXT, seen=schemas.TIME, city=schemas.TEXT)
    rows = [
        {"shop": "a", "seen": at(minute), "city": city}
        for minute, city in enumerate(["Oslo", "Oslo", "Bern"])
    ]
    shop_entity = history.Entity(
        key="shop", attributes=("city",), surrogate="shop_sk", time="seen"
    )
    history_df = history.build_history(frame(spark, rows, schema), shop_entity)
    assert collect_sorted_rows(history_df, "valid_from", "city", "is_current") == [
        (at(0), "Oslo", False),
        (at(2), "Bern", True),
    ]
