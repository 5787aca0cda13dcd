"""Tests for cleaning raw events. The invalid rows are synthetic."""

from datetime import date

from pyspark.sql.functions import lit

from clickmill import schemas
from clickmill.operators.cleaning import (
    clean_events,
    get_complete_events,
    rejected_rows,
)
from clickmill.operators.dimensions import categories
from clickmill.sources.tables import load
from tests.support import (
    assert_same_table,
    event,
    frame,
    raw_event,
    collect_sorted_rows,
)


def test_deduplicates_across_case_whitespace_format_and_ingestion_date(spark):
    duplicates = [
        raw_event(150, ingestion_date=date(2024, 3, 11)),
        raw_event(
            150,
            ingestion_date=date(2024, 3, 12),
            brand=" ACME ",
            price="500e-2",
            user_id="+0100",
        ),
        raw_event(
            ingestion_date=date(2024, 3, 12), event_time="2024-03-09T21:30:00-05:00"
        ),
    ]
    assert_same_table(
        clean_events(frame(spark, duplicates, schemas.BRONZE)),
        frame(spark, [event(150)]),
    )


def test_only_null_brand_or_category_code_defaults_to_unknown(spark):
    rows = [
        raw_event(brand=text, category_code=text, user_session=text)
        for text in (None, "  ", "\tÅ ")
    ]
    cleaned_df = clean_events(frame(spark, rows, schemas.RAW))
    assert collect_sorted_rows(
        cleaned_df, "brand", "category_code", "user_session"
    ) == [
        ("", "", ""),
        ("\tå", "\tå", "\tå"),
        ("unknown", "unknown", None),
    ]


def test_accepts_already_typed_input(spark):
    events_df = frame(spark, [event(150, category_id=2**63 - 1, price=1e-7)])
    tz_aware_df = events_df.drop("event_date").withColumn(
        "event_time", lit("2024-03-10 02:30:00Z").cast("timestamp")
    )
    assert_same_table(clean_events(tz_aware_df), events_df)
    assert_same_table(clean_events(events_df), events_df)


def test_rejection_reasons_list_each_invalid_required_column(spark):
    rows = [
        raw_event(event_time="", user_id=None),
        raw_event(product_id="p1"),
        raw_event(price="tbd", category_id="?"),
    ]
    assert collect_sorted_rows(
        rejected_rows(frame(spark, rows, schemas.RAW)), "reasons"
    ) == [
        ("event_time:unreadable,user_id:null",),
        ("product_id:unreadable",),
    ]


def test_valid_and_rejected_counts_sum_to_input_count(spark, odd_folder):
    bronze_df = load(spark, odd_folder, "bronze_events")
    assert (
        get_complete_events(bronze_df).count() + rejected_rows(bronze_df).count()
        == bronze_df.count()
    )


def test_category_levels_preserve_empty_segments(spark):
    events_df = frame(
        spark,
        [event(0, category_code=code) for code in ("", ".b", "a.", "a.b.c", "unknown")],
    )
    assert collect_sorted_rows(categories(events_df), "category_l1", "category_l2") == [
        ("", "b"),
        ("", "unknown"),
        ("a", ""),
        ("a", "b"),
        ("unknown", "unknown"),
    ]
