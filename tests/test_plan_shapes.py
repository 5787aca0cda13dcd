"""Tests for physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from clickmill import schemas
from clickmill.analytics import sales
from clickmill.analytics.journeys import session_summaries
from clickmill.models.recommendations import recommend
from clickmill.operators.cleaning import clean_events, clean_events_by_day
from clickmill.operators.graphs import page_rank
from clickmill.operators.history import build_history, timeline
from clickmill.operators.joins import join_aggregate, aggregate_after_join
from clickmill.operators.ordered import HOT_KEY_ROWS
from clickmill.plans.layers import copy_by_day
from clickmill.plans.queries import warehouse_build_from_bronze
from clickmill.quality.measures import find_orphan_keys
from clickmill.quality.profiles import profile
from clickmill.session import clone_session_with_setting, setting
from clickmill.sources.tables import load, read_table, write_table
from tests.effort import measured
from tests.support import (
    MINUTES_PER_DAY,
    assert_same_table,
    event,
    frame,
    raw_event,
    collect_sorted_rows,
)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def events(spark, odd_folder):
    return load(spark, odd_folder, "silver_events")


def test_cleaning_parses_each_value_once_and_shuffles_once(spark, odd_folder, plan_of):
    plan = plan_of(clean_events_by_day(load(spark, odd_folder, "bronze_events")))
    assert plan.count("RLIKE(user_id") == 1
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize(("copies", "shuffles"), [(2, 1), (900, 2)])
def test_cleaning_splits_large_day_and_deduplicates_hot_rows_first(
    spark, plan_of, copies, shuffles
):
    raw_df = frame(
        spark,
        [raw_event(minute) for minute in range(MINUTES_PER_DAY)]
        + [raw_event(MINUTES_PER_DAY)] * copies,
        schemas.RAW,
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        cleaned_df = clean_events_by_day(raw_df, task_rows=100)
        assert plan_of(cleaned_df).count("Exchange") == shuffles
        assert_same_table(cleaned_df, clean_events(raw_df))
        if shuffles == 1:
            assert (
                cleaned_df.groupBy(spark_partition_id())
                .count()
                .agg(F.max("count"))
                .first()[0]
                < MINUTES_PER_DAY * 0.7
            )


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("day_rows", [[450] * 24, [6000, *[40] * 50, 4000]])
def test_cleaning_balances_partitions_and_colocates_rows_by_date(spark, day_rows):
    rows = [
        raw_event(day * MINUTES_PER_DAY, user_id=str(user_id))
        for day, row_count in enumerate(day_rows)
        for user_id in range(row_count)
    ]
    raw_df = frame(
        spark, [*rows, *rows[::50], raw_event(-400 * MINUTES_PER_DAY)], schemas.RAW
    )
    cleaned_df = clean_events_by_day(raw_df, task_rows=500)
    assert_same_table(cleaned_df, clean_events(raw_df))
    assert max_partition_rows(cleaned_df) < 1.6 * 500
    assert (
        cleaned_df.select(spark_partition_id(), "event_date").distinct().count()
        <= len(day_rows) + 25
    )


def test_copy_by_day_preserves_rows_and_splits_large_days_null_dates_and_duplicates(
    spark, warehouse, tmp_path
):
    row_counts_by_date = {
        date(2024, 4, 1): 3000,
        None: 2000,
        **{date(2024, 5, day): 30 for day in range(1, 21)},
    }
    rows = [
        raw_event(minute) | {"ingestion_date": day}
        for day, row_count in row_counts_by_date.items()
        for minute in range(row_count)
    ]
    source_df = (
        frame(spark, rows + rows[:1] * 1500, schemas.BRONZE)
        .repartition(30)
        .localCheckpoint()
    )
    with measured(spark, tmp_path / "log") as metrics:
        copy_by_day(source_df, warehouse.bronze, "ingestion_date", task_rows=500)
    copied_df = read_table(spark, warehouse.bronze, schemas.BRONZE)
    assert_same_table(copied_df, source_df)
    assert metrics["task_rows"] < 2 * 500
    assert len(copied_df.inputFiles()) <= len(row_counts_by_date) + 15


def test_orphan_key_check_avoids_join_and_aggregates_before_shuffle(
    spark, plan_of, tmp_path
):
    child_df = spark.range(40_000, numPartitions=4).select(
        nullif(col("id") % 4, lit(3)).alias("key")
    )
    parent_df = spark.range(4).select(when(col("id") < 2, 0).alias("key"))
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        measured(spark, tmp_path / "log") as metrics,
    ):
        orphan_counts = find_orphan_keys(child_df, parent_df, "key").collect()
    assert sorted(orphan_counts) == [(1, 10_000), (2, 10_000)]
    assert metrics["shuffled"] < 100
    assert "Join" not in plan_of(find_orphan_keys(child_df, parent_df, "key"))


@pytest.mark.parametrize("operator", [build_history, timeline, profile])
def test_operator_uses_one_scan_and_one_shuffle(events, plan_of, operator):
    plan = plan_of(operator(events))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_session_summaries_use_one_shuffle_and_one_sort(events, plan_of):
    plan = plan_of(session_summaries(events))
    assert [plan.count(node) for node in ("Exchange", "Sort [", "HashAggregate")] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize("products", [1, 4000])
def test_skewed_session_is_aggregated_across_multiple_tasks(spark, tmp_path, products):
    crawler_events = [
        event(0, user_id=-1, product_id=index % products) for index in range(4000)
    ]
    events_df = frame(
        spark, crawler_events + [event(0, user_id=user_id) for user_id in range(1000)]
    )
    with (
        setting(spark, HOT_KEY_ROWS, 500),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        measured(spark, tmp_path / "log") as metrics,
    ):
        summaries = collect_sorted_rows(
            session_summaries(events_df), "user_id", "event_count", "product_count"
        )
    assert summaries == [
        (-1, 4000, products),
        *((user_id, 1, 1) for user_id in range(1000)),
    ]
    assert metrics["task_rows"] < len(crawler_events) / 2


def test_best_sellers_pushes_down_filter_and_limits_before_shuffle(events, plan_of):
    plan = plan_of(sales.best_sellers(events), "formatted")
    assert "EqualTo(event_type,purchase)" in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)
    assert "user_session" not in plan


def test_date_range_prunes_partitions(spark, odd_folder, warehouse, plan_of):
    write_table(load(spark, odd_folder, "gold_facts"), warehouse.facts, "event_date")
    report = sales.daily_sales(
        read_table(spark, warehouse.facts, schemas.FACTS),
        date(2024, 1, 15),
        date(2024, 1, 22),
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-15.*<= 2024-01-22",
        plan_of(report, "formatted"),
    )


def test_lookup_join_splits_hot_key_without_forced_skew_optimisation(
    spark, sliced, plan_of
):
    skewed_df = spark.range(100_000, numPartitions=8).select(
        greatest(col("id") % 100, lit(80)).alias("key"), "id"
    )
    min_ids = skewed_df.groupBy("key").agg(F.min("id").alias("smallest"))
    id_ranges = aggregate_after_join(
        join_aggregate(skewed_df, min_ids, "key"),
        ["key"],
        F.max(col("id") - col("smallest")),
    )
    with (
        setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k"),
    ):
        assert len(id_ranges.collect()) == 20
    assert "skew=true" in plan_of(id_ranges)


def hub_of_page_rank(spark):
    nodes = spark.range(40_000, numPartitions=8).select(xxhash64("id").alias("node"))
    return page_rank(
        nodes,
        nodes.limit(1).selectExpr("node AS source", "node AS target", "1 AS weight"),
        iterations=1,
    )


def top_of_the_shop_shelf(spark):
    rows = [
        event(0, user_id=user_id, product_id=int(user_id == 0))
        for user_id in range(20_000)
    ]
    return recommend(frame(spark, rows).repartition(8), length=1)


@pytest.mark.parametrize("case", [hub_of_page_rank, top_of_the_shop_shelf])
def test_joins_with_skewed_intermediate_keys_are_split(spark, sliced, tmp_path, case):
    session = clone_session_with_setting(
        spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"
    )
    for config_suffix in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{config_suffix}", "10k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    with measured(spark, tmp_path / "log") as metrics:
        case(session).write.save(format="noop", mode="overwrite")
    assert metrics["split_join"]
