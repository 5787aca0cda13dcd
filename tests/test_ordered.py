"""Tests that window calculations over skewed keys match a Python reference and distribute their work evenly."""

from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from clickmill import schemas
from clickmill.operators.ordered import (
    KeyOrder,
    following,
    latest,
    previous,
    running_total,
    upcoming,
)
from clickmill.session import setting
from tests.support import frame, order, collect_sorted_rows

SCHEMA = schemas.table(key=schemas.TEXT, place=schemas.COUNT, value=schemas.COUNT)


def reference_scan(rows: list[dict]) -> list[tuple]:
    result = []
    for key in {row["key"] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row["key"] == key),
            key=lambda row: order((row["place"],)),
        )
        values = [row["value"] for row in key_rows]
        for index, row in enumerate(key_rows):
            prefix_values, suffix_values = (
                [v for v in window if v is not None]
                for window in (values[: index + 1], values[index:])
            )
            lag_and_lead = [None, *values][index], [*values, None][index + 1]
            result.append(
                (
                    *row.values(),
                    *lag_and_lead,
                    [None, *prefix_values][-1],
                    [*suffix_values, None][0],
                    sum(prefix_values),
                )
            )
    return sorted(result, key=order)


def make_running_columns() -> dict:
    return {
        window_fn.__name__: window_fn("value")
        for window_fn in (previous, following, latest, upcoming, running_total)
    }


def make_skewed_rows() -> list[dict]:
    """Generate rows with two hot keys, one of them null, and runs of null values longer than a slice."""
    rng = Random(0)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold {position % 40}"]),
            "place": position or None,
            "value": (
                rng.choice([None, rng.randrange(-9, 9)])
                if position % 300 > 150
                else None
            ),
        }
        for position in range(1000)
    ]


def test_running_columns_match_reference(spark, either_way):
    df = frame(spark, make_skewed_rows(), SCHEMA)
    assert collect_sorted_rows(
        KeyOrder(df, ["key"], ["place"]).scan(df, **make_running_columns())
    ) == reference_scan(make_skewed_rows())


def test_unrepresentative_sample_does_not_affect_results(spark, sliced):
    key_order = KeyOrder(frame(spark, make_skewed_rows(), SCHEMA), ["key"], ["place"])
    rows = make_skewed_rows()[::97] + [
        {"key": "hot", "place": 10**6, "value": 1},
        {"key": "new", "place": 1, "value": 2},
    ]
    assert key_order.is_sliced
    assert collect_sorted_rows(
        key_order.scan(frame(spark, rows, SCHEMA), **make_running_columns())
    ) == reference_scan(rows)


def test_hot_key_is_split_into_balanced_slices(spark, sliced):
    df = spark.range(200_000).select(
        greatest(col("id") % 1000, lit(500)).alias("key"), "id"
    )
    slice_counts = (
        KeyOrder(df, ["key"], ["id"]).with_slice(df).groupBy("key", "_slice").count()
    )
    assert slice_counts.agg(F.max("count")).first()[0] < 200_000 / 10


def test_thousands_of_slices_are_numbered_in_order(spark, sliced):
    df = spark.range(100_000).select(lit("hot").alias("key"), "id")
    with setting(
        spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 5000
    ):
        key_order = KeyOrder(df, ["key"], ["id"])
    slice_ids = [
        slice_id
        for _, slice_id in collect_sorted_rows(key_order.with_slice(df), "id", "_slice")
    ]
    assert slice_ids == sorted(slice_ids)
    assert len(set(slice_ids)) > 15_000


def test_chained_transforms_match_reference_for_hot_and_regular_keys(spark, either_way):
    df = frame(spark, make_skewed_rows() + make_skewed_rows()[:1] * 500, SCHEMA)
    key_order = KeyOrder(df, ["key"], ["place"])
    result_df = key_order.per_key(
        df, lambda subset_df, scan: scan(subset_df.distinct(), **make_running_columns())
    )
    assert collect_sorted_rows(result_df) == reference_scan(make_skewed_rows())


def test_uniformly_distributed_keys_are_not_sliced(spark, sliced):
    df = spark.range(100_000).select((col("id") % 100).alias("key"), "id")
    assert not KeyOrder(df, ["key"], ["id"]).is_sliced
