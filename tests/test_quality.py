"""Tests for data quality checks and profiling. Both are schema-agnostic, so most tests use a generic table."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, sha2

from clickmill import schemas
from clickmill.quality import checks, jobs, measures, profiles, queries
from clickmill.quality.checks import DataQualityError
from clickmill.sources.tables import load, table_path, write_table
from tests.effort import measured
from tests.support import collect_sorted_rows, get_sample_folder


@pytest.fixture(scope="module")
def towns(spark):
    rows = [
        (1, "Oslo", "no"),
        (2, "Bern", "ch"),
        (2, "Bern", "ch"),
        (None, "Bern", None),
    ]
    return spark.createDataFrame(rows, "id bigint, name string, `iso.code` string")


def test_failed_check_raises_only_when_enforced(towns):
    assert checks.check_row_count(towns, minimum=4).enforce().observed == 4
    failed_check = checks.check_row_count(towns, minimum=5)
    assert not failed_check.passed
    with pytest.raises(DataQualityError, match="row_count"):
        failed_check.enforce()


def test_column_check_fails_on_missing_and_reports_extra_columns(towns):
    assert checks.check_columns(towns, ["id"]).passed
    check = checks.check_columns(towns, ["id", "Name"])
    assert not check.passed
    assert check.figures == {
        "missing_columns": ["Name"],
        "extra_columns": ["name", "iso.code"],
    }


def test_type_check_validates_only_existing_columns(towns):
    assert checks.check_types(towns, {"id": schemas.ID, "absent": schemas.ID}).passed
    assert checks.check_types(towns, {"name": schemas.ID}).figures == {
        "wrong_types": {"name": "string"}
    }


def test_null_check_counts_nulls_and_fails_on_missing_column(towns):
    assert checks.check_nulls(towns, ["name"]).passed
    assert checks.check_nulls(towns, ["id", "iso.code"]).observed == 2
    assert not checks.check_nulls(towns, ["absent"]).passed


def test_duplicate_check_supports_full_rows_and_keys(towns):
    assert checks.check_duplicates(towns).observed == 1
    assert checks.check_duplicates(towns, ["name"]).observed == 2
    assert checks.check_duplicates(towns.distinct()).passed


def test_unique_rows_are_shuffled_as_hashes_and_fetched_once(spark, tmp_path):
    text_df = spark.range(40_100).select(
        sha2((col("id") % 40_000).cast("string"), 512).alias("text")
    )
    with measured(spark, tmp_path / "log") as metrics:
        assert collect_sorted_rows(measures.count_duplicates(text_df)) == [
            (40_100, 40_000, 100, False)
        ]
    assert metrics["fetched_bytes"] < 18 * 40_100


@pytest.mark.parametrize(
    ("schema", "rows", "distinct"),
    [
        ("a string", [], 0),
        ("a bigint", [], 0),
        ("a bigint, b bigint", [(1, None), (None, 1), (1, None)], 2),
        # Spark's hash functions skip nulls, so these distinct rows collide.
        ("a string, b string", [("x", None), (None, "x")], 2),
        (
            "a string, b string",
            [("x", None), (None, "x"), (None, "x"), *[(None, None)] * 3],
            3,
        ),
        ("digest string", [("x",), ("X",), ("x ",), ("",), (None,), ("x",)], 5),
        (
            "a string, b double",
            [("x", value) for value in (0.0, -0.0, math.nan, -math.nan, None)],
            3,
        ),
        (
            "a string, b string collate utf8_lcase",
            [("x", "y"), ("x", "Y"), ("x", "z")],
            2,
        ),
        (
            "a string, b map<int, int>",
            [("x", {1: 2, 3: 4}), ("x", {3: 4, 1: 2}), ("x", {})],
            2,
        ),
    ],
)
def test_duplicates_are_detected_by_value_not_hash(spark, schema, rows, distinct):
    counts_df = measures.count_duplicates(spark.createDataFrame(rows, schema))
    assert collect_sorted_rows(counts_df) == [
        (len(rows), distinct, len(rows) - distinct, len(rows) == distinct)
    ]


def test_duplicate_count_is_exact_when_filter_is_saturated(spark, monkeypatch):
    monkeypatch.setattr(measures, "_REPEAT_FILTER_WORDS", 1)
    text_df = spark.range(3000).select((col("id") % 2000).cast("string").alias("text"))
    assert collect_sorted_rows(measures.count_duplicates(text_df)) == [
        (3000, 2000, 1000, False)
    ]


def test_primary_key_must_be_unique_and_non_null(towns):
    assert checks.check_primary_key(towns, "id").observed == 2
    null_key_check = checks.check_primary_key(towns.distinct(), "id")
    assert (null_key_check.passed, null_key_check.figures["is_unique"]) == (False, True)
    assert checks.check_primary_key(
        towns.distinct().where("id is not null"), "id"
    ).passed


def test_foreign_key_check_ignores_null_keys(towns):
    check = checks.check_foreign_key(towns, towns.where("id = 1"), "id")
    assert (
        check.passed,
        check.figures["orphan_keys"],
        check.figures["orphan_rows"],
    ) == (False, 1, 2)
    assert checks.check_foreign_key(towns, towns.where("id > 0"), "id").passed


def test_rule_evaluating_to_null_counts_as_violation(towns):
    check = checks.check_rules(
        towns, {"positive_id": col("id") > 0, "named": col("name") != ""}
    )
    assert (check.passed, check.figures) == (
        False,
        {"violations": {"positive_id": 1, "named": 0}},
    )


def test_functional_dependency_check_counts_minimum_rows_to_fix(towns):
    assert checks.check_dependency(towns, ["id"], "name").passed
    assert checks.check_dependency(towns, ["name"], "iso.code").observed == 1


def test_table_check_records_all_failures_before_raising(
    spark, journal, towns, tmp_path
):
    write_table(towns, str(tmp_path / "towns"))
    with pytest.raises(DataQualityError, match="null_validation"):
        jobs.check_table(
            spark,
            journal,
            str(tmp_path / "towns"),
            not_null=["id", "name"],
            unique=["name"],
        )
    assert collect_sorted_rows(
        journal.check_results().where("not passed"), "check_name", "observed"
    ) == [
        ("duplicate_validation", 2),
        ("null_validation", 1),
    ]


def test_profile_supports_any_column_and_rounds_half_to_even(spark):
    df = spark.range(800).selectExpr(
        "nullif(id, 0) % 7 as `a.b`",
        "'' as blank",
        "double('nan') as nan",
        "map(id % 2, 0) as nested",
    )
    assert collect_sorted_rows(
        profiles.profile(df),
        "column_name",
        "null_pct",
        "non_null_pct",
        "distinct_count",
    ) == [
        ("a.b", 0.12, 99.88, 7),
        ("blank", 0, 100, 1),
        ("nan", 0, 100, 1),
        ("nested", 0, 100, 2),
    ]


def test_profile_returns_zeros_for_empty_table(towns):
    assert collect_sorted_rows(profiles.profile(towns.select("id").limit(0))) == [
        ("id", "bigint", 0, 0, 0, 0, 0)
    ]


def test_small_table_is_profiled_without_sampling(towns):
    assert collect_sorted_rows(
        profiles.profile_with_sampling(towns.select("id"), above_rows=4)
    ) == [("id", 4, 4, 1, 2)]


def test_silver_profile_approximates_exact_counts(spark):
    silver_table = pq.read_table(
        table_path(get_sample_folder("sf0.1"), "silver_events")
    )
    profile = queries.dq_profile(spark, get_sample_folder("sf0.1")).collect()
    assert [row.column_name for row in profile] == silver_table.column_names
    for row in profile:
        column = silver_table[row.column_name]
        assert (row.row_count, row.null_count) == (len(column), column.null_count)
        assert row.distinct_count == pytest.approx(
            len(column.drop_null().unique()), rel=0.06
        )


def test_sampled_profile_extrapolates_null_counts_but_not_distinct_counts(spark):
    events_pdf = pq.read_table(
        table_path(get_sample_folder("sf0.1"), "landed_events")
    ).to_pandas()
    profile = queries.dq_profile_sampled(spark, get_sample_folder("sf0.1")).collect()
    assert [row.column_name for row in profile] == list(events_pdf)
    for row in profile:
        null_count = events_pdf[row.column_name].isna().sum()
        expected_rows = 0.05 * len(events_pdf)
        expected_distinct = (
            1 - 0.95 ** events_pdf[row.column_name].value_counts()
        ).sum()
        assert row.row_count == len(events_pdf)
        assert row.sample_rows == pytest.approx(
            expected_rows, abs=5 * expected_rows**0.5
        )
        assert row.null_estimate == pytest.approx(
            null_count, abs=5 * (19 * null_count) ** 0.5
        )
        assert row.sample_distinct == pytest.approx(
            expected_distinct, abs=5 * expected_distinct**0.5
        )
