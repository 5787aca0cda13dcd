"""Data quality checks whose results go into a stage's quality report and can fail the stage.

    check_primary_key(users, "user_id").enforce()

A check never raises by itself, so the caller decides whether a failure is fatal or only reported.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import DataType

from clickmill.functions.shop import total
from clickmill.operators.history import PRODUCT, Entity
from clickmill.quality import measures
from clickmill.quality.audits import count_history_violations


class DataQualityError(Exception):
    """Raised when an enforced data quality check fails."""


@dataclass(frozen=True)
class Check:
    """A check result. `observed` is the deciding metric and `figures` holds details. Advisory checks never block."""

    name: str
    passed: bool
    observed: int
    figures: dict[str, Any]
    advisory: bool = False

    def enforce(self) -> "Check":
        if not (self.passed or self.advisory):
            raise DataQualityError(f"{self.name} failed: {self.figures}")
        return self


def check_row_count(df_or_count: DataFrame | int, minimum: int = 1) -> Check:
    """Check for at least `minimum` rows. Accepts a DataFrame or a row count already reported by a write."""
    count = df_or_count if isinstance(df_or_count, int) else df_or_count.count()
    return Check(
        "row_count",
        count >= minimum,
        count,
        {"actual_count": count, "min_expected": minimum},
    )


def check_columns(df: DataFrame, required: Sequence[str]) -> Check:
    """Check that all required columns exist. Extra columns are reported but allowed. Reads only the schema."""
    missing = [name for name in required if name not in df.columns]
    extra = [name for name in df.columns if name not in required]
    return Check(
        "schema_validation",
        not missing,
        len(missing),
        {"missing_columns": missing, "extra_columns": extra},
    )


def check_types(
    df: DataFrame, expected: Mapping[str, DataType | tuple[type, ...]]
) -> Check:
    """Check columns against their expected type or type classes, ignoring missing columns. Reads only the schema."""

    def matches_type(
        actual_type: DataType, expected_type: DataType | tuple[type, ...]
    ) -> bool:
        if isinstance(expected_type, tuple):
            return isinstance(actual_type, expected_type)
        return measures.get_type_name(actual_type) == measures.get_type_name(
            expected_type
        )

    mismatches = {
        field.name: measures.get_type_name(field.dataType)
        for field in df.schema
        if not matches_type(field.dataType, expected.get(field.name, field.dataType))
    }
    return Check(
        "type_validation", not mismatches, len(mismatches), {"wrong_types": mismatches}
    )


def null_counts_metric(columns: Sequence[str]) -> Column:
    """Return the null-count aggregate for `check_null_counts`, to be observed during a write."""
    return struct(*(measures.null_count(name).alias(name) for name in columns))


def check_null_counts(counts: Mapping[str, int], missing: Sequence[str] = ()) -> Check:
    total_nulls = sum(counts.values())
    metrics = {"null_counts": dict(counts), "missing_columns": list(missing)}
    return Check(
        "null_validation", total_nulls == 0 and not missing, total_nulls, metrics
    )


def check_nulls(df: DataFrame, columns: Sequence[str]) -> Check:
    """Check that the given columns exist and contain no nulls."""
    existing_columns = [name for name in columns if name in df.columns]
    counts = (
        df.agg(null_counts_metric(existing_columns)).first()[0].asDict()
        if existing_columns
        else {}
    )
    return check_null_counts(
        counts, missing=[name for name in columns if name not in existing_columns]
    )


def check_duplicates(df: DataFrame, key: Sequence[str] | None = None) -> Check:
    """Check that there are no duplicates on `key`, which defaults to all columns."""
    metrics = measures.count_duplicates(df, key).first().asDict()
    metrics["key_columns"] = list(key or df.columns)
    return Check(
        "duplicate_validation",
        metrics.pop("passed"),
        metrics["duplicate_rows"],
        metrics,
    )


def check_primary_key(df: DataFrame, key: str) -> Check:
    """Check that `key` is unique and non-null. `observed` is the number of rows that must be removed to pass."""
    metrics = {"column": key, **measures.compute_key_stats(df, key).first().asDict()}
    non_null_key_count = metrics["distinct_values"] - (metrics["null_count"] > 0)
    return Check(
        "primary_key_validation",
        metrics.pop("passed"),
        metrics["total_rows"] - non_null_key_count,
        metrics,
    )


def check_foreign_key(child_df: DataFrame, parent_df: DataFrame, key: str) -> Check:
    """Check that every non-null `key` in the child table exists in the parent table."""
    n_keys, n_rows = (
        measures.find_orphan_keys(child_df, parent_df, key)
        .agg(F.count("*"), total("child_rows"))
        .first()
    )
    return Check(
        "foreign_key_validation",
        n_keys == 0,
        n_rows,
        {"column": key, "orphan_keys": n_keys, "orphan_rows": n_rows},
    )


def check_rules(df: DataFrame, rules: Mapping[str, Column]) -> Check:
    """Check that every row satisfies all of the named conditions."""
    violations = {
        row.rule: row.violations
        for row in measures.count_rule_violations(df, rules).collect()
    }
    return Check(
        "rule_validation",
        not any(violations.values()),
        sum(violations.values()),
        {"violations": violations},
    )


def check_dependency(
    df: DataFrame, determinant: Sequence[str], dependent: str
) -> Check:
    """Check that the `dependent` column is functionally dependent on the `determinant` columns."""
    metrics = (
        measures.compute_dependency_stats(df, determinant, dependent).first().asDict()
    )
    metrics |= {"determinant": list(determinant), "dependent": dependent}
    return Check(
        "dependency_validation",
        metrics.pop("passed"),
        metrics["rows_to_change"],
        metrics,
    )


def check_history(history: DataFrame, entity: Entity = PRODUCT) -> Check:
    """Check that an SCD Type 2 history has one current version per entity, correct flags, and no gaps or overlaps."""
    violations = dict(
        count_history_violations(history, entity)
        .groupBy("rule")
        .sum("violations")
        .collect()
    )
    return Check(
        "history_validation",
        not violations,
        sum(violations.values()),
        {"violations": violations},
    )
