"""Quality metrics for any table: schema, nulls, duplicates, keys, orphan keys and rule violations.

Each takes at most one scan, except `count_duplicates`, which may take two.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, DataType, StringType

from clickmill.functions.shop import total
from clickmill.operators.joins import bloom_prefilter, union_by_name
from clickmill.schemas import TEXT

# Caps the broadcast Bloom filter of duplicate hashes at 21 MB, regardless of table size. The false positive rate is
# about 1% at two million duplicate keys, and rises beyond that.
_REPEAT_FILTER_WORDS = 1 << 19


def column(name: str) -> Column:
    """Return the top-level column with this exact name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def get_type_name(data_type: DataType) -> str:
    """Return the SQL type name, treating timestamps with and without a time zone as the same type."""
    return data_type.simpleString().removesuffix("_ntz")


def compare_schema(rows: DataFrame, expected: Mapping[str, DataType]) -> DataFrame:
    """Return one row per expected or actual column, with its `status`. Only missing columns fail the table."""
    expected_types = {
        name: get_type_name(data_type) for name, data_type in expected.items()
    }
    actual_types = {field.name: get_type_name(field.dataType) for field in rows.schema}
    type_pairs = [
        struct(
            lit(name).alias("column_name"),
            lit(expected_types.get(name)).cast("string").alias("expected_type"),
            lit(actual_types.get(name)).cast("string").alias("actual_type"),
        )
        for name in expected_types | actual_types
    ]
    status = (
        when(col("actual_type").isNull(), "missing")
        .when(col("expected_type").isNull(), "extra")
        .when(col("actual_type") == col("expected_type"), "ok")
        .otherwise("wrong_type")
    )
    types_df = rows.sparkSession.range(1, numPartitions=1).select(
        inline(array(*type_pairs))
    )
    return types_df.withColumns(
        {
            "status": status,
            "table_passed": lit(expected_types.keys() <= actual_types.keys()),
        }
    )


def null_count(name: str) -> Column:
    return count("*") - count(column(name))


def null_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its `null_count`, its `passed` flag and the overall `table_passed` flag."""
    counts = [
        struct(lit(name).alias("column_name"), null_count(name).alias("null_count"))
        for name in columns
    ]
    all_passed = array_max("counts.null_count") == 0
    return (
        rows.agg(array(*counts).alias("counts"))
        .select(inline("counts"), all_passed.alias("table_passed"))
        .select(
            "column_name",
            "null_count",
            (col("null_count") == 0).alias("passed"),
            "table_passed",
        )
    )


def count_duplicates(rows: DataFrame, key: Sequence[str] | None = None) -> DataFrame:
    """Return one row with the duplicate count on `key`, which defaults to all columns. Nulls compare as equal.

    Strings are expensive to shuffle, so keys with string columns take two scans: one counts hashes, and the other
    compares only the candidate duplicates in full. Counts are exact, provided both scans read the same rows.
    """
    keys_df = rows.select(*_alias_key_columns(key or rows.columns))
    dup_count = (col("copies") - 1).alias("surplus")
    if any(field.dataType == TEXT for field in keys_df.schema):
        hash_counts, candidates_df = _find_duplicate_candidates(keys_df)
        groups_df = union_by_name(
            [
                hash_counts,
                _count_rows_by_key(candidates_df, keys_df.columns).select(dup_count),
            ]
        )
    else:
        groups_df = _count_rows_by_key(keys_df, keys_df.columns).select(
            "copies", dup_count
        )
    counts = groups_df.agg(
        total("copies").alias("total_rows"),
        (total("copies") - total("surplus")).alias("distinct_rows"),
    )
    total_duplicates = col("total_rows") - col("distinct_rows")
    return counts.withColumns(
        {"duplicate_rows": total_duplicates, "passed": total_duplicates == 0}
    )


def compute_key_stats(rows: DataFrame, key: str) -> DataFrame:
    """Return one row reporting whether `key` is unique and non-null. Null counts as one distinct value."""
    counts = _count_rows_by_key(rows, [key]).agg(
        total("copies").alias("total_rows"),
        count("*").alias("distinct_values"),
        total(when(col("part_0").isNull(), col("copies"))).alias("null_count"),
    )
    is_unique = col("total_rows") == col("distinct_values")
    is_non_null = col("null_count") == 0
    return counts.withColumns(
        {
            "is_unique": is_unique,
            "is_non_null": is_non_null,
            "passed": is_unique & is_non_null,
        }
    )


def find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return each non-null child key missing from the parent as `orphan_key`, with its number of `child_rows`.

    Aggregates a union of both tables, because Spark may push an anti join below the count and sort every child row.
    """
    key_col = column(key).alias("orphan_key")
    union_df = child_df.select(key_col, lit(False).alias("known")).union(
        parent_df.select(key_col, lit(True))
    )
    keys_df = union_df.groupBy("orphan_key").agg(
        count("*").alias("child_rows"), F.max("known").alias("known")
    )
    return keys_df.filter(col("orphan_key").isNotNull() & ~col("known")).drop("known")


def count_rule_violations(
    rows: DataFrame, rules: Mapping[str, Column], per: Sequence[str] = ()
) -> DataFrame:
    """Count `violations` per group and `rule`. A row violates a rule if the condition is false or null."""
    violation_counts = [
        (count("*") - count_if(condition)).alias(rule)
        for rule, condition in rules.items()
    ]
    counts = rows.groupBy(*per).agg(count("*").alias("row_count"), *violation_counts)
    return counts.unpivot([*per, "row_count"], list(rules), "rule", "violations")


def compute_dependency_stats(
    rows: DataFrame, determinant: Sequence[str], dependent: str
) -> DataFrame:
    """Return one row reporting whether `determinant` functionally determines `dependent`, as third normal form assumes.

    `rows_to_change` is the minimum number of rows to update for that to hold. Rows with a null determinant are ignored.
    """
    key_columns = [f"part_{i}" for i in range(len(determinant))]
    violations_by_key = (
        _count_rows_by_key(rows, [*determinant, dependent])
        .dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg((F.sum("copies") - F.max("copies")).alias("dissenters"))
    )
    counts = violations_by_key.agg(
        count("*").alias("key_count"),
        count_if(col("dissenters") > 0).alias("ambiguous_keys"),
        total("dissenters").alias("rows_to_change"),
    )
    return counts.withColumn("passed", col("ambiguous_keys") == 0)


def _find_duplicate_candidates(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return hash counts, whose `copies` sum to the row count, and the rows that may share a hash with another."""
    hashed = rows.withColumn(
        "digest",
        xxhash64(
            *(field.name for field in rows.schema if _is_hash_safe(field.dataType))
        ),
    )
    per_digest = hashed.groupBy("digest").count()
    # Collapse unique hashes into one row, so the Bloom filter and the total row count share one small shuffle.
    duplicate_digest = when(col("count") > 1, col("digest")).alias("digest")
    counts = per_digest.groupBy(duplicate_digest).agg(F.sum("count").alias("copies"))
    return counts, bloom_prefilter(
        hashed, counts.filter(col("copies") > 1), ["digest"], _REPEAT_FILTER_WORDS
    )


def _is_hash_safe(kind: DataType) -> bool:
    """Return whether equal values of this type are guaranteed to have the same hash.

    This does not hold for collated strings, or for nested types, which may contain collated strings or maps.
    """
    return kind == TEXT or (
        isinstance(kind, AtomicType) and not isinstance(kind, StringType)
    )


def _count_rows_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*_alias_key_columns(key)).agg(count("*").alias("copies"))


def _alias_key_columns(key: Sequence[str]) -> list[Column]:
    return [column(name).alias(f"part_{i}") for i, name in enumerate(key)]
