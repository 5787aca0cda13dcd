"""Column profiling: data type, null count and approximate distinct count of every column, in one pass.

Distinct counts are estimated to within about 2% using HyperLogLog sketches of a few kilobytes each. Only the
sketches are shuffled, so a table of any size can be profiled in full, even while it is being written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    col,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType, VariantType

from clickmill.quality.measures import column, get_type_name

# Defaults for sampled profiling: the row count threshold, sample fraction and random seed.
SAMPLE_ABOVE_ROWS = 2_000_000
SAMPLE_FRACTION = 0.05
SAMPLE_SEED = 42


def profile_metric(schema: StructType) -> Column:
    """Return the profile as a single aggregate for `agg` or `observe`: an array with one struct per column."""
    return transform(
        array(*(_aggregate_column_stats(field) for field in schema)),
        _build_column_profile,
    )


def profile(rows: DataFrame) -> DataFrame:
    """Return one row of statistics per column. All statistics are zero for an empty table."""
    return rows.agg(profile_metric(rows.schema).alias("columns")).select(
        inline("columns")
    )


def profile_with_sampling(
    rows: DataFrame,
    above_rows: int = SAMPLE_ABOVE_ROWS,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return one row of statistics per column, sampling only if the table has more than `above_rows` rows.

    Null counts are extrapolated to the full table. Distinct counts are not, as they do not scale linearly with rows.
    """
    row_count = rows.count()
    effective_fraction = fraction if row_count > above_rows else 1.0
    scaled_nulls = F.round(col("null_count") / effective_fraction).cast("bigint")
    return profile(rows.sample(effective_fraction, seed)).select(
        "column_name",
        lit(row_count).cast("bigint").alias("row_count"),
        col("row_count").alias("sample_rows"),
        least(scaled_nulls, lit(row_count)).alias("null_estimate"),
        col("distinct_count").alias("sample_distinct"),
    )


def _aggregate_column_stats(field: StructField) -> Column:
    value = column(field.name)
    is_nested = isinstance(
        field.dataType, ArrayType | MapType | StructType | VariantType
    )
    hashed = when(value.isNotNull(), xxhash64(to_json(value) if is_nested else value))
    return struct(
        lit(field.name).alias("name"),
        lit(get_type_name(field.dataType)).alias("type"),
        F.count("*").alias("rows"),
        F.count(value).alias("filled"),
        hll_sketch_estimate(hll_sketch_agg(hashed)).alias("distinct"),
    )


def _build_column_profile(tally: Column) -> Column:
    row_count = tally["rows"]
    non_null_count = tally["filled"]

    def to_percent(count: Column) -> Column:
        return bround(count * 100.0 / greatest(row_count, lit(1)), 2)

    return struct(
        tally["name"].alias("column_name"),
        tally["type"].alias("data_type"),
        row_count.alias("row_count"),
        (row_count - non_null_count).alias("null_count"),
        to_percent(row_count - non_null_count).alias("null_pct"),
        to_percent(non_null_count).alias("non_null_pct"),
        least(tally["distinct"], non_null_count).alias("distinct_count"),
    )
