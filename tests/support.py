"""Helpers for building small tables and comparing results."""

import hashlib
import math
import os
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.operators.ordered import HOT_KEY_ROWS
from clickmill.sources.tables import read_table

START = datetime(2024, 3, 10)

# Tests express timestamps as minute offsets from START.
MINUTES_PER_DAY = 24 * 60

# Force large-scale code paths on small tables: hot keys are split and automatic broadcast joins are disabled.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS: 1,
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def get_sample_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(minutes: float) -> datetime:
    """Return START plus the given minutes. The test session's time zone has a DST gap from minute 120 to 180."""
    return START + timedelta(minutes=minutes)


def event(minutes: float, **overrides) -> dict:
    """Build a Silver row, using defaults for unspecified columns."""
    row = {
        "event_time": at(minutes),
        "event_type": "view",
        "product_id": 1,
        "category_id": 10,
        "category_code": "garden.tools",
        "brand": "acme",
        "price": 5.0,
        "user_id": 100,
        "user_session": "s",
        "event_date": at(minutes).date(),
    }
    return row | overrides


def raw_event(minutes: float = 0, **overrides) -> dict:
    """Build a raw row with the defaults from `event` formatted as strings."""
    row = {name: str(event(minutes)[name]) for name in schemas.EVENT_COLUMNS}
    return row | {"event_time": f"{at(minutes)} UTC"} | overrides


def version(
    surrogate_key: int, start_minutes: float, end_minutes: float | None, **overrides
) -> dict:
    """Build an SCD2 row for the product dimension."""
    row = {
        "product_sk": surrogate_key,
        "product_id": 1,
        "category_id": 10,
        "brand": "acme",
        "price": 5.0,
        "valid_from": at(start_minutes),
        "valid_to": None if end_minutes is None else at(end_minutes),
        "is_current": end_minutes is None,
    }
    return row | overrides


def format_timestamp(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(".")


def event_id(row: dict) -> str:
    return hashlib.sha256(
        f"{row['user_id']}|{row['product_id']}|{format_timestamp(row['event_time'])}".encode()
    ).hexdigest()


def version_key(product_id: int, valid_from: datetime) -> int:
    digest = xxhash.xxh64(
        format_timestamp(valid_from),
        seed=xxhash.xxh64_intdigest(str(product_id), seed=42),
    ).digest()
    return int.from_bytes(digest, signed=True)


def fact(minutes: float, product_sk: int | None, **overrides) -> dict:
    """Build a fact row with the defaults from `event`."""
    row = event(minutes, **overrides)
    return row | {
        "event_id": event_id(row),
        "product_sk": product_sk,
        "price_at_event": row["price"],
    }


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = schemas.SILVER
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def save(path: Path, rows: Iterable[dict], schema: StructType = schemas.SILVER) -> str:
    """Write rows as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of row tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(
            *(table[name].to_pylist() for name in columns or table.column_names),
            strict=True,
        ),
        key=order,
    )


def order(row: tuple) -> list[tuple]:
    """Return a sort key that puts nulls first and NaN last, ignoring floating-point rounding error."""

    def get_sort_key(value) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.8g}"))
        return (0,) if value is None else (1, value)

    return [get_sort_key(value) for value in row]


def read_stored_rows(
    spark: SparkSession, path: str, schema: StructType, *columns: str
) -> list[tuple]:
    return collect_sorted_rows(read_table(spark, path, schema), *columns)


def data_files(path: str | Path) -> set[str]:
    """Return the paths of a table's Parquet files, relative to the table root."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("*.parquet")}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for name in schemas.DATA_FOLDER_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_").removesuffix("_view"))
        for field in table.schema
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
