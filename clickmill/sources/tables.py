"""Read and write tables stored as directories of zstd-compressed Parquet, in full or by partition.

Partitions are identified by directory name, e.g. `event_date=2024-05-01`. Spark makes output files visible only
after the whole write succeeds, but clears the target first. Jobs therefore replace tables through `updates`.
"""

from collections.abc import Collection
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.sources.files import HadoopFileSystem

# Write metrics: `rows` (the number of rows written) and the value of each requested measure.
Metrics = dict[str, Any]

# Spark's placeholder for a null value in a partition name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a data directory using its declared schema."""
    return read_table(
        spark, table_path(data_dir, name), schemas.DATA_FOLDER_SCHEMAS[name]
    )


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from a data directory, inferring the schema from its files."""
    return read_as_stored(
        spark, table_path(data_dir, name), schemas.DATA_FOLDER_SCHEMAS[name]
    )


def has_data(spark: SparkSession, path: str) -> bool:
    return bool(HadoopFileSystem(spark, path).names(path))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the declared columns in schema order, including partition columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_as_stored(
    spark: SparkSession, path: str, fallback_schema: StructType
) -> DataFrame:
    """Read a table with the schema of its files. An empty partitioned table has no files, so it uses `fallback_schema`."""
    return (
        spark.read.parquet(path)
        if has_data(spark, path)
        else read_table(spark, path, fallback_schema)
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table maintained by a job, or return an empty DataFrame before the job's first run."""
    return (
        read_table(spark, path, schema)
        if has_data(spark, path)
        else create_empty_table(spark, schema)
    )


def list_partitions(spark: SparkSession, path: str) -> list[str]:
    return [name for name in HadoopFileSystem(spark, path).names(path) if "=" in name]


def partition_name(partition_column: str) -> Column:
    """Return an expression for each row's partition name, given a date or numeric partition column."""
    return concat(
        lit(f"{partition_column}="),
        coalesce(col(partition_column).cast("string"), lit(NULL_PARTITION)),
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: Collection[str]
) -> DataFrame:
    """Read the requested partitions that exist, without listing the files in other partitions."""
    partition_paths = [
        f"{path}/{partition}"
        for partition in sorted(
            set(partitions).intersection(list_partitions(spark, path))
        )
    ]
    reader = spark.read.schema(schema).option("basePath", path)
    return (
        reader.parquet(*partition_paths).select(*schema.names)
        if partition_paths
        else create_empty_table(spark, schema)
    )


def list_partition_files(
    spark: SparkSession, path: str, partition_column: str
) -> DataFrame:
    """List each data file's `part`, `path`, `length` and `modificationTime`. Empty unless partitioned by `partition_column`."""
    partition_expr = regexp_extract(
        "path", f"/({partition_column}=[^/]*)/[^/]*$", 1
    ).alias("part")
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return files_df.select(partition_expr, "path", "length", "modificationTime").filter(
        col("part") != ""
    )


def get_partition_versions(
    spark: SparkSession, path: str, partition_column: str
) -> dict[str, int]:
    """Return a digest of each partition's file listing, which changes whenever the partition is modified."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return dict(
        list_partition_files(spark, path, partition_column)
        .groupBy("part")
        .agg(digest)
        .collect()
    )


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def cluster_by_partition(rows: DataFrame, partition_by: str) -> DataFrame:
    """Cluster rows by the partition column, so each partition gets a few large files instead of one per task.

    Unlike `repartition`, a rebalance lets Spark split a skewed partition across several tasks.
    """
    return rows.hint("rebalance", partition_by)


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    cluster: bool = True,
    **measures: Column,
) -> Metrics:
    """Overwrite the table at `path`. Disable `cluster` if `cluster_by_partition` has already been applied.

    `measures` are aggregates observed during the write, so checks do not need a second scan.
    """
    return _save(rows, path, "overwrite", partition_by, cluster, measures)


def append_rows(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    *,
    cluster: bool = True,
    **measures: Column,
) -> Metrics:
    """Like `write_table`, but append to the table without modifying existing files."""
    return _save(rows, path, "append", partition_by, cluster, measures)


def overwrite_partitions(
    rows: DataFrame, path: str, partitions: Collection[str]
) -> None:
    """Overwrite the given partitions in place, leaving other partitions unchanged."""
    partition_column = min(partitions).partition("=")[0]
    measures = {"parts": collect_set(partition_name(partition_column))}
    metrics = _save(
        rows,
        path,
        "overwrite",
        partition_column,
        False,
        measures,
        overwritten="dynamic",
    )
    # Dynamic overwrite skips partitions that received no rows, so clear their stale data explicitly.
    for partition in set(partitions) - set(metrics["parts"]):
        write_table(
            create_empty_table(rows.sparkSession, rows.drop(partition_column).schema),
            f"{path}/{partition}",
        )


def _save(
    rows: DataFrame,
    path: str,
    mode: str,
    partition_by: str | None,
    cluster: bool,
    measures: dict[str, Column],
    overwritten: str = "static",
) -> Metrics:
    output_df = (
        cluster_by_partition(rows, partition_by) if partition_by and cluster else rows
    )
    observation = Observation()
    metric_exprs = [
        measure.alias(name)
        for name, measure in {"rows": count("*"), **measures}.items()
    ]
    writer = output_df.observe(observation, *metric_exprs).write.option(
        "partitionOverwriteMode", overwritten
    )
    writer.parquet(path, mode=mode, partitionBy=partition_by, compression="zstd")
    return observation.get
