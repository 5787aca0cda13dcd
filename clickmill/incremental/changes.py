"""Apply small change sets to large tables by rewriting only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from clickmill.operators.joins import anti_join, union_by_name
from clickmill.sources.buckets import Buckets
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.scratch import materialise_with_metrics
from clickmill.sources.tables import partition_name, read_partitions
from clickmill.sources.updates import (
    Audit,
    StagingArea,
    replace_partitions,
    replace_table,
)


def apply_partitioned_changes(
    old_rows: DataFrame,
    new_rows: DataFrame,
    path: str,
    partition_column: str,
    receipt: str | None = None,
) -> int:
    """Replace `old_rows` with `new_rows` in a partitioned table and return the number of rows written.

    The table must have no duplicates. Rows present in both inputs cancel out, and only partitions with a net change
    are rewritten.
    """
    changes, partitions = _compute_net_changes(old_rows, new_rows, partition_column)
    if not partitions:
        return _ensure_table_exists(new_rows.sparkSession, path)
    existing = read_partitions(new_rows.sparkSession, path, new_rows.schema, partitions)
    return replace_partitions(
        _apply_changes(existing, changes), path, partitions, receipt=receipt
    )["rows"]


def apply_bucketed_changes(
    old_rows: DataFrame, new_rows: DataFrame, table: Buckets, audit: Audit | None = None
) -> int:
    """Like `apply_partitioned_changes`, for a bucketed table. An unbucketed table is bucketed on its first change."""
    changes, partitions = _compute_net_changes(
        table.placed(old_rows),
        table.placed(new_rows.select(*old_rows.columns)),
        table.column,
    )
    if not partitions:
        return _ensure_table_exists(table.spark, table.path)
    updated = _apply_changes(
        table.placed(table.read(old_rows.schema, partitions)), changes
    )
    if table.is_undivided:
        return replace_table(updated, table.path, table.column, audit=audit)["rows"]
    return replace_partitions(updated, table.path, partitions, audit=audit)["rows"]


def _ensure_table_exists(spark: SparkSession, path: str) -> int:
    """Create the table directory if missing so readers see an empty table, and return 0 rows written."""
    HadoopFileSystem(spark, path).make_folder(path)
    StagingArea(spark, path).give_up()
    return 0


def _compute_net_changes(
    old_rows: DataFrame, new_rows: DataFrame, partition_column: str
) -> tuple[DataFrame, list[str]]:
    """Return the net changes (`_sign` > 0 for inserts, < 0 for deletes) and the affected partitions."""
    signed = union_by_name(
        [
            new_rows.withColumn("_sign", lit(1)),
            old_rows.select(*new_rows.columns, lit(-1).alias("_sign")),
        ]
    )
    net_changes = (
        signed.groupBy(*new_rows.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
    )
    changes, metrics = materialise_with_metrics(
        net_changes, parts=collect_set(partition_name(partition_column))
    )
    return changes, metrics["parts"]


def _apply_changes(existing: DataFrame, changes: DataFrame) -> DataFrame:
    retained = anti_join(existing, changes.filter(col("_sign") < 0), existing.columns)
    return retained.unionByName(changes.filter(col("_sign") > 0).drop("_sign"))
