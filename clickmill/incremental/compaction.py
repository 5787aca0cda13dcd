"""Compact the small files that streaming writes and late-arriving events create in a date-partitioned table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    create_map,
    lit,
    pmod,
    struct,
    xxhash64,
)

from clickmill.monitoring.journal import Journal, StageRun
from clickmill.quality.checks import Check
from clickmill.sources.tables import list_partition_files, partition_name
from clickmill.sources.updates import replace_partitions, settle


def compact_table(
    spark: SparkSession,
    journal: Journal,
    table: str,
    day_column: str = "event_date",
    target_mb: float = 128,
) -> StageRun:
    """Compact date partitions that have more files than the target file size requires.

    The new files replace the old ones only if each partition's row count and checksum match. No other job may write
    to the table concurrently.
    """
    with journal.stage("compaction") as run:
        run.enforce = True
        settle(spark, table)
        sizes = file_counts(spark, table, day_column).withColumn(
            "wanted", ceil(col("bytes") / (target_mb * 2**20))
        )
        fragmented = sizes.filter(col("files") > col("wanted")).collect()
        target_counts = {row.part: row.wanted for row in fragmented}
        run.rows = 0
        run.figures |= {
            "rewritten_days": len(target_counts),
            "replaced_files": sum(row.files for row in fragmented),
        }
        if not target_counts:
            return run
        df = spark.read.option("basePath", table).parquet(
            *(f"{table}/{partition}" for partition in target_counts), mergeSchema=True
        )

        def verify_checksums(staged: DataFrame) -> None:
            before = _checksums(df, day_column)
            after = _checksums(staged, day_column)
            mismatched = sorted(
                {partition for partition, _ in before.items() ^ after.items()}
            )
            run.gate(
                Check(
                    "same_rows",
                    not mismatched,
                    len(mismatched),
                    {"altered_days": mismatched},
                )
            )

        compacted = _in_files(df, day_column, target_counts)
        run.rows = replace_partitions(
            compacted, table, target_counts, cluster=False, audit=verify_checksums
        )["rows"]
    return run


def file_counts(spark: SparkSession, table: str, day_column: str) -> DataFrame:
    """Return the file count and total bytes for each partition, using only the file listing."""
    files_by_partition = list_partition_files(spark, table, day_column).groupBy("part")
    return files_by_partition.agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _in_files(
    df: DataFrame, day_column: str, target_counts: dict[str, int]
) -> DataFrame:
    """Repartition each date for its target file count, salting by file path and row index to spread duplicates."""
    num_files = create_map(
        *(lit(value) for entry in target_counts.items() for value in entry)
    )[partition_name(day_column)]
    salt = pmod(xxhash64("_metadata.file_path", "_metadata.row_index"), num_files)
    return df.repartition(sum(target_counts.values()), col(day_column), salt)


def _checksums(df: DataFrame, day_column: str) -> dict[str, tuple]:
    row_hash = xxhash64(
        struct(*(df[index] for index in range(len(df.columns)))).cast("string")
    )
    checksums = df.groupBy(partition_name(day_column)).agg(
        struct(count("*"), F.sum(row_hash.cast("decimal(38,0)")))
    )
    return dict(checksums.collect())
