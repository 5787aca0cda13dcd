"""The ledger: a table that stores a stream's state from earlier batches.

Each batch adds a file to every partition it touches and then reads those partitions. Without compaction, small files
would slow the stream down over time, regardless of data volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.tables import (
    cluster_by_partition,
    partition_name,
    read_partitions,
)
from clickmill.sources.updates import append_once, replace_partitions

# Config key for the number of files a ledger partition may hold before it is eligible for compaction.
LEDGER_FILES = "spark.clickmill.ledgerFiles"
DEFAULT_LEDGER_FILES = 32

# Spark's estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 4 << 20


def append_to_ledger(
    df: DataFrame, path: str, batch_name: str, partition_by: str
) -> None:
    """Append a batch at most once and compact the partitions it fragments. `df` must have a `day` column.

    A partition is compacted only when opening its files costs more than reading them, so compaction rewrites at most
    a few megabytes per file replaced. Compacted rows are sorted by day, which lets scans skip older data.
    """
    spark = df.sparkSession
    fs = HadoopFileSystem(spark, path)
    max_files = int(spark.conf.get(LEDGER_FILES, str(DEFAULT_LEDGER_FILES)))

    def is_fragmented(partition: str) -> bool:
        file_count = len(fs.names(f"{path}/{partition}"))
        return file_count > max_files and file_count * _FILE_OPEN_COST_BYTES > fs.size(
            f"{path}/{partition}"
        )

    metrics = append_once(
        df,
        path,
        batch_name,
        partition_by,
        parts=collect_set(partition_name(partition_by)),
    )
    if metrics and (partitions := list(filter(is_fragmented, metrics["parts"]))):
        compacted = cluster_by_partition(
            read_partitions(spark, path, df.schema, partitions), partition_by
        )
        replace_partitions(
            compacted.sortWithinPartitions(partition_by, "day"),
            path,
            partitions,
            cluster=False,
        )
