"""Replay a stored table through a streaming job, for backfills or validation against the batch build."""

from collections.abc import Callable
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill.monitoring.journal import Journal
from clickmill.plans.layout import create_scratch_warehouse
from clickmill.sources.files import HadoopFileSystem
from clickmill.sources.tables import read_if_present
from clickmill.streaming.feed import Feed

# A streaming job whose last parameter is the path of its target table.
StreamJob = Callable[[SparkSession, Journal, Feed, str], StreamingQuery]


def replay(
    df: DataFrame, job: StreamJob, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Stream `df`, unchanged and in stored order, through a job into a scratch table, and return that table.

    The job is stopped before the last batch and resumed from its checkpoint.
    """
    spark = df.sparkSession
    warehouse, journal = create_scratch_warehouse(spark)
    staging_path, inbox_path, target_path = (
        f"{warehouse.root}/{name}" for name in ("waiting", "inbox", "table")
    )
    df.write.option("maxRecordsPerFile", ceil(df.count() / num_batches)).parquet(
        staging_path, compression="snappy"
    )
    fs = HadoopFileSystem(spark, warehouse.root)
    fs.make_folder(inbox_path)
    files = fs.names(staging_path)

    def process_files(file_names: list[str], feed: Feed) -> None:
        for name in file_names:
            fs.move(f"{staging_path}/{name}", f"{inbox_path}/{name}")
        job(spark, journal, feed, target_path).awaitTermination()

    throttled_feed = Feed(
        inbox_path,
        f"{warehouse.root}/checkpoint",
        files_per_batch=max(len(files) // num_batches, 1),
    )
    restart_index = throttled_feed.files_per_batch * (num_batches - 1)
    process_files(files[:restart_index], throttled_feed)
    process_files(
        files[restart_index:], replace(throttled_feed, files_per_batch=len(files))
    )
    return read_if_present(spark, target_path, schema)
