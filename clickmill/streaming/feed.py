"""A streaming source over a directory of incoming Parquet files, and a runner for the jobs that consume it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from clickmill.monitoring.journal import Journal, StageRun

# Receives the micro-batch, a batch name that is stable across replays, and the run to report metrics to.
BatchHandler = Callable[[DataFrame, str, StageRun], None]


@dataclass(frozen=True)
class Feed:
    """Source and trigger settings for one job. `checkpoint` holds the job's progress, on shared storage.

    If `every` is set, such as "1 minute", the job polls until stopped. Otherwise it processes the available files.
    """

    inbox: str
    checkpoint: str
    files_per_batch: int = 1000
    every: str | None = None

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default Spark ignores files whose timestamp is a week older than the newest it has seen.
        return reader.option("maxFileAge", "36500d").parquet(self.inbox)

    def start(
        self,
        stream_df: DataFrame,
        journal: Journal,
        job_name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the stream. Each batch is logged in the journal as a run of `job_name`."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with journal.stage(job_name) as run:
                run.figures["batch_id"] = batch_id
                handler(batch_df, f"{query_id}_{batch_id}", run)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        return writer.trigger(**trigger).foreachBatch(run_batch).start()

    @property
    def ledger(self) -> str:
        """Path of the table that stores the job's state from earlier batches."""
        return f"{self.checkpoint}/ledger"

    def receipt(self, name: str) -> str:
        """Return the path of a completion marker, for example to avoid applying a batch twice."""
        return f"{self.checkpoint}/receipts/{name}"
