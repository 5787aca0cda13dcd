"""An append-only set of line hashes, stored as LSM-style levels of bucketed, sorted runs.

All runs share the same bucketing, so a batch is shuffled once and then sort-merge joined with each run; existing
runs are read without a shuffle. When a level reaches `fan_in` runs, they are compacted into one run at the next
level. This keeps both the run count and write amplification logarithmic in the number of batches.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from clickmill.operators.joins import union_by_name
from clickmill.sources.files import HadoopFileSystem, OwnFolder


class SortedRuns:
    """Sorted runs under `path` that map each `line_hash` to its `owner`, the document that retains the line.

    Versioned manifests list the active runs. A manifest is committed only after its runs are fully written, so a
    failed job leaves the state unchanged. Concurrent writers are not supported. `buckets` is fixed when the first
    run is written and defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fan_in: int = 4,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._path = path
        self._fan_in = fan_in
        self._files = HadoopFileSystem(spark, path)
        self._written: dict[str, OwnFolder] = {}
        self._generation = 0
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: dict[str, int] = {}
        if manifests := self._files.names(f"{path}/manifests"):
            latest = self._files.read_json(f"{path}/manifests/{manifests[-1]}")
            self._generation = latest["generation"]
            self.buckets = latest["buckets"]
            self.levels = latest["levels"]

    def claim(self, claims: DataFrame) -> DataFrame:
        """Write `claims` (one `owner` per `line_hash`) as a new run, skipping hashes that have a different owner.

        Returns the new run, which is readable until the next compaction. Previously accepted claims are accepted
        again, so replaying a batch returns the same result.
        """
        accepted = claims.repartition(self.buckets, "line_hash")
        for name in self.levels:
            run = self._read(name).toDF("known_hash", "known_owner").hint("merge")
            is_conflict = (col("line_hash") == col("known_hash")) & ~col(
                "owner"
            ).eqNullSafe(col("known_owner"))
            accepted = accepted.join(run, is_conflict, "left_anti")
        name = self._write(accepted)
        self._commit(self.levels | {name: 0})
        return self._read(name)

    def compact(self) -> None:
        """Merge each full level into the next. Input runs are deleted only if this instance wrote them."""
        level = 0
        while level <= max(self.levels.values(), default=0):
            names = [
                name for name, run_level in self.levels.items() if run_level == level
            ]
            level += 1
            if len(names) >= self._fan_in:
                merged = self._write(
                    union_by_name(map(self._read, names))
                    .repartition(self.buckets, "line_hash")
                    .distinct()
                )
                self._commit(
                    {
                        name: self.levels[name]
                        for name in self.levels
                        if name not in names
                    }
                    | {merged: level}
                )
                for name in self._written.keys() & names:
                    self._written.pop(name).remove()

    def unused_runs(self) -> list[str]:
        """List run directories orphaned by compactions or failed jobs. They are safe to delete while no job runs."""
        runs_path = f"{self._path}/runs"
        return [
            f"{runs_path}/{name}"
            for name in self._files.names(runs_path)
            if name not in self.levels
        ]

    def _commit(self, levels: dict[str, int]) -> None:
        generation = self._generation + 1
        manifest = {"generation": generation, "buckets": self.buckets, "levels": levels}
        self._files.commit_json(
            f"{self._path}/manifests/{generation:010d}.json", manifest
        )
        self._generation, self.levels = generation, levels

    def _write(self, df: DataFrame) -> str:
        folder = self._files.new_folder(f"{self._path}/runs", "run")
        writer = df.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
        with self._table_name() as table:
            writer.saveAsTable(
                table,
                "parquet",
                path=self._files.qualified(folder.path),
                compression="snappy",
            )
        name = folder.path.rpartition("/")[2]
        self._written[name] = folder
        return name

    def _read(self, name: str) -> DataFrame:
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (line_hash BINARY, owner BIGINT) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets:d} BUCKETS LOCATION :folder""",
                {"folder": self._files.qualified(f"{self._path}/runs/{name}")},
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing metadata only from its catalog. The table is external, so dropping it keeps the files.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
