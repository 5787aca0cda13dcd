"""Publish targets for Gold: a directory of tables or a database in a Spark catalog.

Both publish a table in two steps. `stage` writes a staging copy next to the published table, where it can be read back,
and `go_live` makes it visible to readers. The format and writer options are configurable, e.g. ORC with zlib compression.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from clickmill.sources.files import HadoopFileSystem, generate_unique_timestamp
from clickmill.sources.tables import has_data, partition_name, get_partition_versions
from clickmill.sources.updates import StagingArea


@dataclass(frozen=True)
class StagedTable:
    """The source rows written to staging, the staged rows as read back, and a callback that publishes them."""

    sent: DataFrame
    arrived: DataFrame
    go_live: Callable[[], None]


@dataclass(frozen=True)
class FolderDataset:
    """A dataset with one table per subdirectory of `path`. For partitioned tables, only changed partitions are rewritten."""

    path: str
    table_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        HadoopFileSystem(spark, self.path).make_folder(self.path)

    def has(self, spark: SparkSession, name: str) -> bool:
        return HadoopFileSystem(spark, self.path).exists(f"{self.path}/{name}")

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        source_versions: Mapping[str, int],
    ) -> StagedTable:
        """Stage a table, skipping partitions that are unchanged in both source and target since the last publish."""
        spark = df.sparkSession
        layout = [self.table_format, dict(self.options), df.schema.simpleString()]
        fs = HadoopFileSystem(spark, self.path)
        staging = StagingArea(spark, f"{self.path}/{name}")
        manifest_dir = self._records(name)
        staging.settle()

        def get_version_pairs() -> dict[str, list[int | None]]:
            target_versions = (
                get_partition_versions(spark, staging.table, partition_by)
                if source_versions and self.has(spark, name)
                else {}
            )
            return {
                partition: [source_versions.get(partition), version]
                for partition, version in target_versions.items()
            }

        manifests = [
            fs.read_json(f"{manifest_dir}/{latest_file}")
            for latest_file in fs.names(manifest_dir)[-1:]
        ]
        previous_pairs = (
            manifests[0]["versions"]
            if manifests and manifests[0]["layout"] == layout
            else {}
        )
        current_pairs = get_version_pairs()
        unchanged_partitions = [
            partition
            for partition, pair in current_pairs.items()
            if previous_pairs.get(partition) == pair
        ]
        changed_df = (
            df.filter(~partition_name(partition_by).isin(unchanged_partitions))
            if unchanged_partitions
            else df
        )
        _create_writer(changed_df, self, partition_by).save(staging.path)

        def publish() -> None:
            if unchanged_partitions:
                staging.trade_parts(
                    (current_pairs.keys() | source_versions.keys()).difference(
                        unchanged_partitions
                    )
                )
            else:
                staging.trade_whole()
            if source_versions:
                fs.commit_json(
                    f"{manifest_dir}/{generate_unique_timestamp()}.json",
                    {"layout": layout, "versions": get_version_pairs()},
                )

        return StagedTable(
            changed_df, self._load(spark, staging.path, df.schema), publish
        )

    def read(
        self, spark: SparkSession, name: str, fallback_schema: StructType
    ) -> DataFrame:
        return self._load(spark, f"{self.path}/{name}", fallback_schema)

    def _load(
        self, spark: SparkSession, path: str, fallback_schema: StructType
    ) -> DataFrame:
        return spark.read.load(
            path,
            self.table_format,
            None if has_data(spark, path) else fallback_schema,
            **self.options,
        )

    def _records(self, name: str) -> str:
        return f"{self.path}/_sources/{name}"


@dataclass(frozen=True)
class CatalogDataset:
    """A dataset in `database`, which may be catalog-qualified, e.g. `lake.shop`. Tables are staged as `<name>__standby`."""

    database: str
    table_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def create(self, spark: SparkSession) -> None:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )

    def has(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(f"{self.database}.{name}")

    def stage(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        source_versions: Mapping[str, int],
    ) -> StagedTable:
        spark = df.sparkSession
        staging_table = f"{self.database}.{name}__standby"
        self._settle(spark, name)
        _create_writer(df, self, partition_by).saveAsTable(staging_table)
        return StagedTable(
            df, spark.table(staging_table), partial(self._trade, spark, name)
        )

    def read(
        self, spark: SparkSession, name: str, fallback_schema: StructType
    ) -> DataFrame:
        return spark.table(f"{self.database}.{name}")

    def _trade(self, spark: SparkSession, name: str) -> None:
        if self.has(spark, name):
            self._rename(spark, name, f"{name}__outgoing")
        self._rename(spark, f"{name}__standby", name)
        self._settle(spark, name)

    def _settle(self, spark: SparkSession, name: str) -> None:
        if self.has(spark, f"{name}__outgoing"):
            if not self.has(spark, name):
                self._rename(spark, f"{name}__standby", name)
            self._rename(spark, f"{name}__outgoing", f"{name}__standby")

    def _rename(self, spark: SparkSession, old_name: str, new_name: str) -> None:
        identifiers = {
            "old": f"{self.database}.{old_name}",
            "new": f"{self.database.rpartition('.')[2]}.{new_name}",
        }
        spark.sql(
            "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", identifiers
        )
        table = f"{self.database}.{new_name}"
        is_partitioned = any(
            column.isPartition for column in spark.catalog.listColumns(table)
        )
        # Spark's in-memory catalog moves a renamed table's files but keeps the old partition locations.
        is_in_memory = spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        if (
            is_partitioned
            and is_in_memory
            and spark.catalog.getTable(table).catalog == "spark_catalog"
        ):
            spark.sql(
                "REPAIR TABLE IDENTIFIER(:table) SYNC PARTITIONS", {"table": table}
            )


Dataset = FolderDataset | CatalogDataset


def resolve_dataset(
    location: str,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> Dataset:
    """Return the dataset at `location`, which is either `catalog:DATABASE` or a directory path."""
    dataset_cls = CatalogDataset if location.startswith("catalog:") else FolderDataset
    return dataset_cls(location.removeprefix("catalog:"), table_format, options or {})


def _create_writer(
    df: DataFrame, dataset: Dataset, partition_by: str | None
) -> DataFrameWriter:
    defaults = {"compression": "zstd"} if dataset.table_format == "parquet" else {}
    writer = df.write.format(dataset.table_format).options(
        **{**defaults, **dataset.options}
    )
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(partition_by) if partition_by else writer
