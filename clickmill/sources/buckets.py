"""Tables partitioned into hash buckets by key, so updating a few keys reads and rewrites only a few partitions."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_set, pmod, xxhash64
from pyspark.sql.types import StructType

from clickmill.sources.tables import (
    has_data,
    list_partitions,
    read_if_present,
    read_partitions,
)
from clickmill.sources.updates import settle

# Config key for the number of buckets used when a table is first bucketed.
KEY_BUCKETS = "spark.clickmill.keyBuckets"
DEFAULT_KEY_BUCKETS = 16

# Partition directories encode the bucket count, as in `bucket_of_16=3`, so the layout is self-describing.
BUCKET_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class Buckets:
    """A table's current bucket layout. A full build leaves it unbucketed (`is_undivided`), requiring a full scan."""

    spark: SparkSession
    path: str
    key: str
    count: int
    is_undivided: bool

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, key: str, for_update: bool = True
    ) -> "Buckets":
        if for_update:
            settle(spark, path)
        if partitions := [
            partition
            for partition in list_partitions(spark, path)
            if partition.startswith(BUCKET_PREFIX)
        ]:
            return cls(
                spark,
                path,
                key,
                int(partitions[0].removeprefix(BUCKET_PREFIX).partition("=")[0]),
                False,
            )
        return cls(
            spark,
            path,
            key,
            int(spark.conf.get(KEY_BUCKETS, str(DEFAULT_KEY_BUCKETS))),
            has_data(spark, path),
        )

    @property
    def column(self) -> str:
        return f"{BUCKET_PREFIX}{self.count}"

    def placed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.column, self._bucket())

    def parts_for(self, df: DataFrame) -> set[str]:
        """Return the partitions that the keys in `df` hash to. An unbucketed table has none, so `df` is not scanned."""
        if self.is_undivided:
            return set()
        return {
            f"{self.column}={bucket_id}"
            for bucket_id in df.agg(collect_set(self._bucket())).first()[0]
        }

    def read(self, schema: StructType, partitions: Collection[str]) -> DataFrame:
        if self.is_undivided:
            return read_if_present(self.spark, self.path, schema)
        return read_partitions(self.spark, self.path, schema, partitions)

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), self.count).cast("int")
