"""Warehouse directory layout and table paths."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from clickmill import schemas
from clickmill.monitoring.journal import Journal
from clickmill.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class GoldTable:
    schema: StructType
    key: str | None = None
    partition_by: str | None = None


GOLD_TABLES = {
    "dim_users": GoldTable(schemas.USERS, key="user_id"),
    "dim_categories": GoldTable(schemas.CATEGORIES, key="category_id"),
    "dim_products_scd2": GoldTable(schemas.PRODUCTS, key="product_sk"),
    "fact_events": GoldTable(schemas.FACTS, partition_by="event_date"),
}


def get_gold_paths(folder: str) -> dict[str, str]:
    return {name: f"{folder}/{name}" for name in GOLD_TABLES}


@dataclass(frozen=True)
class Warehouse:
    """Paths to a warehouse's layers under a root folder on any Spark-accessible file system."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze/events"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/events"

    @property
    def backlog(self) -> str:
        """Path to the events added to Silver by the latest refresh or removed by the latest rollback."""
        return f"{self.root}/silver/backlog"

    @property
    def notes(self) -> str:
        """Path to the marker files that track started and completed work."""
        return f"{self.root}/silver/notes"

    @property
    def gold_folder(self) -> str:
        return f"{self.root}/gold"

    @property
    def gold(self) -> dict[str, str]:
        return get_gold_paths(self.gold_folder)

    @property
    def users(self) -> str:
        return self.gold["dim_users"]

    @property
    def categories(self) -> str:
        return self.gold["dim_categories"]

    @property
    def products(self) -> str:
        return self.gold["dim_products_scd2"]

    @property
    def facts(self) -> str:
        return self.gold["fact_events"]

    @property
    def metadata(self) -> str:
        return f"{self.root}/metadata"


def create_scratch_warehouse(
    spark: SparkSession, enforce: bool = True
) -> tuple[Warehouse, Journal]:
    """Create an empty warehouse and journal in shared scratch space, for runs that must not modify real tables."""
    warehouse = Warehouse(create_scratch_folder(spark, "warehouse"))
    return warehouse, Journal(spark, warehouse.metadata, enforce=enforce)
