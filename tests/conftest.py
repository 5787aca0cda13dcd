"""Shared fixtures, including the Spark session and the two partitioning modes for ordered operations."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from clickmill import schemas
from clickmill.catalog import all_queries
from clickmill.monitoring.journal import Journal
from clickmill.plans.layout import Warehouse
from clickmill.session import create_session, setting
from tests.odd_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_SETTINGS, order, save


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a session in a time zone with daylight saving, to expose results that depend on the session time zone."""
    folder = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(folder / "checkpoints"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_session("clickmill tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def sliced(spark) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in LARGE_SCALE_SETTINGS.items():
            stack.enter_context(setting(spark, name, value))
        yield


@pytest.fixture(params=["plain", "sliced"])
def either_way(request) -> None:
    if request.param == "sliced":
        request.getfixturevalue("sliced")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def warehouse(tmp_path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))


@pytest.fixture
def journal(spark, warehouse) -> Journal:
    return Journal(spark, warehouse.metadata)


@pytest.fixture
def ask(spark, tmp_path_factory) -> Callable[..., list[tuple]]:
    """Provide a helper that runs a query on the given table rows and returns sorted results with floats rounded."""

    def run_query(query_name: str, *args, **rows_by_table: list[dict]) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp("data")
        for name, schema in schemas.DATA_FOLDER_SCHEMAS.items():
            save(data_dir / f"{name}.parquet", rows_by_table.get(name, []), schema)
        result = sorted(
            all_queries()[query_name](spark, str(data_dir), *args).collect(), key=order
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in result
        ]

    return run_query
