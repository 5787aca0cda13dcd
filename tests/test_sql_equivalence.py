"""Compare every query that has a SQL equivalent against the result of running that SQL in DuckDB.

Comparisons run on sample data, on edge-case data with hot-key splitting enabled, and on empty tables.
"""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from clickmill import schemas
from clickmill.catalog import all_queries, equivalent_sql
from clickmill.quality.checks import DataQualityError
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_same_table,
    run_sql,
    get_sample_folder,
    save,
)

QUERIES = {name: query for name, query in all_queries().items() if equivalent_sql(name)}

# These queries run a job whose data quality checks reject an empty table.
QUERIES_REQUIRING_ROWS = {
    "bronze_ingest",
    "bronze_add_load",
    "silver_clean",
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory, odd_folder) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name, schema in schemas.DATA_FOLDER_SCHEMAS.items():
        save(empty_dir / f"{name}.parquet", [], schema)
    return {
        "sample": get_sample_folder("sf0.01"),
        "odd": odd_folder,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[str, Future]]:
    """Submit the selected cases up front to run concurrently, since a single small query leaves most cores idle."""

    def run_query(name: str, data: str) -> pa.Table:
        session = spark.newSession()
        for key, value in (LARGE_SCALE_SETTINGS if data == "odd" else {}).items():
            session.conf.set(key, value)
        return QUERIES[name](session, folders[data]).toArrow()

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    cases = {
        item.nodeid: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    yield {
        node_id: (
            stream_pool if case["name"].startswith("stream_") else batch_pool
        ).submit(run_query, **case)
        for node_id, case in cases.items()
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_equivalent_sql(request, results, folders, name, data):
    future = results[request.node.nodeid]
    if data == "empty" and name in QUERIES_REQUIRING_ROWS:
        assert isinstance(future.exception(), DataQualityError)
    else:
        assert_same_table(future.result(), run_sql(equivalent_sql(name), folders[data]))
