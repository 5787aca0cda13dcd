"""Fixtures for the text operators."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from clickmill.llm.rows import BROADCAST_BYTES
from clickmill.session import setting
from tests.llm.corpus import (
    DOCUMENTS,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import save


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> DataFrame:
    """Return the edge-case documents, with extra columns whose names collide with those the operators use."""
    path = save(
        tmp_path_factory.mktemp("corpus") / "odd.parquet",
        make_edge_case_documents(),
        DOCUMENTS,
    )
    return with_conflicting_columns(spark.read.parquet(path))


@pytest.fixture
def empty(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins to simulate a corpus in which every table is large."""
    with setting(spark, BROADCAST_BYTES, -1), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        yield
