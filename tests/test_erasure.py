"""Tests that erasure deletes the requested users' rows from every file and leaves all other rows unchanged."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from clickmill import schemas
from clickmill.incremental.dimensions import upsert_users
from clickmill.incremental.erasure import ERASURE_REPORT_SCHEMA, erase_users
from clickmill.sources.updates import StagingArea, replace_table
from tests.support import (
    MINUTES_PER_DAY,
    data_files,
    event,
    frame,
    order,
    raw_event,
    save,
    read_stored_rows,
)

USER_ID_VARIANTS = ["7", " +007\t", "70", "7.0", "x7", None]


@pytest.fixture
def tables(spark, journal, warehouse) -> list[str]:
    """Create the tables, writing raw and Silver twice so staging holds a copy. Only user 7 has events on the third day."""
    raw_path = f"{warehouse.root}/raw"
    events = [
        event(0),
        event(MINUTES_PER_DAY),
        event(MINUTES_PER_DAY),
        event(MINUTES_PER_DAY, user_id=7),
        event(2 * MINUTES_PER_DAY, user_id=7),
    ]
    for _version in range(2):
        replace_table(
            frame(
                spark,
                [
                    raw_event(user_id=user_id, event_time="bad")
                    for user_id in USER_ID_VARIANTS
                ],
                schemas.RAW,
            ),
            raw_path,
        )
        replace_table(frame(spark, events), warehouse.silver, "event_date")
    upsert_users(spark, journal, warehouse.silver, warehouse.users)
    return [raw_path, warehouse.silver, warehouse.users]


@pytest.fixture
def erase(spark, journal, warehouse, tables, tmp_path):
    requests_path = save(
        tmp_path / "listed.parquet",
        [event(0, user_id=user_id) for user_id in (7, 7, 8, None)],
    )

    def run_erasure() -> list[tuple]:
        erase_users(
            spark,
            journal,
            requests_path,
            report_path := str(tmp_path / "account"),
            tables[:1],
            warehouse.root,
        )
        return sorted(
            (
                row[1:]
                for row in read_stored_rows(spark, report_path, ERASURE_REPORT_SCHEMA)
            ),
            key=order,
        )

    return run_erasure


def assert_erased(spark, warehouse, tables) -> None:
    files = Path(warehouse.root).rglob("*.parquet")
    remaining_ids = {
        user_id
        for file in files
        for user_id in pq.ParquetFile(file).read()["user_id"].to_pylist()
    }
    assert not remaining_ids & {7, *USER_ID_VARIANTS[:2]}
    assert {
        user_id
        for (user_id,) in read_stored_rows(spark, tables[0], schemas.RAW, "user_id")
    } == set(USER_ID_VARIANTS[2:])
    assert (
        read_stored_rows(spark, warehouse.silver, schemas.SILVER, "user_id")
        == [(100,)] * 3
    )
    assert read_stored_rows(spark, warehouse.users, schemas.USERS, "user_id") == [
        (100,)
    ]


def test_erasure_removes_all_copies_skips_unaffected_partitions_and_is_idempotent(
    spark, warehouse, tables, erase
):
    unaffected_files = data_files(f"{warehouse.silver}/event_date=2024-03-10")
    assert erase() == [
        (None, 2, 1, 1),
        (None, 6, 4, 1),
        (date(2024, 3, 10), 1, 1, 0),
        (date(2024, 3, 11), 3, 2, 1),
        (date(2024, 3, 12), 1, 0, 1),
    ]
    assert_erased(spark, warehouse, tables)
    assert data_files(f"{warehouse.silver}/event_date=2024-03-10") == unaffected_files

    files_before_rerun = list(map(data_files, tables))
    assert all(
        rows_before == rows_after and users_erased == 0
        for _, rows_before, rows_after, users_erased in erase()
    )
    assert list(map(data_files, tables)) == files_before_rerun


def test_rerun_recovers_from_crash_during_overwrite(spark, warehouse, tables, erase):
    def delete_files_and_fail(staging: StagingArea, _partitions) -> None:
        for file in Path(staging.table).glob("*.parquet"):
            file.unlink()
        raise InterruptedError

    with patch.object(StagingArea, "_overwrite", delete_files_and_fail), pytest.raises(
        InterruptedError
    ):
        erase()
    erase()
    assert_erased(spark, warehouse, tables)
