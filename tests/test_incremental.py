"""Tests that incremental jobs are idempotent and rewrite only the affected data."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from clickmill import schemas
from clickmill.incremental import dimensions
from clickmill.incremental.compaction import compact_table
from clickmill.incremental.refresh import refresh_warehouse
from clickmill.monitoring.journal import Journal
from clickmill.plans.build import build_warehouse
from clickmill.plans.layers import ingest_bronze
from clickmill.plans.layout import GOLD_TABLES, Warehouse
from clickmill.quality.checks import DataQualityError
from clickmill.sources.tables import append_rows, load, table_path, write_table
from tests.effort import measured
from tests.support import (
    MINUTES_PER_DAY,
    at,
    data_files,
    event,
    frame,
    raw_event,
    save,
    read_stored_rows,
    version,
)

FIRST_DAY_PARTITION = "event_date=2024-03-10"


@pytest.mark.parametrize(
    ("job", "stored"),
    [
        (dimensions.upsert_users, "gold_users"),
        (dimensions.upsert_categories, "gold_categories"),
        (dimensions.restate_products, "gold_products"),
    ],
)
def test_dimension_update_is_idempotent(
    spark, journal, odd_folder, tmp_path, job, stored
):
    path = str(tmp_path / "dimension")
    schema = schemas.DATA_FOLDER_SCHEMAS[stored]
    write_table(load(spark, odd_folder, stored), path)
    snapshots = [read_stored_rows(spark, path, schema)]
    for _attempt in range(2):
        job(spark, journal, table_path(odd_folder, "silver_events"), path)
        snapshots.append(read_stored_rows(spark, path, schema))
    assert repr(snapshots[0]) != repr(snapshots[1]) == repr(snapshots[2])


def test_merge_retry_quarantines_no_additional_events(
    spark, journal, warehouse, tmp_path
):
    write_table(
        frame(spark, [version(1, 10, None)], schemas.PRODUCTS), warehouse.products
    )
    batch_path = save(
        tmp_path / "batch.parquet",
        [event(5), event(20, price=6.0), event(30, price=7.0)],
    )
    for _attempt in range(2):
        dimensions.merge_products(
            spark, journal, batch_path, warehouse.products, str(tmp_path / "late")
        )
        assert read_stored_rows(
            spark, warehouse.products, schemas.PRODUCTS, "price"
        ) == [(5.0,), (6.0,), (7.0,)]
        assert read_stored_rows(
            spark, str(tmp_path / "late"), schemas.SILVER, "event_time"
        ) == [(at(5),)]


def test_history_with_duplicate_key_does_not_overwrite_existing_table(
    spark, journal, warehouse
):
    write_table(
        frame(spark, [version(1, 0, None), version(1, 5, None)], schemas.PRODUCTS),
        warehouse.products,
    )
    original_files = data_files(warehouse.products)
    with pytest.raises(DataQualityError):
        dimensions.repair_products(spark, journal, warehouse.products)
    assert data_files(warehouse.products) == original_files


def test_reingestion_overwrites_partition_without_buffering_rows(
    spark, journal, warehouse, tmp_path
):
    def ingest(day: int, user_id: str) -> None:
        raw_path = save(
            tmp_path / f"{user_id}.parquet",
            [raw_event(user_id=user_id)] * 2,
            schemas.RAW,
        )
        assert (
            ingest_bronze(
                spark, journal, raw_path, warehouse.bronze, date(2024, 5, day)
            ).rows
            == 2
        )

    with measured(spark, tmp_path / "log") as metrics:
        for day, user_id in [(1, "1"), (2, "2"), (2, "3"), (2, "4")]:
            ingest(day, user_id)

    bronze_rows = read_stored_rows(
        spark, warehouse.bronze, schemas.BRONZE, "ingestion_date", "user_id"
    )
    assert bronze_rows == [(date(2024, 5, 1), "1")] * 2 + [(date(2024, 5, 2), "4")] * 2
    assert metrics["task_bytes"] == 0


def test_ingestion_overrides_source_ingestion_date(spark, journal, warehouse, tmp_path):
    raw_path = save(
        tmp_path / "raw.parquet",
        [raw_event(ingestion_date=date(2024, 5, 1))],
        schemas.BRONZE,
    )
    assert (
        ingest_bronze(spark, journal, raw_path, warehouse.bronze, date(2024, 5, 2)).rows
        == 1
    )
    assert read_stored_rows(
        spark, warehouse.bronze, schemas.BRONZE, "ingestion_date"
    ) == [(date(2024, 5, 2),)]


def test_daily_refreshes_match_full_rebuild(spark, warehouse, tmp_path):
    """The second batch has a duplicate event, a late event that splits a version, and one that backdates another."""
    first_batch = [
        raw_event(-MINUTES_PER_DAY, product_id="2"),
        raw_event(0),
        raw_event(MINUTES_PER_DAY),
        raw_event(2 * MINUTES_PER_DAY, price="7"),
    ]
    second_batch = [
        raw_event(MINUTES_PER_DAY),
        raw_event(9, price="6"),
        raw_event(MINUTES_PER_DAY + 9, price="7"),
        raw_event(3 * MINUTES_PER_DAY, user_id="5"),
    ]
    for day, rows in enumerate([first_batch, second_batch], 1):
        unaffected_files = data_files(f"{warehouse.facts}/event_date=2024-03-09")
        raw_path = save(tmp_path / f"{day}.parquet", rows, schemas.RAW)
        refresh_warehouse(
            spark,
            Journal(spark, warehouse.metadata),
            raw_path,
            warehouse.root,
            date(2024, 5, day),
        )
    rebuilt_warehouse = Warehouse(str(tmp_path / "rebuilt"))
    raw_path = save(tmp_path / "all.parquet", first_batch + second_batch, schemas.RAW)
    build_warehouse(
        spark,
        Journal(spark, rebuilt_warehouse.metadata),
        raw_path,
        rebuilt_warehouse.root,
    )

    for name, table in GOLD_TABLES.items():
        refreshed_rows, rebuilt_rows = (
            read_stored_rows(spark, wh.gold[name], table.schema)
            for wh in (warehouse, rebuilt_warehouse)
        )
        assert refreshed_rows == rebuilt_rows
    assert data_files(f"{warehouse.facts}/event_date=2024-03-09") == unaffected_files


def test_refresh_processes_backlog_from_interrupted_run(
    spark, warehouse, tmp_path, monkeypatch
):
    def refresh_with_user(user_id: int) -> None:
        raw_path = save(
            tmp_path / f"{user_id}.parquet",
            [raw_event(user_id * MINUTES_PER_DAY, user_id=str(user_id))],
            schemas.RAW,
        )
        refresh_warehouse(
            spark,
            Journal(spark, warehouse.metadata),
            raw_path,
            warehouse.root,
            date(2024, 5, user_id),
        )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            "clickmill.incremental.refresh.upsert_users",
            Mock(side_effect=InterruptedError),
        )
        refresh_with_user(1)
    refresh_with_user(2)
    assert read_stored_rows(spark, warehouse.users, schemas.USERS, "user_id") == [
        (1,),
        (2,),
    ]
    assert read_stored_rows(spark, warehouse.facts, schemas.FACTS, "user_id") == [
        (1,),
        (2,),
    ]

    refresh_with_user(3)
    assert read_stored_rows(spark, warehouse.backlog, schemas.SILVER, "user_id") == [
        (3,)
    ]


def test_compaction_rewrites_only_fragmented_partitions(spark, journal, warehouse):
    for minutes in (0, *[MINUTES_PER_DAY] * 4):
        append_rows(frame(spark, [event(minutes)]), warehouse.silver, "event_date")
    original_rows = read_stored_rows(spark, warehouse.silver, schemas.SILVER)
    first_day_files = data_files(f"{warehouse.silver}/{FIRST_DAY_PARTITION}")

    assert [
        compact_table(spark, journal, warehouse.silver).figures["rewritten_days"]
        for _ in range(2)
    ] == [1, 0]

    assert read_stored_rows(spark, warehouse.silver, schemas.SILVER) == original_rows
    assert len(data_files(warehouse.silver)) == 2
    assert data_files(f"{warehouse.silver}/{FIRST_DAY_PARTITION}") == first_day_files


def test_compaction_respects_target_file_size_and_rejects_modified_rows(
    spark, journal, warehouse, monkeypatch
):
    for _file in range(8):
        append_rows(frame(spark, [event(0)] * 5), warehouse.silver, "event_date")
    original_files = data_files(warehouse.silver)
    with monkeypatch.context() as patch, pytest.raises(
        DataQualityError, match="same_rows"
    ):
        patch.setattr(
            "clickmill.incremental.compaction._in_files",
            lambda df, *_: df.replace("acme", "other"),
        )
        compact_table(spark, journal, warehouse.silver)
    assert data_files(warehouse.silver) == original_files

    total_bytes = sum(
        Path(warehouse.silver, file).stat().st_size for file in original_files
    )
    assert (
        compact_table(
            spark, journal, warehouse.silver, target_mb=total_bytes / 3.5 / 2**20
        ).rows
        == 40
    )
    assert 1 < len(data_files(warehouse.silver)) <= 4
