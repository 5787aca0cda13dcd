"""Test that incremental refreshes and rollbacks match a full build and rewrite only the affected date partitions."""

from datetime import date
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from clickmill import schemas
from clickmill.incremental.refresh import refresh_warehouse, roll_back_load
from clickmill.monitoring.journal import Journal
from clickmill.plans.build import build_warehouse
from clickmill.plans.layers import ingest_bronze
from clickmill.plans.layout import GOLD_TABLES, Warehouse
from clickmill.quality.checks import DataQualityError
from clickmill.sources.datasets import FolderDataset
from clickmill.sources.tables import append_rows, read_table
from tests.support import (
    MINUTES_PER_DAY,
    data_files,
    event,
    frame,
    raw_event,
    collect_sorted_rows,
    save,
)

# One product with one event per day from 2024-03-10 to 2024-03-14. Its price changes on the fourth day.
BASELINE_EVENTS = [
    raw_event(day * MINUTES_PER_DAY, price="5" if day < 3 else "7") for day in range(5)
]


class Shop:
    """Test harness for a warehouse and its published dataset. Loads are identified by ingestion day in May 2024."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.paths = Warehouse(str(folder / "warehouse"))
        self.dataset = FolderDataset(str(folder / "published"))

    def build(self, load_day: int, rows: list[dict], enforce: bool = True) -> "Shop":
        raw_path = save(self.folder / f"{load_day}.parquet", rows, schemas.RAW)
        build_warehouse(
            self.spark,
            self.journal(enforce),
            raw_path,
            self.paths.root,
            self.dataset,
            date(2024, 5, load_day),
        )
        return self

    def refresh(self, load_day: int, rows: list[dict], enforce: bool = True) -> None:
        raw_path = save(self.folder / f"{load_day}.parquet", rows, schemas.RAW)
        refresh_warehouse(
            self.spark,
            self.journal(enforce),
            raw_path,
            self.paths.root,
            date(2024, 5, load_day),
            self.dataset,
        )

    def roll_back(self, load_day: int) -> None:
        roll_back_load(
            self.spark,
            self.journal(),
            self.paths.root,
            date(2024, 5, load_day),
            self.dataset,
        )

    def journal(self, enforce: bool = True) -> Journal:
        return Journal(self.spark, self.paths.metadata, enforce=enforce)

    def content(self) -> list[list[tuple]]:
        """Return the silver and published rows as JSON, so dates outside Python's range can be compared."""
        published_dfs = (
            self.dataset.read(self.spark, name, table.schema)
            for name, table in GOLD_TABLES.items()
        )
        dfs = read_table(self.spark, self.paths.silver, schemas.SILVER), *published_dfs
        return [collect_sorted_rows(df.selectExpr("to_json(struct(*))")) for df in dfs]

    def fact_files(self) -> set[str]:
        return data_files(self.paths.facts) | data_files(
            f"{self.dataset.path}/fact_events"
        )

    def days_changed_since(self, files_before: set[str]) -> set[int]:
        return {
            int(file.partition("/")[0][-2:])
            for file in files_before ^ self.fact_files()
        }


@pytest.fixture
def new_shop(spark, tmp_path):
    counter = count()
    return lambda: Shop(spark, tmp_path / str(next(counter)))


def test_refresh_rewrites_and_publishes_only_partitions_with_new_events_or_changed_keys(
    new_shop,
):
    shop = new_shop().build(1, BASELINE_EVENTS)
    files_before = shop.fact_files()
    shop.refresh(2, BASELINE_EVENTS[:1])
    assert shop.days_changed_since(files_before) == set()

    same_price_events = [raw_event(5)]
    new_price_events = [raw_event(MINUTES_PER_DAY + 5, price="6")]
    shop.refresh(3, same_price_events)
    assert shop.days_changed_since(files_before) == {10}

    files_before = shop.fact_files()
    shop.refresh(4, new_price_events)
    assert shop.days_changed_since(files_before) == {11, 12}
    assert (
        shop.content()
        == new_shop()
        .build(1, BASELINE_EVENTS + same_price_events + new_price_events)
        .content()
    )


def test_refresh_after_failed_build_raises_or_matches_rebuild(new_shop):
    shop = new_shop()
    conflicting_events = [*BASELINE_EVENTS, raw_event(9, category_code="second.code")]
    later_events = [raw_event(9 * MINUTES_PER_DAY)]
    with pytest.raises(DataQualityError):
        shop.build(1, conflicting_events)
    with pytest.raises(DataQualityError):
        shop.refresh(2, later_events)
    assert not data_files(shop.dataset.path)

    shop.refresh(2, later_events, enforce=False)
    assert (
        shop.content()
        == new_shop()
        .build(1, conflicting_events + later_events, enforce=False)
        .content()
    )


def test_invalid_load_fails_refresh_and_can_be_rolled_back(new_shop):
    shop = new_shop().build(1, BASELINE_EVENTS)
    baseline = shop.content()
    with pytest.raises(DataQualityError, match="primary_key"):
        shop.refresh(2, [raw_event(9, category_code="second.code", user_id="7")])
    assert shop.content()[1:] == baseline[1:]
    shop.roll_back(2)
    assert shop.content() == baseline


def test_out_of_band_silver_write_fails_refresh_before_publishing(spark, new_shop):
    shop = new_shop().build(1, BASELINE_EVENTS)
    published_before = shop.content()[1:]
    append_rows(
        frame(spark, [event(-MINUTES_PER_DAY)]), shop.paths.silver, "event_date"
    )
    with pytest.raises(DataQualityError, match="one_fact_per_event"):
        shop.refresh(2, [raw_event(9 * MINUTES_PER_DAY)])
    assert shop.content()[1:] == published_before


def test_refresh_propagates_bronze_only_load_and_timestamps_outside_python_range_to_gold(
    spark, new_shop
):
    boundary_events = [
        raw_event(event_time=time)
        for time in ("0001-01-01T00:00:00+02:00", "9999-12-31T23:00:00-02:00")
    ]
    shop = new_shop().build(1, BASELINE_EVENTS)
    raw_path = save(shop.folder / "2.parquet", boundary_events[:1], schemas.RAW)
    ingest_bronze(spark, shop.journal(), raw_path, shop.paths.bronze, date(2024, 5, 2))
    shop.refresh(3, boundary_events[1:])
    assert (
        shop.content()
        == new_shop().build(1, BASELINE_EVENTS + boundary_events).content()
    )
    assert len(shop.content()[-1]) == 7


def test_repeatedly_interrupted_rollback_restores_previous_state(new_shop):
    """The load duplicates an event, backdates a first-seen time and a product version, and adds a date and a category."""
    new_entity_fields = {
        "user_id": "7",
        "product_id": "2",
        "category_id": "11",
        "category_code": "toys",
    }
    shop = new_shop().build(1, BASELINE_EVENTS)
    baseline = shop.content()
    shop.refresh(
        2,
        [
            BASELINE_EVENTS[4],
            raw_event(-MINUTES_PER_DAY),
            raw_event(MINUTES_PER_DAY, **new_entity_fields),
        ],
    )
    files_before = shop.fact_files()

    for step in ("_take_from_silver", "_withdraw_categories", "make_facts", "publish"):
        failure_patch = patch(
            f"clickmill.incremental.refresh.{step}", side_effect=InterruptedError
        )
        with failure_patch, pytest.raises(InterruptedError):
            shop.roll_back(2)
    shop.roll_back(2)

    assert shop.content() == baseline
    assert shop.days_changed_since(files_before) == {9, 10, 11, 12}
    assert not list(shop.folder.glob("*/*/[ef]*/*=2024-03-09")) + list(
        shop.folder.glob("*/f*/*=2024-03-09")
    )
    assert [partition.name for partition in Path(shop.paths.bronze).glob("*=*")] == [
        "ingestion_date=2024-05-01"
    ]

    files_before = shop.fact_files()
    shop.roll_back(9)
    assert shop.content() == baseline and shop.fact_files() == files_before
