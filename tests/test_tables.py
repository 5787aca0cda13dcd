"""Tests for table writes and recovery from interrupted writes."""

from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from clickmill import schemas
from clickmill.session import create_session, clone_session_with_setting, setting
from clickmill.sources import days, scratch, tables, updates
from clickmill.sources.files import HadoopFileSystem
from tests.effort import dying_at_rename
from tests.support import (
    MINUTES_PER_DAY,
    at,
    data_files,
    event,
    frame,
    collect_sorted_rows,
    read_stored_rows,
)

ID_SCHEMA = schemas.table(id=schemas.ID)
FIRST_TWO_PARTITIONS = ["event_date=2024-03-10", "event_date=2024-03-11"]


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def three_days(spark):
    return frame(
        spark,
        [
            event(day * MINUTES_PER_DAY + minute)
            for day in range(3)
            for minute in range(4)
        ],
    ).repartition(4)


def test_write_returns_metrics_and_creates_one_file_per_partition(three_days, path):
    assert tables.write_table(
        three_days, path, "event_date", dearest=F.max("price")
    ) == {"rows": 12, "dearest": 5.0}
    assert len(data_files(path)) == 3


def test_replace_partitions_clears_targets_without_rows_and_preserves_others(
    spark, three_days, path
):
    tables.write_table(three_days, path, "event_date")
    untouched_files = data_files(f"{path}/event_date=2024-03-12")
    updates.replace_partitions(frame(spark, [event(9)]), path, FIRST_TWO_PARTITIONS)
    expected_times = [at(9), *(at(2 * MINUTES_PER_DAY + minute) for minute in range(4))]
    assert read_stored_rows(spark, path, schemas.SILVER, "event_time") == [
        (time,) for time in expected_times
    ]
    assert data_files(f"{path}/event_date=2024-03-12") == untouched_files


def test_append_interrupted_between_moves_completes_exactly_once(
    spark, three_days, path, monkeypatch
):
    updates.append_once(three_days, path, "first", "event_date")
    original_move = HadoopFileSystem.move

    def move_then_fail(fs, source, target):
        original_move(fs, source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFileSystem, "move", move_then_fail)
        updates.append_once(three_days, path, "second", "event_date")
    for token in ("second", "second", "first"):
        assert updates.append_once(three_days, path, token, "event_date") is None
    assert read_stored_rows(spark, path, schemas.SILVER) == collect_sorted_rows(
        three_days.union(three_days)
    )


def test_partitions_are_renamed_concurrently(spark, three_days, path, monkeypatch):
    original_move = HadoopFileSystem.move
    barrier = Barrier(3, timeout=20)

    def move_after_barrier(fs, source, target):
        if "event_date=" in source:
            barrier.wait()
        original_move(fs, source, target)

    tables.write_table(three_days, path, "event_date")
    monkeypatch.setattr(HadoopFileSystem, "move", move_after_barrier)
    updates.replace_partitions(three_days, path, tables.list_partitions(spark, path))
    updates.append_once(three_days, path, "again", "event_date")
    assert read_stored_rows(spark, path, schemas.SILVER) == collect_sorted_rows(
        three_days.union(three_days)
    )


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_partition_swap_is_rolled_back_or_completed_on_open(
    spark, three_days, path, tmp_path, renames
):
    tables.write_table(three_days, path, "event_date")
    untouched_files = data_files(f"{path}/event_date=2024-03-12")
    commit_marker = tmp_path / "receipt"
    with dying_at_rename(renames), pytest.raises(InterruptedError):
        updates.replace_partitions(
            frame(spark, [event(9)]),
            path,
            FIRST_TWO_PARTITIONS,
            receipt=str(commit_marker),
        )
    assert updates.StagingArea(spark, path).is_unfinished

    original_rows = collect_sorted_rows(three_days, "event_time")
    expected = [(at(9),), *original_rows[8:]] if renames else original_rows
    assert (
        collect_sorted_rows(
            updates.open_for_update(spark, path, schemas.SILVER), "event_time"
        )
        == expected
    )
    assert commit_marker.exists() == bool(renames)
    assert data_files(f"{path}/event_date=2024-03-12") == untouched_files


def test_replace_table_preserves_existing_data_when_write_or_audit_fails(spark, path):
    tables.write_table(spark.range(2), path)
    with pytest.raises(ZeroDivisionError):
        updates.replace_table(
            spark.range(5), path, audit=lambda staged_df: staged_df.count() / 0
        )
    with pytest.raises(Exception, match="made-up"):
        updates.replace_table(
            spark.range(5).select(raise_error("made-up").cast("long")), path
        )
    assert read_stored_rows(spark, path, ID_SCHEMA) == [(0,), (1,)]


@pytest.fixture(params=[1, 2])
def half_replaced(request, spark, path) -> str:
    """Return the path of a two-row table whose replacement with three rows was interrupted between renames."""
    tables.write_table(spark.range(2), path)
    with dying_at_rename(request.param), pytest.raises(InterruptedError):
        updates.replace_table(spark.range(3), path)
    return path


def test_interrupted_replacement_is_completed_on_open(spark, half_replaced):
    with pytest.raises(TimeoutError, match="cut short"):
        updates.wait_for_swap(spark, half_replaced, patience_seconds=0)
    assert updates.open_for_update(spark, half_replaced, ID_SCHEMA).count() == 3


def test_interrupted_replacement_does_not_overwrite_later_rebuild(spark, half_replaced):
    updates.replace_table(spark.range(9), half_replaced)
    assert updates.open_for_update(spark, half_replaced, ID_SCHEMA).count() == 9


def test_reads_partitions_outside_python_date_range(spark, path):
    schema = schemas.table(id=schemas.ID, day=schemas.DATE)
    df = spark.range(1).selectExpr(
        "id",
        "explode(array(DATE'0000-12-31', DATE'1969-12-31', DATE'+10000-01-01')) day",
    )
    tables.write_table(df, path, "day")
    epoch_days = days.collect_distinct_days(df, "day")
    assert [
        days.read_days(spark, path, schema, "day", [epoch_day]).count()
        for epoch_day in epoch_days
    ] == [1, 1, 1]
    assert [
        days.read_since(spark, path, schema, epoch_day).count()
        for epoch_day in epoch_days
    ] == [3, 2, 1]


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_stage_cleans_up_only_its_own_scratch_dirs(spark, journal):
    outer_dir = scratch.create_scratch_folder(spark, "kept")
    with journal.stage("job"):
        stage_dir = scratch.create_scratch_folder(spark, "used")
    assert Path(outer_dir).exists() and not Path(stage_dir).exists()


def test_overridden_settings_are_restored_on_exit(spark):
    with setting(spark, "spark.sql.shuffle.partitions", 9), setting(
        spark, "spark.clickmill.other", "x"
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "9"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.clickmill.other", None) is None


def test_cloned_session_inherits_settings_and_isolates_override(spark):
    with setting(spark, "spark.clickmill.other", "x"):
        cloned_session = clone_session_with_setting(
            spark, "spark.sql.shuffle.partitions", 9
        )
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (cloned_session, spark)
    ] == ["9", "4"]
    assert cloned_session.conf.get("spark.clickmill.other") == "x"


def test_explicit_and_spark_submit_settings_override_defaults(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    with setting(spark, codec_key, "lz4"):
        assert (
            create_session(settings={codec_key: "gzip"}).conf.get(codec_key) == "gzip"
        )
        assert create_session().conf.get(codec_key) == "zstd"
    assert create_session().conf.get("spark.sql.session.timeZone") == "America/New_York"
