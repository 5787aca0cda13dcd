"""Tests for the CLI, run against the shared test SparkSession."""

from datetime import date

import pytest

from clickmill import schemas
from clickmill.catalog import all_queries
from clickmill.cli import JOBS, main
from clickmill.sources.tables import load
from tests.support import (
    at,
    event,
    frame,
    raw_event,
    collect_sorted_rows,
    save,
    read_stored_rows,
)

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, *flags: str, **options) -> int:
    return main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", JOBS)
def test_every_job_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command, "--help")
    assert "--metadata" in capsys.readouterr().out


@pytest.mark.parametrize("names", [(), ("dq_profile_sampled",)])
def test_help_renders_percent_sign(names, capsys):
    with pytest.raises(SystemExit, match="0"):
        run("query", *names, "--help")
    assert "5%" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    assert run("queries") == 0
    assert list(
        dict(line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines())
    ) == list(all_queries())


def test_missing_table_or_malformed_conf_exits_with_code_two(warehouse):
    options = {
        "silver": warehouse.silver,
        "users": warehouse.users,
        "metadata": warehouse.metadata,
    }
    assert run("build-users", **options) == 2
    with pytest.raises(SystemExit, match="2"):
        run("build-users", conf="no value", **options)


def test_stream_processes_available_files_and_terminates(spark, warehouse, tmp_path):
    save(tmp_path / "inbox" / "1.parquet", [event(5)])
    stream_options = {
        "inbox": tmp_path / "inbox",
        "checkpoint": tmp_path / "checkpoint",
    }
    assert (
        run(
            "stream-users",
            users=warehouse.users,
            metadata=warehouse.metadata,
            **stream_options,
        )
        == 0
    )
    assert read_stored_rows(
        spark, warehouse.users, schemas.USERS, "first_event_ts"
    ) == [(at(5),)]


def test_query_accepts_parameters_and_writes_output_table(spark, odd_folder, tmp_path):
    first_day = date(2024, 1, 16)
    last_day = date(2024, 1, 22)
    output_path = str(tmp_path / "result")
    assert (
        run(
            "query",
            "fact_by_date",
            data=odd_folder,
            output=output_path,
            first_day=first_day,
            last_day=last_day,
        )
        == 0
    )
    fact_dates = sorted(
        {
            day
            for (day,) in collect_sorted_rows(
                load(spark, odd_folder, "gold_facts"), "event_date"
            )
        }
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "event_date") == [
        (day,) for day in fact_dates if first_day <= day <= last_day
    ]


def test_release_uses_requested_format_and_keeps_previous_files_on_rejection(
    spark, warehouse, tmp_path
):
    raw_path = save(tmp_path / "raw.parquet", [raw_event()], schemas.RAW)
    published_dir = tmp_path / "published"
    assert (
        run(
            "build", raw=raw_path, warehouse=warehouse.root, metadata=warehouse.metadata
        )
        == 0
    )
    options = {
        "gold": warehouse.gold_folder,
        "dataset": published_dir,
        "metadata": warehouse.metadata,
    }
    assert (
        run(
            "release",
            dataset_format="orc",
            dataset_option="compression=zlib",
            **options,
        )
        == 0
    )
    files = set(published_dir.rglob("*.zlib.orc"))
    assert len({file.relative_to(published_dir).parts[0] for file in files}) == 4

    frame(spark, [{"user_id": 5}], schemas.USERS).write.parquet(
        warehouse.users, mode="overwrite"
    )
    assert run("release", "--report-only", **options) == 1
    assert set(published_dir.rglob("part-*")) == files
