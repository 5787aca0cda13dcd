"""Tests for line deduplication against a dict-based reference, and for sorted run maintenance."""

from importlib import resources
from random import Random

import duckdb
import pyarrow as pa
import pytest

from clickmill.llm.line_dedup import dedup_batch, dedup_lines
from clickmill.llm.queries import repeated_lines
from clickmill.llm.sorted_runs import SortedRuns
from clickmill.sources.files import HadoopFileSystem
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)
from tests.support import (
    assert_same_table,
    order,
    collect_sorted_rows,
    get_sample_folder,
)


def reference_dedup(rows: list[dict]) -> list[tuple]:
    owner_by_line, results = {}, []
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        lines = (row["text"] or "").split("\n")
        retained_lines = []
        for line in lines:
            dedup_key = line.encode().strip().lower().decode()
            if (
                len(dedup_key) < 10
                or owner_by_line.setdefault(dedup_key, row["doc_id"]) == row["doc_id"]
            ):
                retained_lines.append(line)
        results.append(
            (
                row["doc_id"],
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results, key=order)


def outcome(table) -> list[tuple]:
    return collect_sorted_rows(table, "doc_id", "text", "n_lines", "n_dropped")


def make_random_documents(count: int) -> list[dict]:
    rng = Random(0)
    lines = [
        "",
        "123456789",
        "1234567890",
        " \tTen Letters\r",
        "ten letters",
        "TEN LETTERÉ",
        "ten letteré",
        "語" * 9,
    ]
    lines += ["\u00a0ten letters", *(f"line number {i}" for i in range(count))]
    return make_numbered_documents(
        "\n".join(rng.choices(lines, k=rng.randint(1, 12))) for _ in range(count)
    )


@pytest.mark.parametrize("batches", [1, 4])
def test_result_is_independent_of_batch_count(spark, batches):
    rows = make_random_documents(60)
    assert outcome(
        dedup_lines(documents(spark, rows[::-1]), batches, fan_in=2)
    ) == reference_dedup(rows)


def test_handles_edge_case_rows(odd, no_broadcasts):
    result = dedup_lines(odd, batches=2).toArrow()
    assert outcome(result) == reference_dedup(make_edge_case_documents())
    assert set(collect_sorted_rows(result, "row_key", "dropped", "a.b")) == {
        ("mine",) * 3
    }


def test_handles_empty_input(empty):
    assert dedup_lines(empty).count() == 0


def test_incremental_jobs_reuse_sorted_runs_and_compact_by_level(spark, tmp_path):
    rows = make_random_documents(50)
    path = str(tmp_path / "my runs")
    results = []
    for start in range(0, 50, 10):
        runs = SortedRuns(spark, path, buckets=2 + start, fan_in=2)
        results += outcome(
            dedup_batch(documents(spark, rows[start : start + 10]), runs)
        )
    assert results == reference_dedup(rows)
    assert (sorted(runs.levels.values()), runs.buckets, len(runs.unused_runs())) == (
        [0, 2],
        2,
        5,
    )
    assert spark.catalog.listTables() == []


def test_uncommitted_batch_is_ignored_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    rows = make_random_documents(20)
    path = str(tmp_path / "runs")
    dedup_batch(documents(spark, rows[:10]), SortedRuns(spark, path))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HadoopFileSystem, "commit_json")
        dedup_batch(documents(spark, rows[15:]), SortedRuns(spark, path))
    for _attempt in range(2):
        assert (
            outcome(dedup_batch(documents(spark, rows[10:]), SortedRuns(spark, path)))
            == reference_dedup(rows)[10:]
        )


def test_stored_runs_use_sort_merge_join_without_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    runs = SortedRuns(spark, str(tmp_path / "runs"))
    line_owners_df = spark.range(50).selectExpr(
        "unhex(md5(string(id))) AS line_hash", "id AS owner"
    )
    runs.claim(line_owners_df)
    runs.claim(line_owners_df)
    original_write = runs._write
    monkeypatch.setattr(runs, "_write", lambda df: df.explain() or original_write(df))
    runs.claim(line_owners_df)
    plan = capsys.readouterr().out
    assert (
        plan.count("SortMergeJoin"),
        plan.count("Bucketed: true"),
        plan.count("Exchange"),
    ) == (2, 2, 1)


def test_repeated_lines_query_matches_reference_sql(spark):
    folder = get_sample_folder("sf0.001")
    sql = (resources.files("clickmill.llm") / "sql" / "repeated_lines.sql").read_text(
        "utf-8"
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        assert_same_table(repeated_lines(spark, folder), pa.table(connection.sql(sql)))
