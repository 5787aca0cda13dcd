"""Pipeline tests on a corpus seeded with low-quality text, duplicates and benchmark contamination."""

from itertools import accumulate

import pytest

import corpus_pipeline
from clickmill.llm.token_store import TokenStore
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, save

QUESTION = prose(999, 20)


@pytest.fixture
def folder(tmp_path):
    save(tmp_path / "benchmark.parquet", [{"item_id": 1, "text": QUESTION}], BENCHMARK)
    return tmp_path


def test_each_stage_removes_only_expected_documents(spark, folder):
    clean_rows = make_numbered_documents(
        map(prose, range(150))
    ) + make_numbered_documents(map(prose, range(150, 200)), 150, source="books")
    low_quality_rows = make_numbered_documents(
        ["too short", prose(300).replace(" ", " | "), "again " * 200], 1000
    )
    duplicate_rows = make_numbered_documents(
        [
            prose(0),
            prose(1).replace(" ", "  "),
            prose(301, 9000),
            prose(301, 9000) + " more",
        ],
        2000,
    )
    contaminated_rows = make_numbered_documents(
        [f"{prose(302)} {QUESTION.lower()}"], 3000
    )
    docs_df = documents(
        spark, clean_rows + low_quality_rows + duplicate_rows + contaminated_rows
    )
    input_ids, removed_by_stage = set(collect_sorted_rows(docs_df, "doc_id")), {}

    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == DOCUMENTS.names
        stage(spark, docs_df, str(folder)).write.parquet(str(folder / name))
        docs_df = spark.read.parquet(str(folder / name))
        output_ids = set(collect_sorted_rows(docs_df, "doc_id"))
        input_ids, removed_by_stage[name] = output_ids, {
            doc_id for (doc_id,) in input_ids - output_ids
        }

    unsampled_ids = removed_by_stage.pop("mixing")
    assert list(removed_by_stage.values()) == [
        {1000, 1001, 1002},
        {2000, 2001, 2003},
        {3000},
        set(),
    ]
    assert (
        len(unsampled_ids & set(range(150))) / 150
        > len(unsampled_ids & set(range(150, 200))) / 50
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_full_pipeline_handles_edge_case_rows_and_empty_input(spark, folder, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(folder / "documents.parquet")
    )
    result = collect_sorted_rows(
        corpus_pipeline.run(spark, str(folder)), "start", "n_tokens"
    )
    assert bool(result) == bool(rows)
    assert [start for start, _ in result] == [
        0,
        *accumulate(length for _, length in result),
    ][:-1]


def test_cli_writes_readable_token_store(spark, folder, monkeypatch, capsys):
    save(
        folder / "documents.parquet",
        make_numbered_documents(map(prose, range(20))),
        DOCUMENTS,
    )
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", str(folder), str(folder / "store")]
    )
    corpus_pipeline.main()
    stored_count = TokenStore(spark, str(folder / "store")).read().count()
    assert 0 < stored_count < 20 and capsys.readouterr().out.startswith(
        f"{stored_count} documents"
    )
