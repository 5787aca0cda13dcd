"""End-to-end tests for the text processing CLI commands, from input tables to written output."""

import json
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.sql import DataFrame

from clickmill import schemas
from clickmill.llm.cli import JOBS, main
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    PAGES,
    make_numbered_documents,
    prose,
    get_tokenizer_path,
)
from tests.support import data_files, collect_sorted_rows, save


@pytest.fixture
def stored(tmp_path) -> Callable[..., str]:
    file_ids = count()
    return lambda rows, schema=DOCUMENTS: save(
        tmp_path / f"input_{next(file_ids)}.parquet", rows, schema
    )


@pytest.fixture
def run(spark, warehouse) -> Callable[..., int]:
    def run_command(command: str, **options) -> int:
        options["metadata"] = warehouse.metadata
        return main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )

    return run_command


@pytest.fixture
def result(spark, run, tmp_path_factory) -> Callable[..., DataFrame]:
    def run_and_read_output(command: str, **options) -> DataFrame:
        output_path = tmp_path_factory.mktemp("output")
        assert run(command, output=output_path, **options) == 0
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.mark.parametrize("command", JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_runs_are_logged_and_output_is_not_overwritten(
    spark, run, stored, journal, tmp_path
):
    benchmark_path = stored([{"item_id": 1, "text": "one two three"}], BENCHMARK)
    options = {
        "documents": stored(make_numbered_documents(["Two, three!", "one three"])),
        "benchmark": benchmark_path,
        "window": 2,
    }
    output_path = tmp_path / "clean"
    assert run("decontaminate", output=output_path, **options) == 0
    original_files = data_files(output_path)
    assert run("decontaminate", output=output_path, **options) == 2
    assert data_files(output_path) == original_files and collect_sorted_rows(
        spark.read.parquet(str(output_path)), "doc_id"
    ) == [(1,)]
    assert collect_sorted_rows(journal.runs(), "status", "rows_processed") == [
        ("failed", None),
        ("success", 1),
    ]


def test_missing_input_table_returns_error_code(run, tmp_path):
    assert (
        run("drop-junk", documents=tmp_path / "absent", output=tmp_path / "output") == 2
    )


def test_drop_seen_lines_deduplicates_across_batches(result, stored, tmp_path):
    result(
        "drop-seen-lines",
        documents=stored(make_numbered_documents(["All rights reserved"], 7)),
        runs=tmp_path / "runs",
    )
    second_batch_df = result(
        "drop-seen-lines",
        documents=stored(make_numbered_documents(["News\nall rights reserved"])),
        runs=tmp_path / "runs",
    )
    assert collect_sorted_rows(second_batch_df, "text") == [("News",)]


def test_pages_are_filtered_and_extracted(result, stored):
    html = "<nav>Home</nav><article><p>Rain &amp; sun</p></article>"
    pages_path = stored(
        [
            {"url": f"https://example.{suffix}/", "html": html}
            for suffix in ("com", "net")
        ],
        PAGES,
    )
    labels_path = stored(
        [{"url": "x", "blocked": False}],
        schemas.table(url=schemas.TEXT, blocked=schemas.FLAG),
    )
    allowed_df = result(
        "filter-urls",
        pages=pages_path,
        rules=json.dumps({"net/": "block"}),
        labelled=labels_path,
    )
    assert collect_sorted_rows(allowed_df, "host") == [("example.com",)]
    assert (
        collect_sorted_rows(result("extract-articles", pages=pages_path), "text")
        == [("Rain & sun",)] * 2
    )


def test_filter_commands_apply_options(result, stored):
    corpus_path = stored(
        make_numbered_documents([prose(1, 30), prose(1, 30), "short"])
        + make_numbered_documents([prose(2, 30)], 3, source="books")
    )
    assert collect_sorted_rows(
        result("drop-junk", documents=corpus_path, min_words=20), "doc_id"
    ) == [(0,), (1,), (3,)]
    assert collect_sorted_rows(
        result("drop-near-duplicates", documents=corpus_path, max_distance=0), "doc_id"
    ) == [(0,), (2,), (3,)]
    books_only_targets = json.dumps({"source": {"books": 1}})
    assert collect_sorted_rows(
        result(
            "mix-sources",
            documents=corpus_path,
            keep_share=1,
            targets=books_only_targets,
        ),
        "doc_id",
    ) == [(3,)]


def test_column_names_are_configurable(result, stored):
    corpus_path = stored(
        [
            *make_numbered_documents(["the first answer"]),
            *make_numbered_documents(["a question", "neither"], 1, lang="de"),
        ]
    )
    benchmark_schema = schemas.table(item_id=schemas.ID, q=schemas.TEXT, a=schemas.TEXT)
    benchmark_path = stored(
        [{"item_id": 1, "q": "A question?", "a": "First answer."}], benchmark_schema
    )
    assert collect_sorted_rows(
        result(
            "decontaminate", documents=corpus_path, benchmark=benchmark_path, fields="a"
        ),
        "doc_id",
    ) == [(1,), (2,)]
    options = {
        "keep_share": 1,
        "targets": json.dumps({"topic": {"en": 1}}),
        "topic_column": "lang",
    }
    assert collect_sorted_rows(
        result("mix-sources", documents=corpus_path, **options), "doc_id"
    ) == [(0,)]


def test_url_rules_can_be_loaded_from_table(result, stored):
    pages_path = stored(
        [
            {"page_id": 0, "url": "x://a.example/"},
            {"page_id": 1, "url": "x://b.example/"},
        ],
        PAGES,
    )
    rule_rows = [
        {"rule": "example/", "verdict": "allow"},
        {"rule": "a.example/", "verdict": "block"},
    ]
    rules_path = stored(
        rule_rows, schemas.table(rule=schemas.TEXT, verdict=schemas.TEXT)
    )
    assert collect_sorted_rows(
        result("filter-urls", pages=pages_path, rule_table=rules_path), "page_id"
    ) == [(1,)]


def test_secret_toxicity_and_token_commands(result, stored, tmp_path):
    # This password is fake test data.
    corpus_path = stored(make_numbered_documents(["password=madeup1", ""]))
    samples_path = stored(
        [], schemas.table(sample=schemas.TEXT, is_random=schemas.FLAG)
    )
    assert collect_sorted_rows(
        result("list-secrets", documents=corpus_path, samples=samples_path)
    ) == [(0, "assign", 9, 16)]
    labels_path = stored(
        [{"doc_id": 0, "toxic": False}],
        schemas.table(doc_id=schemas.ID, toxic=schemas.FLAG),
    )
    assert (
        result("score-toxicity", documents=corpus_path, labels=labels_path)
        .filter("score < 0.5")
        .count()
        == 2
    )
    index_df = result(
        "write-tokens",
        documents=corpus_path,
        store=tmp_path / "store",
        tokenizer=get_tokenizer_path(),
        end_id=2,
    )
    first_entry, second_entry = collect_sorted_rows(
        index_df, "doc_id", "start", "n_tokens"
    )
    assert second_entry == (1, first_entry[2], 1)
