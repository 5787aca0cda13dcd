"""Tests that raked probabilities match the target marginals and that sampling follows those probabilities."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from clickmill.llm.mixing import profile_documents, sample_mixture, build_sampling_plan
from clickmill.llm.raking import rake_probabilities
from clickmill.llm.rows import BROADCAST_BYTES
from clickmill.session import setting
from tests.effort import measured
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
)
from tests.support import order, collect_sorted_rows

TARGETS = {
    "topic": {0: 1, 1: 1},
    "lang": {"en": 2, None: 1},
    "source": {"web": 5, "books": 3, "code": 2},
}


def cells(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "source string, lang string, tokens long")


@pytest.fixture(scope="module")
def described(spark):
    rng, rows = Random(0), []
    for row_key in range(20_000):
        source = rng.choices(["web", "books", "code", "spam"], [14, 3, 2, 1])[0]
        lang = rng.choices(["en", None], [4 if source == "web" else 1, 1])[0]
        rows.append(
            (
                row_key,
                source,
                lang,
                int(rng.random() < (0.3 if lang else 0.6)),
                rng.randint(1, 200),
            )
        )
    return spark.createDataFrame(
        rows, "row_key long, source string, lang string, topic int, n_tokens long"
    )


def test_expected_and_sampled_tokens_match_all_target_marginals(described):
    plan_rows = build_sampling_plan(described, TARGETS, keep_share=0.4).collect()
    token_budget = 0.4 * sum(row.n_tokens for row in plan_rows)
    for dimension, weights in TARGETS.items():
        expected_shares, sampled_shares = Counter(), Counter()
        for row in plan_rows:
            expected_shares[row[dimension]] += (
                row.n_tokens * row.probability / token_budget
            )
            sampled_shares[row[dimension]] += row.n_tokens * row.sampled / token_budget
        target_shares = {
            value: weights.get(value, 0) / sum(weights.values())
            for value in expected_shares
        }
        assert expected_shares == pytest.approx(
            target_shares, abs=1e-3
        ) and sampled_shares == pytest.approx(target_shares, abs=0.025)


def test_sampling_depends_on_seed_but_not_partitioning(described):
    def collect_sampled_keys(df, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            build_sampling_plan(df, {"source": 0.5}, seed=seed).filter("sampled"),
            "row_key",
        )

    assert (
        collect_sampled_keys(described, 1)
        == collect_sampled_keys(described.repartition(7), 1)
        != collect_sampled_keys(described, 2)
    )


@pytest.mark.parametrize("local_cells", [100, 0])
def test_local_and_distributed_raking_match_hand_computed_values(spark, local_cells):
    cells_df = cells(
        spark, [("a", "x", 600), ("a", None, 200), ("b", "x", 150), ("b", None, 50)]
    )
    raked_df = rake_probabilities(
        cells_df, {"source": 0, "lang": 0}, keep_share=0.12, local_cells=local_cells
    )
    assert collect_sorted_rows(raked_df) == [
        ("a", None, 0.15),
        ("a", "x", 0.05),
        ("b", None, 0.6),
        ("b", "x", 0.2),
    ]


def test_undersized_source_is_fully_sampled_and_shortfall_is_redistributed(spark):
    cells_df = cells(
        spark, [("a", "x", 800), ("b", "x", 190), ("c", "x", 10), ("d", "x", 0)]
    )
    raked_df = rake_probabilities(
        cells_df,
        {"source": {"a": 1, "b": 1, "c": 1, "d": 1, "absent": 1}},
        keep_share=0.5,
    )
    assert collect_sorted_rows(raked_df) == [("a", 0.375), ("b", 1), ("c", 1)]


def test_conflicting_targets_emit_warning(spark):
    cells_df = cells(spark, [("a", "x", 100), ("b", "y", 100)])
    targets = {"lang": 0, "source": {"a": 3, "b": 1}}
    with pytest.warns(UserWarning, match="not all met"):
        assert collect_sorted_rows(
            rake_probabilities(cells_df, targets, keep_share=0.2),
            "source",
            "probability",
        ) == [("a", 0.3), ("b", 0.1)]


def test_texts_with_the_same_keyword_share_a_topic(spark):
    texts = [
        "Gardens and gardens or kitchens",
        "the the the gardens windows",
        "no long word",
    ]
    rows = collect_sorted_rows(
        profile_documents(
            documents(spark, make_numbered_documents(texts)), topics=1000
        ),
        "doc_id",
        "n_tokens",
        "topic",
    )
    assert rows == [(0, 5, rows[0][2]), (1, 5, rows[0][2]), (2, 3, None)]


def test_topic_and_token_columns_override_estimates(spark):
    rows = [
        (0, "law", 7),
        (1, "law", None),
        (2, "law", -3),
        (3, "art", 5),
        (4, None, 5),
    ]
    metadata_df = spark.createDataFrame(rows, "doc_id long, subject string, length int")
    corpus_df = metadata_df.withColumns(
        {"text": lit("two words"), "lang": lit("en"), "source": lit("web")}
    )
    assert collect_sorted_rows(
        profile_documents(corpus_df, tokens_column="length"), "doc_id", "n_tokens"
    ) == list(enumerate([7, 0, 0, 5, 5]))
    profiled_df = profile_documents(corpus_df, topic_column="subject")
    assert collect_sorted_rows(profiled_df, "doc_id", "topic", "n_tokens") == [
        (*row[:2], 2) for row in rows
    ]
    sampled_df = sample_mixture(
        corpus_df,
        topic_column="subject",
        tokens_column="length",
        targets={"topic": {"law": 1}},
        keep_share=1.0,
    )
    assert sampled_df.columns == corpus_df.columns and collect_sorted_rows(
        sampled_df, "doc_id"
    ) == [(0,)]


def test_full_budget_drops_only_edge_case_rows_without_tokens(odd, no_broadcasts):
    sampled_df = sample_mixture(odd, keep_share=1.0)
    assert sampled_df.columns == odd.columns
    rows_with_tokens = [
        (row["doc_id"], row["text"])
        for row in make_edge_case_documents()
        if (row["text"] or "").strip()
    ]
    assert collect_sorted_rows(sampled_df, "doc_id", "text") == sorted(
        rows_with_tokens, key=order
    )


def test_duplicate_rows_get_same_sampling_decision(spark):
    rows = make_numbered_documents(f"document {i}" for i in range(100))
    counts_df = sample_mixture(documents(spark, rows * 2)).groupBy("doc_id").count()
    sampled_doc_count, min_copies = counts_df.agg(count("*"), F.min("count")).first()
    assert 40 < sampled_doc_count < 80 and min_copies == 2


def test_mixing_matches_sampling_plan_without_shuffling_or_writing_documents(
    spark, tmp_path
):
    web_rows = make_numbered_documents(f"keyword{i % 5} {i}" for i in range(4000))
    corpus_df = documents(
        spark,
        web_rows
        + make_numbered_documents(["gardens and more"] * 1000, 4000, source="books"),
    )
    # The broadcast limit is large enough for the raking cells, but not for a list of rejected documents.
    with setting(spark, BROADCAST_BYTES, 10_000), setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        with measured(spark, tmp_path / "log") as metrics:
            sampled_ids = collect_sorted_rows(sample_mixture(corpus_df), "doc_id")
    assert sampled_ids == collect_sorted_rows(
        build_sampling_plan(profile_documents(corpus_df)).filter("sampled"), "doc_id"
    )
    assert metrics["shuffled"] < 500 and metrics["written"] < 500


def test_handles_empty_input(empty):
    assert sample_mixture(empty).count() == 0
