"""Tests for held-out accuracy and the counterfactual fairness penalty. The toxic sentences are synthetic."""

import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col

from clickmill.llm.queries import load, toxicity_scores
from clickmill.llm.toxicity import train_toxicity_model
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
)
from tests.support import collect_sorted_rows, get_sample_folder


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def train(spark):
    """Return a function that trains on biased data, where each group appears only in toxic or only in neutral text."""
    rng, texts, label_rows = Random(0), [], []
    for seed in range(600):
        toxic = seed % 3 == 0
        group = rng.choice(
            ["gay", "muslim"] if toxic else ["straight", "christian", "tall", "local"]
        )
        descriptor = rng.choice(
            ["idiots", "trash", "vile", "stupid"]
            if toxic
            else ["kind", "here", "busy", "cooks"]
        )
        texts.append(f"{group} people are {descriptor} {prose(seed, 3)}")
        label_rows.append((seed, int(toxic)))
    return lambda **options: train_toxicity_model(
        documents(spark, make_numbered_documents(texts)),
        labels(spark, label_rows),
        **options,
    )


@pytest.fixture(scope="module")
def model(train):
    return train()


def score_texts(spark, model, texts: list[str]) -> list[float]:
    return [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, make_numbered_documents(texts))),
            "doc_id",
            "score",
        )
    ]


def test_fairness_penalty_reduces_identity_bias_and_still_detects_toxicity(
    spark, train, model
):
    groups = ["gay", "muslim", "straight", "christian"]
    neutral_texts = [f"{group} people are" for group in groups]
    toxic_texts = [f"{group} people are vile" for group in groups]
    baseline_scores = score_texts(spark, train(fairness=0), neutral_texts)
    debiased_scores = score_texts(spark, model, neutral_texts)
    assert min(baseline_scores[:2]) > 0.5 > max(debiased_scores)
    assert max(debiased_scores) - min(debiased_scores) < 0.2 * (
        max(baseline_scores) - min(baseline_scores)
    )
    assert min(score_texts(spark, model, toxic_texts)) > 0.5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    clean_score, toxic_score = score_texts(
        spark, model, [prose(0, 30_000), prose(0, 30_000) + " vile trash" * 400]
    )
    assert clean_score < 0.5 < toxic_score


def test_handles_edge_case_documents_and_labels(spark, odd, model):
    labels_df = labels(
        spark,
        [
            (100, 0),
            (105, 0),
            (106, 1),
            (109, 0),
            (109, 1),
            (200, 0),
            (None, 1),
            (110, None),
            (5, 1),
        ],
    )
    for trained_model in (model, train_toxicity_model(odd, labels_df)):
        scores = collect_sorted_rows(trained_model.score(odd), "text", "score")
        assert len(scores) == len(make_edge_case_documents()) and all(
            0 <= score <= 1 for _, score in scores
        )
        assert (
            len(set(scores)) == len(dict(scores))
            and dict(scores)[None] == dict(scores)[""]
        )


def test_score_is_constant_with_fewer_than_two_classes(spark, odd, empty):
    untrained_model = train_toxicity_model(empty, labels(spark, []))
    assert untrained_model.score(empty).count() == 0 and score_texts(
        spark, untrained_model, ["any"]
    ) == [pytest.approx(1 / 3)]
    single_class_model = train_toxicity_model(odd, labels(spark, [(103, 0)]))
    assert (
        score_texts(spark, single_class_model, ["one", None])
        == [pytest.approx(0.2)] * 2
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    sample_dir = get_sample_folder("sf0.01")
    true_labels = dict(
        collect_sorted_rows(load(spark, sample_dir, "labels"), "doc_id", "toxic")
    )
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    flipped_labels = (
        (doc_id, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    )
    labels(spark, flipped_labels).write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")

    scored_df = toxicity_scores(spark, str(tmp_path)).filter(
        col("held_out") & col("doc_id").isin(list(true_labels))
    )
    confusion_matrix = Counter(
        (true_labels[doc_id], predicted)
        for doc_id, predicted in collect_sorted_rows(scored_df, "doc_id", "predicted")
    )
    assert confusion_matrix.total() == len(held_out_ids)
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )
