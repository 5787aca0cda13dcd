"""Tests for text statistics against a pure-Python reference, and for robust estimates against known distributions."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from clickmill.llm.quality import drop_low_quality, evaluate_quality
from clickmill.llm.queries import load, quality_outliers
from clickmill.llm.robust import chi_square_quantile, fit_mcd
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import order, collect_sorted_rows, get_sample_folder

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        row["doc_id"],
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def collect_rejected_ids(df) -> set[int]:
    return {
        doc_id
        for doc_id, is_kept in collect_sorted_rows(df, "doc_id", "kept")
        if not is_kept
    }


def test_statistics_match_reference_for_random_edge_case_and_boundary_texts(
    spark, capsys
):
    rng = Random(0)
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        "".join(rng.choices("ab1#<é  \n\n\r", k=rng.randint(0, 200)))
        for _ in range(150)
    ]
    texts += [" ".join(distinct_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(distinct_words[:count] + distinct_words[:15]) for count in (44, 45)
    ]
    rows = make_numbered_documents(texts, 1000) + make_edge_case_documents()
    evaluated_df = evaluate_quality(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(evaluated_df, *COUNT_COLUMNS) == sorted(
        map(plain_counts, rows), key=order
    )
    assert set(collect_sorted_rows(evaluated_df, "base_failed", "kept")) <= {
        (True, False),
        (False, True),
        (False, False),
    }
    evaluated_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_mcd_is_robust_when_one_third_of_points_are_outliers(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.8, 0], [1.8, 1, 0], [0, 0, 0.25]])
    inliers = rng.multivariate_normal([1, 2, 3], covariance, 4000)
    outliers = rng.multivariate_normal([9, -6, 3], np.eye(3), 2000)
    points = [("mixed", point) for point in [*inliers.tolist(), *outliers.tolist()]] + [
        ("single", [5.0, 5.0, 5.0])
    ]
    fits = {
        row.group: row
        for row in fit_mcd(
            spark.createDataFrame(points, ["group", "vector"]), [0.05] * 3
        ).collect()
    }

    assert np.allclose(fits["mixed"].centre, [1, 2, 3], atol=0.1)
    assert np.allclose(
        np.linalg.inv(np.reshape(fits["mixed"].precision, (3, 3))),
        covariance,
        rtol=0.15,
        atol=0.05,
    )
    assert np.allclose(fits["single"].precision, (400 * np.eye(3)).ravel())


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=0.001)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.455, abs=0.001)


def test_outliers_are_detected_per_source_with_language_fallback_for_small_sources(
    spark,
):
    rows = make_numbered_documents(map(prose, range(150)))
    rows += make_numbered_documents(
        (prose(seed).upper() for seed in range(60)), 1000, source="telegrams"
    )
    rows += make_numbered_documents(
        [prose(0).upper(), prose(1).replace(" ", " | "), prose(2).replace(" ", "### ")],
        2000,
    )
    rows += make_numbered_documents(
        [prose(3)], 3000, source="telegrams"
    ) + make_numbered_documents([prose(4).upper(), prose(5)], 4000, source="tiny")
    # Hundreds of duplicates of one low-quality text must not skew the baseline.
    rows += make_numbered_documents([prose(6).replace(" ", " & ")] * 400, 5000)
    assert collect_rejected_ids(evaluate_quality(documents(spark, rows))) == {
        2000,
        2001,
        2002,
        3000,
        4000,
        *range(5000, 5400),
    }


def test_filter_preserves_columns_and_valid_edge_case_rows(odd, no_broadcasts):
    filtered_df = drop_low_quality(odd)
    assert filtered_df.columns == odd.columns
    assert [row[0] for row in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        None,
        -7,
        105,
        109,
        110,
        200,
        200,
        200,
        2**62,
    ]


def test_handles_empty_input_and_all_rows_failing_base_rules(spark, empty):
    assert drop_low_quality(empty).count() == 0
    assert collect_sorted_rows(
        evaluate_quality(documents(spark, make_numbered_documents(["short"]))), "kept"
    ) == [(False,)]


def test_quality_predictions_agree_with_sample_labels(spark):
    folder = get_sample_folder("sf0.01")
    labelled_df = (
        quality_outliers(spark, folder)
        .join(load(spark, folder, "labels"), "doc_id")
        .filter("n_words >= 50")
    )
    confusion_matrix = Counter(collect_sorted_rows(labelled_df, "quality", "kept"))
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]
    )
