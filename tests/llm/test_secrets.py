"""Tests for secret spans against a Python regex reference, and for the Markov model on unseen strings.

All keys and passwords in this module are fake test data.
"""

import hashlib
import math
import re
import string
from random import Random

import pytest
from pyspark.sql.functions import lit

from clickmill.llm.markov import generate_training_samples, train_randomness_model
from clickmill.llm.queries import load, secret_spans
from clickmill.llm.secrets import PATTERN_KINDS, find_secrets
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import order, collect_sorted_rows, get_sample_folder

IDENTIFIERS = """getElementsByClassName AbstractSingletonProxyFactoryBean DEFAULT_RETRY_TIMEOUT_MILLIS
internationalization usr/local/share/documentation background-color-primary test_parse_header_v2 1700000000000000
ConcurrentModificationException quarterly_report_2024 com/example/weather/forecast Donaudampfschifffahrt""".split()


@pytest.fixture(scope="module")
def model(spark):
    return train_randomness_model(
        generate_training_samples(
            documents(spark, make_numbered_documents(map(prose, range(50)))), size=8000
        )
    )


def reference_spans(
    text: str | None, whole: bool = False
) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [(assignment_pattern, 2, 6), ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24)]
    spans = [
        (match.start(0 if whole else group), rule_index, match.end(group))
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        (PATTERN_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(spans)
    ]


def test_pattern_spans_match_reference_for_random_and_edge_case_texts(
    spark, model, capsys
):
    rng = Random(0)
    fragments = [
        "token",
        "API_key",
        "Passwd",
        "ſecret",
        ": ",
        " = ",
        "abc",
        "12345",
        "AKIA",
        *"=\"'😀\n ",
    ]
    fragments += ["0123456789ab", "ABCDEFGH", "token: token: abcdefg"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(300)]
    texts += [
        "a" * 23,
        "a" * 24,
        "AKIA" + "A" * 15,
        "AKIA" + "A" * 16,
        "é token=abcdef" * 20_000,
    ]
    rows = make_numbered_documents(texts, 1000) + make_edge_case_documents()
    scanned_df = find_secrets(
        with_conflicting_columns(documents(spark, rows)).repartition(4), model
    )

    actual = [
        (
            row["doc_id"],
            [
                tuple(span.values())
                for span in row["secrets"]
                if span["kind"] != "random"
            ],
        )
        for row in scanned_df.select("doc_id", "secrets").toArrow().to_pylist()
    ]
    assert sorted(actual, key=order) == sorted(
        ((row["doc_id"], reference_spans(row["text"])) for row in rows), key=order
    )
    scanned_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_detects_unlabelled_keys_without_flagging_identifiers(spark, model):
    rng = Random(0)
    alphanumerics = string.ascii_letters + string.digits
    alphabets = [
        alphanumerics,
        alphanumerics + "+/",
        alphanumerics + "-_",
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(28, 48)))
        for alphabet in alphabets
        for _ in range(60)
    ]
    texts = [f"語 see {token}, then." for token in keys + IDENTIFIERS]
    scanned_rows = find_secrets(
        documents(spark, make_numbered_documents(texts)), model
    ).collect()
    flagged_tokens = {
        row.text[span.start : span.end]
        for row in scanned_rows
        for span in row.secrets
        if span.kind == "random"
    }
    assert flagged_tokens <= set(keys) and len(flagged_tokens) >= 0.97 * len(keys)


def test_log_likelihood_ratio_uses_smoothed_counts(spark):
    samples = [("a", True), ("b", False), ("b", False), (None, True), ("a", None)]
    model = train_randomness_model(
        spark.createDataFrame(samples, "sample string, is_random boolean")
    )
    log_ratio = spark.range(1).select(model.log_likelihood_ratio(lit("a"))).first()[0]
    assert log_ratio == pytest.approx(
        math.log((1 + 100 * 2 / 68) / 101 / (100 * 1 / 69 / 102)), abs=0.001
    )


def test_training_and_scanning_handle_empty_input(spark, empty):
    untrained_model = train_randomness_model(generate_training_samples(empty).limit(0))
    assert set(untrained_model.log_ratios) == {0}
    assert find_secrets(empty, untrained_model).count() == 0


def test_secret_spans_query_covers_full_assignments_and_filters_by_value_length(
    spark, tmp_path
):
    # These credentials are fake test data.
    cases = {
        f'😀 Token = "{"ab" * 12}"': (1, 0, 1, "assign:2:35,hex:11:35"),
        f"my_apikey':AKIA{'Z' * 16}": (1, 1, 0, "assign:3:31,access:11:31"),
        "password=short\x00\r\nsecret:madeup": (1, 0, 0, "assign:17:30"),
        "token: token: abcdefg": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    documents(spark, make_numbered_documents(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert (
        collect_sorted_rows(secret_spans(spark, str(tmp_path)).drop("spans"))
        == expected
    )


def test_secret_spans_query_matches_reference_on_sample_data(spark):
    folder, expected = get_sample_folder("sf0.01"), []
    for doc_id, text in collect_sorted_rows(
        load(spark, folder, "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text, whole=True)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS),
                digest,
            )
        )
    assert collect_sorted_rows(secret_spans(spark, folder).drop("spans")) == expected
