"""Tests for URL rules on hand-computed cases, and for the tree model on held-out synthetic URLs."""

from random import Random

import pytest

from clickmill.llm.queries import URL_RULES
from clickmill.llm.url_filter import classify_urls, lexical_features, train_url_model
from clickmill.llm.urls import apply_url_rules
from tests.llm.corpus import PAGES, prose, with_conflicting_columns
from tests.support import frame, collect_sorted_rows


def pages(spark, urls: list[str | None]):
    return frame(
        spark,
        [{"page_id": page_id, "url": url} for page_id, url in enumerate(urls)],
        PAGES,
    )


def test_uses_longest_matching_rule_and_falls_back_to_model(spark):
    cases = [
        (
            "https://A.Example.COM/en/1?x=/y#z",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("https://myexample.com/en/1", "myexample.com", "/en/1", "com/", "allow"),
        ("https://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        *[("x://net/es/\nb://c", "net", "/es/\nb://c", "net/es/", "block")] * 2,
        (
            "http://a.com/" + "é" * 100_000,
            "a.com",
            "/" + "é" * 100_000,
            "com/",
            "allow",
        ),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(pages(spark, [case[0] for case in cases])), URL_RULES
    )
    rows = collect_sorted_rows(
        classified_df,
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        "verdict",
        "block_chance",
        "features",
    )
    for (_, *actual, probability, passthrough_value), (*expected, verdict) in zip(
        rows, cases, strict=True
    ):
        assert (
            actual
            == [*expected, verdict or ("block" if probability > 0.5 else "allow")]
            and passthrough_value == "mine"
        )


def make_rule_table(spark, rows):
    return spark.createDataFrame(list(rows), "rule string, verdict string")


def test_rule_table_and_mapping_give_same_results(spark, no_broadcasts):
    rng = Random(0)

    def random_host_and_path() -> str:
        host = ".".join(rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, 3)))
        return "/".join(
            [host, *rng.choices(["a", "ab", "😀", ""], k=rng.randint(0, 3))]
        )

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(60)}
    pages_df = with_conflicting_columns(
        pages(spark, [None, "", *(f"x://{random_host_and_path()}" for _ in range(600))])
    )
    from_table_df, from_mapping_df = (
        apply_url_rules(pages_df, rule_set)
        for rule_set in (make_rule_table(spark, rules.items()), rules)
    )
    assert from_table_df.columns == from_mapping_df.columns and collect_sorted_rows(
        from_table_df
    ) == collect_sorted_rows(from_mapping_df)
    assert set(collect_sorted_rows(from_mapping_df, "verdict")) == {
        ("allow",),
        ("block",),
        (None,),
    }


def test_large_blocklist_with_edge_case_rules(spark):
    blocklist_df = spark.range(100_000).selectExpr(
        "concat('big.example/', id, '/') AS rule", "'block' AS verdict"
    )
    edge_case_rules = [
        ("big.example/", "allow"),
        ("big.example/7/", "allow"),
        ("other.example/", None),
        (None, "block"),
    ]
    pages_df = pages(
        spark, ["x://m.big.example/7/a", "x://big.example/7", "x://other.example/"]
    )
    result_df = apply_url_rules(
        pages_df, blocklist_df.union(make_rule_table(spark, edge_case_rules))
    )
    expected = [
        (0, "big.example/7/", "block"),
        (1, "big.example/", "allow"),
        (2, None, None),
    ]
    assert collect_sorted_rows(result_df, "page_id", "rule", "verdict") == expected
    assert (
        collect_sorted_rows(
            classify_urls(pages_df, make_rule_table(spark, [])), "rule", "verdict"
        )
        == [(None, "allow")] * 3
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(pages_df, make_rule_table(spark, [("a/", "deny")]))


def test_lexical_features_of_one_url(spark):
    features = {name: value.alias(name) for name, value in lexical_features().items()}
    row = (
        pages(spark, ["x://a-1.a-1./b/22?c=1&&d#e&f"])
        .select(*features.values())
        .first()
    )
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.host_hyphens,
        row.parameters,
    ) == (28, 2, 2, 2, 2)
    assert (row.digit_ratio, row.host_digit_ratio, row.host_entropy) == pytest.approx(
        (5 / 28, 0.25, 2)
    )


def test_classifies_held_out_hosts_by_lexical_features_and_suffix(spark, no_broadcasts):
    rng, labelled_urls = Random(0), []
    for seed in range(1200):
        site, section, page = prose(seed, 3).lower().split()
        candidates = [
            (f"https://{site}{seed}.example/{section}/{page}.html", False),
            (f"https://www.{site}{seed}.test/{section}?page={seed % 9}", False),
            (f"https://{site}{seed}.invalid/{section}/{page}.html", True),
            (f"https://{site}{seed}.example/{section}/{page}.msix", True),
            (
                f"http://{rng.getrandbits(48):x}-win.test/{page}?a={rng.getrandbits(30)}&b=1&c=2",
                True,
            ),
        ]
        labelled_urls.append(rng.choices(candidates, [3, 3, 1, 1, 1])[0])
    train_df, test_df = (
        spark.createDataFrame(split, ["url", "blocked"])
        for split in (labelled_urls[:900], labelled_urls[900:])
    )
    scores = collect_sorted_rows(
        train_url_model(train_df, max_examples=600, trees=5).score(test_df),
        "blocked",
        "block_chance",
    )
    assert (
        sum(blocked == (probability > 0.5) for blocked, probability in scores)
        >= 0.97 * 300
    )


@pytest.mark.parametrize(
    ("urls", "verdicts"),
    [([], []), (["x://a.org/"], ["allow"]), (["x://net/fr/", ""], ["block"] * 2)],
)
def test_no_labels_or_one_class(spark, urls, verdicts):
    assert [
        row.verdict for row in classify_urls(pages(spark, urls), URL_RULES).collect()
    ] == verdicts
