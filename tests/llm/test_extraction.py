"""Tests for main text extraction, using synthetic pages with known article text."""

import pytest

from clickmill.llm.extraction import extract_main_text, infer_content_paths
from clickmill.llm.outline import Outline
from tests.llm.corpus import PAGES, prose, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

ONE = prose(1, 29)
TWO = prose(2, 28)
OTHER = prose(3, 20)
MENU_HTML = "<ul>" + "<li><a href=/x>Another page</a>" * 4 + "</ul>"


def extract_single_page(markup: str) -> str:
    outline = Outline(markup)
    return outline.text(best_candidate) if (best_candidate := outline.best()) else ""


def pages(spark, rows: list[tuple]):
    return frame(
        spark, [dict(zip(PAGES.names, row, strict=True)) for row in rows], PAGES
    )


@pytest.mark.parametrize(
    "markup",
    [
        f"<header>Site</header><nav>{MENU_HTML}</nav><main><article><h1>Title</h1><p>{ONE}<p>{TWO}</article>"
        f"<section id=comments><article><p>{OTHER * 9}</article></section></main><footer>{OTHER}</footer>",
        f"<div class='page sidebar-left'><div class=sideBar>{OTHER}</div><div class=story><h1>Title</h1><p>{ONE}</p>"
        f"<div class='ad-slot'>{OTHER}</div><p>{TWO}<span class=share>Share</span></p>{MENU_HTML}</div></div>",
        f"<FORM><TABLE><TR><TD>{MENU_HTML}<TD><H1>Title</H1>{ONE}<BR><BR>{TWO}<TR><TD>{OTHER}</TABLE></FORM>",
        f"<div><h1>Title</h1><div class=part><p>{ONE}</div><aside>{OTHER}</aside><div class=part>{TWO}</div></div>",
        f"<article><header><h1>Title</h1></header><section><p><b>{ONE}</section><form><p>Your mail <input></form>"
        f"<p hidden>{OTHER}</p><p style='display: none'>{OTHER}</p><section>{TWO}<button>Like</button></section>",
        f"<title>No</title><style>p{{}}</style><div data-x='a>b'><h1>Title</h1><!-- <p>no --><p>{ONE}"
        f"<script>document.write('</div><p>no')</script><svg/><p>{TWO}</b></i></div><div role=banner>{OTHER * 9}",
        f"<div class=sidebar-layout><div class=k1><h2>Title</h2><p>{ONE}<p>{TWO}"
        f"<div class=k2><h3>9 Comments</h3><p>{OTHER * 9}</div></div><ul><li>{OTHER}</ul></div>",
    ],
    ids=["semantic", "named", "table", "parts", "sections", "broken", "nameless"],
)
def test_single_page_extraction_removes_boilerplate(markup):
    assert extract_single_page(markup) == f"Title\n{ONE}\n{TWO}"


def test_html_entities_are_decoded_once_and_whitespace_is_collapsed():
    markup = "<div><p> a &lt;b&gt; &amp;amp; &#233;&#x1F600;\n\t x<i>y</i> <a href=z>z</a> 1 < 2<p> <p>end</div>"
    assert extract_single_page(markup) == "a <b> &amp; é😀 xy z 1 < 2\nend"


@pytest.mark.parametrize(
    "debris", ["<div>", "<b>", "</p>", "<!--", "<a x='", "<script ", "<", "&#9", "9"]
)
def test_malformed_html_parses_in_linear_time(debris):
    # Synthetic malformed input, long enough that a quadratic parser would effectively hang.
    assert extract_single_page("<p>text &#" + debris * 100_000).startswith("text")


def make_blog_page(entry_id: int, article: str, comments: str) -> str:
    return f"<div class='x1 entry-{entry_id}'><p>{article}</p></div><div class=x2><p>{comments}</p></div>"


def test_host_content_path_selects_article_over_longer_comments(spark, no_broadcasts):
    rows = [
        (
            page_id,
            f"https://BLOG.example/{page_id}",
            make_blog_page(page_id, ONE, "Nice"),
        )
        for page_id in range(8)
    ]
    rows += [(8, "http://blog.example?p", make_blog_page(8, "Brief", TWO))]
    rows += [(9, "http://blog.example", make_blog_page(9, "", TWO))]
    rows += [
        (10, "http://blog.example/about", f"<main>{OTHER}</main>"),
        (11, "http://other.example", rows[8][2]),
    ]
    pages_df = pages(spark, rows)
    assert dict(collect_sorted_rows(infer_content_paths(pages_df)))["blog.example"] == [
        "body>div.entry-#.x1",
        "body>div.x2",
    ]
    texts = [
        text
        for _, text in collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "text"
        )
    ]
    assert texts == [*[ONE] * 8, "Brief", "", OTHER, TWO]


def test_handles_edge_case_rows(spark):
    long_text = prose(4, 60_000)
    cases = [
        (None, None, None, ""),
        (1, "http://a.example/", "", ""),
        (
            2,
            "http://a.example/",
            f"<nav>{MENU_HTML}</nav><div class=ad>{ONE}</div>",
            "",
        ),
        (3, "no scheme", "plain text", "plain text"),
        *[(4, None, "<div><p>" + long_text.replace("\n", "<p>"), long_text)] * 2,
        (
            5,
            "http://tie.example/",
            "<div class=b>longer</div><div class=a>one</div>",
            "one",
        ),
        (
            6,
            "http://tie.example/",
            "<div class=b>two</div><div class=a>longer</div>",
            "longer",
        ),
    ]
    result_df = extract_main_text(
        with_conflicting_columns(pages(spark, [case[:3] for case in cases]))
    )
    assert collect_sorted_rows(result_df, "page_id", "text", "host", "paths") == [
        (case[0], case[3], "mine", "mine") for case in cases
    ]


def test_handles_empty_input(spark):
    assert extract_main_text(pages(spark, [])).count() == 0
