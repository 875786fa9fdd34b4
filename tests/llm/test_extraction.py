"""Test that main text extraction recovers known articles from generated HTML pages. All sites are synthetic."""

from __future__ import annotations

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorloom.llm.extraction import extract_main_text
from sensorloom.llm.markup import read_page
from sensorloom.llm.queries import page_texts
from sensorloom.llm.templates import main_text
from tests.llm.corpus import generate_random_words, with_clashing_columns

SCHEMA = "page_id bigint, url string, html string"
# Only the first two templates identify their sections with semantic tags or descriptive class names and IDs.
SITE_TEMPLATES = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1></header>{paragraphs}"
        "<aside>{teaser}</aside></article><section id='comments'>{comments}</section></main><footer>Legal</footer>"
    ),
    "named": (
        "<form><div class='page has-sidebar'><div class='cookie-notice'>We use cookies</div><div class='post'>"
        "<h1>{title}</h1>{paragraphs}<div class='adSlot'>{teaser}</div></div>"
        "<div id='sidebar'>{teaser}</div></div></form>"
    ),
    "opaque": (
        "<div class=k1>{links}</div><div class=k2><div class=k3><h1>{title}</h1><div class=k4>{paragraphs}"
        "<p>Please tell your friends about us</p></div></div><div class=k5>{comments}</div></div>"
        "<div class=k6>{teaser}</div>"
    ),
    "flat": "<div class=top>Welcome to this site</div><div><h1>{title}</h1>{paragraphs}{comments}</div><p>{links}",
    "table": "<table><tr><td>{links}<td><h1>{title}</h1>{paragraphs}<td>{teaser}</table><center>All rights reserved",
}


def build_page(rng, site):
    def generate_sentence(max_words):
        return " ".join(
            generate_random_words(rng, rng.randint(max_words // 2, max_words))
        )

    title = generate_sentence(6)
    paragraphs = [generate_sentence(40) + " <&>" for _ in range(rng.randint(2, 6))]
    comment_template = (
        "<div class=c1><div class=c2>{}</div><div class=c3>{}</div></div>"
    )
    body = SITE_TEMPLATES[site].format(
        title=title,
        paragraphs="".join(
            f"<p>{html.escape(paragraph)}</p>" for paragraph in paragraphs
        ),
        links=" | ".join(
            f"<a href='/{word}'>{word}</a>" for word in generate_random_words(rng, 8)
        ),
        teaser=generate_sentence(10),
        comments="".join(
            comment_template.format(generate_sentence(2), generate_sentence(50))
            for _ in range(rng.randint(0, 8))
        ),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{body}",
        "\n".join([title, *paragraphs]),
    )


def test_extracts_articles_from_every_site_template(spark):
    rng = random.Random(18)
    cases = [
        (site, *build_page(rng, site)) for site in SITE_TEMPLATES for _ in range(20)
    ]
    rows = [
        (page_id, f"https://{site}.example.org/{page_id}", page)
        for page_id, (site, page, _) in enumerate(cases)
    ]
    for row in extract_main_text(
        spark.createDataFrame(rows, SCHEMA).repartition(5)
    ).collect():
        assert row.text == cases[row.page_id][2], row.url


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain  text\n only", "plain text only"),
        (
            "<p>a &amp;amp; b&#33; &eacute;<b>t</b>&#xE9;<br>c < d<p>e",
            "a &amp; b! été\nc < d\ne",
        ),
        (
            "<script>var end = '</p>';</script><p title='a > b'>x<!-- <p>y -->z</p><style>p {}",
            "xz",
        ),
        (
            "<article><p><b>one<br><p>two <a href=x>link</a></p><ul><li>a<li>b</ul></article>",
            "one\ntwo link\na\nb",
        ),
        (
            "<p>seen<span hidden>not</span><button>nor</button></p><div style='display: none'>nor</div>",
            "seen",
        ),
        ("<nav>only a menu</nav><footer>and a footer</footer>", ""),
    ],
)
def test_extracts_single_page_without_site_template(page, text):
    assert main_text(read_page(page), None) == text


@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/='\" x&",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<li>",
                "<td>",
                "<a>",
                "<h1>",
                "<!--",
                "<form>",
            ]
        )
    )
)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text(read_page("".join(fragments)), None)
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    rng = random.Random(19)
    duplicate_page, *other_pages = (build_page(rng, "semantic") for _ in range(8))
    cases = [("copies", *duplicate_page)] * 9 + [
        ("mixed", *page) for page in [duplicate_page] * 7 + other_pages
    ]
    rows = [
        (page_id, f"http://{host}.example.org/", page)
        for page_id, (host, page, _) in enumerate(cases)
    ]
    assert all(
        row.text == cases[row.page_id][2]
        for row in extract_main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    )


def test_handles_edge_case_rows_large_pages_and_empty_input(spark):
    long_page = "<article>" + "<p>word word</p>" * 50_000
    deep_page = "<div><b>" * 20_000 + "deep" + "</i>" * 20_000
    rows = [
        (1, None, "<p>a"),
        (2, "no url", None),
        (3, "//h", ""),
        (None, "//h", "<p>b"),
        (4, "//h", long_page),
    ]
    pages_df = with_clashing_columns(
        spark.createDataFrame([*rows, rows[0], (5, "//deep", deep_page)], SCHEMA)
    )
    actual = sorted(
        (row.page_id or 0, row.text) for row in extract_main_text(pages_df).collect()
    )
    assert actual == [
        (0, "b"),
        (1, "a"),
        (1, "a"),
        (2, ""),
        (3, ""),
        (4, "\n".join(["word word"] * 50_000)),
        (5, "deep"),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_returns_article_element_text_for_each_page(spark, tables):
    expected = {}
    for page in spark.read.parquet(f"{tables}/pages.parquet").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page.page_id] = (page.url, text, len(text))
    assert {
        row.page_id: row[1:] for row in page_texts(spark, tables).collect()
    } == expected
