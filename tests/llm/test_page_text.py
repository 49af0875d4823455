"""Tests for main-text extraction. All pages built here are synthetic."""

import html
import re
from collections import Counter

import pytest

from innflow.llm import queries
from innflow.llm.page_templates import find_invalid_classes, extract_article_text
from innflow.llm.page_text import infer_templates, extract_main_text
from innflow.llm.page_tokens import parse_page
from tests.llm.corpus import prose, sample_rows, with_conflicting_columns
from tests.support import get_data_set_path, create_df, collect_rows

# Layouts without semantic markup, so boilerplate can only be detected by comparing pages.
LAYOUTS = {
    "plain.example": """
        <div><h1>The Plain Gazette</h1><a href="/">Home</a> <a href="/{n}">Issue {n}</a></div>
        <div><div>{aside}</div><div><h1>{title}</h1><p>Share this story with a friend.</p>{body}
        {optional}</div><div><h3>Letters</h3>{letters}</div></div>
        <div>All rights reserved.</div>""",
    "table.example": """
        <table><tr><td><a href="/">Home</a><br><a href="/a">Archive</a><td class="c2">
        <h1>{title}</h1>{body}<td>{aside}<tr><td>{legal}</table>""",
    "apart.example": """
        <h1>{title}</h1><div class="q">{legal}<br>{legal}</div><div class="r">{body}</div>
        <div class="s">{aside}</div>""",
}

# A page that puts non-article text in its host's usual main-content element.
OUTLIER_LAYOUT = '<div class="r">{aside}</div><div><h1>{title}</h1>{body}</div>'


def extract_text_rows(spark, rows):
    pages = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    return collect_rows(extract_main_text(pages, infer_templates(pages)))


def test_extracts_exact_article_text_from_sample_pages(spark):
    def get_article_text(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (page_id, url, get_article_text(markup), len(get_article_text(markup)))
        for page_id, url, markup in sample_rows("pages")
    ]
    assert (
        collect_rows(queries.page_texts(spark, get_data_set_path("sf0.01"))) == expected
    )


def test_templates_remove_boilerplate_without_semantic_markup(spark):
    rows, expected = [], []
    for n in range(36):
        host, layout = list(LAYOUTS.items())[n % 3]
        layout = OUTLIER_LAYOUT if n == 35 else layout
        blocks = [prose(n, 5), *(prose(100 * n + i, 30) for i in range(2 + n % 4))]
        blocks[2:2] = ["A line that many writers quote."] * (n % 5 < 3)
        sections = {
            "title": blocks[0],
            "body": "".join(f"<p>{block}</p>" for block in blocks[1:]),
            "aside": prose(-n - 1, 12),
            "legal": prose(0, 300),
            "optional": '<div class="z">Become a member today.</div>' * (n % 2),
            "letters": "".join(
                f"<div>{prose(9000 + n + i, 35)}</div>" for i in range(n % 7)
            ),
        }
        rows.append((n, f"https://{host}/{n}", layout.format(n=n, **sections)))
        expected.append(" ".join(blocks))
    assert [text for _, _, text in extract_text_rows(spark, rows)] == expected


def test_removes_boilerplate_from_minority_layouts_of_a_host(spark):
    majority_layout = (
        '<div class="news"><h1>{}</h1><p>Share this story.</p><p>{}</p><p>{}</p></div>'
    )
    minority_layout = (
        '<div class="blog"><h1>{}</h1><p>Views are our own.</p><p>{}</p><p>{}</p></div>'
    )
    nested_layout = minority_layout.replace(
        "</h1>", '</h1><div class="z">From the archive.</div>'
    )
    blockquote_layout = majority_layout.replace(
        "<p>{}</p></div>", "<blockquote>{}</blockquote></div>"
    )
    rows, expected = [], []
    for n, layout in enumerate(
        [majority_layout] * 500
        + [minority_layout] * 45
        + [nested_layout] * 4
        + [blockquote_layout] * 4
    ):
        seed = -9000 if layout == blockquote_layout else n
        blocks = [prose(seed, 6), prose(seed + 1000, 30), prose(seed + 2000, 30)]
        rows.append((n, f"https://large.example/{n}", layout.format(*blocks)))
        expected.append(" ".join(blocks))
    assert [text for _, _, text in extract_text_rows(spark, rows)] == expected


def test_extracts_text_from_edge_case_rows(spark):
    duplicate_html = "<h1>Same</h1><p>Same text</p>"
    long_text = prose(1, 40_000)
    rows = [
        (1, None, "<p>No address"),
        (2, "nonsense", None),
        (3, "http://a.example", ""),
    ]
    rows += [
        (None, "http://a.example", "<div>" * 20_000 + long_text),
        *[(5, "//b.example", duplicate_html)] * 6,
    ]
    texts = ["No address", "", "", " ".join(long_text.split()), *["Same Same text"] * 6]
    expected = [(*row[:2], text) for row, text in zip(rows, texts, strict=True)]
    assert Counter(extract_text_rows(spark, rows)) == Counter(expected)
    assert extract_text_rows(spark, []) == []


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>a<b>b</b> &amp;amp; &#x41;&nbsp;&eacute<br>1 < 2", "ab &amp; A é 1 < 2"),
        ('<P title="a>b">x<SCRIPT>"</p><!--"</Script>y<!-- <p>z --><style>p{}', "xy"),
        (
            "<p>a <span hidden>b</span><svg><text>c</text></svg><a href=x>d</a>.<p class=",
            "a d.",
        ),
        (
            "<form><nav>Menu</nav><h1>T</h1><p>Text</p><form>Name</form></form>",
            "T Text",
        ),
        (
            "<header>Site</header><article><header><h1>T</h1></header>x<footer>f</article>",
            "T x",
        ),
        (
            '<div class="has-sidebar"><p>x<div id="userComments"><article>reply</div></div>',
            "x",
        ),
        (
            '<article><p>x<div class="ad-slot">buy</div><ul><li>y<li>z</ul></article>',
            "x y z",
        ),
        (
            "<main><p>Some text<ul><li><a href=a>More</a><li><a href=b>Other</a></ul>",
            "Some text",
        ),
        (
            '<div class="sidebar-left"><article><h1>T</h1>x</article></div><footer>Imprint',
            "T x",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_article_text_without_a_template(markup, text):
    assert extract_article_text(parse_page(markup), None) == text


@pytest.mark.parametrize(
    ("tokens", "broken"),
    [
        ([1, 4, 5, 4, 9, 5, 2, 3], set()),
        ([1, 4, 2, 5, 3], {1}),
        ([1, 3, 2, 4, 5], {0}),
        ([4], {1}),
    ],
)
def test_equivalence_classes_must_be_ordered_and_nested(tokens, broken):
    assert find_invalid_classes(tokens, [[1, 2, 3], [4, 5]]) == broken
