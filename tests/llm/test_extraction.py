"""Tests for main text extraction from web pages. All pages and URLs are synthetic."""

from __future__ import annotations

import html
import re
import time

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from kitwatch.llm import arrays, queries
from kitwatch.llm.extraction import (
    LineBlockConfig,
    extract_main_text,
    find_dense_regions,
)
from kitwatch.llm.markup import strip_markup
from kitwatch.schemas import LONG, TEXT, build_schema
from tests.llm.support import generate_text
from tests.support import create_df, rows

PAGES = build_schema(page_id=LONG, url=TEXT, html=TEXT)

ONE, TWO, THREE, FOUR = (generate_text(seed, 40) for seed in range(4))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p>"
ARTICLE_TEXT = f"Title {ONE} Short. Part {TWO}"
LINKS = "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a></li>' for n in range(8))
ASIDE = generate_text("aside", 25)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(('c', n), 60)}</p></div>"
    for n in range(9)
)

LAYOUTS = {
    "named by its elements": (
        f"<header><h1>Site</h1><p>{ASIDE}</p></header><nav><ul>{LINKS}</ul></nav><main><article>"
        f"{ARTICLE_HTML}<footer>{ASIDE}</footer></article><aside>{ASIDE}</aside></main>"
        f"<form><p>{ASIDE}</p><input></form><footer>{ASIDE}</footer>",
        ARTICLE_TEXT,
    ),
    "named by its classes": (
        f'<div class="cookieNotice">{ASIDE}</div><div class="post">{ARTICLE_HTML}'
        f'<div id="reader_comments">{COMMENTS}</div></div><div class=sidebar>{FOUR * 9}</div>',
        ARTICLE_TEXT,
    ),
    "without any names": (
        f"<div><div>Site</div><div>{ASIDE}</div></div><div><ul>{LINKS}</ul></div><div>{ASIDE}</div>"
        f"<div><div>{ARTICLE_HTML}</div><div><h3>More</h3><ul>{LINKS}</ul><p>{ASIDE}</p></div></div>"
        f"<div><h3>Said</h3>{COMMENTS}</div><div>&copy; {ASIDE}</div>",
        ARTICLE_TEXT,
    ),
    "laid out as a table": (
        f"<table><tr><td>Site<tr><td><ul>{LINKS}</ul><td>{ARTICLE_HTML}<td>{ASIDE}<tr><td>Imprint</table>",
        ARTICLE_TEXT,
    ),
    "with a division for each paragraph": (
        f"<div><ul>{LINKS}</ul></div><div><div>{ONE}</div><div>Short.</div><div>{TWO}</div></div>"
        f"<div>{ASIDE}</div>",
        f"{ONE} Short. {TWO}",
    ),
    "with line breaks for paragraphs": (
        f"<div>{ASIDE}</div><div>{ONE}<br><br>Short.<br><br>{TWO}</div><div>{ASIDE}</div>",
        f"{ONE} Short. {TWO}",
    ),
    "in sections": (
        f"<div>{ASIDE}</div><div><h1>Title</h1><section><h2>A</h2><p>{ONE}</p></section>"
        f"<section><h2>B</h2><p>{TWO}<p>{THREE}</section></div><div><div>{ASIDE}</div></div>",
        f"Title A {ONE} B {TWO} {THREE}",
    ),
    "interrupted": (
        f'<div>{ARTICLE_HTML}<div class="ad"><p>{ASIDE}<p>Buy</div><ul>{LINKS}</ul><p>{THREE}</p>'
        f'<div class="ad">{ASIDE}</div><p>End.</p></div><div>{ASIDE}</div>',
        f"{ARTICLE_TEXT} {THREE} End.",
    ),
    "with lists, quotes and tables": (
        f"<div>{ARTICLE_HTML}<ul><li>a<li>b</ul><blockquote>c</blockquote>"
        f"<table><tr><td>1<td>2<tr><td>3<td>4</table><pre>x\n  y</pre></div><div>{ASIDE}</div>",
        f"{ARTICLE_TEXT} a b c 1 2 3 4 x y",
    ),
    "with highlighted code": (
        f'<article><p>{ONE}</p><pre>x = 1 <span class="hljs-comment"># why</span></pre>'
        '<p>Write <code><i class="token comment">// note</i></code><i class="comments">3</i></p>'
        f'<code>unclosed<div class="ad">{ASIDE}</div></article>',
        f"{ONE} x = 1 # why Write // note unclosed",
    ),
    "with headings and table heads that are called headers": (
        f'<article><h1 class="page-header">Title</h1><p>{ONE}</p><h2 class="sectionHeader">Part'
        '</h2><table><thead class="table-header"><tr class="header"><th>Year</tr></thead>'
        '<tr><td>2020</table><h2 class="comments-header">3 comments</h2></article>',
        f"Title {ONE} Part Year 2020",
    ),
    "with a heading and a row for its own header": (
        f'<h1 class="header">Site</h1><table><tr class="header"><td>{FOUR * 20}<tr><td>{ARTICLE_HTML}',
        ARTICLE_TEXT,
    ),
    "wrapped in a form": (
        f"<form><nav>{ASIDE}</nav><div>{ARTICLE_HTML}</div></form>",
        ARTICLE_TEXT,
    ),
    "wrapped in misleading classes": (
        f'<body class="comments"><div class="has-sidebar"><div class="menu-closed">{ARTICLE_HTML}',
        ARTICLE_TEXT,
    ),
    "with articles for comments and teasers": (
        f"<article><h2>Also</h2>{ASIDE}</article><article><header><h1>Title</h1>by someone</header>"
        f"<p>{ONE}</p><article>{FOUR * 3}</article></article>",
        f"Title {ONE}",
    ),
    "with a tiny article": (
        f"<div>{FOUR}</div><article><p>Hi.</p></article>{ASIDE}",
        "Hi.",
    ),
    "without an article": (
        f"<nav>{ASIDE}</nav><ul>{LINKS}</ul><footer>{FOUR}</footer>",
        "",
    ),
    "with two equal stretches": ("<div><p>a<p>b</div><div><p>c<p>d</div>", "a b"),
    "with markup that looks like text": (
        '<?xml version="1.0"?><!DOCTYPE html><title>a<b</title><script>t="</p><p>no"</script>'
        '<STYLE>p>a{}</STYLE ><P title="a > b">1 < 2, un<B>bro</B>ken<!-- <p>no --><br>next '
        '<span hidden>no</span><i style="display: none">no</i><svg/><button>no</button>'
        "<span class=\"share\">no</span>end<img alt='>'><script>never closed",
        "1 < 2, unbroken next end",
    ),
    "with character references": (
        f"<p> &lt;b&gt;\t&amp;amp;\r\n&eacute;&#233;&#xE9;&nbsp;&#128512; AT&T &#{'9' * 5000}; ",
        "<b> &amp; ééé 😀 AT&T �",
    ),
}


@pytest.fixture(scope="module")
def extracted(spark) -> dict[str, str]:
    pages_df = create_df(
        spark, PAGES, [(0, name, page) for name, (page, _) in LAYOUTS.items()]
    )
    return dict(rows(extract_main_text(pages_df), "url", "text"))


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_main_text_for_each_layout(extracted, name):
    assert extracted[name] == LAYOUTS[name][1]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 0, 0, 1, 4, 9]), max_size=20),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_dense_regions_match_per_page_reference_scan(pages, window):
    pages = [page + [0] * window for page in pages]
    expected, offset = [], 0
    for page in pages:
        window_sums = [sum(page[line : line + window]) for line in range(len(page))]
        start = None
        for line, length in enumerate(page):
            if start is None and length:
                start = line
            elif start is not None and not window_sums[line]:
                if max(window_sums[start:line]) >= min(max(window_sums), 8):
                    expected.append((offset + start, offset + line))
                start = None
        offset += len(page)

    bounds = arrays.lengths_to_bounds([len(page) for page in pages])
    regions = find_dense_regions(
        np.concatenate(pages), bounds, LineBlockConfig(window, surge=8)
    )
    assert list(zip(*regions)) == expected


@pytest.mark.parametrize(
    "piece",
    [
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<script ",
        "<div>",
        "<b>x",
        "</b>",
        "<nav>x",
        "&",
    ],
)
def test_unterminated_markup_is_stripped_in_linear_time(piece):
    start_time = time.process_time()
    strip_markup(piece * 100_000, border=3)
    assert time.process_time() - start_time < 10


def test_extracts_text_for_every_edge_case_row(spark):
    paragraphs = [generate_text(("long", n), 300) for n in range(800)]
    pages = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "plain  text"),
        *[(3, "u", "<p>é😀")] * 2,
    ]
    pages += [(3, "v", "<p>" + "<p>".join(paragraphs)), (4, "u", "y" * 70_000)]
    conflicting_columns = dict.fromkeys(["text", "n_chars", "a.b"], lit(7))
    pages_df = create_df(spark, PAGES, pages).withColumns(conflicting_columns)

    assert rows(extract_main_text(pages_df)) == [
        (None, "u", "plain text", 10, 1),
        (1, "u", "", 0, 0),
        (2, None, "", 0, 0),
        *[(3, "u", "é😀", 2, 1)] * 2,
        (3, "v", " ".join(paragraphs), len(" ".join(paragraphs)), 800),
        (4, "u", "y" * 70_000, 70_000, 1),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
    invalid_utf8_df = pages_df.limit(1).withColumn(
        "html", unhex(lit("61FF")).cast("string")
    )
    assert extract_main_text(invalid_utf8_df).first()["text"] == "a�"


def test_main_texts_query_returns_complete_articles(spark, data_dir):
    def extract_article(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = pq.read_table(data_dir / "sf0.01/pages.parquet").to_pylist()
    expected = [
        (p["page_id"], p["url"], text := extract_article(p["html"]), len(text))
        for p in pages
    ]
    result_df = queries.main_texts(spark, str(data_dir / "sf0.01"))
    assert rows(result_df, "page_id", "url", "text", "n_chars") == sorted(expected)
