"""Tests for main text extraction from HTML. The inline pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablecraft.llm.__main__ import main
from tablecraft.llm.html_text import (
    cluster_threshold,
    extract_page_text,
    gaussian_smooth,
    extract_main_text,
)
from tablecraft.llm.inputs import PAGES
from tests.support import assert_same_rows, collect_rows

LONG_PARAGRAPH = " ".join(
    ["The river rose all night, and the town moved its books upstairs."] * 6
)
LINKS = "".join(f'<li><a href="/{n}">Section number {n}</a></li>' for n in range(8))
ARTICLE_HTML = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>Then: rain.</p><ul><li>one<li>two</ul><p>{LONG_PARAGRAPH}<p>End."
ARTICLE_TEXT = f"Flood\n{LONG_PARAGRAPH}\nThen: rain.\none\ntwo\n{LONG_PARAGRAPH}\nEnd."
HTML_FRAGMENTS = [
    *"< > </ <! <![ <? -- & &# ; / = ' p div td li a script x".split(),
    " ",
]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir, tmp_path):
    expected = []
    for page_id, url, page in collect_rows(PAGES.load(spark, sample_dir)):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    main(["page_texts", sample_dir, f"{tmp_path}/texts"])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/texts"), expected)


def test_text_ratios_identify_article_without_semantic_markup():
    page = (
        f"<div><div><b>The</b> <i>Daily</i> Site</div><ul>{LINKS}</ul></div>"
        f"<div><div>{ARTICLE_HTML}</div>"
        f"<div><h3>More</h3><ul>{LINKS}</ul><p>Buy our mug today.</p></div></div>"
        '<div>All rights reserved. <a href="/t">Terms</a></div>'
    )
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        f"<aside><p>{LONG_PARAGRAPH}</p></aside>",
        f'<div class="cookieNotice">{LONG_PARAGRAPH}</div>',
        f'<section id="reader-comments"><article><p>{LONG_PARAGRAPH}</p></article></section>',
        f"<form><label>{LONG_PARAGRAPH}</label><input name=q><button>Go</button></form>",
        f'<div role="contentinfo">{LONG_PARAGRAPH}</div>',
        f'<p style="display: none">{LONG_PARAGRAPH}</p><!-- {LONG_PARAGRAPH} -->',
        f'<script>let a = "</p>{LONG_PARAGRAPH}";</script><style>p {{ margin: 0 }}</style>',
    ],
    ids=range(7),
)
@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_removes_boilerplate_inside_and_outside_article(furniture, wrapper):
    page = f'<body class="sidebar">{furniture}<{wrapper}>{furniture}{ARTICLE_HTML}</{wrapper}>{furniture}'
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "wrapper",
    [
        '<form method="post" action="/story">',
        '<div class="content-sidebar-wrap">',
        '<form><div id="page" class="sticky-header"><div>',
        '<article class="post tag-social comments-open">',
        '<div class="sidebar-right"><article>',
    ],
    ids=range(5),
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapper):
    comments = f'<div class="comments">{f"<p>{LONG_PARAGRAPH}</p>" * 9}</div>'
    page = (
        f"<div>Skip to the text</div><ul>{LINKS}</ul>{wrapper}{ARTICLE_HTML}{comments}"
    )
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("tag", ["header", 'div class="masthead"'])
def test_boilerplate_with_title_is_not_treated_as_content_wrapper(tag):
    masthead = (
        f"<{tag}><h1>The Daily Site</h1><p>News since 1901.</p></{tag.split()[0]}>"
    )
    assert extract_page_text(f"{masthead}<div>{ARTICLE_HTML}</div>") == ARTICLE_TEXT


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f'<form><p>{LONG_PARAGRAPH}</p></form><div class="cookies">{LONG_PARAGRAPH}</div>'
        )
        == ""
    )


def test_heading_anchors_and_syntax_highlighting_are_not_boilerplate():
    heading = '<h2 id="social-cost"><a href="#social-cost">Social cost</a></h2>'
    code = '<pre><code>x = 1 <span class="comment"># metres</span></code></pre>'
    page = f"<article>{ARTICLE_HTML}{heading}{code}</article>"
    assert extract_page_text(page) == f"{ARTICLE_TEXT}\nSocial cost\nx = 1 # metres"


def test_smoothing_keeps_short_block_only_near_long_blocks():
    blocks = [
        LONG_PARAGRAPH,
        "Then: rain.",
        LONG_PARAGRAPH,
        f"<ul>{LINKS}</ul>",
        "Then: buy.",
    ]
    assert extract_page_text(
        "".join(f"<div>{block}</div>" for block in blocks)
    ) == "\n".join(blocks[:3])


def test_prefers_short_article_over_long_surrounding_text():
    article = "<article><header><h1>Hi</h1></header><p>Short.</article>"
    assert (
        extract_page_text(
            f"<div>{LONG_PARAGRAPH}</div>{article}<div>{LONG_PARAGRAPH}</div>"
        )
        == "Hi\nShort."
    )


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<p>\n Caf&eacute; &amp;&#32;<b>t</b>ea&nbsp;\t&lt;3, see <a href=x>this</a>.<br>Next"
    assert extract_page_text(page) == "Café & tea <3, see this.\nNext"


def test_out_of_range_character_reference_becomes_replacement_character():
    assert extract_page_text(f"a&#{'9' * 5000};b&#99999999;") == "a\ufffdb\ufffd"


def test_smoothing_and_clustering_match_known_values():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 10.0, 0, 0, 0]), 1.0)
    assert smoothed.round(1).tolist() == [0, 0.5, 2.4, 4, 2.4, 0.5, 0]
    assert cluster_threshold(np.array([9.0, 1, 2, 8, 1, 10])) == 8


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_markup_never_raises(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def test_extract_main_text_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "<ul>" + LINKS,
        "no tags",
        "no tags",
        "<div>" * 50_000 + "<p>deep" * 20_000,
    ]
    pages_df = spark.createDataFrame(
        [(page, 1) for page in pages], "html string, text int"
    )
    expected = ["", "", "", "no tags", "no tags", "\n".join(["deep"] * 20_000)]
    assert collect_rows(pages_df.select("text", extract_main_text("html"))) == [
        (1, text) for text in expected
    ]
    assert pages_df.limit(0).select(extract_main_text("html")).collect() == []
