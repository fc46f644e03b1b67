"""Tests for article extraction from layouts with opaque class names. All pages are synthetic."""

import random

import pytest

from tablecraft.llm.html_text import extract_page_text

RNG = random.Random(3)


def random_sentence(n_words):
    words = (
        "".join(RNG.choices("aeilnorst", k=RNG.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


def wrap_in_tags(texts, opening="<p>", closing="</p>"):
    return "".join(f"{opening}{text}{closing}" for text in texts)


TITLE = random_sentence(6)
BODY = [random_sentence(n) for n in (60, 9, 80, 45, 70, 4)]
HEAD = f"<h1>{TITLE}</h1>"
EARLY = wrap_in_tags(BODY[:3])
LATE = wrap_in_tags(BODY[3:])
MENU = f"<ul>{wrap_in_tags([random_sentence(2) for _ in range(6)], '<li><a href=/a>', '</a></li>')}</ul>"
NOTICE = f'<div class="k1"><p>{random_sentence(55)}</p><button>Yes</button></div>'
SIDEBAR = f"<h3>{random_sentence(2)}</h3><p>{random_sentence(70)}</p>{MENU}"
FOOTER = f"<p>{random_sentence(65)}</p>"
ADVERT = f'<div class="k2"><p>{random_sentence(25)}</p><a href="/buy">{random_sentence(2)}</a></div>'

ARTICLES = {
    "plain": HEAD + EARLY + LATE,
    "lower title": f"<h2>{TITLE}</h2>{EARLY}{LATE}",
    "linked title": f'<h1><a href="/story">{TITLE}</a></h1>{EARLY}{LATE}',
    "title apart": f"<div>{HEAD}</div><div>{EARLY}{LATE}</div>",
    "standfirst": f"<div>{HEAD}<p>{BODY[0]}</p></div><div>{wrap_in_tags(BODY[1:])}</div>",
    "advert inside": HEAD + EARLY + ADVERT + LATE,
    "named parts": f'<div class="k3">{HEAD}{EARLY}</div>{ADVERT}<div class="k3">{LATE}</div>',
    "unnamed parts": f"{HEAD}<div>{EARLY}</div>{ADVERT}<div>{LATE}</div>",
    "sections": f"{HEAD}{EARLY}<section>{LATE}</section>",
    "wrapped paragraphs": HEAD
    + wrap_in_tags(BODY, '<div class="k4"><p>', "</p></div>"),
    "bare blocks": HEAD + wrap_in_tags(BODY, "<div>", "</div>"),
    "line breaks": HEAD + "<br><br>".join(BODY),
    "article": f"<article>{HEAD}{EARLY}{ADVERT}{LATE}<div><h3>More</h3>{MENU}</div></article>",
}

COMMENT_TEXTS = [random_sentence(n) for n in (90, 30, 120, 75, 100)]
COMMENT_SECTIONS = {
    "none": "",
    "one": f"<div><h3>1 so far</h3><div><b>ann</b><p>{COMMENT_TEXTS[0]}</p></div></div>",
    "named": f"<div>{wrap_in_tags(COMMENT_TEXTS, '<div><b>ann</b><p>', '</p></div>')}</div>",
    "dated": f"<ol>{wrap_in_tags(COMMENT_TEXTS, '<li><div>ann, 3 May 2021</div><p>', '</p></li>')}</ol>",
    "linked": wrap_in_tags(
        COMMENT_TEXTS, "<article><p>", '</p><a href="/answer">Answer</a></article>'
    ),
}

LAYOUTS = {
    "columns": f"{NOTICE}<div>{MENU}</div><div><div><div>@story</div>@comments</div>"
    f"<div>{SIDEBAR}</div></div><div>{FOOTER}</div>",
    "stacked": f'<div><h1><a href="/">Site</a></h1>{MENU}</div><div>{SIDEBAR}</div>'
    f"<div>@story</div>@comments<div>{FOOTER}</div>{NOTICE}",
    "table": f"<table><tr><td>{MENU}<tr><td>{SIDEBAR}<td>@story<td>{SIDEBAR}"
    f"<tr><td>@comments<tr><td>{FOOTER}</table>",
}


@pytest.mark.parametrize("story", ARTICLES)
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, story):
    page = LAYOUTS[layout].replace("@story", ARTICLES[story])
    actual = {
        name: extract_page_text(page.replace("@comments", html))
        for name, html in COMMENT_SECTIONS.items()
    }
    assert actual == dict.fromkeys(COMMENT_SECTIONS, "\n".join([TITLE, *BODY]))


@pytest.mark.parametrize("comments", ["dated", "linked"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_excludes_long_comments_nested_in_short_article(tag, comments):
    page = f"{MENU}<{tag}>{HEAD}<p>{BODY[3]}</p>{COMMENT_SECTIONS[comments]}</{tag}>"
    assert extract_page_text(page) == f"{TITLE}\n{BODY[3]}"


def test_prefers_titled_content_over_adjacent_article_elements():
    comments_html = wrap_in_tags(
        COMMENT_TEXTS, "<article><b>ann</b><p>", "</p></article>"
    )
    page = f"{MENU}<div>{ARTICLES['plain']}</div><div>{comments_html}</div>"
    assert extract_page_text(page) == "\n".join([TITLE, *BODY])


def test_extracts_comments_when_no_article_precedes_them():
    text = extract_page_text(f"{MENU}<div>{HEAD}{COMMENT_SECTIONS['dated']}</div>")
    assert all(comment in text for comment in COMMENT_TEXTS)


def test_includes_trailing_data_table_in_article():
    table = (
        "<table><tr><th>Year<th>Depth<tr><td>2020<td>3<tr><td>2021<td>4<br>or 5</table>"
    )
    text = extract_page_text(
        f"{MENU}<div>{HEAD}{EARLY}{table}</div><div>{FOOTER}</div>"
    )
    assert text.split("\n") == [
        TITLE,
        *BODY[:3],
        "Year",
        "Depth",
        "2020",
        "3",
        "2021",
        "4",
        "or 5",
    ]


def test_includes_sections_surrounding_long_subsection():
    long_subsection = f'<div class="k6"><h3>Inner</h3>{EARLY}{LATE}</div>'
    sections = f'<div class="k5"><h2>One</h2>{long_subsection}</div><div><h2>Two</h2><p>Brief.</p></div>'
    text = extract_page_text(f"{MENU}<div>{HEAD}{sections}</div><div>{SIDEBAR}</div>")
    assert text.split("\n") == [TITLE, "One", "Inner", *BODY, "Two", "Brief."]


def test_menus_delimit_article_when_page_has_no_layout_elements():
    page = (
        f"<body><p>Site</p>{MENU}{ARTICLES['plain']}{MENU}<p>All rights reserved.</p>"
    )
    assert extract_page_text(page) == "\n".join([TITLE, *BODY])


def test_random_markup_yields_subset_of_input_blocks():
    tags = "div td h1 h2 p li article main section aside form".split()
    fragments = [
        *(f"<{tag}>" for tag in tags),
        *(f"</{tag}>" for tag in tags),
        "<a href=/>",
        "</a>",
    ]
    blocks = [BODY[0], BODY[1], "2021"]
    fragments += [
        '<div class="k">',
        '<div class="ad">',
        *(f"{block}<br>" for block in blocks * 3),
    ]
    rng = random.Random(4)
    for _ in range(3000):
        page = "".join(rng.choices(fragments, k=rng.randrange(40)))
        assert set(extract_page_text(page).splitlines()) <= set(blocks)
