"""Test main text extraction on pages with known article content. All pages are synthetic."""

import html
import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from slopeworks.llm import jobs
from slopeworks.llm.main_text import SubtreeCounts, extract_main_text, with_main_text
from slopeworks.sources.tables import create_literal_df
from tests.llm.support import random_text, read_table_rows
from tests.support import collect_sorted_rows

A = random_text(70, 1)
B = random_text(40, 2)
C = random_text(90, 3)
NOISE = random_text(14, 4)
LINKS = "".join(f'<li><a href="/{n}">{random_text(2, n)}</a>' for n in range(9))
BODY = f"<p>{A}<p>Short.</p><p>{B}</p>"
COMMENTS = f'<div class="comment"><p>{C}</div>' * 6
ARTICLE = f"Title\n\n{A}\n\nShort.\n\n{B}"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>"
        f"<aside>{C}</aside><footer>{NOISE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{NOISE}</div><div><h1>Title</h1>{BODY}</div>"
        f'<div>{NOISE} <a href="/">Imprint</a></div>',
        f"<table><tr><td><ul>{LINKS}</ul><td><h1>Title</h1>{BODY}<tr><td>{NOISE}</table>",
        f'<div><h1>Title</h1><div>{BODY}</div></div><div id="readerComments"><p>{C}<p>{C}</div>',
        f'<form><div class="has-sidebar"><div><h1>Title</h1>{BODY}</div>'
        f'<div class="sidebar">{C}</div></div></form>',
        f'<article><header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">{NOISE}</div>'
        f"<section><p>Short.<p>{B}</section><ul>{LINKS}</ul><form>{NOISE}</form></article>",
        f'<title>Site</title><style>p{{}}</style><script>x = "</p>";</script><h1>Title</h1>{BODY}'
        f'<p hidden>{NOISE}</p><div style="display: none">{NOISE}</div><!-- {NOISE} -->',
    ],
    ids=[
        "marked up",
        "density alone",
        "table",
        "comments",
        "wrapped",
        "inserts",
        "unseen",
    ],
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == ARTICLE


@pytest.mark.parametrize(
    "story",
    [
        f'<article class="post category-social tag-cookies"><h1>Title</h1>{BODY}</article>',
        f'<div class="layout has-sidebar"><article><h1>Title</h1>{BODY}</article></div>',
        f'<main class="with-nav"><header><h1>Title</h1></header>{BODY}</main>',
        f'<main><article class="tag-ads"><h1>Title</h1>{BODY}</article>{COMMENTS}</main>',
    ],
    ids=["topics", "layout", "header of the main part", "within the main part"],
)
def test_prefers_article_with_boilerplate_class_over_long_comments(story):
    teaser = f'<div class="related"><article><h1>Other</h1><p>{C}</article></div>'
    assert extract_main_text(teaser + story + COMMENTS) == ARTICLE


def test_keeps_form_only_if_it_wraps_all_headings():
    assert (
        extract_main_text(
            f"<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div></form>"
        )
        == ARTICLE
    )
    survey = f"<form><h2>Tell us</h2><p>{C}<p>{C}</form>"
    assert extract_main_text(f"<div><h2>Title</h2>{BODY}</div>{survey}") == ARTICLE


def test_removes_only_ads_from_inline_text():
    page = (
        '<article><p>See <a class="related" href="/">this</a> first.<span class="ad">Buy!</span>'
        '<pre><code><b>x</b> <span class="comment"># why</span></code></pre>'
        '<p><a class="share" href="/">Share</a></article>'
    )
    assert extract_main_text(page) == "See this first.\n\nx # why"


@pytest.mark.parametrize(
    "attribute",
    ['style="DISPLAY:\tNone"', 'style="visibility: hidden"', 'role="Navigation list"'],
)
def test_style_and_role_matching_ignores_case_and_whitespace(attribute):
    assert (
        extract_main_text(
            f"<article><p>{A}</p><div {attribute}>{NOISE}</div></article>"
        )
        == A
    )


def test_unmatched_end_tags_split_words_like_a_browser():
    assert extract_main_text("<div>a</p>b</br>c</i>d</div>") == "a\n\nb cd"


def test_keeps_both_sections_of_split_article():
    page = f"<div><p>{A}<p>{B}</div><div><ul>{LINKS}</ul></div><div><p>{C}<p>{B}</div>"
    assert extract_main_text(page) == "\n\n".join([A, B, C, B])


def test_keeps_short_siblings_with_same_class():
    siblings = "".join(
        f'<div class="part"><p><b><i>{text}</i></b></div>' for text in (C, "Short.")
    )
    assert (
        extract_main_text(f"<div>{NOISE}</div><div>{siblings}</div>")
        == f"{C}\n\nShort."
    )


def test_prefers_short_article_element_over_longer_div():
    assert extract_main_text(f"<div>{A}</div><article><p>{B}</p></article>") == B


def test_two_line_breaks_end_a_block():
    assert extract_main_text("<div>a<br>b<br> <br/>c</div>") == "a b\n\nc"


def test_handles_entities_whitespace_and_unclosed_tags():
    page = "<article><p> a&amp;b &lt;i&gt;\n\t&#233;&amp;amp; <b>bo<i>ld<br>x<p>next<ul><li>1<li>2"
    assert extract_main_text(page) == "a&b <i> é&amp; bold x\n\nnext\n\n1\n\n2"


def test_links_reduce_text_density():
    plain = SubtreeCounts(200, 4)
    linked = SubtreeCounts(200, 4, link_chars=150, links=3)
    assert plain.density(0.2) == pytest.approx(
        50 * math.log(201 * 4, math.log(40 + math.e))
    )
    assert linked.density(0.2) < plain.density(0.2) / 10


HTML_FRAGMENTS = "< > </ <![ <!-- --> <? & &# &#x; \" ' = x <p> </p> <div> </div> <a <b> </b> <td> <li>"


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS.split(), " ", "<svg/>", "<script>", "&#" + "9" * 5000]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


@pytest.mark.parametrize(
    "unit", ["<div>", "<b>x", "<p>x", "</i>", "<a ", "<!--", "<", '<a b="']
)
def test_pathological_html_parses_within_time_limit(unit):
    start_time = time.process_time()
    extract_main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows(spark):
    long_text = random_text(300_000, 0)
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>x</nav>"),
        (4, f"<p>{long_text}"),
        *[(None, "plain")] * 2,
    ]
    result_df = with_main_text(
        create_literal_df(spark, rows, "page_id bigint, html string")
    ).drop("html")
    assert collect_sorted_rows(result_df) == [
        *[(None, "plain")] * 2,
        (1, ""),
        (2, ""),
        (3, ""),
        (4, long_text),
    ]


def test_page_texts_job_on_corpus(spark, data_root):
    expected = []
    for page_id, url, page in read_table_rows(
        data_root / "sf0.1", "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(p).split()) for p in parts))
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(
        jobs.page_texts(spark, str(data_root / "sf0.1"))
    ) == sorted(expected)
