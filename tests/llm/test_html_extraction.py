"""Tests for parsing malformed HTML, boilerplate removal and per-host container voting. The pages are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from storymart.llm.html_blocks import parse_page
from storymart.llm.html_extraction import find_best_container, extract_main_text
from tests.building import make_df, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
MARKUP_FRAGMENTS = "<div> </div> <p> </p> <li> <a> </a> <b <article> <nav> <![ <!-- --> <script> &#x text <br> > <td>".split()


def make_html_page(
    page_id: int, article: str, comments: str, template: str = "story"
) -> str:
    return (
        f'<body class="page-{page_id}"><div class="wrap has-sidebar"><div class="k1"><a href="/">Home</a></div>'
        f'<div class="item-{page_id} {template} category-x{page_id}"><p>{article}</p></div>'
        f'<div class="k2"><p>{comments}</p></div></div>'
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>b</b>c\n &amp;&nbsp;&#233; &lt;p&gt;</p>", ["a bc & é <p>"]),
        (
            "<h1>Title</h1><p><b>open<br><p>next<ul><li>1<li>2</ul>end",
            ["Title", "open", "next", "1", "2", "end"],
        ),
        ("line<br>break<br> <br>block", ["line break", "block"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->kept',
            ["kept"],
        ),
        (
            '<p class="cookie-notice">no<p>yes <span class="ad">no</span>too',
            ["yes too"],
        ),
        (
            '<div id="comments"><div><article>no</article></div>no</div><form>no</form><p hidden>no</p>yes',
            ["yes"],
        ),
        (
            '<ul><li><a href="/">menu</a></ul><p><a href="/">a cited link</a></p>',
            ["a cited link"],
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>A <i>b</i></h1>by me</header>c</article>",
            ["A b", "c"],
        ),
        (
            '<div class="post-header"><h1 class="post-header__title">Title</h1><p>today</div>text',
            ["Title", "text"],
        ),
        (
            '<div class="page"><div class="header"><h1>Site</h1></div>text</div>',
            ["text"],
        ),
        (
            '<div id="comments"><article><header><h1>no</h1></header></article></div>yes',
            ["yes"],
        ),
        (
            '<article class="comments-open"><h2 id="related-work">Related work</h2></article>',
            ["Related work"],
        ),
        ('<pre>x = 1 <span class="token comment"># why</span></pre>', ["x = 1 # why"]),
        (
            '<div id="commentList">no</div><div class="shareBar">no</div><div class="hasSidebar">yes</div>',
            ["yes"],
        ),
        ("<nav>never closed<main>text</main>", ["text"]),
        ("<![odd]>a &#" + "9" * 5000 + '; b<div class="cut', ["a \ufffd b"]),
        ("<div>" * 20_000 + "deep", ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_parse_page_extracts_text_blocks(html, blocks):
    assert [text for _, text, _ in parse_page(html).blocks] == blocks


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS), max_size=25).map("".join))
def test_parses_and_scores_arbitrary_markup(html):
    page = parse_page(html)
    assert (find_best_container(page) is None) == (not page.blocks)


@pytest.mark.parametrize(
    ("layout", "path"),
    [
        (
            '<div class="post"><h1>Title</h1><div class="body">{0}</div></div><div>aside</div>',
            "/div.post/",
        ),
        (
            '<div class="post"><div class="part">{0}</div><h2>Then</h2><div class="part">{0}</div></div>',
            "/div.post/",
        ),
        (
            '<div class="page"><div class="body">{0}</div><p>small print</p></div>',
            "/div.page/div.body/",
        ),
        (
            '<form><div class="sidebar-left"><div id="story">{0}</div></div></form>',
            "/div.sidebar-left/div.story/",
        ),
        ('<article></article><div class="ad">{0}</div>', None),
    ],
)
def test_best_container_contains_only_the_full_article(layout, path):
    assert find_best_container(parse_page(layout.format(generate_text(1, 200)))) == path


@pytest.mark.parametrize(
    ("layout", "blocks"),
    [
        (
            'Skip<div class="sidebar-left"><h1>Title</h1>{0}<p class="sidebar">no</div>',
            ["Skip", "Title", "{0}"],
        ),
        (
            '<form><div class="sidebar-left"><p>{0}<p class="ad">no<p class="comment">no</div></form>',
            ["{0}"],
        ),
        (
            '<h1>Title</h1><div class="cookie-notice"><h1>Cookies</h1>{0}</div>',
            ["Title"],
        ),
        ('<p>Brief</p><div class="comments">{0}</div>', ["Brief"]),
        ('<div class="menu"><a href="/">{0}</a></div>', []),
    ],
)
def test_wrapper_with_boilerplate_name_keeps_content_and_drops_nested_boilerplate(
    layout, blocks
):
    actual = [
        text for _, text, _ in parse_page(layout.format(generate_text(1, 200))).blocks
    ]
    assert actual == [block.format(generate_text(1, 200)) for block in blocks]


def test_host_vote_overrides_page_level_container(any_spark):
    long = generate_text(1, 90)
    short = generate_text(2, 20)
    cases = [
        (i, f"https://News.example:80/{i}", make_html_page(i, long, short), long)
        for i in range(6)
    ]
    cases += [
        (10 + i, "http://news.example/v", make_html_page(i, long, short, "video"), long)
        for i in range(2)
    ]
    cases += [
        (20, "http://news.example?busy", make_html_page(20, short, long), short),
        (21, "http://other.example/", make_html_page(21, short, long), long),
        (22, None, make_html_page(22, short, long), long),
        (
            23,
            "http://news.example/old",
            "<article><h1>Own</h1><div>layout</div></article>x",
            "Own\nlayout",
        ),
        (
            24,
            "http://news.example/long",
            make_html_page(24, LONG_TEXT, short),
            LONG_TEXT,
        ),
        (25, "http://news.example/null", None, ""),
        *[(None, "not a url", "", "")] * 2,
    ]
    pages = with_conflicting_columns(
        make_df(any_spark, SCHEMA, *(case[:3] for case in cases))
    )
    actual = collect_sorted_rows(extract_main_text(pages).drop("path"))
    assert actual == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )


def test_host_vote_applies_per_template(any_spark):
    long = generate_text(1, 90)
    short = generate_text(2, 20)
    text_pairs = [(long, short), (long, short), (short, long)]
    cases = [
        (f"story{letter}", *pair) for letter in "abcdefghijkl" for pair in text_pairs
    ]
    layout = '<div class="{0}"><p>{1}</p></div><div class="under{0}"><p>{2}</p></div>'
    pages = make_df(
        any_spark,
        SCHEMA,
        *((i, "//a.example", layout.format(*case)) for i, case in enumerate(cases)),
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == [
        (i, case[1]) for i, case in enumerate(cases)
    ]


def test_tied_vote_selects_first_path(spark):
    text_pairs = [("long article", "talk"), ("article", "much longer talk")] * 2
    pages = make_df(
        spark,
        SCHEMA,
        *(
            (i, "//a.example", make_html_page(i, *pair))
            for i, pair in enumerate(text_pairs)
        ),
    )
    assert collect_sorted_rows(extract_main_text(pages), "page_id", "text") == [
        (i, pair[0]) for i, pair in enumerate(text_pairs)
    ]


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(make_df(spark, SCHEMA)).collect() == []
