"""Tests for main text extraction from synthetic HTML pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm import html_extraction
from meterline.llm.html_extraction import (
    composite_density,
    find_densest_node,
    extract_main_text,
    main_text,
    score_nodes,
)
from meterline.llm.html_tree import Node
from meterline.llm.queries import page_texts
from tests.llm.support import make_df_with_extra_columns
from tests.support.tables import load_rows

FIRST, SECOND, THIRD = (
    " ".join([f"Sentence {n} of the story goes on."] * 8)
    for n in ("one", "two", "three")
)
PARAGRAPHS = f"<p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
SITE = "<header><h1>Site</h1></header>"
STORY, SUBTITLED = (f"<{tag}>Title</{tag}>{PARAGRAPHS}" for tag in ("h1", "h2"))
STORY_TEXT = f"Title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = f"<p>{'I have a lot to say about this. ' * 30}</p>" * 5
HTML_FRAGMENTS = [
    *'<>&;/ x"=!-[',
    "<p>",
    "</p>",
    "<td>",
    "<a href>",
    "<svg>",
    "<nav>",
    "</div>",
    "<![x",
]

PAGES = {
    "declared": f"""<title>Tab</title><script>let p = "</p>";</script><style>p {{}}</style>
        <header><h1>Site</h1></header>
        <nav>{LINKS}</nav><article>{STORY}<div class="shareBar">Share this</div><form>Your mail <input></form>
        <aside>Also read</aside></article><section id="comments"><article>{COMMENTS_HTML}</article></section>
        <footer>Imprint</footer>""",
    "undeclared": f"""<div>{LINKS}</div><div>Buy two and pay for one, only today.</div>
        <div><div>{STORY}</div><div><h3>More</h3>{LINKS}</div></div><div>All rights reserved.</div>""",
    "table layout": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>All rights reserved.</table>",
    "wrapped in a form": f'<form><div class="layout has-sidebar">{LINKS}<div>{STORY}</div></div></form>',
    "links inside": f"<main>{STORY}{LINKS}</main><div class='cookie-notice'>{COMMENTS_HTML}</div>",
    "title beside": f"<div><h1>Title</h1><div>{STORY.partition('</h1>')[2]}</div></div><div hidden>{COMMENTS_HTML}</div>",
    "in sections": f"<div><h1>Title</h1><section><p>{FIRST}<p>Short.</section><section><p>{SECOND}</section></div>",
    "outweighed": f"<div>{THIRD}</div><div>{THIRD}</div><article>{STORY}</article><div>{COMMENTS_HTML}</div>",
    "beside a teaser": f"<div>{STORY}</div><div><article><h2><a href='/'>Next</a></h2><p>Read on.</article></div>",
    "oddly named": f'<article class="post comments-open">{STORY}</article><footer>Imprint</footer>',
    "bare": STORY,
    "in a misnamed wrapper": f'{SITE}<div class="content-sidebar-wrap"><main><article>{SUBTITLED}</article></main>',
    "misnamed below the site's name": f'{SITE}<article class="post comments-open">{SUBTITLED}</article>',
    "all in a form": f"<form>{LINKS}<div>{SUBTITLED}</div><div class='comments'>{COMMENTS_HTML}</div></form>",
    "in a misnamed body": f"<article><h1>Title</h1><div class='entry-content social'>{PARAGRAPHS}</div></article>",
    "sections named by topic": f"""<article><h1>Title</h1><section id="market-share"><p>{FIRST}<p>Short.</section>
        <section id="related-work"><p>{SECOND}</section><section id="related-posts"><p>{THIRD}</section></article>""",
    "story after the title": f"<nav>{LINKS}</nav><article><h1>Title</h1></article><div>{PARAGRAPHS}</div>",
}


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_article_without_boilerplate(layout):
    assert main_text(PAGES[layout]) == STORY_TEXT


def test_extracts_article_split_across_containers():
    parts = f'<div class="c"><p>{FIRST}<p>{SECOND}</div><div>Only today!</div><div class="c"><p>{THIRD}</div>'
    assert main_text(LINKS + parts) == f"{FIRST}\n\n{SECOND}\n\n{THIRD}"


@pytest.mark.parametrize("repeats", [1, 30])
def test_extracts_both_articles_regardless_of_density(repeats):
    second_article = f"<article><h2>More</h2>{f'<p>{THIRD}' * repeats}</article>"
    page = f"<nav>{LINKS}</nav><main><article>{STORY}</article>{second_article}</main>"
    assert main_text(page) == "\n\n".join([STORY_TEXT, "More", *[THIRD] * repeats])


def test_extracts_body_after_long_byline():
    page = (
        f"<article><h1>Title</h1><p>{FIRST}</article><div><p>{SECOND}<p>{THIRD}</div>"
    )
    assert main_text(page) == f"Title\n\n{FIRST}\n\n{SECOND}\n\n{THIRD}"


@settings(max_examples=300, deadline=None)
@given(
    st.recursive(
        st.tuples(st.integers(1, 300), st.integers(0, 40)),
        lambda children: st.lists(children, min_size=1),
    )
)
def test_densest_node_matches_recursive_reference(tree):
    """Each node is either a (plain chars, link chars) tuple for a <p> or a list of child nodes for a <div>."""

    def render_html(node) -> str:
        if isinstance(node, list):
            return f"<div>{''.join(map(render_html, node))}</div>"
        return (
            f"<p>{'x' * node[0]}"
            + f"<a href>{'y' * node[1]}</a>" * bool(node[1])
            + "</p>"
        )

    def get_counts(node) -> list[int]:
        if isinstance(node, tuple):
            return [sum(node), node[1], bool(node[1]), bool(node[1])]
        return [
            sum(column) for column in zip([0, 0, len(node), 0], *map(get_counts, node))
        ]

    def get_density(node) -> float:
        chars, link_chars, tags, links = get_counts(node)
        base = (
            chars / (chars - link_chars) * link_chars
            + get_counts(tree)[1] / get_counts(tree)[0] * chars
        )
        inverse_link_ratio = chars / (link_chars or 1) * (tags or 1) / (links or 1)
        return (
            chars
            / (tags or 1)
            * math.log(1 + inverse_link_ratio)
            / math.log(math.log(max(1, base) + math.e))
        )

    def get_plain_lengths(node) -> list[int]:
        return (
            [node[0]]
            if isinstance(node, tuple)
            else [length for child in node for length in get_plain_lengths(child)]
        )

    def get_max_density_sum(node) -> float:
        if isinstance(node, tuple):
            return get_density(node)
        has_dominant_child = any(
            lengths[1:] and 2 * sum(lengths) > sum(get_plain_lengths(node))
            for lengths in map(get_plain_lengths, node)
        )
        is_wrapper = has_dominant_child and all(
            isinstance(child, list) for child in node
        )
        return max(
            0 if is_wrapper else sum(map(get_density, node)),
            *map(get_max_density_sum, node),
        )

    assert find_densest_node(
        score_nodes(render_html(tree))
    ).density_sum == pytest.approx(get_max_density_sum([tree]))


def test_density_tie_selects_first_node():
    nodes = score_nodes(2 * f"<form><p>{FIRST}<p>{FIRST}<p>{FIRST}<p>{FIRST}</form>")
    assert find_densest_node(nodes) is nodes[1]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        (" \n", ""),
        (f"<nav>{LINKS}</nav><footer>Imprint</footer>", ""),
        pytest.param(f"a&#{'9' * 5_000};", "a\ufffd", id="endless number"),
        ("no markup, 1 < 2", "no markup, 1 < 2"),
        (
            "<p> a&amp;b\n\t&#233;&#x1F680; &lt;i&gt; </p><p><b>un</b>cut<br>line",
            "a&b é🚀 <i>\n\nuncut line",
        ),
        (
            "<p>See <a href='/x'>this</a> and <a href='/y'>that</a>.<!-- note --><![odd]>",
            "See this and that.",
        ),
        (
            "<article>lead<ul><li>one<li>two</ul></i></div>tail</article>",
            "lead\n\none\n\ntwo\n\ntail",
        ),
    ],
)
def test_handles_edge_case_pages(page, text):
    assert main_text(page) == text


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + STORY) == STORY_TEXT
    assert main_text(f"<p>{FIRST}" * 20_000) == "\n\n".join([FIRST] * 20_000)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n\n")
    )


def test_links_reduce_density():
    plain_node, linked_node = (
        Node("div", None, chars=400, tags=4, link_chars=40 * n, links=n) for n in (0, 3)
    )
    assert composite_density(plain_node, 0.2) > composite_density(linked_node, 0.2) > 0


def test_preserves_all_rows_and_extra_columns(spark):
    pages_df = make_df_with_extra_columns(
        spark, [(1, STORY), (1, STORY), (None, None)], "page_id bigint, html string"
    )
    rows = (
        extract_main_text(pages_df)
        .select("page_id", "text", "n_chars", "size")
        .collect()
    )
    assert rows == [(1, STORY_TEXT, len(STORY_TEXT), "extra")] * 2 + [
        (None, "", 0, "extra")
    ]
    assert extract_main_text(pages_df.filter("page_id = 2")).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, data_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in load_rows(data_dir, "pages")
    }
    assert (
        dict(page_texts(spark, data_dir).select("page_id", "text").collect())
        == expected
    )


def test_density_alone_finds_all_but_the_shortest_sample_articles(data_dir):
    def strip_semantic_markup(page: str) -> str:
        return re.sub(
            r' class="[^"]*"',
            "",
            re.sub(r"<(/?)(?:article|nav|footer)>", r"<\1div>", page),
        )

    articles = {
        page["html"]: main_text(page["html"]) for page in load_rows(data_dir, "pages")
    }
    missed = [
        text
        for page, text in articles.items()
        if main_text(strip_semantic_markup(page)) != text
    ]
    assert len(missed) < 0.05 * len(articles) and all(
        len(text) < 200 for text in missed
    )


@pytest.mark.parametrize("sign", [0, -1])
def test_sample_page_extraction_requires_density_scores(data_dir, monkeypatch, sign):
    articles = {
        page["html"]: main_text(page["html"]) for page in load_rows(data_dir, "pages")
    }
    monkeypatch.setattr(
        html_extraction,
        "composite_density",
        lambda *args: sign * composite_density(*args),
    )
    assert not any(main_text(page) == text for page, text in articles.items())
