import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from folioscope.llm import jobs
from folioscope.llm.html_text import (
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tests.llm.support import sorted_tuples, make_pages_df, random_text

LINES = [
    "A headline",
    random_text(1, 60),
    "Part two",
    random_text(2, 45),
    "first item",
    random_text(3, 80),
    "The end.",
]
ARTICLE = "<h1>{}</h1><p>{}<h2 id=related-work>{}</h2><p>{}</p><ul><li>{}</ul><p>{}<p>{}</p>".format(
    *LINES
)
MENU = "".join(f"<li><a href='/{n}'>Section {n}</a></li>" for n in range(8))
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <nav> <main> <h1> <![x <!-- &# < x".split()
COMMENT = f"<p>{random_text(4, 300)}</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE}</article><aside>{COMMENT}</aside>",
        f"<div class=a><ul>{MENU}</ul></div><div class=b>Buy now</div><div class=c>{ARTICLE}</div><div>© Us</div>",
        f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<td><b>Buy</b> <i>now</i></table>",
        f"<div>Welcome</div><ul>{MENU}</ul>{ARTICLE}<ul>{MENU}</ul><div>© Us</div>",
        f"<ul>{MENU}</ul><div>Buy now</div>{ARTICLE}<div>© Us</div>",
        f"<form><div class='page sidebar-left'><div id=text>{ARTICLE}</div></div><input></form>",
        f"<main><article>{ARTICLE}<div class=adSlot>Buy</div><section id=comments><article>{COMMENT}</section></main>",
        f"<div class=cookie-notice>{COMMENT}</div><div class=has-sidebar>{ARTICLE}<p hidden>x<script>'<p>y'</script>",
        f"<div class=a><div class=b>{ARTICLE}</div><div class=c>{f'<div class=d><b>Reader</b>{COMMENT}</div>' * 2}",
        f"<div class=a><div class=b>{random_text(6, 20)}</div>{ARTICLE}<div class=c><p>{random_text(7, 20)}</div></div>",
        f"<div class=a>{'<br>'.join(LINES)}</div><div class=b><p>About us<p>{random_text(6, 30)}</div>",
        f"<div class=a>{''.join(f'<div class=b>{line}</div>' for line in LINES)}<div class=c>© Us</div></div>",
        "<h1>{}</h1><div><div class=a><p>{}<h2>{}</h2></div><div class=a><p>{}<p>{}<p>{}<p>{}</div>".format(
            *LINES
        ),
        "<div><h1>{}</h1><p>{}<div><h2>{}</h2><p>{}<p>{}<p>{}</div><p>{}</div>".format(
            *LINES
        ),
    ],
)
def test_extracts_article_across_layouts(page):
    assert (
        main_text(
            f"<html><head><title>Title</title><style>p {{}}</style></head><body>{page}"
        ).split("\n")
        == LINES
    )


@pytest.mark.parametrize(
    "other",
    [f"<h2>Also today</h2><p>{random_text(8, 25)}</p>", COMMENT],
    ids=["teaser", "comment"],
)
@pytest.mark.parametrize(
    "layout", ["{story}{other}", "{other}{story}", "<main>{story}{other}</main>"]
)
def test_ignores_unrelated_sibling_article_element(layout, other):
    page = layout.format(
        story=f"<div class=story>{ARTICLE}</div>", other=f"<article>{other}</article>"
    )
    assert main_text(f"<ul>{MENU}</ul>{page}").split("\n") == LINES


@pytest.mark.parametrize("sizes", [(2, 3), (2, 30), (6, 2), (2, 20, 2)])
@pytest.mark.parametrize(
    "wrapper", ["<main>{}</main>", "<div>{}</div>", "<article>{}</article>", "{}"]
)
@pytest.mark.parametrize("between", ["", "<div class=ad>Buy now</div>"])
def test_merges_adjacent_containers(wrapper, sizes, between):
    parts = [
        [random_text(100 * part + n, 50) for n in range(size)]
        for part, size in enumerate(sizes)
    ]
    containers = between.join(
        f"<div class=part{n}><p>{'<p>'.join(part)}</div>"
        for n, part in enumerate(parts)
    )
    page = f"<ul>{MENU}</ul>{wrapper.format(f'<h1>A headline</h1>{containers}')}<div>© Us</div>"
    assert main_text(page).split("\n") == [
        "A headline",
        *(line for part in parts for line in part),
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<div><h1>{}</h1><p>{}</div><article><h2>{}</h2><p>{}<p>{}<p>{}<p>{}</article>",
        "<article><h1>{}</h1><p>{}</article><div><h2>{}</h2><p>{}<p>{}<p>{}<p>{}</div>",
    ],
)
def test_extracts_content_partly_outside_article_element(layout):
    assert main_text(f"<ul>{MENU}</ul>{layout.format(*LINES)}").split("\n") == LINES


def test_keeps_article_element_without_headline_next_to_longer_text():
    page = f"<article>{ARTICLE.replace('h1', 'h2')}</article><div>{COMMENT * 9}</div>"
    assert main_text(f"<ul>{MENU}</ul>{page}").split("\n")[: len(LINES)] == LINES


def test_filters_trailing_article_block_by_text_to_tag_ratio():
    trailing_text = random_text(9, 30)
    marked_up = " ".join(
        f"<i></i><b><span>{word}</span></b>" for word in trailing_text.split()
    )
    assert main_text(f"<article>{ARTICLE}<div>{trailing_text}</div></article>").split(
        "\n"
    ) == [*LINES, trailing_text]
    assert (
        main_text(f"<article>{ARTICLE}<div>{marked_up}</div></article>").split("\n")
        == LINES
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><header><h1> A &amp;amp;\n B</h1></header>"
    page += "<p>un<b>believ</b>able <a>&#x6F22;</a><!-- x --><br>&lt;p>"
    assert main_text(page) == "A &amp; B\nunbelievable 漢\n<p>"


def test_smoothing_and_clustering():
    smoothed = smooth(np.array([0, 0, 0, 0, 9, 9, 1, 9, 9, 0, 0, 0, 4, 0, 0.0]), 1)
    assert list(np.flatnonzero(smoothed >= two_means_threshold(smoothed))) == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert two_means_threshold(np.array([3.0, 3.0])) == 3


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_yields_trimmed_lines(fragments):
    text = main_text("".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_edge_cases(spark):
    long_text = random_text(5, 50_000)
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>x</nav>", ""),
        *[("😀 é", "😀 é")] * 2,
        ("<div>" * 20_000 + long_text, long_text),
    ]
    actual = extract_main_text(
        make_pages_df(spark, [(None, None, page) for page, _ in cases])
    ).collect()
    assert sorted_tuples(actual) == sorted_tuples(
        (None, None, text, len(text)) for _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).count() == 0


def test_job_extracts_article_text(spark, tables):
    def extract_article_text(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_article_text(row.html)
        for row in jobs.read_table(spark, tables, "pages").collect()
    }
    assert {
        row.page_id: row.text for row in jobs.page_texts(spark, tables).collect()
    } == expected
