"""Tests for main-text extraction from synthetic HTML pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpus import generate_text, read_sample_rows, with_conflicting_columns
from voltsift.llm.html_text import extract_article, main_text, compute_densities
from voltsift.llm.jobs import extract_articles
from voltsift.llm.page_tree import parse_blocks
from voltsift.session import create_small_dataframe

ONE = generate_text(1, 60)
TWO = generate_text(2, 45)
THREE = generate_text(3, 30)
OTHER = generate_text(4, 12)
BODY = f"<p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
STORY = f"<h1>Title</h1>{BODY}"
STORY_TEXT = f"Title\n\n{ONE}\n\nYes.\n\n{TWO}"
LINKS = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENTS = "".join(
    f'<div><a href="/u">reader</a><p>{generate_text(i, 150)}</p></div>'
    for i in range(4)
)
MARKUP = [
    "<a href>",
    *"<p> </p> </a> <li> <nav> </div> <![ <!-- &# <td> <div/> <h1> <article> <".split(),
]


def make_posts(count, n_words, template):
    return "".join(
        template.format(generate_text(20 + i, n_words)) for i in range(count)
    )


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{STORY}</article>"
    f"<aside><p>{generate_text(5, 300)}</p></aside></main><form><p>{OTHER}</p></form><footer>{OTHER}</footer>",
    "named": f'<div id="cookieNotice">{OTHER}</div><div class="post has-comments">{STORY}<i class="ad">{OTHER}</i>'
    f'</div><section class="reader-comments">{COMMENTS}</section><div role="complementary">{OTHER}</div>',
    "unnamed": f"<div>{LINKS}</div><div>{OTHER}</div><div>{STORY}<div>{LINKS}</div></div><div>{OTHER}</div>",
    "wrapped in a form": f'<form><div class="layout-sidebar">{LINKS}<div>{STORY}</div><div>{OTHER}</div></div></form>',
    "title beside the body": f"{LINKS}<div><h1>Title</h1><div><p>{ONE}<p>Yes.<p>{TWO}</div></div><p>{OTHER}",
    "title in a header": f'{LINKS}<article><header class="entry-header"><h1>Title</h1></header><div><p>{ONE}<p>Yes.'
    f'<p>{TWO}</div><footer>{OTHER}</footer><div id="comments">{COMMENTS}</div></article>',
    "cut by an advert": f'{LINKS}<div class="text"><h1>Title</h1><p>{ONE}</p></div><div>{OTHER}</div>'
    f'<div class="text"><p>Yes.</p><p>{TWO}</p></div>',
    "unnamed comments beside an article": f"{LINKS}<article>{STORY}</article><div>{COMMENTS}</div>",
    "hidden parts": f'<title>{OTHER}</title><script>let end = "</p>";</script><style>p {{}}</style><div>{STORY}'
    f'<!-- {OTHER} --><p hidden>{OTHER}</p><div style="display: none">{OTHER}</div><button>Go</button></div>',
    "comments nested as articles": f"{LINKS}<article>{STORY}<section><h2>3 thoughts</h2>"
    + make_posts(3, 40, "<article><footer>reader</footer><p>{}</p></article>"),
    "comments as articles beside": f"{LINKS}<div>{STORY}</div><div>"
    + make_posts(4, 300, "<article><p>{}</p></article>"),
    "short unnamed thread": f"{LINKS}<div>{STORY}</div><div>{COMMENTS}</div>",
    "unnamed thread inside": f"{LINKS}<article>{STORY}<div>{COMMENTS}</div></article>",
    "long unnamed thread": f"{LINKS}<div>{STORY}</div><div>"
    + make_posts(60, 120, "<div><b>reader</b><p>{}</p></div>"),
    "teasers": f"{LINKS}<div>{STORY}</div><div>"
    + make_posts(4, 30, "<div><h3><a href>More</a></h3><p>{}</p></div>"),
    "joined names": f'<article>{STORY}<div class="sharebar">{OTHER}</div><div aria-label="Advertisement">{OTHER}</div>'
    f'<ol class="commentlist"><li>{OTHER}</ol></article>',
    "lesser title in a form": f"<form>{LINKS}<div><h2>Title</h2>{BODY}</div></form>",
    "lesser title in a layout": f'<div class="layout-sidebar">{LINKS}<div><h2>Title</h2>{BODY}</div></div>',
    "layout outweighed by comments": f'<div class="content-sidebar-wrap"><article>{STORY}</article></div>'
    f'<div id="comments">{COMMENTS}</div>',
    "header of a post": f'<header>{LINKS}</header><div class="post"><header><h1>Title</h1></header>{BODY}</div>',
    "header named after its post": f'<div><div class="post-header"><h1>Title</h1></div><div>{BODY}</div></div>',
    "site header in a wrapper": f"<div><header><h1>Site</h1></header>{LINKS}<div><h2>Title</h2>{BODY}</div></div>",
    "site header behind the menu": f"{LINKS}<div><header><h1>Site</h1></header><div>{STORY}</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_article(f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>")
        == STORY_TEXT
    )


@pytest.mark.parametrize(
    "part",
    [
        "<section><h2>Step</h2><p>{}</p></section>",
        "<li><a href>Step</a><p>{}</p></li>",
        "<div>Step<p>{}</p></div>",
    ],
)
@pytest.mark.parametrize("box", ["article", "div"])
def test_repeated_article_sections_are_not_treated_as_comments(box, part):
    actual = extract_article(
        f"{LINKS}<{box}>{STORY}<div>{make_posts(3, 40, part)}</div></{box}>"
    )
    assert actual == STORY_TEXT + make_posts(3, 40, "\n\nStep\n\n{}")


@pytest.mark.parametrize(
    ("heading", "summary"), [("h1", OTHER), ("h2", OTHER), ("h1", THREE)]
)
@pytest.mark.parametrize("order", [1, -1])
def test_prefers_main_article_over_teaser_with_h1(order, heading, summary):
    blocks = [
        f"<div><{heading}>Title</{heading}>{BODY}</div>",
        f"<article><h1>More</h1><p>{summary}</p></article>",
    ]
    assert extract_article(LINKS + "".join(blocks[::order])) == STORY_TEXT


def test_empty_article_does_not_fall_back_to_boilerplate_with_headings():
    boilerplate = f'<div class="sidebar"><h2>About</h2><p>{ONE}</p></div><form><h2>Join</h2><p>{TWO}</p></form>'
    assert (
        extract_article(
            f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article></article>{boilerplate}"
        )
        == ""
    )


def test_splits_blocks_decodes_entities_and_collapses_whitespace():
    page = (
        f'<article><p> A&amp;B &lt;p&gt;&#269;&nbsp;\n wo<b>r</b>d <i>and</i> <a href="/">link</a><br>next<p><b>{ONE}'
        f'<ul><li>one<li>two</ul><blockquote>{TWO}</blockquote>loose<p><a href="/a">all</a> <a href="/b">links</a>'
        "<table><tr><td>a<td>b</table></article>"
    )
    expected_blocks = [
        "A&B <p>č word and link next",
        ONE,
        "one",
        "two",
        TWO,
        "loose",
        "all links",
        "a",
        "b",
    ]
    assert extract_article(page).split("\n\n") == expected_blocks


def test_text_density_matches_formula():
    nodes = parse_blocks(
        f'<div><p>{"x" * 90}<a href="/">{"y" * 10}</a></p></div><p><a href="/">{"z" * 20}</a></p>'
    )
    compute_densities(nodes)
    log_base = math.log(100 / 90 * 10 + 30 / 120 * 100 + math.e)
    assert nodes[1].density == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )
    assert nodes[1].density_sum == nodes[2].density and nodes[-1].density == 0


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text(max_size=3) | st.sampled_from(MARKUP)))
def test_collapses_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_article("".join(fragments)).split("\n\n")
    )


def test_main_text_handles_edge_case_pages(spark):
    long_text = generate_text(6, 200_000)
    expected = {
        None: "",
        "": "",
        "x": "x",
        f"<nav>{LINKS}</nav><footer>{OTHER}</footer>": "",
        "<div>" * 5000 + "deep": "deep",
        f"<p>{long_text}": long_text,
        f"<p>&#{'9' * 5000};": "�",
        "<article><p>first</p></article><article><p>equal</p></article>": "first",
    }
    pages_df = with_conflicting_columns(
        create_small_dataframe(
            spark,
            [(None, page) for page in [*expected, "x"]],
            "page_id long, html string",
        )
    )
    assert rows(pages_df.coalesce(1).select(main_text())) == [
        (text,) for text in [*expected.values(), "x"]
    ]
    assert rows(pages_df.limit(0).select(main_text())) == []


def test_job_extracts_article_from_each_sample_page(spark, small_data):
    expected = []
    for page_id, url, page in read_sample_rows(
        small_data, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert sorted(rows(extract_articles(spark, small_data))) == expected
