"""Test main text extraction from HTML. All pages, reader comments and malformed markup are synthetic."""

import html
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.support import create_df
from tieout.llm.extraction import extract_main_text, train_extractor
from tieout.llm.frames import read_table
from tieout.llm.html_blocks import Page
from tieout.llm.html_examples import generate_example_pages

HEADLINE = "River bridge reopens"
FIRST_PARAGRAPH = "The old bridge opened again on Monday after two years of repairs, and hundreds of people walked across."
SECOND_PARAGRAPH = "Engineers replaced every cable and most of the deck, which had been weakened by floods."
LAST_PARAGRAPH = "Tolls stay."
READER_COMMENT = "I have lived here for forty years and never thought that I would see the day when they finished it."
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
ARTICLE_HTML = f"<h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{LAST_PARAGRAPH}</p>"

LAYOUTS = {
    "tags": f"""<header><h1>Daily</h1><nav>{MENU}</nav></header><main><article>{ARTICLE_HTML}</article></main>
        <aside><p>{READER_COMMENT}</p></aside><footer><p>{READER_COMMENT}</p></footer>""",
    "names": f"""<div id="topbar">{MENU}</div><div class="cookieNotice"><p>{READER_COMMENT}</p></div>
        <div class="entry-content">{ARTICLE_HTML}</div><div id="comments">{f"<p>{READER_COMMENT}</p>" * 9}</div>""",
    "no names": f"""<div class="k1">{MENU}</div><div class="k2"><div class="k3">{ARTICLE_HTML}</div><div class="k4">
        {f'<div class="k5"><b>ann</b><p>{READER_COMMENT}</p></div>' * 6}</div></div><div class="k6">&copy; Daily</div>""",
    "table": f"<table><tr><td>{MENU}</td><td>{ARTICLE_HTML}</td></tr><tr><td>All rights reserved.</td></tr></table>",
    "intruders": f"""<article><header><h1>{HEADLINE}</h1><p class="byline">By Ann Lee</p></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot"><p>{READER_COMMENT}</p></div><p>{SECOND_PARAGRAPH}</p><form><p>{READER_COMMENT}</p><input></form>
        <aside>{READER_COMMENT}</aside><p>{LAST_PARAGRAPH}</p><section class="comments"><h2>Readers</h2><p>{READER_COMMENT}</p></section>""",
    "one form": f'<form><div class="with-sidebar">{MENU}<div>{ARTICLE_HTML}</div><div class="sidebar">{READER_COMMENT}</div></form>',
    "breaks": f"{MENU}<div class=text><h2>{HEADLINE}</h2>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br>{LAST_PARAGRAPH}</div>{MENU}",
    "sections": f"""<nav>{MENU}</nav><article><h1>{HEADLINE}</h1><section><p>{FIRST_PARAGRAPH}</p></section>
        <section><p>{SECOND_PARAGRAPH}</p></section><section><p>{LAST_PARAGRAPH}</p></section></article><footer>{READER_COMMENT}</footer>""",
    "wrapped paragraphs": f"""{MENU}<main><h1>{HEADLINE}</h1><div class="b"><p>{FIRST_PARAGRAPH}</p></div>
        <div class="b"><p>{SECOND_PARAGRAPH}</p></div><div class="b"><p>{LAST_PARAGRAPH}</p></div></main>""",
    "no container": f"<nav>{MENU}</nav>{ARTICLE_HTML}<footer>{READER_COMMENT}</footer>",
    "nothing else": ARTICLE_HTML,
}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<p> a \n <b>b</b>c&nbsp;&amp;lt; &#x1F600; 1 < 2</p>",
            ["a bc &lt; 😀 1 < 2"],
        ),
        ("<P>one<p>two<br/>three</div><li>four", ["one", "two", "three", "four"]),
        (
            'a<script>"</p>"</SCRIPT >b<!-- <p>c --><style>p{}</style><svg/>d<img alt="x>y">e',
            ["abde"],
        ),
        ("<![odd]>kept<!-- never closed <p>lost", ["kept"]),
        (f"&#{'9' * 5000};&#{'0' * 5000}65;", ["\ufffdA"]),
    ],
    ids=["text", "blocks", "unseen", "comments", "overlong references"],
)
def test_block_text_matches_browser_rendering(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


DISRUPTIVE_MARKUP = {
    "unclosed drawing": '<div><svg><path d="M0"></div>',
    "unclosed drawing in a link": '<a href="/"><svg><text>logo</a>',
    "unclosed drawing without a parent": "<svg><g><text>label",
    "nested drawings": "<svg><svg><text>inner</text></svg><text>outer</text><title/></path></svg>",
    "markup in a drawing": "<svg><foreignObject><div><p>legend</p></div></foreignObject><text>axis</text></svg>",
    "unclosed choices": "<form><select><option>a<input></form>",
    "unclosed template": "<div><template><div><p>row</p></div></div>",
    "unquoted script address": "<script src=https://cdn.example.com/>var code = 1;</script>",
    "script with a slash": '<script src="a.js"/>var code = 1;</script>',
    "video": "<video><source src=a.mp4><p>Your browser cannot play this.</p></video>",
    "unclosed video": "<video src=a.mp4>",
    "frame that closes itself": '<iframe src="a.html"/>',
}


@pytest.mark.parametrize("interruption", DISRUPTIVE_MARKUP)
def test_hidden_markup_is_excluded_without_truncating_article(extractor, interruption):
    page = f"<article><h1>{HEADLINE}</h1><p>{FIRST_PARAGRAPH}</p>{DISRUPTIVE_MARKUP[interruption]}<p>{SECOND_PARAGRAPH}</p></article>"
    assert [block.text for block in Page(page).blocks] == [
        HEADLINE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
    ]
    assert (
        extractor.main_texts(pa.array([page] * 2)).to_pylist()
        == [f"{HEADLINE}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"] * 2
    )


def test_unknown_elements_and_formulas_are_parsed_inline():
    formula = "<math><semantics><mi>x</mi><mo>+</mo><mn>1</mn><annotation>x+1</annotation></semantics></math>"
    page = Page(
        f"<p>The toll is <x-price>five euros</x-price> for {formula}<label></label> axles.</p>"
    )
    assert [block.text for block in page.blocks] == [
        "The toll is five euros for x+1 axles."
    ]


def test_custom_element_is_ancestor_of_nested_blocks():
    page = Page('<app-box class="sidebar"><p>inside</p></app-box><p>outside</p>')
    assert [
        page.elements[page.elements[block.element].parent].tag for block in page.blocks
    ] == ["app-box", ""]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(extractor, layout):
    page = f"<html><head><title>{HEADLINE} - Daily</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert extractor.main_texts(pa.array([page]))[0].as_py().split("\n") == [
        HEADLINE,
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        LAST_PARAGRAPH,
    ]


def test_extraction_accuracy_on_held_out_pages(spark, extractor):
    rows = extract_main_text(
        generate_example_pages(spark, 400, first_seed=10**6), extractor
    ).collect()
    assert np.mean([row.text == row.main_text for row in rows]) > 0.9


def test_handles_empty_and_pathological_pages(spark, extractor):
    long_article = f"<article>{f'<p>{FIRST_PARAGRAPH}' * 20_000}</article>"
    expected_by_page = {
        None: "",
        "": "",
        "<div>" * 50_000: "",
        "<a <" * 50_000: "",
        long_article: "\n".join([FIRST_PARAGRAPH] * 20_000),
    }
    df = create_df(
        spark,
        "html string, text int, n_chars string",
        [(page, 1, "x") for page in expected_by_page],
    )
    assert [row[1:] for row in extract_main_text(df, extractor).collect()] == [
        (t, len(t)) for t in expected_by_page.values()
    ]
    assert extract_main_text(df.limit(0), extractor).collect() == []


def test_untrained_extractor_returns_empty_text(spark):
    untrained = train_extractor(
        create_df(spark, "html string, main_text string", [(None, "x"), ("", "")])
    )
    assert untrained.main_texts(pa.array([ARTICLE_HTML])).to_pylist() == [""]
