import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nextreel.llm import extraction, queries
from nextreel.llm.extraction import extract_page_text
from nextreel.llm.tables import PAGES
from tests.llm import corpus, layouts
from tests.support import assert_rows_equal, rows

A, B, C, NOISE = (corpus.generate_text(seed, 45) for seed in range(4))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(6))
    + "</ul>"
)
BODY = (
    f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p><ul><li>one<li>two</ul><p>{C}<p>End."
)
ARTICLE = f"Title {A} Yes. {B} one two {C} End."
FRAGMENTS = (
    "<p> </p> <li> <td> <tr> <div> </div> <article> <svg> </svg> <a\thref=x> <br/> <form> "
    "<![x[ <![CDATA[ ]]> <!-- --> </ < > &# &#x ; <? <script> </> <dd> <b\thidden> text"
).split(" ")
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}</article>"
    f"<section id=comments><p>{NOISE * 9}</p></section></main><aside><p>{NOISE}</aside><footer>c",
    "named": f'<div class="top-nav">{MENU}</div><div class="wrap has-sidebar"><div class=x>{BODY}'
    f'</div><div class="sideBar"><p>{NOISE * 9}</p></div></div><div id=cookie_bar>{NOISE}</div>',
    "nameless": f"<div>{MENU}</div><div>Buy our shoes today and save</div><div>{BODY}</div>"
    f"<div><div><b>reader</b><p>{NOISE}</p></div></div><div>{MENU}All rights reserved</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td>Offer<br>Sale<tr><td>Imprint</table>",
    "flat": f"{MENU}{BODY}{MENU}",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div>{BODY}</div><button>Send</button></form>",
    "interrupted": f"<article><header><h1>Title</h1></header><p>{A}<div class=ad>{NOISE}</div>"
    f"<p>Yes.<script>a='<p>'</script><form><p>Sign up</form><p hidden>no</p><p>{B}<ul><li>one"
    f"<li>two</ul>{MENU}<p>{C}<br>End.<footer>Tags</footer></article>",
    "misnamed": f'<div class="content-sidebar-wrap"><main><article class="post comments-open">'
    f'<span class="share">Tweet</span><div class="entry-header">{BODY}</div></article>'
    "</main>x</div>y",
    "split": f"<div><div class=part><h1>Title</h1><p>{A}<p>Yes.<p>{B}</div></div>{MENU}"
    f"<div><div class=part><ul><li>one<li>two</ul><p>{C}<p>End.</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<html><head><title>Name</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
    assert extract_page_text(page) == ARTICLE


@pytest.mark.parametrize("style", layouts.STYLES)
@pytest.mark.parametrize("body", layouts.BODY_STYLES)
def test_excludes_comments_sidebars_and_notices(style, body):
    pages = [layouts.generate_page(seed, style, body) for seed in range(40)]
    assert (
        np.mean([extract_page_text(markup) == article for markup, article in pages])
        >= 0.95
    )


def test_comments_heading_does_not_truncate_article():
    page = f"<div><h1>Title</h1><p>{A}<h2>Comments</h2><p>{NOISE}<h2>Loops</h2><p>{B}</div>"
    assert extract_page_text(page) == f"Title {A} Loops {B}"


@pytest.mark.parametrize(
    "form",
    [
        "<div><h1>One</h1><p>{}<h1>Two</h1><p>{}<p>{}</div>",
        "<div><h1>One</h1><div>{}</div><h1>Two</h1><div>{}</div><div>{}</div></div>",
        "<section class=c><h1>One</h1><p>{}</section><section class=c><h1>Two</h1><p>{}<p>{}",
        "<main><section><h1>One</h1><p>{}</section><section><h2>Two</h2><p>{}<p>{}</main>",
        "<div><section><h1>One</h1><p>{}</section><section><h1>Two</h1><p>{}<p>{}</div>",
    ],
)
def test_keeps_short_section_before_long_section(form):
    assert extract_page_text(form.format(A, B, C * 9)) == f"One {A} Two {B} {C * 9}"


def test_decodes_html_entities_and_does_not_split_words_at_inline_tags():
    page = "<p>Tom &amp;\n\t J<b>err</b>y&#x21; See <a href=x>this</a> &lt;b&gt;"
    page += "<p><a href=y>Next</a>"
    assert extract_page_text(page) == "Tom & Jerry! See this <b> Next"


def test_smoothing_preserves_constant_input_and_threshold_separates_two_clusters():
    assert extraction.gaussian_smooth(np.full(3, 2.0), 2.5) == pytest.approx([2, 2, 2])
    assert extraction.two_means_threshold(np.array([0.2, 9, 1, 8, 0.5, 7])) == 1


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extracts_text_from_edge_case_rows(spark):
    long_text = corpus.generate_text(1, 50_000)
    cases = [
        (None, ""),
        ("", ""),
        ("plain", "plain"),
        ("plain", "plain"),
        (f"<nav>{A}</nav>", ""),
    ]
    cases += [
        ("<div>" * 20_000 + long_text, long_text),
        ("<p>&#" + "9" * 5000 + ";😀", "�😀"),
    ]
    cases += [(f"<article>{A}</article><article>{A.upper()}</article>", A)]
    pages = spark.createDataFrame(
        [(None, None, markup) for markup, _ in cases], PAGES.schema
    )
    result = extraction.extract_main_text(
        corpus.with_conflicting_columns(pages.selectExpr("*", "1 AS text"))
    )
    assert_rows_equal(
        result.select("text", "n_chars"), [(text, len(text)) for _, text in cases]
    )
    corpus.assert_columns_preserved(result)


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    def get_article_text(markup: str) -> str:
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = rows(PAGES.load(spark, sample_dir))
    expected = [
        (*page[:2], text, len(text))
        for page in pages
        for text in [get_article_text(page[2])]
    ]
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)

    def strip_semantic_hints(markup: str) -> str:
        return re.sub(r"(?<=[</])(article|nav|footer)>", "div>", markup).replace(
            ' class="ad"', ""
        )

    matches_without_hints = [
        extract_page_text(strip_semantic_hints(page[2])) == get_article_text(page[2])
        for page in pages
    ]
    assert np.mean(matches_without_hints) > 0.97
