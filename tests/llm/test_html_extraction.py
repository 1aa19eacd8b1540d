"""Tests for main text extraction on the sample pages and on hand-written layouts not seen in training."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattshed.llm import queries
from wattshed.llm.html_blocks import extract_blocks
from wattshed.llm.html_extraction import (
    MAX_TRAINING_PAGES,
    extract_main_text,
    fit_block_model,
    extract_page_text,
)
from wattshed.llm.page_layouts import generate_synthetic_pages
from wattshed.runtime import create_small_dataframe

# All article text and reader comments below are synthetic.
TITLE = "Wind overtakes coal on the island"
PARAGRAPHS = [
    "For the first time the island drew more power from wind than from coal, the grid operator said on Monday. "
    * 2,
    "It was close.",
    "Engineers expect the gap to widen once the cable to the mainland opens, which is planned for next spring. "
    * 3,
]
PARTS = {
    "title": TITLE,
    "p": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "breaks": "<br><br>".join(PARAGRAPHS),
    "links": "<ul><li><a href='/'>Home</a><li><a href='/w'>World news</a><li><a href='/s'>Sport</a></ul>",
    "remark": "<p>I have lived here for years and never thought that I would see the day, well done to everyone.</p>",
}
LAYOUTS = {
    "semantic": "<header><h1>Gazette</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>{p}"
    "<footer>Filed under energy</footer></article><section id='comments'><article>{remark}</article></section></main>",
    "named": "<div class='cookie-bar'>We use cookies.</div><div class='page has-sidebar'><div class='postBody'>"
    "<h2>{title}</h2>{p}<div class='share-links'>Share this</div></div><div id='sidebar'>{remark}</div></div>",
    "unnamed": "<div>{links}</div><div><h1>{title}</h1>{divs}</div><div><h3>Replies</h3><div><b>Kim</b>{remark}</div>"
    "<div><b>Sam</b>{remark}</div></div><div>&copy; Gazette</div>",
    "tables": "<table><tr><td>{links}<td><h1>{title}</h1>{breaks}<td>{links}<tr><td>Copyright Gazette</table>",
    "uneven": f"<article><h1>{TITLE}</h1><p class='intro'>{PARAGRAPHS[0]}<div><div><p>{PARAGRAPHS[1]}</div></div>"
    f"<div class='ad'>Buy now</div><section><p>{PARAGRAPHS[2]}</section></article>",
    "one form": "<form id='page'><div class='menu'>{links}</div><div><h1>{title}</h1>{p}</div></form>",
    "more comments than text": "<article><h1>{title}</h1>{p}<div class='comment-list'>"
    + "{remark}" * 30
    + "</div>",
    "topics as classes": "<article class='post category-social tag-ads author-kim'><header><h1>{title}</h1></header>"
    "<div class='entry-content'>{p}</div></article><ol id='comments'>"
    + "<li>{remark}" * 12
    + "</ol>",
    "wrapper named after the sidebar": "<div class='sidebar-layout'><div><h1>{title}</h1>{p}</div>"
    "<div class='sidebar'>{links}</div></div><div id='comments'>"
    + "{remark}" * 12
    + "</div>",
    "body that has adverts": "<nav>{links}</nav><h1>{title}</h1><div class='article-body has-ads paywall'>{p}</div>",
    "headline in a banner": "<nav>{links}</nav><div class='hero banner'><h1>{title}</h1></div><main>{p}</main>",
    "flat": "<p><a href='/'>Home</a> | <a href='/w'>World</a><h1>{title}</h1>{p}<hr><p>&copy; 2024 Gazette.",
    "bare": "<h1>{title}</h1>{p}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_block_model(generate_synthetic_pages(spark, MAX_TRAINING_PAGES))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    page = f"<html><head><title>{TITLE} - Gazette</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    assert extract_page_text(page, model).split("\n") == [
        TITLE,
        *map(str.strip, PARAGRAPHS),
    ]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a &amp;amp; <b>b</b>c\n\t &#x41;&nbsp;d<br>e", ["a &amp; bc A d e"]),
        ("<p><b>open<br><p>next</p>tail", ["open", "next", "tail"]),
        (
            "<script>var t='</p>';</script><style>p{}</style><!-- <p>x</p> -->shown",
            ["shown"],
        ),
        ("<div hidden><p>x</p></div><p style='display: none'>y<p>z", ["z"]),
        (
            "<p><span class='sr-only'>Story: </span>text<object>No plug-in</object>",
            ["text"],
        ),
        ("<![if old]>1 < 2<![unknown[x]]></span>", ["1 < 2"]),
        pytest.param(f"a&#{'9' * 5000};", ["a\ufffd"], id="overlong number"),
        ("<b>bold<div>inner</b> text</div>", ["bold", "inner text"]),
    ],
)
def test_extracted_blocks_match_browser_rendering(markup, blocks):
    assert [text for text, _ in extract_blocks(markup)] == blocks


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<,</,>,<p>,</p>,<li>,<td>,<tr>,<h1>,<a href>,</a>,<br>,<svg>,<![,&#,x".split(
                ","
            )
        )
    )
)
def test_parser_handles_malformed_markup(fragments):
    assert all(
        text == text.strip() != "" for text, _ in extract_blocks("".join(fragments))
    )


def test_model_learns_main_content_from_custom_labels(spark):
    labelled_pages = [
        (f"<aside>note {n}</aside><p>text {n}</p>", f"note {n}") for n in range(30)
    ] + [(None, None)]
    custom_model = fit_block_model(
        create_small_dataframe(spark, labelled_pages, "html string, main_text string")
    )
    assert (
        extract_page_text("<aside>wanted one</aside><p>other one</p>", custom_model)
        == "wanted one"
    )


def test_handles_edge_case_rows(spark, model):
    article = f"<article><h1>{TITLE}</h1>{PARTS['p'] * 3000}</article>"
    pages = [
        None,
        "",
        "<nav><a href='/'>Home</a></nav>",
        article,
        article,
        "<div>" * 20_000 + article,
    ]
    pages_df = create_small_dataframe(spark, zip(pages), "html string").withColumn(
        "text", F.lit("taken")
    )
    full_text = "\n".join([TITLE, *map(str.strip, PARAGRAPHS * 3000)])
    assert [row.text for row in extract_main_text(pages_df, model).collect()] == [
        "",
        "",
        "",
        full_text,
        full_text,
        full_text,
    ]
    assert extract_main_text(pages_df.limit(0), model).collect() == []


def test_query_extracts_article_from_every_sample_page(spark, sample_dir):
    def build_expected_row(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        return page["page_id"], page["url"], text, len(text)

    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    assert sorted(
        map(tuple, queries.page_texts(spark, sample_dir).collect())
    ) == sorted(map(build_expected_row, pages))
