"""Test article extraction on synthetic pages and the sample dataset."""

from __future__ import annotations

import re
from html import unescape

import pyarrow.parquet as pq
import pytest

from netweft.llm import jobs
from netweft.llm.main_text import extract_main_text, extract_article
from tests.support import collect_by_key, make_df

FIRST_PARAGRAPH = "The river rose overnight, covering the lower fields, the road, and part of the old mill."
SECOND_PARAGRAPH = (
    "By noon, the water had begun to fall, and people came back to look at the damage."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>Short.</p><p>{SECOND_PARAGRAPH}</p>"
COMMENT_HTML = "<p>Nice piece, thanks, but I think, on balance, that the mill, and all, were fine.</p>"
LINKS_HTML = "".join(
    f'<li><a href="/{n}">Another story, number {n}, to read</a>' for n in range(30)
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header>{COMMENT_HTML}</header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>x</footer>",
        f"<div><ul>{LINKS_HTML}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved.</div>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="readerComments">{COMMENT_HTML * 20}</div>',
        f'<article>{ARTICLE_HTML}<div class="ad-slot">Buy</div><form>{COMMENT_HTML}</form><ul>{LINKS_HTML}</ul>'
        "</article>",
        f'<form><div class="layout has-sidebar"><main>{ARTICLE_HTML}</main><aside>{COMMENT_HTML}</aside>'
        "</div></form>",
        f"<div>{ARTICLE_HTML}</div><section><h2>20 Comments</h2><article>{COMMENT_HTML * 20}</article></section>",
        f'<div class="masthead"><h1>Site</h1></div>{ARTICLE_HTML}',
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><div id="side">{COMMENT_HTML}</div>',
        f'<div class="cookie-notice">{COMMENT_HTML}</div><p hidden>x</p><div>{ARTICLE_HTML}</div>',
        f'<div class="part"><p>{FIRST_PARAGRAPH}</div><div class="part"><p>Short.<p>{SECOND_PARAGRAPH}</div>',
        f"<table><tr><td><ul>{LINKS_HTML}</ul><td>{FIRST_PARAGRAPH}<br>Short.<br><br>{SECOND_PARAGRAPH}</table>",
        f"<title>x</title><script>s='</p><p>'</script><!-- <p>x --><style>p{{}}</style>{ARTICLE_HTML}",
        f"<article><header>{FIRST_PARAGRAPH}</header><section>Short.</section><div><p>{SECOND_PARAGRAPH}</div>"
        "</article>",
        f'<DIV title="a > b">{ARTICLE_HTML.replace("p>", "P>")}<a href="cut off',
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_article(html) == f"{FIRST_PARAGRAPH} Short. {SECOND_PARAGRAPH}"


def test_handles_html_entities_inline_markup_and_whitespace():
    html = "<p> a&amp;b &lt;i&gt; caf&#233;\n\t<b>un</b><a href=x>tied</a> 1 < 2 &amp;lt; </p>"
    assert extract_article(html) == "a&b <i> café untied 1 < 2 &lt;"
    assert (
        extract_article(f"&#{'0' * 5000}65;&#{'9' * 5000};")
        == "A\N{REPLACEMENT CHARACTER}"
    )


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_text = "word " * 500_000
    pages = [
        None,
        "",
        f"<nav>{LINKS_HTML}</nav>",
        "<p>😀",
        "<p>😀",
        nested_html,
        long_text,
        "<a " * 50_000,
    ]
    pages_df = make_df(
        spark, "html string, text string, url string", [(p, "old", None) for p in pages]
    )
    expected_texts = ["", "", "", "😀", "😀", "deep", long_text.strip(), ""]
    assert extract_main_text(pages_df).collect() == [
        (text, None, len(text)) for text in expected_texts
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_page_texts_match_article_elements(spark, sample_dir):
    expected = {}
    for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected[page["page_id"]] = " ".join(
            unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert (
        collect_by_key(jobs.page_texts(spark, sample_dir), "page_id", "text")
        == expected
    )
