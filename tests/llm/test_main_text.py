"""Tests for main text extraction on synthetic HTML pages with known article content."""

import html
import re
import time

import pyarrow.parquet as pq
import pytest

from lineworks.llm.main_text import extract_main_text, query_page_texts
from tests.comparison import assert_same_rows
from tests.llm.corpora import text

ONE, TWO, THREE, NOISE = (
    f"{text(seed, 12)}, {text(-seed, 14)}." for seed in (1, 2, 3, 4)
)
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title {ONE} {TWO} {THREE}"
LINKS = "".join(f'<li><a href="/{i}">Another story, number {i}</a>' for i in range(8))

BOILERPLATE_TEMPLATES = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav>{{}}<aside><p>{NOISE}</aside><footer>{NOISE}",
    "classes": f'<div id="topMenu">Home</div><div class="cookie-notice"><p>{NOISE}</div>{{}}<p class="ad2">{NOISE}',
    "long comments": '{}<section id="comments">'
    + f'<article><div class="content"><p>{NOISE}</div></article>' * 30,
    "long sidebar": '<div class="sidebar">' + f"<p>{NOISE}</p>" * 12 + "</div>{}",
    "unmarked": f"<div><ul>{LINKS}</ul></div>{{}}<div><ul>{LINKS}</ul></div><div>All rights reserved</div>",
    "unmarked comments": "<div>{}<div>" + f"<div><b>Reader</b><p>{NOISE}</div>" * 4,
    "generated names": f'<div class="f3ad9c"><div class="c1">{{}}</div><div class="c2"><p>{NOISE}<p>{NOISE}</div>',
    "wrapped": f'<form><div class="page with-sidebar">{{}}<div class="sidebar">{NOISE}</div></div></form>',
    "table": f"<table><tr><td><ul>{LINKS}</ul><td>{{}}<tr><td>Contact us</table>",
    "scripts": '<title>Tab</title><style>p{{}}</style><script>a="</p><p>x"</script><!-- <p>y -->{}<form><p>Sign up',
}
BODIES = {
    "article": f"<article><h1>Title</h1>{PARAGRAPHS}</article>",
    "plain": f"<div><h1>Title</h1>{PARAGRAPHS}</div>",
    "title beside": f'<div><h1>Title</h1><div class="entry">{PARAGRAPHS}</div><div class="share">Share</div></div>',
    "own header": f"<main><article><header><h1>Title</h1><p>By us</p></header><div>{PARAGRAPHS}</div></article></main>",
    "split": f'<div><h1>Title</h1><div class="x"><p>{ONE}<p>{TWO}</div><div class="ad">Buy</div>'
    f'<div class="x"><p>{THREE}</div></div>',
    "sections": f"<div><section><h1>Title</h1><div><p>{ONE}<p>{TWO}</div></section><section><p>{THREE}</section></div>",
    "line breaks": f"<div><div>Title<br>{ONE}<br><br>{TWO}<br/>{THREE}</div></div>",
    "interrupted": f'<article><h1>Title</h1><p><b>{ONE}<span class="ad">Buy <span>it</span> now</span><p>{TWO}'
    f'<div hidden>x</div><aside>{NOISE}</aside><ul>{LINKS}</ul><p style="display: none">y</p>{THREE}</article>',
}


@pytest.mark.parametrize("body", BODIES)
@pytest.mark.parametrize("furniture", BOILERPLATE_TEMPLATES)
def test_extracts_article_from_surrounding_boilerplate(furniture, body):
    assert (
        extract_main_text(BOILERPLATE_TEMPLATES[furniture].format(BODIES[body]))
        == ARTICLE
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        ("", ""),
        ("just text", "just text"),
        (BOILERPLATE_TEMPLATES["semantic"].format(""), ""),
        (f"<ul>{LINKS}</ul>", ""),
        ("<p> a&amp;b &lt;c&gt;\n\t&#233;&euro; ", "a&b <c> é€"),
        ("<p>un<i>broken</i> <a href=x>link</a> 1 < 2 <![x]>", "unbroken link 1 < 2"),
        (
            "<article><p>Hi.</p><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></p></div></article>",
            "Hi. a b c d",
        ),
    ],
)
def test_small_pages(page, expected):
    assert extract_main_text(page) == expected


def test_deep_and_long_pages_take_linear_time():
    start_time = time.process_time()
    assert extract_main_text("<div>" * 30_000 + f"<p>{ONE}" * 10_000) == " ".join(
        [ONE] * 10_000
    )
    assert time.process_time() - start_time < 10


def test_query_returns_article_text_for_each_page(spark, medium_plant):
    expected = []
    for page in pq.read_table(f"{medium_plant}/pages.parquet").to_pylist():
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        article_text = " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article_html)).split()
        )
        expected.append((page["page_id"], page["url"], article_text, len(article_text)))
    assert_same_rows(query_page_texts(spark, medium_plant), expected)


def test_query_handles_null_pages_and_empty_input(spark, awkward, empty):
    texts = (
        query_page_texts(spark, awkward).filter("page_id < 2").select("text", "n_chars")
    )
    assert_same_rows(texts, [("", 0)] * 2 + [("Same", 4)] * 3)
    assert not query_page_texts(spark, empty).collect()
