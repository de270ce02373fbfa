"""Main texts of made-up pages, whose templates, menus and comments are invented for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tidings.llm import page_text

ARTICLE = "<h1>A title</h1><p>First&nbsp;words &amp; more.<br>Same <b>block</b></p><p>Second"


def own_text(html: str) -> str:
    page = page_text.read_page(html)
    return page.text_of(page.best())


@pytest.mark.parametrize(
    "around",
    [
        "<nav><a href=x>Menu</a></nav>{}<footer>Imprint</footer>",
        "<header><h1>Site</h1></header><div class='content'>{}</div><aside>Also read</aside>",
        "<div class=site-header>Site</div><main class='with-sidebar'>{}</main><div id=sidebar-2>Side</div>",
        "<div class=post-17>{}<div class='commentList'><p>" + "A reader's long reply. " * 30 + "</p></div></div>",
        "<div class=cookie-notice>We use cookies</div><article class='post comments-open'>{}</article><form>Sign up<input></form>",
        "<article><header>{}</header><div class=ad-slot>Buy</div><script>if (a < b) document.write('<p>x</p>')</script></article>",
        "<div role=navigation>Go</div><section>{}<p hidden>Not shown</p><!-- <p>old</p> --></section>",
    ],
)
def test_only_the_article_is_kept(around):
    assert own_text(f"<html><head><title>T</title></head><body>{around.format(ARTICLE)}</body></html>") == "A title\nFirst words & more. Same block\nSecond"


def test_broken_markup():
    assert own_text("") == own_text("<!-- never closed <p>x") == own_text("<script>1") == ""
    assert own_text("plain a < b") == "plain a < b"
    assert own_text("<p>one<p>two</div></i>three") == "one\ntwo\nthree"
    started = time.time()
    own_text("<b>" * 100_000 + "</i>" * 100_000 + "<div class=x>" * 20_000 + "deep" + "<a href='" * 20_000)
    assert time.time() - started < 20


def test_pages_follow_the_path_their_host_agrees_on(spark):
    def page(text: str, listed: str = "") -> str:
        return f"<body><div class=story><p>{text}</p></div><div class=links-{len(text)}>{listed}</div></body>"

    long_list = "".join(f"<p>Entry {i} of a long list</p>" for i in range(20))
    rows = [(i, f"http://News.example/{i}", page(f"The text of story {i}.")) for i in range(5)]
    rows += [(5, "http://news.example/5", page("Short.", long_list)), (5, "http://news.example/5", page("Short.", long_list))]
    rows += [(6, "http://other.example/1", "<p>Alone"), (7, None, page("No host.")), (None, "http://news.example/7", None), (8, "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"text": F.lit("old"), "path": F.lit(1), "host": F.lit(2)})
    found = page_text.extract_pages(pages)
    assert found.columns == pages.columns
    texts = sorted((r["page_id"] if r["page_id"] is not None else -1, r["text"]) for r in found.collect())
    expected = [(i, f"The text of story {i}.") for i in range(5)] + [(5, "Short."), (5, "Short."), (6, "Alone"), (7, "No host."), (-1, ""), (8, "")]
    assert texts == sorted(expected)
    assert page_text.extract_pages(pages.limit(0)).count() == 0
