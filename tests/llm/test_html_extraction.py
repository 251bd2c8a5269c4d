"""Main text of pages, with and without the markup that names it."""

from __future__ import annotations

import html
import re

import time

import pytest

from capsight.llm.html_extraction import main_text, matched, page_texts, parse


def test_sample_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        got = page_texts(spark, folder).collect()
        for r in got:
            article = re.search(r"<article>(.*?)</article>", pages[r.page_id] or "", re.S)
            plain = re.sub(r"</?(?:p|h1|br)>", " ", article[1]) if article else ""
            assert r.text == " ".join(html.unescape(re.sub(r"<[^>]+>", "", plain)).split()) and r.n_chars == len(r.text)


def test_constant_nodes_are_template(spark):
    page = "<body><ul class=menu><li>Home</ul><div class=box><p>Read our paper daily<h2>Title {0}</h2><p>Story {0} is <b>lo</b>ng &amp; new.<p>End {0}</div><div>All rights kept</div><script>'</p>'</script>"
    rows = [(i, "http://a.b/x", page.format(i), "t") for i in range(20)] + [(30, None, None, "t"), (31, "http://c/", "<p>Alone", "t"), (32, "", "x < y", "t")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)).collect()}
    assert got[7].endswith("Title 7 Story 7 is long & new. End 7") and "rights" not in got[7] and "Home" not in got[7]
    assert (got[30], got[31], got[32]) == ("", "Alone", "x < y")
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_of_a_host_meet_from_many_partitions(spark):
    page = "<body><article><div><p>Read our paper daily</p></div><h2>Title {0}</h2><p>Story {0} of host {1}</p></article>"
    rows = [(i, f"http://h{i % 12}/x", page.format(i, i % 12)) for i in range(480)] + [(i, "http://large/", page.format(i, "large")) for i in range(480, 900)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for n in (1, 60):
        got = {r.page_id: r.text for r in main_text(pages.repartition(n, "page_id")).collect()}
        assert got == {i: f"Title {i} Story {i} of host {i % 12 if i < 480 else 'large'}" for i in range(900)}


def test_copies_of_a_page_keep_their_text(spark):
    page = "<body data-visit={1}><article><h2>Title {0}</h2><p>Story {0}</p><p>By the paper</p></article>"
    rows = [(i, "http://a.b/x", page.format(1 if i < 190 else i, i % 7)) for i in range(193)] + [(i, "http://once/", page.format(0, i)) for i in range(200, 240)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)).collect()}
    for i, text in got.items():
        n = 0 if i >= 200 else 1 if i < 190 else i
        assert text == f"Title {n} Story {n} By the paper"


@pytest.mark.parametrize("page,text", [
    ("<article><h1>Title {0}</h1><p>Lead {0}</p><div class=body><p>Long story {0} of many words</p></div></article><p>Offer of the day</p>", "Title {0} Lead {0} Long story {0} of many words"),
    ("<div class='has-sidebar'><article><p>Story {0}</p></article><div class=sidebar>Latest {0}</div></div>", "Story {0}"),
    ("<article><p>Story {0}</p><p class='share-price'>Shares rose by {0}</p><div class=comments>Nice {0}!</div></article>", "Story {0} Shares rose by {0}"),
    ("<div class=page><h1>Title {0}</h1><div class=text><p>Story {0} goes on and on</p></div></div><div class=site-footer>Visitor {0}</div>", "Title {0} Story {0} goes on and on"),
    ("<div class=comments><main><header>Title {0}</header><p>Story {0}</p></main></div>", "Title {0} Story {0}"),
    ("<article>" + "<div>" * 400 + "<nav>Menu</nav>Story {0}" + "</div>" * 400 + "</article>", "Story {0}"),
])
def test_no_text_of_the_article_is_lost(spark, page, text):
    pages = spark.createDataFrame([(i, "http://a.b/x", page.format(i)) for i in range(30)], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text(pages).collect()} == {i: text.format(i) for i in range(30)}


def test_long_pages_take_seconds():
    start = time.perf_counter()
    long = "<body><article>" + "".join(f"<p>Paragraph {k} of {{0}}</p>" for k in range(10_000)) + "<p>By the paper</p></article>"
    trees = [parse(long.format(i)) for i in range(2)] + [parse(long.format(3).replace("<p>Paragraph 7 of", "<h2>Part</h2><p>Paragraph 7 of"))]
    size, pairs = matched(*trees[:2])
    assert size == len(pairs) == 10_004 and all(x.place == y.place for x, y in pairs)
    assert matched(*trees[1:])[0] == 10_004
    assert len(parse("<p " * 50_000 + "<a href='" * 50_000 + "end").text()) > 100_000
    assert time.perf_counter() - start < 30
