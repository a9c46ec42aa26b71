"""Main texts of made-up pages of many layouts, whose articles are known."""

from __future__ import annotations

import re

import pytest

from scanflow.llm.html_text import extract_main_text, main_text

LONG = "Rain fell over the hills, the river rose, and by noon the lower road was closed to all but the post van."
NEXT = "The mayor, who had seen worse, said that the bridge would hold, as it had in every flood since it was built."

PAGES = {
    "article element": f"<nav><a href=/>Home</a></nav><div class='ad'>{LONG} Buy now!</div><article><h1>Flood</h1><p><b>Flood<br><p>{LONG}</p><p>Short.</p></article><footer>&copy; us</footer>",
    "plain containers": f"<div id=top><a href=1>One</a> <a href=2>Two</a></div><div><h1>Flood</h1><p>Flood</p><p>{LONG}</p><p>Short.</p></div><div class=site-footer>Imprint</div>",
    "comments and side parts": f"<main><h1>Flood</h1><p>Flood<aside>{NEXT}</aside><p>{LONG}</p><p>Short.</p><section id='comments'><article><p>{NEXT} {NEXT}</p></article></section></main>",
    "form, notice, script": f"<div class='cookie-notice'>{NEXT}</div><form><p>{NEXT}</p></form><div><script>var a = '<p>{NEXT}</p>';</script><h2>Flood</h2>Flood<p>{LONG}<p>Short.<style>p {{}}</style></div>",
    "page in a form": f"<form><input name=state><div>{NEXT}</div><article><header><h1>Flood</h1></header><p>Flood</p><p>{LONG}<p>Short.</article></form>",
    "menu within": f"<article><h1>Flood</h1><ul><li><a href=1>More one</a><li><a href=2>More two</a><li><a href=3>More three</a></ul><p>Flood<p>{LONG}<p>Short.",
    "table": f"<table><tr><td class=menu>{NEXT}<td><h1>Flood</h1><p>Flood</p><p>{LONG}</p><p>Short.</p></table>",
}


@pytest.mark.parametrize("name", PAGES)
def test_articles_are_found(name):
    assert main_text(f"<!DOCTYPE html><html><head><title>x</title></head><body>{PAGES[name]}</body></html>") == f"Flood\nFlood\n{LONG}\nShort."


def test_split_articles_and_white_space():
    page = f"<body><div><p>{LONG}</p></div><div><p>{NEXT}</p></div><div><a href=1>Next page</a></div>"
    assert main_text(page) == f"{LONG}\n{NEXT}"
    assert main_text("<p>a\n\t b&nbsp;&amp;&lt;p&gt; &eacute;&#x41;<br>c<p>  <p>d") == "a b &<p> éA c\nd"


def test_broken_markup_does_not_fail():
    for page in ("<", "<p", "</", "<!", "<![if !IE]>a", "<![other[b]]>c", "<!-- open", "<?php x", "&#xFFFFFFFF;&", "</p></p>a</b>", "<a" * 500, "<div>" * 20_000 + "deep", "\0<p>\0", "<p x='", "<script>a"):
        assert isinstance(main_text(page), str)
    assert main_text("x" * 3_000_000) == "x" * 3_000_000


def test_pages_of_a_table(spark, sf01):
    pages = spark.read.parquet(f"{sf01}/pages.parquet")
    for row in extract_main_text(pages).collect():
        article = re.search(r"<article>(.*)</article>", row.html, re.S)[1]
        words = re.sub(r"<[^>]*>", " ", article).replace("&quot;", '"').replace("&amp;", "&")
        assert row.text.split() == words.split() and row.text.count("\n") == len(re.findall("<p>|<h1>", article)) - 1


def test_odd_pages(spark):
    rows = [(1, None, "clash"), (1, None, "clash"), (2, "", None), (3, "<p>one</p>", "clash")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    assert got.columns == ["page_id", "html", "text"] and sorted(r.text for r in got.collect()) == ["", "", "", "one"]
    assert extract_main_text(got.limit(0)).count() == 0
