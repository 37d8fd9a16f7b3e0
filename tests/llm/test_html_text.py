"""Rendered pages: hidden parts, implied end tags, lists and tables."""

from __future__ import annotations

import pytest

from riskweave.llm import html_text, jobs
from tests.conftest import tables_dir

CASES = {
    "<p>one<p>two": "one\n\ntwo",
    "<div>a</div><div>b</div>c": "a\nb\nc",
    "a <b>b</b>\n c&amp;d<br>e": "a b c&d\ne",
    "<head><title>no</title></head><body><script>no()</script>yes<style>no</style>": "yes",
    "<p style='display:none'>no</p><span hidden>no</span><p>yes": "yes",
    "<ul><li>x<li>y<ol><li>in</ol></ul>": "- x\n- y\n  1. in",
    "<table><tr><th>name<th>n<tr><td>long name<td>1</table>after": "name       n\nlong name  1\n\nafter",
    "<table><tr><td>a<table><tr><td>inner</table><td>b</table>": "a inner  b",
    "<pre>  keep\n   this</pre>": "  keep\n   this",
    "<template>no</template><noscript>no</noscript>text<!-- no -->": "text",
    "</p></td></li>stray": "stray",
    "sales <svg><title>no</title><defs><text>no</text></defs><g><text>Jan</text><text>Feb</text></g></svg>": "sales Jan Feb",
    "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics></math>": "a=2",
    "<head><title>no</title> early <b>bold</b><p>block": "early bold\n\nblock",
    "<html><head><meta charset=utf-8><title>no</title><a href=x>link<div>inside</div></a>": "link\ninside",
    "<div>" * 450 + "seen<script>no()</script><span hidden>no</span></div>end": "seen\nend",
    "<table><tr><th>a<th colspan=2>both<th>d<tr><td>1<td>2<td>3<td>4</table>": "a  both  d\n1  2  3  4",
    "<table><tr><td rowspan=2>up<td>x<tr><td>y<tr><td>z<td>w</table>": "up  x\n    y\nz   w",
    "<table><tr><td>" + "long " * 10 + "<td>b<tr><td>c<td>d</table>": "long " * 9 + "long\n" + " " * 42 + "b\nc" + " " * 41 + "d",
    "<ol start=3><li>x<li value=7>y<li>z</ol>": "3. x\n7. y\n8. z",
    "<p style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no": "yes",
    "<form>name <input name=q value=no><input type=submit value=Go><input type=Reset></form>": "name Go Reset",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert html_text.render(html) == CASES[html]


def test_given_pages(spark):
    rows = jobs.page_texts(spark, tables_dir("odd")).collect()
    assert len(rows) > 0 and all("<script" not in r["text"] for r in rows)


def test_odd_pages(spark):
    pages = [(1, None), (1, "twice"), (None, "no id"), (2, "<div>" * 30_000 + "deep"), (3, "<p>word " * 50_000), (4, "<table>" * 2000 + "x"), (5, "<a b='")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, html string, text string")
    got = [r["text"] for r in html_text.page_texts(df).collect()]
    assert got[:4] == ["", "twice", "no id", "deep"] and got[4].count("word") == 50_000
    assert html_text.page_texts(df.where("false")).count() == 0
