"""Tests for HTML-to-text rendering. The markup is synthetic, and much of it is intentionally malformed."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import to_multiset, make_docs_df, records
from wardlight.llm import queries
from wardlight.llm.__main__ import main
from wardlight.llm.html_text import extract_page_texts, render

CASES = {
    "inline tags": ("a <b>bo</b>ld \n\t<i> word</i>", "a bold word"),
    "block spacing": (
        "<h1>T</h1><p>a</p><div>b</div><div><div>c</div></div>d<hr>e",
        "T\n\na\n\nb\nc\nd\n\ne",
    ),
    "line breaks": ("<br>a<br>b<br/><br>c</br>d<br>", "a\nb\n\nc\nd"),
    "implied paragraph ends": ("<p hidden>a<p>b<p hidden><b>c<div>d</div>", "b\n\nd"),
    "stray end tags": ("a</div></span>b</p>c", "ab\n\nc"),
    "references": (
        "&lt;a&gt; &amp; &#65;&#x42; &copy x&nbsp;&nbsp;y so&shy;ft",
        "<a> & AB © x  y soft",
    ),
    "overlong reference": ("a&#" + "9" * 5000 + ";b", "a�b"),
    "head": ("<head><title>T</title><style>p{}</style><meta charset=x>text", "text"),
    "script": ('a<script>var t = "</p><!--";</script>b<!-- <p>c -->d', "abd"),
    "angle brackets": ("<a title='x > y'>1 < 2</a><![if x]><?pi?> <3", "1 < 2 <3"),
    "unfinished script": ("a<script>b", "a"),
    "unfinished tag": ("a<p class='b", "a"),
    "unseen": (
        "<template><p>a</template><noscript><p>b</noscript><dialog>c</dialog><dialog open>d</dialog>",
        "d",
    ),
    "display": (
        '<p style="color:red; DISPLAY : none !important">a<p style="display:inline">b</p>c',
        "bc",
    ),
    "block span": ('a<span style="display:block">b</span>c', "a\nb\nc"),
    "visibility": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c</div>d',
        "b\nd",
    ),
    "hidden body": ("<body hidden>a", ""),
    "details": (
        "<details><summary>a</summary>b</details><details open><summary>c</summary>d</details>",
        "a\nc\nd",
    ),
    "self-closing": (
        "<svg><path hidden/><text>a</text></svg><div hidden/>b</div>c",
        "ac",
    ),
    "misnested": ("<b hidden><p>a</b></p>b", "b"),
    "controls": (
        "<input value=a><input type=hidden value=b><select><option>c<option>d</select>",
        "a\nc\nd",
    ),
    "preformatted": ("a<pre>\n b  c\n\n\td</pre>e", "a\n\n b  c\n\n\td\n\ne"),
    "nested lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n* e\n\nf",
    ),
    "list in a bare item": ("<ul><li><ul><li><p>a</ul><li></ul>", "* * a"),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "lettered list": (
        "<ol type=a start=0><li>a<li>b<li value=26>c<li>d</ol>",
        "0. a\na. b\nz. c\naa. d",
    ),
    "roman list": (
        "<ol type=I start=1994><li>a<li value=4000>b</ol>",
        "MCMXCIV. a\n4000. b",
    ),
    "list styles": (
        "<ul style='list-style:none'><li>a<ul style='list-style-type:lower-roman'><li>b</ul></ul>"
        "<ol style='list-style:inside'><li>c",
        "a\ni. b\n\n1. c",
    ),
    "hidden item": ("<ol><li>a<li hidden>b<li>c</ol>", "1. a\n2. c"),
    "definitions": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "table": (
        "<table><tr><th>Name<th>N<tr><td>a<td>123<tr><td><td align=right>4</table>",
        "Name  N\na     123\n        4",
    ),
    "implied rows": (
        "a<table><td>b<td>c<tr><td>dd<td>e</table>f",
        "a\n\nb   c\ndd  e\n\nf",
    ),
    "spans": (
        "<table><tr><td colspan=2>wide cell<td>x<tr><td rowspan=2>a<td>b<td>c<tr><td>d<td>e</table>",
        "wide cell  x\na  b       c\n   d       e",
    ),
    "tall cells": (
        "<table><tr><td>a<br>bbb<td>c<tr><td>d<td>e<br>f</table>",
        "a    c\nbbb\nd    e\n     f",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>é<td>b</table>",
        "漢字  a\né     b",
    ),
    "nested table": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>d</table><td>e</table>",
        "a  b  c  e\n   d",
    ),
    "table parts": (
        "<table><caption>T<tfoot><tr><td>z<tbody><tr><td>b<thead><tr><td>a</table>",
        "T\na\nb\nz",
    ),
    "strays in a table": ("<table>a<tr><b>b<td>c</table>", "ab\n\nc"),
    "cells without a table": ("<tr><td>a</td> <td>b", "a b"),
}
STYLED_BODY = (
    '<b class="x y">a</b> <i class=x id=k>b</i> <b class=X style="display:inline">c</b>'
)
STYLESHEET_CASES = {
    "class": (".x { color: red; display: none }", "c"),
    "compound and list": ("B.y.x, .x.z {display:none}", "b c"),
    "later rule": (".x{display:none} .y{display:inline}", "a c"),
    "specificity": (
        "#k{display:inline} i.x{display:none} .y{display:none} b{display:inline}",
        "b c",
    ),
    "inline style": ("b{display:none}", "b c"),
    "important": (
        "b{display:none ! important; display:inline} .y{display:inline}",
        "b",
    ),
    "layout": ("i{display:block}", "a\nb\nc"),
    "visibility": ("*{visibility:hidden} #k{visibility:visible}", "b"),
    "conditions hide nothing": (
        "p .x, b:hover, i[a], :is(p, b){display:none} @media print{i{display:none}}",
        "a b c",
    ),
    "conditions may show": (
        ".x{display:none} @media (min-width:9em){.y{display:inline}} p>#k{display:block}",
        "a b c",
    ),
    "comments and strings": (
        '@import "a{"; /* i{display:none} */ .y{content:"}";display:none}',
        "b c",
    ),
    "unfinished": ("}} i{display:none", "a c"),
    "page that waits for a script": ("body{display:none}", "a b c"),
}
CSS_FRAGMENTS = [
    *"{}();:,.#*>[]\"' ",
    "/*",
    "*/",
    "@media",
    "b",
    "x",
    "display:none",
    "display:block",
    "!important",
]
VISIBLE_TAGS = "p div b a span ul ol li dl dd table tbody tfoot tr td th caption h1 h2 pre br option button svg".split()
TAG_TEMPLATES = ["<{}>", "</{}>", "<{}/>", "<{} colspan=2 rowspan=3>"]
FRAGMENTS = [
    "<",
    "</",
    ">",
    "<![",
    "<!--",
    "&#",
    "=",
    " ",
    "'",
    "<template>",
    "<table>",
    "<td>",
    "<tr>",
    *VISIBLE_TAGS,
]


@pytest.mark.parametrize("page, expected", CASES.values(), ids=CASES)
def test_rendering(page, expected):
    assert render(page) == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(st.sampled_from(TAG_TEMPLATES), st.sampled_from(VISIBLE_TAGS)))
)
def test_arbitrary_tag_nesting_does_not_drop_or_duplicate_text(tags):
    page = "".join(
        f"{template.format(tag)}w{i}x" for i, (template, tag) in enumerate(tags)
    )

    assert sorted(map(int, re.findall(r"w(\d+)x", render(page)))) == list(
        range(len(tags))
    )


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_arbitrary_markup_renders_without_error(fragments):
    assert isinstance(render("".join(fragments)), str)


@pytest.mark.parametrize(
    "sheet, expected", STYLESHEET_CASES.values(), ids=STYLESHEET_CASES
)
def test_stylesheets_apply_regardless_of_position(sheet, expected):
    assert render(f"<style>{sheet}</style>{STYLED_BODY}") == expected
    assert render(f"{STYLED_BODY}<style>{sheet}</style>") == expected


@pytest.mark.parametrize(
    "wrapper",
    ["<style media=print>{}</style>", "<template><style>{}</style></template>"],
)
def test_inactive_stylesheets_do_not_hide_text(wrapper):
    assert render(wrapper.format(".x{display:none}") + STYLED_BODY) == "a b c"


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(CSS_FRAGMENTS)))
def test_stylesheets_never_hide_top_level_text(fragments):
    assert render(f"<style>{''.join(fragments)}</style>{STYLED_BODY} end").endswith(
        "end"
    )


def test_renders_page_with_many_css_rules_and_elements():
    sheet = "".join(f".all.n{i}{{display:none}}" for i in range(0, 30_000, 2))
    body = "".join(f"<p class='all n{i}'>{i}" for i in range(30_000))

    assert render(f"<style>{sheet}</style>{body}").split() == list(
        map(str, range(1, 30_000, 2))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<p>", "<blockquote>"])
def test_deeply_nested_and_long_pages_preserve_all_text(opening):
    text = render(f"{opening}word " * 30_000)

    assert text.count("word") == 30_000
    assert len(text) < 30_000 * 80


def test_oversized_cell_does_not_inflate_other_rows():
    text = render(
        f"<table><tr><td>{'long ' * 20_000}<td colspan=999999999>x{'<tr><td>a<td>b' * 1000}</table>"
    )

    assert text.count("long") == 20_000
    assert len(text) < 200_000


def test_extraction_preserves_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (None, "<p>é"), (3, "a<br>b"), (3, "a<br>b")]
    expected = [(1, "", 0), (2, "", 0), (None, "é", 1), (3, "a\nb", 3), (3, "a\nb", 3)]

    assert to_multiset(
        extract_page_texts(make_docs_df(spark, rows, "page_id", "html"))
    ) == to_multiset(expected)
    assert (
        extract_page_texts(make_docs_df(spark, [], "page_id", "html")).collect() == []
    )


def test_query_runs_from_cli(spark, tmp_path):
    make_docs_df(spark, [(1, "<p>a")], "page_id", "html").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    main(["visible_page_texts", f"--data={tmp_path}", f"--output={tmp_path}/texts"])

    assert to_multiset(spark.read.parquet(f"{tmp_path}/texts")) == to_multiset(
        [(1, "a", 1)]
    )


def test_query_preserves_visible_characters_in_order(spark, corpus_dir):
    texts = {
        row.page_id: row.text
        for row in queries.visible_page_texts(spark, corpus_dir).collect()
    }

    for page in records(corpus_dir, "pages"):
        body = re.sub(
            r"<head>.*</head>", "", page["html"] or "", flags=re.DOTALL
        ).replace("<li>", "*")
        expected = html.unescape(re.sub(r"<[^>]*>", "", body))
        assert "".join(texts.pop(page["page_id"]).split()) == "".join(expected.split())
    assert not texts
