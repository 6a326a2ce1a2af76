"""Visible text of small pages, worked out by hand."""

import time

import pytest

from teebox.llm.html_text import add_visible_text, visible_text
from teebox.llm.media_queries import on_screen

PAGES = {
    "paragraphs": ("<title>no</title><p>One  two\n three<p>Four<br>five</p>six", "One two three\n\nFour\nfive\n\nsix"),
    "hidden": ("<style>.x{display:none} p{margin:0}</style><script>a<b</script><p hidden>a</p><p style='display: none'>b</p>"
               "<p class='y x'>c</p><!-- d --><noscript>e</noscript><b>seen</b>", "seen"),
    "lists": ("<p>Intro</p><ul><li>a<li>b<ol start=3><li>c<li>d</ol></ul><p>End", "Intro\n\n- a\n- b\n  3. c\n  4. d\n\nEnd"),
    "table": ("<table><tr><th>Name<th>Age<tr><td>Al<td>7<tr><td>Barbara<td>10</table>after",
              "Name     Age\nAl       7\nBarbara  10\n\nafter"),
    "inline": ("<p>a<b>b</b> <i> c</i>d &amp; &eacute;&#39;</p>", "ab cd & é'"),
    "pre": ("<pre>x\n  y\n\nz</pre>", "x\n  y\n\nz"),
    "open head": ("<html><head>\n<meta charset=utf-8><bgsound src=a><title>T</title><style>p{}</style>\n<p>Hello<p>you", "Hello\n\nyou"),
    "text ends the head": ("<head><title>T</title> Hello <b>you</b>", "Hello you"),
    "closed parts": ("<dialog>a</dialog><dialog open>b</dialog><details><summary>c</summary>d</details><details open><summary>e</summary>f</details>",
                     "b\nc\ne\nf"),
    "nested rules": ("<style>p.x{display:none} div .y{display:none} ul > li{display:none} #z.w{display:none}</style><p class=x>a</p>"
                     "<b class=x>b</b><div><i><b class=y>c</b></i></div><b class=y>d</b><ol><li>e</ol><ul><li>f</ul><p id=z>g", "b\nd\n\n1. e\n\ng"),
    "stronger rules": ("<style>p.x{display:block} .x{display:none} p{display:none}</style><p class=x>a<p>b<p style='display:block'>c", "a\n\nc"),
    "visible within hidden": ("<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div>d", "b\nd"),
    "form and drawing": ("<textarea>a</textarea> <select><option>b<option selected>c</select> <select><optgroup><option>d<option>e</select> "
                         "<svg><title>f</title><text>g</text></svg>", "a c d g"),
    "spans": ("<table><tr><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell<td>d<tr><td>e<td>f<td>g<td>h</table>",
              "a  b  c\n   wide cell  d\ne  f  g       h"),
    "long cells": (f"<table><tr><td>{'word ' * 20}<td>b<tr><td>c<td>d</table>",
                   f"{'word ' * 12}  b\n{('word ' * 8).strip()}\n{'c'.ljust(59)}  d".replace("word   b", "word  b")),
    "tag without an end": ("a<b>b</b> c <a href='x", "ab c"),
    "empty": ("", ""), "null": (None, ""), "text": ("just text", "just text"), "stray": ("</p></td></table>a<td>b</li>", "a\nb"),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    html, want = PAGES[name]
    assert visible_text(html) == want


@pytest.mark.parametrize("css, shown", [
    ("@media print{.x{display:none}}", True), ("@media (max-width:600px){p{color:red}.x{display:none}}", True),
    ("@media screen{.x{display:none}}", False), ("@media print{p{margin:0}} .x{display:none}", False),
    ("/* } */ @media print{a{content:'}'} .x{display:none}}", True), ("@import 'a'; @media print{.x{display:none}}", True),
    (".x{display:none} @media (min-width:600px){.x{display:block}}", True),
    (".x{display:none !important} .x{display:block}", False), ("@media screen{@media print{.x{display:none}}}", True)])
def test_style_rules_count_if_they_hold_on_a_screen(css, shown):
    assert visible_text(f"<style>{css}</style><p class=x>a</p>b") == ("a\n\nb" if shown else "b")


def test_media_queries():
    assert visible_text("<style media=print>.x{display:none}</style><p class=x>a") == "a"
    for query in ("", "all", "only screen and (min-width: 40em)", "print, screen", "not print", "(400px <= width < 3000px)",
                  "not all and (max-width: 600px)", "(orientation: landscape) and (not (max-width: 9px))", "(hover)"):
        assert on_screen(query), query
    for query in ("print", "not screen", "screen and (max-width:600px)", "(width < 600px)", "(orientation:portrait)",
                  "(made-up: 1)", "not all and (made-up: 1)", "(min-width: calc(1px + 2px))"):
        assert not on_screen(query), query


def test_deep_and_broken_pages_end():
    assert visible_text("<div>" * 50_000 + "x") == "x"
    assert visible_text("<table><tr><td>" * 300 + "x") == "x"
    assert "y" in visible_text("<ul><li>" * 500 + "y" + "<a href='") 


@pytest.mark.parametrize("page", [
    "<a " * 300_000, "<i>" * 100_000 + "</b>" * 100_000, "<b><table>" + "<i>" * 100_000 + "</b>" * 100_000, "<p>" * 300_000, "<!--" * 200_000 + ">",
    "<style>.a .b .c{display:none}</style><div class=a>" + "<div class=b>" * 60_000 + "x"])
def test_long_broken_pages_end_soon(page):
    start = time.process_time()
    visible_text(page)
    assert time.process_time() - start < 20


def test_wide_and_tall_table_stays_small():
    page = "<table><tr><td>" + "x<br>" * 2000 + "<td>y" * 1500 + "</table>"
    assert len(visible_text(page)) < 20 * len(page)


def test_on_a_table(spark):
    pages = spark.createDataFrame([(1, "<p>a</p>"), (2, None)], "page_id INT, html STRING")
    assert [r.text for r in add_visible_text(pages).orderBy("page_id").collect()] == ["a", ""]
    assert add_visible_text(pages.limit(0)).collect() == []
