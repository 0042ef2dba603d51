"""Tests that HTML extraction preserves visible text and layout, even for malformed markup."""

from collections import Counter
from html import escape
from typing import NamedTuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartloom.llm.html_text import extract_text, render
from tests.support.tables import create_dataframe

# The malformed markup is synthetic test data.
PAGES = {
    "blocks": (
        "<h1>Top</h1><p>one  <b>bold</b>er\ntwo<p>three<div>a</div><div>b</div>",
        "Top\n\none bolder two\n\nthree\n\na\nb",
    ),
    "breaks": ("a<br>b<br/><br>c</br>d</p>e<hr>f", "a\nb\n\nc\nd\n\ne\n\nf"),
    "references": (
        "&lt;p&gt; &amp;amp; &copy &#x41;&#66;&nbsp;x&shy;y 1 < 2 &bogus;",
        "<p> &amp; © AB xy 1 < 2 &bogus;",
    ),
    "lists": (
        "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li><p>e</ul>f",
        "* a\n  9. b\n     c\n  10. d\n\n* e\n\nf",
    ),
    "terms": (
        "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>",
        "term\n  meaning\nnext\n\n  said",
    ),
    "preformatted": (
        "<pre>\nif x:\n    <i>y</i>\n\nz</pre>after",
        "if x:\n    y\n\nz\n\nafter",
    ),
    "table": (
        "<table><caption>Stock<tr><th>Item<th>Count<tbody><td>Nails<td align=right>7<tr><td>日本<br>x<td>12</table>end",
        "Stock\nItem   Count\nNails      7\n日本   12\nx\n\nend",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>d<tr><td><td>e</table>",
        "a  wide cell  z\n   b  c       d\n   e",
    ),
    "nested tables": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "stray table text": ("<table>stray<tr><td>a</div></td></tr></table>", "stray\na"),
    "scripts": (
        "<script>if (a<b) x = '</p><!--'</script ><style>p{}</style><!-- <p>no --><noscript><p>no</noscript>yes",
        "yes",
    ),
    "hidden": (
        "<p hidden>no<p>a <span style='DISPLAY: none'><span>no</span>no</span>b<template><p>no</template>"
        "<dialog>no</dialog><details><summary>c</summary>no</details><i aria-hidden=true>d</i>",
        "a b\n\nc\nd",
    ),
    "visibility": (
        "<div style=visibility:hidden>no <b style=visibility:visible>yes</b></div>",
        "yes",
    ),
    "style rules": (
        "<p class='x off'>no<p id=gone>no<p class=print>a<span class=row>b</span>"
        "<style>/* } */ .off, #gone {display:none} @media print {.print {display:none}}"
        " span.row{display:block}</style>",
        "a\nb",
    ),
    "hidden body": ("<body hidden><p>no", ""),
    "body rule": (
        "<style>body.x {visibility:hidden} b {visibility:visible}</style><body class=x>no <b>a",
        "a",
    ),
    "selectors": (
        "<style>.a .b, .a.c, ul > i, [data-x='1'], p:hover {display:none} @media screen {u {display:none}}</style>"
        "<p class=a><b><b class=b>no</b></b>1<p class='c a'>no<p class='b c'>2<ul><i>no</i><b><i>3</ul>"
        "<p data-x=1>no<p data-x=2>4<u>no",
        "1\n\n2\n\n3\n\n4",
    ),
    "cascade": (
        "<style>#k {display:block} .on {display:block} .off {display:none} .must {display:none !important}</style>"
        "<p class='off on'>no<p class=off id=k>a<p class=must id=k style=display:block>no",
        "a",
    ),
    "item values": (
        "<ol><li>a<li value=7>b<li>c</ol><ul><li value=3>d",
        "1. a\n7. b\n8. c\n\n* d",
    ),
    "attributes": (
        "<a title='a > b' href=/x?y=1>link</a> <img alt='<p>'><svg><title/><text>t</text></svg>",
        "link t",
    ),
    "misnested": ("<b>a<p>b</b>c</p>d</span></div>e", "a\n\nbc\n\nde"),
    "cut off": ("<html><head><title>T</title><p>text<a href='x", "text"),
}


@pytest.mark.parametrize(("html", "text"), PAGES.values(), ids=PAGES)
def test_layout(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize("opening", ["<font>", "<div><span>"])
@pytest.mark.parametrize(
    "name", ["hidden", "table", "lists", "selectors", "item values"]
)
def test_nesting_depth_does_not_affect_output(opening, name):
    html, text = PAGES[name]
    assert render(opening * 5000 + html)[1] == text


def test_very_deep_and_misnested_markup_takes_linear_time():
    assert render("<b>" * 50_000 + "<div>" * 50_000 + "</b>" * 50_000 + "x")[1] == "x"


def test_wide_cell_is_aligned_or_wrapped():
    html = f"<table><tr><td>{'word ' * 100}<td>a<tr><td>x<td>b</table>"
    assert render(html)[1].split("\n") == ["word " * 100 + " a", "x".ljust(501) + "b"]
    assert render(html, wrap_cells_at=10)[1].split("\n") == [
        "word word  a",
        *["word word"] * 49,
        "x          b",
    ]


class Element(NamedTuple):
    tag: str
    classes: set[str]
    style: str
    children: list


KINDS = st.sampled_from(["div", "span"])
CLASSES = st.sets(st.sampled_from("xy"))
DECLARATIONS = st.builds(
    "{}{}".format,
    st.sampled_from(
        [
            "display:none",
            "display:block",
            "display:inline",
            "visibility:hidden",
            "visibility:visible",
        ]
    ),
    st.sampled_from(["", "!important"]),
)
ELEMENTS = st.recursive(
    st.integers(0, 99),
    lambda children: st.builds(
        Element,
        KINDS,
        CLASSES,
        st.just("") | DECLARATIONS,
        st.lists(children, min_size=1, max_size=3),
    ),
    max_leaves=15,
)
SELECTORS = st.lists(
    st.tuples(st.sampled_from(" >"), KINDS | st.just("*"), CLASSES),
    min_size=1,
    max_size=3,
)


def reference_visible_text(node, rules, path=(), visible=True):
    """Return visible words and line breaks by matching every CSS rule against each element's full ancestor path."""

    def matches_selector(selector, nodes):
        *prefix, (combinator, tag, classes) = selector
        if (
            not nodes
            or tag not in ("*", nodes[-1].tag)
            or not classes <= nodes[-1].classes
        ):
            return False
        ends = [len(nodes) - 1] if combinator == ">" else range(len(nodes))
        return not prefix or any(matches_selector(prefix, nodes[:end]) for end in ends)

    if not isinstance(node, Element):
        return f" {node} " * visible
    path = (*path, node)
    cascade = [
        (
            "!" in declaration,
            0,
            sum(len(step[2]) for step in selector),
            sum(step[1] != "*" for step in selector),
            order,
            declaration,
        )
        for order, (selector, declaration) in enumerate(rules)
        if matches_selector(selector, path)
    ] + [("!" in node.style, 1, node.style)] * bool(node.style)
    style = {
        "display": "block" if node.tag == "div" else "inline",
        "visibility": "visible" if visible else "hidden",
    }
    style |= dict(
        entry[-1].removesuffix("!important").split(":") for entry in sorted(cascade)
    )
    inner_text = "".join(
        reference_visible_text(child, rules, path, style["visibility"] == "visible")
        for child in node.children
    )
    return {"none": "", "inline": inner_text, "block": f"\n{inner_text}\n"}[
        style["display"]
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(ELEMENTS, max_size=3),
    st.lists(st.tuples(SELECTORS, DECLARATIONS), max_size=5),
)
def test_lines_and_visible_words_match_reference_renderer(nodes, rules):
    def to_html(node):
        if not isinstance(node, Element):
            return f" {node} "
        inner_html = "".join(map(to_html, node.children))
        return f"<{node.tag} class='{' '.join(node.classes)}' style='{node.style}'>{inner_html}</{node.tag}>"

    def format_selector(selector):
        return "".join(
            combinator + ".".join([tag, *classes])
            for combinator, tag, classes in selector
        )[1:]

    page = Element("html", set(), "", [Element("body", set(), "", nodes)])
    stylesheet = "".join(
        f"{format_selector(selector)} {{{declaration}}}"
        for selector, declaration in rules
    )
    texts = render(f"<style>{stylesheet}</style>{to_html(page)}")[
        1
    ], reference_visible_text(page, rules)
    actual, expected = (
        [line.split() for line in text.splitlines() if line.strip()] for text in texts
    )
    assert actual == expected


TAGS = "p div ul ol li table tr td th tbody caption b a h1 h2 pre dl dd br select option body".split()
MARKUP = st.sampled_from(
    [
        *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
        "<td rowspan=2>",
        "<td colspan=3>",
    ]
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(MARKUP | st.none(), max_size=60))
def test_preserves_visible_words_in_malformed_html(parts):
    words = {pos: f"<w{pos}&é>" for pos, part in enumerate(parts) if part is None}
    html = "".join(part or f" {escape(words[pos])} " for pos, part in enumerate(parts))
    assert sorted(
        word for word in render(html)[1].split() if word.startswith("<")
    ) == sorted(words.values())


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<table><td>", "<td colspan=999999999>", "&#99999"],
)
def test_preserves_text_in_pathological_markup(opening):
    assert (
        render(f"{opening} word " * 1500 + "&#" + "9" * 5000)[1].count("word") == 1500
    )


def test_handles_edge_case_rows_and_empty_table(spark):
    schema = "page_id bigint, html string, text string, title string"
    page = (1, "<title> A &amp;\nB </title>hello", "other", "other")
    rows = [
        page,
        page,
        (None, "x"),
        (2, None),
        (3, ""),
        (4, "<!--"),
        (5, "<p>long" * 200_000),
    ]
    assert Counter(
        map(tuple, extract_text(create_dataframe(spark, schema, rows)).collect())
    ) == {
        (1, "A & B", "hello"): 2,
        (None, None, "x"): 1,
        **{(page_id, None, ""): 1 for page_id in (2, 3, 4)},
        (5, None, "\n\n".join(["long"] * 200_000)): 1,
    }
    assert extract_text(create_dataframe(spark, schema, [])).collect() == []
