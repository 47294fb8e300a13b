"""Tests for parsing malformed HTML. All markup here is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terroir.sources.markup import Page, first, filter_by_attribute, filter_by_class


def extract_target_text(html: str) -> str | None:
    page = Page(html)
    return page.text(first(filter_by_attribute(page.elements, "id", "x")))


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<div id=x>a<div>b</div>c</div>d", "abc"),
        ("<DIV ID='x' id=y>a</div >b", "a"),
        ('<div title="1 > 0" id = "x">a &amp; b < c &sup2;</div>', "a & b < c ²"),
        ("<div id=x>a<br>b<img src=p.png>c<hr/>d</div>e", "abcd"),
        ("<div id=x>a<b>b<i>c</div>d", "abc"),
        ("<div id=x>a</span>b</p>c</div>", "abc"),
        ("<b><div id=x>a</b>b</div>c", "ab"),
        ("<p id=x>a<b>b<p>c", "ab"),
        ("<p id=x>a<div>b</div></p>", "a"),
        ("<ul><li id=x>a<ul><li>b<li>c</ul><li>d</ul>", "abc"),
        ("<div id=x>a<!-- </div> b -->c</div>", "ac"),
        ("<div id=x>a<script>'</div>b'</script><style>c{}</style>d</div>", "ad"),
        ("<script>'<div id=x>a</div>'</script><!-- <div id=x>b</div> -->", None),
        ("<a id=x href=/p/>a</a>b", "a"),
        ('<span id="x"/>a', ""),
        ("<div id=x>cut off <b class='", "cut off "),
        ("<div id=x>a<!-- never closed", "a"),
        ("", None),
    ],
)
def test_element_text(html, expected):
    assert extract_target_text(html) == expected


def test_trimmed_text_joins_non_empty_text_nodes():
    page = Page(
        "<p class='a  description'>\n un <br/> &nbsp; <b>deux</b>trois&nbsp;</p><p class=descriptions>"
    )
    (paragraph,) = filter_by_class(page.elements, "description")
    assert page.trimmed_text(paragraph, " ") == "un deux trois"
    assert not filter_by_class(page.elements, "description", "div")


@settings(database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "/",
                "=",
                '"',
                "'",
                " ",
                "div",
                "p",
                "li",
                "script",
                "!--",
                "--",
                "&#",
                "9",
                "é",
            ]
        )
    )
)
def test_parses_arbitrary_markup(tokens):
    page = Page("".join(tokens))
    assert all(isinstance(page.text(element), str) for element in page.elements)


@pytest.mark.parametrize(
    "piece",
    ["<b>", "<b><p>", "<b></i>", "<div></ul>", "<a b='", "<!--", "<script>", "&#99999"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_target_text("<div id=x>" + piece * 50_000 + "9" * 5_000)
    assert time.process_time() - start_time < 5
