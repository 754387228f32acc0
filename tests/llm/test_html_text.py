"""Pages are rendered as a reader would see them. All markup here is made up for the tests."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import queries
from claimloom.llm.html_text import extract_text, render_page
from tests.helpers import read_stored_rows
from tests.llm.corpus import sort_rows, collect_tuples

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<div>four</div><div>five</div>": (
        "Title\n\none two\n\nthree\n\nfour\nfive"
    ),
    "a<b>b</b> <i> c </i> d<br>e<br><br>f": "ab c d\ne\n\nf",
    "1 < 2 &amp;&amp; x&nbsp;y &copy; &#x41;": "1 < 2 && x\xa0y © A",
    "<ul><li>a<li>b<ol start=9><li>c<li>d<br>e</ol><li>f</ul>": (
        "- a\n- b\n  9. c\n  10. d\n      e\n- f"
    ),
    "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li value=5>c<li>d": "2. a\n1. b\n\n5. c\n6. d",
    "<dl><dt>term<dd>meaning<dt>other</dl><blockquote>quoted": "term\n  meaning\nother\n\n  quoted",
    "<p>a<pre>\n  x  =  <b>1</b>\n\n  y\n</pre>b": "a\n\n  x  =  1\n\n  y\n\nb",
    "<span style='display: block'>a</span><div style='display:inline'>b</div>c": "a\nbc",
    "<b>a<p>b</b>c</p>d": "a\n\nbc\n\nd",
    "<a title='1 > 0' href=x/y>link</a>": "link",
}

TABLE_CASES = {
    "<table><caption>Cap<tr><th>Name<th>N<tr><td>a<td>1000<td>x": "Cap\nName  N\na     1000  x",
    "<table><td rowspan=2>r<td>a<td>b<tr><td colspan=2>wide cell<td>z": (
        "r  a  b\n   wide cell  z"
    ),
    "<table><tr><td>日本<td>x<tr><td>a<br>bc<td>y": "日本  x\na     y\nbc",
    "<table><tfoot><tr><td>foot<tbody><tr><td>body</tr>stray<thead><td>head</table>after": (
        "stray\nhead\nbody\nfoot\n\nafter"
    ),
    "<table><tr><td><table><td>a<td>b</table><td>c<tr><td>d<td>e": "a  b  c\nd     e",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>x</title><style>p{}</style><meta name=x></head>",
    "<script>if (a<b) write('</p>x')</script>",
    "<!-- <p>x</p> --><!DOCTYPE x><?x?>",
    "<span hidden>x<b>x</b></span>",
    "<span style='color: red; DISPLAY : None'>x</span>",
    "<span style='visibility:hidden'>x<b>x</b></span>",
    "<template><td>x</template><noscript><p>x</noscript>",
    "<svg><title>x</title><path/><text>x</text></svg><svg/>",
    "<dialog>x</dialog><input type=hidden value=x><video>x</video>",
]


@pytest.mark.parametrize("html, text", [*LAYOUT_CASES.items(), *TABLE_CASES.items()])
def test_layout(html, text):
    assert render_page(html)[1] == text


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_content(html):
    assert render_page(f"a{html}b")[1] == "ab"


def test_hidden_state_ends_at_implied_end_tag_or_visible_child():
    assert render_page("<p hidden>x<p>a<ul><li hidden>x<li>b</ul>")[1] == "a\n\n- b"
    assert (
        render_page("<i style=visibility:hidden>x<b style=visibility:visible>a")[1]
        == "a"
    )


FRAGMENTS = "p div b li ul ol table tr td th caption thead pre h1 dd br option blockquote".split()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([f"<{slash}{tag}>" for tag in FRAGMENTS for slash in ("", "/")])
    )
)
def test_arbitrary_nesting_renders_each_word_exactly_once(tags):
    html = "".join(f"{tag}[{i}]" for i, tag in enumerate(tags))
    rendered_indices = re.findall(r"\[(\d+)\]", render_page(html)[1])
    assert sorted(map(int, rendered_indices)) == list(range(len(tags)))


@pytest.mark.parametrize(
    "unit",
    [
        "<div>w ",
        "<b>w ",
        "<ul><li>w ",
        "<table><td>w ",
        "<td>w ",
        "</i>w ",
        "<tr><td>w<td>",
    ],
)
def test_extreme_nesting_and_length(unit):
    start_time = time.process_time()
    text = render_page(unit * 20_000 + "<i hidden>w</i><a b='" + "<a =" * 20_000)[1]
    assert text.count("w") == 20_000
    assert time.process_time() - start_time < 30


def test_extract_text_handles_edge_case_rows(spark):
    page = "<title> A\n&amp; B </title>body"
    rows = [(1, page), (1, page), (2, None), (None, ""), (3, "<")]
    schema = "page_id long, html string, text int, _ int"
    pages_df = spark.createDataFrame([(*row, 0, 0) for row in rows], schema)
    expected = [(1, "A & B", "body")] * 2 + [
        (2, None, ""),
        (None, None, ""),
        (3, None, "<"),
    ]
    assert collect_tuples(
        extract_text(pages_df), "page_id", "title", "text"
    ) == sort_rows(expected)
    assert extract_text(pages_df.limit(0)).isEmpty()


def test_page_texts_query_preserves_visible_words(spark, tables):
    texts = dict(collect_tuples(queries.page_texts(spark, tables), "page_id", "text"))
    for page in read_stored_rows(tables, "pages"):
        text, body = texts.pop(page["page_id"]), page["html"].partition("<body>")[2]
        visible_text = re.sub(r"<[^>]*>|&#?\w+;", " ", body)
        assert all(word in text for word in visible_text.split())
        assert "track(" not in text and "margin:" not in text
    assert not texts
