"""Test HTML text extraction on well-formed and malformed synthetic pages."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm.html_layout import render
from meterlake.llm.html_text import extract_text
from meterlake.llm.html_tree import Page

LAYOUT_CASES = {
    "<h1>H</h1><p>one\n  two<p>three<div>four</div>five": "H\n\none two\n\nthree\n\nfour\nfive",
    "a <b> b</b><i>c </i> d<br>e<br><br>f</br>g": "a bc d\ne\n\nf\ng",
    "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e</ul>f": (
        "* a\n  9. b\n  10. c\n      d\n* e\n\nf"
    ),
    "<ol reversed><li>a<li>b<li value=7>c</ol>": "3. a\n2. b\n7. c",
    "<dl><dt>term<dd>meaning<dt>next</dl>": "term\n  meaning\nnext",
    "x<pre>\n  a\n\n   <b>b</b></pre><blockquote>q</blockquote>": "x\n\n  a\n\n   b\n\n  q",
    "<table><caption>T<tr><th>name<th>n<tr><td>x<td>100</table>": "T\nname  n\nx     100",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>d</table>": "a  b  c\n   d",
    "<table>stray<tr><td>a<br>bb<td>c<tr><td>東京<td>d</table>": "stray\na     c\nbb\n東京  d",
    "<table><tr><td><table><tr><td>a<td>b</table><td>c<tr><td><td>d</table>": "a  b  c\n      d",
    "<b><p>one</b> two</p>three</p>four</div>!": "one two\n\nthree\n\nfour!",
    "1 < 2 &amp;&nbsp;&#x41;&bogus; <a title='>'>link</a><i x=\"": "1 < 2 & A&bogus; link",
}

HIDDEN_MARKUP = (
    "<script>var t = '</p><b>no';</script>",
    "<STYLE>p { content: 'no' }</Style >",
    "<!-- <p>no --><?no?><!no>",
    "<title>no</title><noscript>no</noscript><template><p>no</template>",
    "<span hidden>no<b>no</b></span>",
    '<span style="color: red; DISPLAY : none">no</span>',
    "<dialog>no</dialog><video><p>no</video><input type=hidden value=no>",
    "<svg><title>no</title><desc>no</desc><path/></svg>",
    "<style>.ad, #x {display:none}</style><i class='big ad'>no</i><i id=x>no</i>",
    "<style>@media print { b {display:none} } /* b {display:none} */</style>",
)

TAGS = "p div b a li ul ol table tr td th caption pre h1 h2 dd br option".split()
MARKUP = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
tag_soup = st.lists(st.sampled_from([*MARKUP, None]))


def extract_body_text(html):
    return render(Page(html).body)


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert extract_body_text(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_MARKUP)
def test_excludes_hidden_content(html):
    assert extract_body_text(f"before {html}<b>after</b>") == "before after"


def test_keeps_visible_child_of_hidden_parent():
    html = "a<p style='visibility:hidden'>no<b style='visibility:visible'>yes</b>no<p>b"
    assert extract_body_text(html) == "a\n\nyes\n\nb"


@given(tag_soup)
def test_extracts_each_visible_word_exactly_once(parts):
    html = "".join(f"{part or ''} w{index} " for index, part in enumerate(parts))
    assert sorted(map(int, re.findall(r"w(\d+)", extract_body_text(html)))) == list(
        range(len(parts))
    )


@pytest.mark.parametrize(
    "unit", ["<div>x ", "<ul><li>x ", "<table><td>x ", "<b>x </p>", "<td>x "]
)
def test_preserves_text_in_deeply_nested_pages(unit):
    assert extract_body_text(unit * 3000 + "<i hidden>x</i>").count("x") == 3000


@pytest.mark.parametrize("unit", ["<a ", "<a b='", "<!--", "</", "<script>"])
def test_parses_unterminated_markup_in_single_pass(unit):
    assert extract_body_text("text" + unit * 100_000) == "text"


def test_handles_oversized_character_references():
    assert extract_body_text(f"&#{'9' * 5000};&#{'0' * 5000}65;") == "�A"


def test_extracts_title_and_text_for_each_row(spark):
    rows = [(1, "<title> A &amp; B </title><p>text"), (2, None), (3, ""), (3, "")]
    result = extract_text(
        spark.createDataFrame(rows, "page_id long, html string")
    ).drop("html")
    assert result.collect() == [
        (1, "A & B", "text"),
        (2, None, None),
        *[(3, None, "")] * 2,
    ]
