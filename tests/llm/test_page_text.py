"""Main text of invented pages, alone and as pages of a site."""

from __future__ import annotations

import pytest

from colscope.llm.page_text import main_texts, page_text

ARTICLE = "<article><header><h1>A &amp; B</h1></header><p>One<br>two <b>th</b>ree<p>four\n\t five</article>"

SINGLE_PAGES = {
    "closed by what follows": (f"<nav><a>Home</a></nav>{ARTICLE}<footer>&copy; us", "A & B\nOne two three\nfour five"),
    "markup inside scripts": ("<article>a<script>x='<p>no</p>'</script>b<!-- <p>no --><style>p{}</style></article>", "ab"),
    "article in a misnamed part": ('<div class="menu-page"><p>no</p><main><p>yes</p></main></div>', "yes"),
    "reader comments": ('<article><p>yes</p><div id="comments"><article class="c1">no</article></div></article>', "yes"),
    "notices and forms": ('<article><p class="cookieNotice">no</p><form><p>no</form><p>yes</p></article>', "yes"),
    "layout classes": ('<body class="has-sidebar comments-open"><div class="text no-ads">yes</div></body>', "yes"),
    "menu without a name": ("<body><ul><li><a>no</a><li><a>no</a></ul><p>yes <a>link</a></p></body>", "yes link"),
    "lists and tables": ("<main><ul><li>a<li>b</ul><table><tr><td>c<td>d<tr><td>e</table></main>", "a\nb\nc\nd\ne"),
    "brackets in text and attributes": ('<main><p title="a > b">1 < 2 &lt;p&gt; <3</p></main>', "1 < 2 <p> <3"),
    "broken tags": ("<main><p title='x>yes</p", "<p title='x>yes</p"),
    "no text": ("<html><head><title>no</title></head><body></body></html>", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("case", SINGLE_PAGES)
def test_text_of_a_page(case):
    html, text = SINGLE_PAGES[case]
    assert page_text(html, set(), None) == text


def test_long_and_deep_pages_take_linear_time():
    assert len(page_text("<main>" + "<p>word <b>bold</b>" * 50000, set(), None)) == 50000 * 10 - 1
    assert page_text("<div>" * 3000 + "yes", set(), None) == "yes"
    assert page_text("<main>" + '<a "' * 20000, set(), None).startswith('<a "')


def _site_page(i: int) -> tuple[str, list[str]]:
    """A page whose elements have no telling names, and the lines of its article."""
    lines = [f"Title {i}", *(f"Sentence {i * j} of story {i}, long enough to be the article." for j in range(1, 3 + i % 4))]
    body = "".join(f"<p>{line}</p>" for line in lines[1:])
    return (f'<div class="x1"><a>Home</a> topic {i % 3}</div><div class="x2"><h1>{lines[0]}</h1>'
            f'<div class="x3">{body}<p class="x5">We value your privacy</p></div></div><div class="x4">page {i} of us</div>'), lines


def test_template_of_a_site_is_deduced(spark):
    made = [_site_page(i) for i in range(24)]
    rows = [(i, f"http://Site.example/{i}", html, "clash", i) for i, (html, _) in enumerate(made)]
    rows += [(100, "http://single.example/", made[0][0], None, 1), (101, None, made[0][0], None, 1),
             (102, "no url", None, None, 1), (None, "http://site.example/x", "", None, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, site long")
    got = main_texts(pages)
    assert set(got.columns) == {"page_id", "url", "html", "text", "site"}
    text = {r.page_id: r.text for r in got.collect()}
    assert [text[i].split("\n") for i in range(24)] == [lines for _, lines in made]
    # what can't be told from one page stays
    everything = ["Home topic 0", *made[0][1], "We value your privacy", "page 0 of us"]
    assert text[100].split("\n") == text[101].split("\n") == everything
    assert text[102] == text[None] == ""
    assert main_texts(pages.limit(0)).collect() == []


def test_large_templates_meet_pages_in_a_shuffle(spark, monkeypatch):
    rows = [(i, f"http://site.example/{i}", _site_page(i)[0]) for i in range(24)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    small = sorted(main_texts(pages).collect())
    monkeypatch.setattr("colscope.llm.page_text.BROADCAST_BYTES", 0)
    assert sorted(main_texts(pages).collect()) == small


def test_copies_on_a_small_site_keep_their_text(spark):
    rows = [(i, f"http://site.example/{i}", ARTICLE) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.text for r in main_texts(pages).collect()} == {"A & B\nOne two three\nfour five"}
