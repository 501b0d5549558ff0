"""The main text of made-up pages with all that surrounds an article."""

from __future__ import annotations

import pytest

from kvspark.llm.pagetext import extract_text, main_text

LONG = "The ferry leaves from the old harbour at nine, and it is back by noon on most days of the week."
MORE = "Bring a coat for the crossing, as the wind on the open deck is colder than it looks from the shore."

ARTICLE = f"""<!DOCTYPE html><html><head><title>Ferries</title><style>p {{}}</style></head>
<body class="has-sidebar comments-open"><header><h1>Harbour News</h1></header>
<div id="cookie-notice">We use cookies to make this site work for you and for all of our many partners.</div>
<nav><ul><li><a href="/">Home</a></li><li><a href="/boats">Boats</a></li></ul></nav>
<article class="post"><header><h1>Ferries &amp; tides</h1></header>
<p>{LONG}</p><p>Mind the gap.</p><div class="ad">Buy the best boats of the season at the lowest price in town today.</div>
<p>{MORE}<br>One  line
more.</p><script>var x = "</p>";</script>
<aside>Sign up for the letter that we send to all of our readers on each day of the week.</aside></article>
<section class="comments"><p>I was on this ferry and it was as late as it is on all of the other days.</p></section>
<form><label>Search the site</label><input name="q"><button>Go</button></form>
<footer>&copy; Harbour News</footer></body></html>"""


def test_article_alone_is_left():
    assert main_text(ARTICLE) == f"Ferries & tides\n{LONG}\nMind the gap.\n{MORE} One line more."


def test_pages_without_article_elements_are_judged_by_their_text():
    links = "".join(f'<li><a href="/{i}">Page number {i} of the harbour news</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><div><h2>Tides</h2><p>{LONG}</p><p>Mind the gap.</p><p>{MORE}</p></div><div><p><a href='/x'>Next</a></p></div></body>"
    assert main_text(page) == f"Tides\n{LONG}\nMind the gap.\n{MORE}"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>", ""),
        ("no markup", "no markup"),
        ("<article><p>Short.<p>Shorter.</article>", "Short.\nShorter."),
        ("<nav>Home</nav><article><p><b>Left open.<br><p>Next.", "Left open.\nNext."),
        ("<p>&eacute;t&#233; &lt;b&gt;&nbsp; x</p>", "été <b> x"),
        ("<p>one<br><br>two<!-- no --></p>", "one\ntwo"),
        ("a < b and 3 <4", "a < b and 3 <4"),
        ("<article><div hidden>Not shown</div><td>cell</td><td>cell</td></article>", "cell\ncell"),
    ],
)
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_long_pages_are_kept_whole():
    paragraphs = [f"{i} {LONG}" for i in range(20_000)]
    assert main_text("<article>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</article>") == "\n".join(paragraphs)


def test_every_page_gives_a_row(spark):
    rows = [(1, "a", ARTICLE, "old"), (1, "a", ARTICLE, "old"), (2, None, None, None), (None, "c", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages)
    assert found.columns == ["page_id", "url", "html", "text", "n_chars"]
    texts = {(r.page_id, r.text, r.n_chars) for r in found.collect()}
    whole = main_text(ARTICLE)
    assert texts == {(1, whole, len(whole)), (2, "", 0), (None, "", 0)} and found.count() == 4
    assert extract_text(pages.limit(0)).collect() == []
