"""Main text of made-up and stored pages."""

from __future__ import annotations

import html
import re
import time

from trestle.llm.main_text import extract, extract_main_text, page_texts

LONG = "Some words, and more of them, fill this paragraph so that it looks like an article's own text. " * 2


def blocks(*texts):
    return "\n\n".join(" ".join(t.split()) for t in texts)


def test_article_among_other_things():
    # Page made up for the test.
    page = f"""<!doctype html><html><head><title>No</title><style>p{{}}</style></head><body class="has-sidebar">
    <div id="cookie-notice"><p>{LONG}</p></div><header><h1>Site</h1></header>
    <ul class="menu"><li><a href=x>One</a><li><a href=y>Two</a></ul>
    <div class="content"><h1>Title &amp; more</h1><p>{LONG}<p>Second <b>bold</b><br>line&nbsp;here, <a href="z">linked</a>.
    <form><p>Name <input name=q></form><div class='ad'>Buy, buy, buy</div><script>if (a < b) "</p>"</script>
    <ul><li>first point<li>second point</ul><blockquote>Short.</blockquote></div>
    <section id="comments"><p>{LONG}</p><p>{LONG}</p></section><aside><p>{LONG}</p></aside><footer>&copy; us</footer></body></html>"""
    want = blocks("Title & more", LONG, "Second bold line here, linked.", "first point", "second point", "Short.")
    assert extract(page) == want


def test_siblings_and_plain_pages():
    assert extract(f"<body><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div></body>") == blocks(LONG, LONG, LONG)
    assert extract("<p>One<p>Two") == "One\n\nTwo"
    assert extract("just text, 3 < 4") == "just text, 3 < 4"
    assert extract("<article><p>cut of") == "cut of"
    for empty in (None, "", "<html></html>", "<!-- only -->", "<script>x", "<"):
        assert extract(empty).strip("<") == ""
    deep = "<div>" * 3000 + "deep text" + "</div>" * 3000
    assert extract(deep) == "deep text"
    assert extract(f"<article><p>{LONG}</p>{deep}</article>") == blocks(LONG, "deep text")


def test_wrappers_named_like_asides():
    # Pages made up for the test.
    comments = f'<div id="comments"><article><p>{LONG}</p></article></div>'
    for name in ("layout has-sidebar", "fixed-header", "page sidebar"):
        assert extract(f'<body><div class="{name}"><article><p>{LONG}</p></article>{comments}</div></body>') == blocks(LONG)
    assert extract(f'<div class="social"><p>{LONG}</p><p>{LONG}</p></div><div class="ad"><p>Buy</p></div>') == blocks(LONG, LONG)


def test_text_is_kept_whatever_the_markup():
    # Pages made up for the test.
    around = f"<body><article><p>{LONG}</p>%s<p>{LONG}</p></article></body>"
    for block in (
        '<h2 id="related-work">Kept</h2>', '<h2 id="social-impact">Kept</h2>', '<p class="share-price">Kept</p>', '<section id="reviews">Kept</section>',
        '<p title="the hidden truth">Kept</p>', '<p class="mt-2 hidden sm:block">Kept</p>', "<p title='it's fine'>Kept</p>", '<p><a href="x"">Kept</a></p>',
        '<div class="section-header"><h2>Kept</h2></div>', '<section id="market-share"><p>Kept</p></section>',
    ):
        assert extract(around % block) == blocks(LONG, "Kept", LONG), block
    for block in (
        "<p hidden>No</p>", '<div style="display: none">No</div>', '<div class="related-posts">No</div>', '<div id="shareButtons">No</div>',
        '<div class="comments-area">No</div>', '<form><label>No</label></form>', '<div class="newsletter-signup">No</div>', '<ul class="social-links"><li>No</ul>',
    ):
        assert extract(around % block) == blocks(LONG, LONG), block
    form = f'<form id="aspnetForm"><div class="menu"><a href=x>No</a></div>{around % ""}</form>'
    assert extract(form) == blocks(LONG, LONG)
    assert extract(f'<form id="aspnetForm"><div><p>{LONG}</p><p>{LONG}</p></div></form>') == blocks(LONG, LONG)


def test_time_grows_with_length():
    # Markup made up for the test; each kind took at least quadratic time once.
    for piece, end in (("<b>", "</b>"), ("<b>x", "</i>"), ("<div>x", "</div>"), ("<li><b>", "</b>"), ("<b><p>x</p>", ""), ("<a title='", ""), ('<a ="', ">")):
        started = time.process_time()
        extract(piece * 20_000 + "text" + end * 20_000)
        assert time.process_time() - started < 10, piece


def test_sections_without_article():
    # Page made up for the test.
    links = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    page = f"""<body><div><section><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section>Loose text<h3>Small title</h3>
    <section><p>Short.</p></section>{links}<ul><li>point</ul><section><p>{LONG}</p></section></div></body>"""
    assert extract(page) == blocks(LONG, LONG, LONG, "Loose text", "Small title", "Short.", "point", LONG)


def test_stored_pages(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/pages.parquet").collect()
    got = {r.page_id: r for r in page_texts(spark, sf0001).collect()}
    for row in rows:
        article = re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1]
        parts = re.split(r"</?(?:p|h1)>", article.replace("<br>", " ").replace("<b>", "").replace("</b>", ""))
        want = [" ".join(html.unescape(p).split()) for p in parts]
        assert got[row.page_id].text == "\n\n".join(w for w in want if w)
        assert got[row.page_id].n_chars == len(got[row.page_id].text)


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (1, "u", None, 1), (None, None, "<p>x</p>", 2)], "page_id long, url string, html string, n_chars int")
    assert sorted(r.text for r in extract_main_text(pages).collect()) == ["", "", "x"]
    assert extract_main_text(pages.limit(0)).count() == 0
