import pytest

from cadastra.llm.main_text import extract, extract_main_text, path_ratios

# pages and their texts are made up for the test
LONG = "The council met on Monday, and it spoke about the new bridge. Nobody objected; the works begin in spring."
PAGES = {
    "article with everything around it": (
        f"""<!DOCTYPE html><html><head><title>x</title><style>p{{}}</style><script>var a="</p>";</script></head>
        <body class="has-sidebar"><header><h1>The Daily</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
        <div class="cookie-notice">We use cookies, as everyone does. Read more.</div>
        <main><article><header><h1>A bridge &amp; a river</h1></header><p>{LONG}<p>{LONG} <b>Bold</b>ly.<ul><li>one<li>two</ul>
        <div class="ad">Buy now, pay later. It is cheap, fast, good.</div><p>Short</p>
        <form><label>Mail</label><input></form></article>
        <section id="comments"><p>{LONG} I agree, says a reader.</p></section></main>
        <aside><p>{LONG}</p></aside><footer>&copy; 2024, all rights reserved.</footer></body></html>""",
        f"A bridge & a river\n{LONG}\n{LONG} Boldly.\none\ntwo\nShort"),
    "only divisions": (
        f"""<div id="top-menu"><a href="/a">A</a><a href="/b">B</a></div><h1>Title</h1><div class="text"><p>{LONG}</p>
        <h2>More</h2><p>{LONG}</p><p>End.</p></div><div class="related"><p>Other news, today.</p></div>""",
        f"Title\n{LONG}\nMore\n{LONG}\nEnd."),
    "unclosed and misnested": (f"<article><p><b>One.<br>Two<p>Three</i> <a href='x>y'>four</b></a><p>{LONG}", f"One. Two\nThree four\n{LONG}"),
    "references and blanks": ("<article><p>a&nbsp;&lt;b&gt;&#10;\n\t c&#233; 1 < 2 &amp;amp; x</article>", "a <b> cé 1 < 2 &amp; x"),
    "no article": ("<nav><a href='/'>Home</a></nav><footer>bye</footer>", ""),
    "script never closed": ("<article><p>Kept.</p><script>lost <p>lost", "Kept."),
    "comment never closed": ("<article><p>Kept.</p><!-- lost <p>lost", "Kept."),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_article_is_found(name):
    source, expected = PAGES[name]
    assert extract(source) == expected


def test_ratios_follow_length_and_punctuation():
    ratios = path_ratios([1, 2, 2, 2, 3], ["Menu", LONG, LONG, "Short.", "x"])
    assert ratios[2] > ratios[1] and ratios[2] > ratios[3]


def test_long_page():
    source = "<article>" + f"<p>{LONG}</p>" * 20_000 + "<b>" * 20_000
    assert extract(source) == "\n".join([LONG] * 20_000)


def test_column_and_clashing_names(spark):
    pages = spark.createDataFrame([(i, s, "old") for i, (s, _) in enumerate(PAGES.values())], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages.repartition(3)).collect()}
    assert found == {i: (e, len(e)) for i, (_, e) in enumerate(PAGES.values())}
    assert extract_main_text(pages.limit(0)).count() == 0


def test_every_page_keeps_its_article(spark, sf001):
    """The pages hold one article element each, so its blocks can be read off the markup."""
    import html
    import re
    for r in extract_main_text(spark.read.parquet(f"{sf001}/pages.parquet")).collect():
        inner = re.search(r"<article>(.*)</article>", r.html, re.S)[1]
        blocks = [" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", inner)]
        assert r.text == "\n".join(b for b in blocks if b)
