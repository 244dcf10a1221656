"""Main text of pages. All pages are made up for the tests."""

import itertools
import random
import time

from orderlens.llm import html_text as H

WEIGHTS = [-1.0, 1.5, -3.0, 1.0, 1.0, 0.5]
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>
<div class="cookie-notice">We use cookies, accept them all.</div><!-- <p>hidden</p> --><div class='ad'>Buy now. Really.</div>
<article><header><h1>Big &amp; small</h1></header><p>First   line<br>goes on, and <b>bold <p>Second&nbsp;one &lt;here&gt;. <form><input>Mail</form>
<table><tr><td>a</td><td>b</td></tr></table></article><section id="comments"><p>Great article, thank you very much.</p></section>
<aside><p>Related stories, and many more of them.</p></aside><footer>&copy; us. All rights reserved.</footer></body></html>"""
BARE = """<div><a href=a>One</a></div><div><a href=b>Two</a></div><div><p>A long paragraph with many words, as articles have them. It goes
on for a while, and then some more.</p><p>Short bit.</p><p>Another long paragraph, with commas, stops and many words. It ends here at last.</p></div>
<div><a href=c>Terms</a></div>"""


def test_article_is_kept():
    assert H.main_text(PAGE, WEIGHTS) == "Big & small\nFirst line goes on, and bold\nSecond one <here>.\na b"


def test_pages_without_semantic_elements():
    lines = H.main_text(BARE, WEIGHTS).split("\n")
    assert len(lines) == 3 and lines[1] == "Short bit."


def test_wrappers_of_the_page_are_no_asides():
    body = "<p>" + "Plain words of an article, as they come. " * 12 + "</p>"
    aside = "<div class=related><article><p>Another story, with many words and commas, for later.</p></article></div>"
    for page in (
        f"<body class='has-sidebar'><div>{body}</div>{aside}</body>",
        f"<body><form id=page><h1>Title</h1><div>{body}</div>{aside}</form></body>",
        f"<body><div class='sidebar-layout'><article>{body}</article>{aside}</div></body>",
        f"<body><div class='widget'><main>{body}</main></div>{aside * 20}</body>",
        f"<body><div class='article-header'><h1>Title</h1></div><div>{body}</div>{aside}</body>",
    ):
        text = H.main_text(page, WEIGHTS)
        assert "Plain words" in text and "Another story" not in text, page
        assert ("Title" in text) == ("Title" in page), page


def test_article_text_in_many_layouts():
    """The text between the markers must come out, and nothing else."""
    body = "<p>Plain words of an article, as they come, again and again. They end here.</p>" * 4
    text = ["Plain words of an article, as they come, again and again. They end here."] * 4
    menu = "<ul class=menu><li><a href=a>Home</a><li><a href=b>News</a></ul>"
    reply = "<p>Thank you for this, it was a pleasure to read, really.</p>"
    layouts = {
        "main with a class": f"{menu}<main class='content has-sidebar'>{body}</main>",
        "article with a class": f"{menu}<article class='post category-legal tag-comments'>{body}</article>",
        "several articles": f"<main><article class='post category-social'>{body}</article><article class='post category-legal'>{body}</article></main>",
        "list of comments": f"<article>{body}</article><ol class='commentlist'><li>{reply}<li>{reply}</ol>",
        "comments as inner articles": f"<article>{body}<article>{reply}</article><article>{reply}</article></article>",
        "comments as articles": f"<main><article>{body}</article><article class='comment odd'>{reply}</article></main>",
        "teasers": f"<article>{body}</article><article class='teaser'>{reply}</article>",
        "share button in an open list item": f"<article><ul><li class=share>Send<li>One point of several.<li>Another point, and the last.</ul>{body}</article>",
        "open table rows": f"<article><table><tr class=ad><td>Buy<td>Now<tr><td>Cell one<td>Cell two</table>{body}</article>",
        "open definitions": f"<article><dl><dt>Term<dd class=promo>Cheap<dt>Word<dd>What it means.</dl>{body}</article>",
        "list within an item": f"<article><ul><li>Outer point here.<ul class=related><li>Story</ul><li>Second outer point.</ul>{body}</article>",
        "sidebar beside main": f"<div class=layout><main>{body}</main><div class=sidebar>{reply}</div></div>",
    }
    first = {
        "several articles": text, "share button in an open list item": ["One point of several.", "Another point, and the last."],
        "open table rows": ["Cell one Cell two"], "open definitions": ["Term", "Word", "What it means."],
        "list within an item": ["Outer point here.", "Second outer point."],
    }
    for name, page in layouts.items():
        assert H.main_text(f"<body>{page}</body>", WEIGHTS).split("\n") == first.get(name, []) + text, name


def test_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.randint(1, 7)
        gain = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.6]

        def cost(side, gain=gain, edges=edges):
            return sum(max(g, 0) if not s else max(-g, 0) for g, s in zip(gain, side, strict=True)) + sum(
                c for a, b, c in edges if side[a] != side[b]
            )

        assert abs(cost(H.minimum_cut(gain, edges)) - min(map(cost, itertools.product([False, True], repeat=n)))) < 1e-6


def test_hostile_pages_take_linear_time():
    for piece in ("<a \"", "<div>", "</p>", "<!--", "<script>", "<", "&amp", "<p>x", "<b>x</i>"):
        started = time.process_time()
        H.main_text(piece * 40_000, WEIGHTS)
        assert time.process_time() - started < 20, piece


def test_pages_table(spark):
    rows = [(1, "u", PAGE, "x"), (1, "u", PAGE, "x"), (2, None, None, None), (3, "u", "", "x"), (None, "u", "<article>plain words" + " long" * 300_000, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r for r in H.extract_pages(pages).collect()}
    assert got[1].text.startswith("Big & small\nFirst line") and got[1].n_chars == len(got[1].text)
    assert got[2].text == got[3].text == "" and got[None].n_chars == 11 + 5 * 300_000
    assert H.extract_pages(pages.limit(0)).collect() == []
