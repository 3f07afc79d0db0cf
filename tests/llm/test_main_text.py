"""Main text of small pages made up for the test."""

import tracemalloc

import pytest

from inkline.llm.main_text import extract_main_text, main_text

ARTICLE = "".join(f"<p>Sentence {i} of the story, with a comma and <b>bold</b> words &amp; more.</p>\n" for i in range(4))
STORY = "\n\n".join(f"Sentence {i} of the story, with a comma and bold words & more." for i in range(4))
PAGE = f"""<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><header><p>Site name, here.</p></header>
<nav><ul><li><a href=x>One</a><li><a href=y>Two</a></ul></nav><div class="sidebar"><p>Other news, today.</p></div>
<div id=main><h1>A  headline</h1>{ARTICLE}</div><div class="comments"><p>I like it, a lot.</p></div><footer><p>Imprint, 2020.</p></footer></body></html>"""


def test_article_only():
    assert main_text(PAGE) == "A headline\n\n" + STORY


@pytest.mark.parametrize("start, end", [('<div class="content has-sidebar">', "</div>"), ('<div id="post-with-comments">', "</div>"), ("<form>", "</form>"),
                                        ('<div class="sidebar">', "</div>"), ("<article><p>Read this, too.</p></article><div>", "</div>")])
def test_hints_never_lose_the_story(start, end):
    page = f'<body><nav>Menu</nav>{start}{ARTICLE}<div class="comments"><p>I like it, a lot.</p></div>{end}</body>'
    assert STORY in main_text(page) and "I like it" not in main_text(page)


SHORT = "<p>The council met on Monday.</p><p>It voted for the bridge, at last.</p><p>Work begins in May.</p>"
SHORT_TEXT = "The council met on Monday.\n\nIt voted for the bridge, at last.\n\nWork begins in May."
LONG_THREAD = "".join(f"<p>Reader {i} has a long opinion, which goes on and on, and on.</p>" for i in range(12))


@pytest.mark.parametrize("thread", [f'<div class="comments">{LONG_THREAD}</div>', f'<ol class="comment-list"><li>{LONG_THREAD}</li></ol>',
                                    f'<section id="comments"><article class="comment">{LONG_THREAD}</article></section>',
                                    f'<div class="notice">{LONG_THREAD}</div>', f"<form>{LONG_THREAD}</form>"])
@pytest.mark.parametrize("page", ["<article>{0}{1}</article>", "<article>{0}</article>{1}", "<div><div>{0}</div>{1}</div>", "<div>{0}{1}</div>"])
def test_long_threads_and_notices_are_left_out(page, thread):
    assert main_text(f"<body>{page.format(SHORT, thread)}</body>") == SHORT_TEXT


def test_linked_paragraphs_and_headlines_in_a_header():
    linked = '<p><a href="x">The plans can be read at the town hall, on the second floor.</a></p>'
    links = "<ul>" + "<li><a href=y>Other news</a></li>" * 5 + "</ul>"
    page = f"<body><header><h1>The Daily</h1></header><div><header><h1>A bridge</h1></header>{SHORT}{linked}{links}</div></body>"
    assert main_text(page) == f"A bridge\n\n{SHORT_TEXT}\n\nThe plans can be read at the town hall, on the second floor."


@pytest.mark.parametrize("html", ["<div>" * 20_000 + "Deep, text.", "<div>Deep, text." * 20_000, "<form>Deep, text." * 20_000, "<section>" * 20_000 + "</div>" * 20_000 + "Deep, text."])
def test_deep_nesting_takes_little_memory(html):
    tracemalloc.start()
    assert main_text(html).startswith("Deep, text.")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 200e6


def test_odd_pages(spark):
    rows = [(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "", ""), (4, "v", "<p>Only text, no more"), (None, "w", "<nav><a>x</a></nav>"), (5, "x", "<div>" * 3000 + "Deep, text.")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 text", "2 path")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    texts = ["A headline\n\n" + STORY] * 2 + ["", "", "Only text, no more", "", "Deep, text."]
    assert got == sorted(((i, u, t) for (i, u, _), t in zip(rows, texts)), key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0
